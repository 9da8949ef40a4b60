"""DuckDB reference queries for ``plans.stops``, excluding those that involve Avro."""

_VALID_COUNTS_PREDICATE = (
    "passenger_on BETWEEN 0 AND 9999 AND passengers_off BETWEEN 0 AND 9999"
)
_VALID_STOPS_CTE = r"""
members AS (
    SELECT msg_seq, arrived_at,
        CASE WHEN json_type(object, '$.event') = 'VARCHAR' THEN object ->> '$.event' END AS event_uuid,
        CASE WHEN json_type(object, '$.trainId') LIKE '%BIGINT' THEN try_cast(object ->> '$.trainId' AS INT)
            END AS train_id,
        CASE WHEN json_type(object, '$.line') = 'VARCHAR' THEN object ->> '$.line' END AS line_code,
        CASE WHEN regexp_full_match(object ->> '$.stopTime', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z')
            THEN try_cast(object ->> '$.stopTime' AS TIMESTAMPTZ) END AS stop_time,
        CASE WHEN json_type(object, '$.passengerOn') LIKE '%BIGINT' THEN try_cast(object ->> '$.passengerOn' AS INT)
            END AS passenger_on,
        CASE WHEN json_type(object, '$.passengersOff') LIKE '%BIGINT' THEN try_cast(object ->> '$.passengersOff' AS INT)
            END AS passengers_off
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS object FROM stop_json)
),
valid_stops AS (FROM members WHERE COLUMNS(*) IS NOT NULL)
"""

STOP_JSON_TO_RECORDS = f"""
WITH {_VALID_STOPS_CTE}
SELECT msg_seq, event_uuid IS NOT NULL AS is_valid, event_uuid, train_id, line_code, stop_time, passenger_on,
    passengers_off
FROM stop_json LEFT JOIN valid_stops USING (msg_seq)
"""

STREAM_LINE_RIDERSHIP = f"""
WITH {_VALID_STOPS_CTE},
counted AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(stop_time) > 3600000000 AS is_late FROM valid_stops
    QUALIFY msg_seq = min(msg_seq) OVER (PARTITION BY event_uuid)
)
SELECT line_code, to_timestamp(floor(epoch(stop_time) / 900) * 900) AS window_start,
    count(*) FILTER (NOT is_late) AS stop_count, count(*) FILTER (is_late) AS late_stops,
    sum(if(is_late, 0, passenger_on))::BIGINT AS boarded, sum(if(is_late, 0, passengers_off))::BIGINT AS alighted
FROM counted
GROUP BY ALL
"""

LINE_HOURLY_RIDERSHIP = f"""
SELECT line_code, to_timestamp(epoch(date_trunc('hour', make_timestamp(epoch_us(stop_time))))) AS hour_start,
    count(*) AS stop_count, count(DISTINCT train_id) AS train_count, count(*) FILTER (NOT is_sound) AS faulty_stops,
    sum(if(is_sound, passenger_on, 0))::BIGINT AS boarded, sum(if(is_sound, passengers_off, 0))::BIGINT AS alighted
FROM (SELECT DISTINCT *, {_VALID_COUNTS_PREDICATE} AS is_sound FROM train_stops)
GROUP BY ALL
"""

TRAIN_OCCUPANCY = f"""
SELECT event_uuid, train_id, stop_time, net_change,
    sum(net_change) OVER (
        PARTITION BY train_id, make_timestamp(epoch_us(stop_time))::DATE ORDER BY stop_time, event_uuid
    )::BIGINT AS aboard
FROM (SELECT DISTINCT *, if({_VALID_COUNTS_PREDICATE}, passenger_on::BIGINT - passengers_off, 0) AS net_change FROM train_stops)
"""
