"""DuckDB reference queries for ``plans.messages``."""

_IN_LEDGER_PREDICATE = "unhex(sha256(msg_value)) IN (SELECT digest FROM seen_digests)"

TOPIC_MESSAGES = (
    "SELECT msg_seq, lower(hex(msg_key)) AS key_hex, msg_value FROM raw_messages"
)

MESSAGES_WITH_VALUE = TOPIC_RELAY = f"{TOPIC_MESSAGES} WHERE msg_value IS NOT NULL"

STREAM_HASH_VALUES = f"SELECT msg_seq, key_hex, sha256(msg_value) AS digest_hex FROM ({MESSAGES_WITH_VALUE})"

PAYLOAD_FINGERPRINTS = """
SELECT msg_seq, strlen(msg_value) AS value_bytes, sha256(msg_value) AS digest_hex FROM raw_messages
"""

UNSEEN_MESSAGES = f"{MESSAGES_WITH_VALUE} AND NOT {_IN_LEDGER_PREDICATE}"

SEEN_LEDGER_MERGE = f"""
SELECT lower(hex(digest)) AS digest_hex, false AS is_new, processed, processed_at AS kept_processed_at FROM seen_digests
UNION SELECT sha256(msg_value), true, 1, NULL FROM ({UNSEEN_MESSAGES})
"""

PAYLOAD_REPEAT_REPORT = """
SELECT sha256(msg_value) AS digest_hex, count(*) AS copies, count(DISTINCT msg_key) AS key_count,
    min(msg_seq) AS first_seq, max(msg_seq) AS last_seq, (count(*) - 1) * strlen(msg_value) AS wasted_bytes
FROM raw_messages
WHERE msg_value IS NOT NULL
GROUP BY msg_value
HAVING copies > 1
"""

DAILY_DEDUP_REPORT = f"""
WITH classified AS (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
        CASE WHEN msg_value IS NULL THEN 'null' WHEN {_IN_LEDGER_PREDICATE} THEN 'known'
            WHEN msg_seq > min(msg_seq) OVER (PARTITION BY msg_value) THEN 'repeat' ELSE 'passed' END AS fate
    FROM raw_messages
)
SELECT arrival_day, count(*) AS messages, count(*) FILTER (fate = 'null') AS null_values,
    count(*) FILTER (fate = 'known') AS in_ledger, count(*) FILTER (fate = 'repeat') AS repeats,
    count(*) FILTER (fate = 'passed') AS passed
FROM classified
GROUP BY arrival_day
"""

STREAM_DEDUP_LEDGER = (
    f"{UNSEEN_MESSAGES} QUALIFY msg_seq = min(msg_seq) OVER (PARTITION BY msg_value)"
)

STREAM_DEDUP_IN_STATE = f"SELECT DISTINCT msg_value FROM ({MESSAGES_WITH_VALUE})"

STREAM_DEDUP_RESUME = """
SELECT msg_seq, CASE WHEN arrived_at < TIMESTAMPTZ '2025-03-17 00:00:00+00' THEN 1 ELSE 2 END AS run_no, msg_value
FROM raw_messages
WHERE msg_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY run_no, msg_seq) = 1
"""

STREAM_DEDUP_EXPIRING = """
WITH RECURSIVE passes(msg_value, arrived_at) AS (
    SELECT msg_value, min(arrived_at) FROM raw_messages GROUP BY msg_value
    UNION ALL
    SELECT msg_value, min(later.arrived_at)
    FROM passes JOIN raw_messages later USING (msg_value)
    WHERE epoch_us(later.arrived_at) - epoch_us(passes.arrived_at) >= 86400000000
    GROUP BY msg_value
)
SELECT min(msg_seq) AS msg_seq, arrived_at, msg_value
FROM passes JOIN raw_messages USING (msg_value, arrived_at)
GROUP BY ALL
"""

PAYLOAD_REPEAT_DELAYS = """
WITH delays AS (
    SELECT epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER copies) AS delay
    FROM raw_messages
    WHERE msg_value IS NOT NULL
    WINDOW copies AS (PARTITION BY msg_value ORDER BY arrived_at, msg_seq)
    QUALIFY row_number() OVER copies > 1
),
limits AS (SELECT 1::BIGINT << range AS within_minutes FROM range(34))
SELECT within_minutes, count(*) AS repeats,
    sum(repeats) OVER (ORDER BY within_minutes) / sum(repeats) OVER () AS share_so_far
FROM delays ASOF JOIN limits ON delay <= within_minutes * 60000000
GROUP BY within_minutes
"""

SCREENED_UNSEEN_MESSAGES = UNSEEN_MESSAGES
