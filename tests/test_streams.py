"""Test that streaming jobs produce the same results with micro-batched input and crashes between batches."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sparksieve.functions.text import lower_hex
from sparksieve.jobs.ledger import LEDGER, init_ledger
from sparksieve.jobs.loads import loaded_records
from sparksieve.jobs.quarantine import REJECTED_RECORDS, REJECTED_TEXT
from sparksieve.operators.payloads import with_digest
from sparksieve.operators.throttling import throttle_arrivals
from sparksieve.plans import (
    accounts,
    accounts_sql,
    companies_sql,
    messages_sql,
    stops_sql,
)
from sparksieve.plans.catalog import QUERIES
from sparksieve.schemas import (
    BINARY_MESSAGE,
    LOGIN,
    NAME_LINE,
    STOP_MESSAGE,
    TABLES,
    TEXT_MESSAGE,
)
from sparksieve.session import temporary_settings
from sparksieve.sources.files import FolderSource
from sparksieve.sources.tables import load_table
from sparksieve.sources.topics import FolderTopic
from sparksieve.storage import paths
from sparksieve.storage.sizing import BATCH_BYTES_CONF_KEY
from sparksieve.storage.store import Store
from sparksieve.streaming import (
    batches,
    components,
    dedup,
    files,
    logins,
    relay,
    sessions,
    stops,
)
from sparksieve.streaming.batches import Schedule
from tests.support import plain
from tests.support.odd_tables import START
from tests.support.stops import first_valid_as_avro, latest_stops
from tests.support.tables import assert_same_rows, create_df, collect_rows


class StreamHarness:
    """Test harness providing the topics, store and checkpoint for one streaming job."""

    def __init__(self, spark, folder, tables):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.store = Store(spark, folder / "store", max_parts=2)
        self.text = FolderTopic(spark, folder / "text")
        self.binary = FolderTopic(spark, folder / "binary", BINARY_MESSAGE)
        self.schedule = Schedule(folder / "checkpoint")

    def crash(self, start_query, after_commit):
        """Run the query and fail it just before the batch's store commit, or just after its last commit of any kind."""
        original_rename = paths.rename
        has_store = (self.folder / "store").exists()

        def failing_rename(spark, source, target):
            is_final_commit = self.store.path in target or not has_store
            if after_commit or not is_final_commit:
                original_rename(spark, source, target)
            if is_final_commit:
                raise OSError("made-up crash")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(paths, "rename", failing_rename)
            start_query().awaitTermination()

    def feed(self, start_query, schema, *input_batches):
        """Publish and process each batch in turn, injecting failures before and after the second batch's commit."""
        source = FolderTopic(self.spark, self.folder / "source", schema)
        for batch_index, batch in enumerate(input_batches):
            source.publish(create_df(self.spark, batch, schema))
            if batch_index == 1:
                self.crash(lambda: start_query(source.stream()), after_commit=False)
                self.crash(lambda: start_query(source.stream()), after_commit=True)
            start_query(source.stream()).awaitTermination()

    def replay(self, start_query, table_name, *sort_columns):
        """Replay a table through the job in three batches."""
        records = sorted(
            self.tables.records(table_name),
            key=lambda row: [row[column] for column in sort_columns],
        )
        rows = [tuple(record.values()) for record in records]
        size = len(records) // 3
        self.feed(
            start_query,
            TABLES[table_name],
            rows[:size],
            rows[size : 2 * size],
            rows[2 * size :],
        )

    def assert_gives(self, actual_df, expected_sql):
        assert_same_rows(actual_df, collect_rows(self.tables.sql(expected_sql)))


@pytest.fixture
def rig(spark, tmp_path, odd_tables):
    return StreamHarness(spark, tmp_path, odd_tables)


def read_formatted_messages(topic, value_column="msg_value"):
    return topic.read().select("msg_seq", lower_hex("msg_key"), value_column)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (relay.relay, messages_sql.TOPIC_RELAY),
        (relay.hash_payloads, messages_sql.STREAM_HASH_VALUES),
    ],
    ids=["relay", "hash"],
)
def test_stateless_jobs(rig, job, statement):
    rig.replay(lambda stream: job(stream, rig.text, rig.schedule), "raw_messages")
    rig.assert_gives(read_formatted_messages(rig.text), statement)


def test_job_with_trigger_interval_stays_active(spark, rig):
    source = FolderTopic(spark, rig.folder / "source")
    query = relay.relay(
        source.stream(),
        rig.text,
        Schedule(rig.folder / "checkpoint", "100 milliseconds"),
    )
    try:
        for msg_seq in range(2):
            source.publish(
                create_df(spark, [(msg_seq, None, "a", START)], TEXT_MESSAGE)
            )
            query.processAllAvailable()
        assert query.isActive and rig.text.read().count() == 2
    finally:
        query.stop()


def test_deduplication_with_ledger(spark, rig):
    init_ledger(rig.store, load_table(spark, rig.tables.path, "seen_digests"))
    rig.replay(
        lambda stream: dedup.deduplicate(stream, rig.text, rig.store, rig.schedule),
        "raw_messages",
        "msg_seq",
    )
    rig.assert_gives(
        read_formatted_messages(rig.text), messages_sql.STREAM_DEDUP_LEDGER
    )
    ledger_df = rig.store.read(LEDGER).select(lower_hex("digest"), "processed")
    rig.assert_gives(
        ledger_df,
        f"SELECT digest_hex, processed FROM ({messages_sql.SEEN_LEDGER_MERGE})",
    )


def test_no_duplicates_when_checkpoint_is_lost_between_output_and_ledger_commits(
    spark, rig
):
    source = FolderTopic(spark, rig.folder / "source")
    source.publish(load_table(spark, rig.tables.path, "raw_messages"))
    init_ledger(rig.store, load_table(spark, rig.tables.path, "seen_digests"))
    rig.crash(
        lambda: dedup.deduplicate(source.stream(), rig.text, rig.store, rig.schedule),
        after_commit=False,
    )
    assert not rig.text.read().isEmpty()
    dedup.deduplicate(
        source.stream(), rig.text, rig.store, Schedule(rig.folder / "new checkpoint")
    ).awaitTermination()
    rig.assert_gives(
        read_formatted_messages(rig.text), messages_sql.STREAM_DEDUP_LEDGER
    )


def test_deduplication_with_state_store(rig):
    rig.replay(
        lambda stream: dedup.deduplicate_in_state(stream, rig.text, rig.schedule),
        "raw_messages",
    )
    rig.assert_gives(
        rig.text.read().select("msg_value"), messages_sql.STREAM_DEDUP_IN_STATE
    )


def test_deduplication_with_ttl_evicts_expired_digests(rig):
    def start_query(stream):
        return dedup.deduplicate_with_ttl(stream, rig.text, rig.store, rig.schedule)

    rig.replay(start_query, "raw_messages", "arrived_at", "msg_seq")
    emitted_df = rig.text.read()
    rig.assert_gives(
        emitted_df.select("msg_seq", "arrived_at", "msg_value"),
        messages_sql.STREAM_DEDUP_EXPIRING,
    )
    latest_arrival = max(
        message["arrived_at"]
        for message in rig.tables.records("raw_messages")
        if message["msg_value"] is not None
    )
    unexpired_df = emitted_df.select("arrived_at").filter(
        F.col("arrived_at") > latest_arrival - timedelta(days=1)
    )
    assert_same_rows(
        rig.store.read(dedup.SUPPRESSED_DIGESTS).select("arrived_at"),
        collect_rows(unexpired_df),
    )


def test_hot_keys_expire_like_regular_keys(spark, rig):
    arrivals = with_digest(load_table(spark, rig.tables.path, "raw_messages")).select(
        "digest", "arrived_at", "msg_seq"
    )
    emitted_df = throttle_arrivals(
        arrivals, arrivals.limit(0), timedelta(days=1), max_folded=6
    )
    rig.assert_gives(
        emitted_df.select("msg_seq"),
        f"SELECT msg_seq FROM ({messages_sql.STREAM_DEDUP_EXPIRING})",
    )


def test_json_to_avro_quarantines_each_invalid_message(rig):
    rig.replay(
        lambda stream: relay.json_to_avro(
            stream, STOP_MESSAGE, rig.binary, rig.schedule, rig.store
        ),
        "stop_json",
    )
    payloads = [message["msg_value"] for message in rig.tables.records("stop_json")]
    invalid_rows = [
        (payload,) for payload in payloads if not plain.stop_from_json(payload)
    ]
    assert_same_rows(rig.store.read(REJECTED_TEXT).select("value"), invalid_rows)
    assert rig.binary.read().count() == len(payloads) - len(invalid_rows)


def test_json_to_avro_without_quarantine_fails_on_invalid_message(rig):
    with pytest.raises(StreamingQueryException, match="Corrupt record at msg_seq 41"):
        rig.feed(
            lambda stream: relay.json_to_avro(
                stream, STOP_MESSAGE, rig.binary, rig.schedule
            ),
            TEXT_MESSAGE,
            [(41, None, "{}", START)],
        )
    assert rig.binary.read().isEmpty()


def test_deduplication_to_avro_quarantines_each_invalid_payload_once(rig):
    def start_query(stream):
        return dedup.deduplicate_to_avro(
            stream, STOP_MESSAGE, rig.binary, rig.store, rig.schedule
        )

    rig.replay(start_query, "stop_json", "msg_seq")
    assert_same_rows(
        read_formatted_messages(rig.binary, lower_hex("msg_value")),
        first_valid_as_avro(rig.tables),
    )
    payloads = {message["msg_value"] for message in rig.tables.records("stop_json")} - {
        None
    }
    assert_same_rows(
        rig.store.read(REJECTED_TEXT).select("value"),
        [(p,) for p in payloads if not plain.stop_from_json(p)],
    )


def test_ridership(rig):
    rig.replay(
        lambda stream: stops.track_ridership(stream, rig.store, rig.schedule),
        "stop_json",
        "msg_seq",
    )
    totals_df = rig.store.read(stops.RIDERSHIP)
    rig.assert_gives(totals_df, stops_sql.STREAM_LINE_RIDERSHIP)
    assert (
        rig.store.read(stops.LATE_STOPS).count()
        == totals_df.agg(F.sum("late_stops")).first()[0]
        > 0
    )


def test_latest_stops(rig):
    rig.replay(
        lambda stream: stops.track_latest_stops(stream, rig.store, rig.schedule),
        "stop_avro",
        "arrived_at",
    )
    columns = (
        "train_id",
        "msg_seq",
        "event_uuid",
        "line_code",
        "stop_time",
        "passenger_on",
        "passengers_off",
    )
    assert_same_rows(
        rig.store.read(stops.LATEST_STOPS).select(*columns), latest_stops(rig.tables)
    )


def test_alerts(rig):
    rig.replay(
        lambda stream: logins.alert_on_shared_addresses(
            stream, rig.store, rig.schedule
        ),
        "logins",
    )
    rig.assert_gives(
        rig.store.read(logins.ALERTS).drop("used_since"),
        accounts_sql.STREAM_SHARED_IP_ALERTS,
    )


def test_other_addresses(spark, rig):
    persons_df = load_table(spark, rig.tables.path, "persons")
    rig.replay(
        lambda stream: logins.track_other_addresses(
            stream, persons_df, rig.store, rig.schedule
        ),
        "logins",
    )
    rig.assert_gives(
        rig.store.read(logins.OTHER_ADDRESSES), accounts_sql.STREAM_NEW_IP_LOGINS
    )


def test_sessions(rig):
    rig.replay(
        lambda stream: sessions.track_shared_sessions(stream, rig.store, rig.schedule),
        "logins",
    )
    rig.assert_gives(rig.store.read(sessions.SESSIONS), accounts_sql.STREAM_IP_SESSIONS)


def test_late_login_merges_two_sessions(rig):
    def start_query(stream):
        return sessions.track_shared_sessions(stream, rig.store, rig.schedule)

    middle = START + timedelta(minutes=30)
    end = START + timedelta(minutes=60)
    rig.feed(
        start_query,
        LOGIN,
        [(1, "x", START), (2, "x", START), (2, "x", end), (3, "x", end)],
        [(1, "x", middle)],
    )
    assert collect_rows(rig.store.read(sessions.SESSIONS)) == [("x", START, end, 5, 3)]


def test_single_account_sessions_can_merge_into_shared_session(rig):
    def start_query(stream):
        return sessions.track_shared_sessions(stream, rig.store, rig.schedule)

    middle = START + timedelta(minutes=30)
    end = START + timedelta(minutes=60)
    rig.feed(
        start_query,
        LOGIN,
        [(2, "x", START)],
        [(3, "x", end)],
        [(None, "x", middle)],
        [(1, "x", middle)],
    )
    assert collect_rows(rig.store.read(sessions.SESSIONS)) == [("x", START, end, 3, 3)]


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (sessions.track_shared_sessions, sessions.SESSIONS),
        (logins.alert_on_shared_addresses, logins.ALERTS),
    ],
    ids=["sessions", "alerts"],
)
def test_batch_lookups_skip_other_accounts_on_gateway_ip(rig, monkeypatch, job, result):
    original_read, lookups = rig.store.read, []

    def spy_read(table, matching=None, where=None):
        matched_df = original_read(table, matching, where)
        if matching is not None:
            lookups.append(
                (
                    table.is_bucketed and tuple(matching.columns) == table.key,
                    matched_df.count(),
                )
            )
        return matched_df

    monkeypatch.setattr(rig.store, "read", spy_read)
    first_batch = [(person_id, "gateway", START) for person_id in range(500)]
    later_time = START + timedelta(minutes=5)
    second_batch = [(7, "gateway", later_time), (500, "gateway", later_time)]
    rig.feed(
        lambda stream: job(stream, rig.store, rig.schedule),
        LOGIN,
        first_batch,
        second_batch,
    )
    assert lookups and all(
        is_bucket_lookup and row_count <= 1 for is_bucket_lookup, row_count in lookups
    )
    assert collect_rows(original_read(result).select("account_count")) == [(501,)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (accounts.stream_ip_sessions, accounts_sql.STREAM_IP_SESSIONS),
        (accounts.stream_shared_ip_alerts, accounts_sql.STREAM_SHARED_IP_ALERTS),
    ],
    ids=["sessions", "alerts"],
)
def test_file_backlog_is_processed_in_bounded_batches(
    spark, sample_tables, tmp_path, monkeypatch, query, statement
):
    load_table(spark, sample_tables.path, "logins").repartition(4).write.parquet(
        f"{tmp_path}/logins.parquet"
    )
    monkeypatch.setattr("sparksieve.sources.tables.batch_bytes", lambda _: 1)
    result_df = query(spark, str(tmp_path))
    assert len({os.path.dirname(file) for file in result_df.inputFiles()}) == 4
    assert_same_rows(result_df, collect_rows(sample_tables.sql(statement)))


def test_connected_components(rig):
    def start_query(stream):
        return components.track_components(
            stream.selectExpr("src_id AS src", "dst_id AS dst"), rig.store, rig.schedule
        )

    rig.replay(start_query, "suits")
    rig.assert_gives(rig.store.read(components.LABELS), companies_sql.STREAM_COMPONENTS)


def test_watched_folder_loads_valid_and_rejected_records_exactly_once(spark, rig):
    landing_dir = rig.folder / "landing"
    landing_dir.mkdir()

    def start_query():
        return files.load_new_json_files(
            FolderSource(spark, landing_dir), NAME_LINE, rig.store, rig.schedule
        )

    # The second line of each file is intentionally malformed.
    (landing_dir / "a.json").write_text('{"id":1}\n{"id":')
    start_query().awaitTermination()
    (landing_dir / "b.json").write_text('{"id":2}\n{"name"')
    # A file moved into the landing directory keeps its modification time, which may be far in the past.
    os.utime(landing_dir / "b.json", (START.timestamp(), START.timestamp()))
    rig.crash(start_query, after_commit=False)
    rig.crash(start_query, after_commit=True)
    start_query().awaitTermination()
    assert_same_rows(
        rig.store.read(loaded_records(NAME_LINE)).select("id"), [(1,), (2,)]
    )
    assert_same_rows(
        rig.store.read(REJECTED_RECORDS).select("value"), [('{"id":',), ('{"name"',)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedup_ledger",
        "stream_dedup_expiring",
        "stream_dedup_to_avro",
        "stream_line_ridership",
        "stream_dedup_resume",
        "stream_components",
        "stream_stops_round_trip",
    ],
)
def test_unordered_backlog_produces_same_rows_in_small_batches(
    spark, odd_tables, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](spark, odd_tables.path))
    scope_calls = []
    scope_fn = batches.scratch_scope
    monkeypatch.setattr(
        batches, "scratch_scope", lambda: scope_calls.append(None) or scope_fn()
    )
    monkeypatch.setattr("sparksieve.sources.topics.estimated_bytes", lambda _: 0)
    monkeypatch.setattr("sparksieve.sources.topics.core_count", lambda _: 3)
    monkeypatch.setattr("sparksieve.sources.tables.leaves_cores_idle", lambda _: True)
    with temporary_settings(spark, {BATCH_BYTES_CONF_KEY: "1"}):
        assert_same_rows(QUERIES[name](spark, odd_tables.path), expected)
    assert len(scope_calls) >= (2 if name == "stream_components" else 3)


def test_directory_listings_and_ttl_state_stay_bounded_across_batches(
    spark, rig, monkeypatch
):
    source = FolderTopic(spark, rig.folder / "source")
    listing_counts = [0]
    original_list_names = paths.list_names
    scope_fn = batches.scratch_scope
    for day in range(10):
        source.publish(
            create_df(
                spark, [(day, None, f"day {day}", START + timedelta(day))], TEXT_MESSAGE
            ).coalesce(1)
        )

    def spy_list_names(*args):
        listing_counts[-1] += 1
        return original_list_names(*args)

    monkeypatch.setattr(paths, "list_names", spy_list_names)
    monkeypatch.setattr(
        batches, "scratch_scope", lambda: listing_counts.append(0) or scope_fn()
    )
    with temporary_settings(spark, {BATCH_BYTES_CONF_KEY: "1"}):
        dedup.deduplicate_with_ttl(
            source.stream(), rig.text, rig.store, rig.schedule
        ).awaitTermination()
    assert len(listing_counts) == 11 and max(listing_counts[5:]) <= max(
        listing_counts[:5]
    )
    assert (
        rig.text.read().count() == 10
        and len(list(rig.folder.glob("store/*/held_back*"))) <= rig.store.max_parts
    )
