"""Tests for stores, topics and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from sparksieve.jobs.ledger import LEDGER
from sparksieve.schemas import (
    BINARY_MESSAGE,
    LONG,
    STRING,
    TEXT_MESSAGE,
    SchemaMismatchError,
    nullable_struct,
)
from sparksieve.session import temporary_settings
from sparksieve.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from sparksieve.storage.paths import NewFolder
from sparksieve.storage.scratch import create_scratch_folder, save, scratch_scope
from sparksieve.storage.store import ConcurrentCommitError, Store, Table
from sparksieve.streaming.components import LABELS
from sparksieve.streaming.logins import ALERTS, EARLIEST_USES, FIRST_USES
from sparksieve.streaming.sessions import ALL_SESSIONS, MEMBERS, SESSIONS
from sparksieve.streaming.stops import COUNTED_EVENTS
from tests.support.tables import (
    assert_same_rows,
    executed_plan,
    create_df,
    collect_rows,
)

ENTRY = nullable_struct(name=STRING, amount=LONG)
LOG = Table("log", ENTRY)
LATEST = Table("latest", ENTRY, ("name",))
TOTALS = Table(
    "totals", ENTRY, ("name",), lambda df: df.groupBy("name").sum().toDF(*ENTRY.names)
)


def test_failed_commit_is_rolled_back(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(ZeroDivisionError), store.commit("first") as commit:
        commit.append(LOG, create_df(spark, [("a", 1)], ENTRY))
        raise ZeroDivisionError
    assert not store.has_commit("first") and store.read(LOG).isEmpty()
    assert not any(tmp_path.iterdir())


def test_detects_concurrent_commit(spark, tmp_path):
    with pytest.raises(ConcurrentCommitError), Store(spark, tmp_path).commit(
        "slow"
    ), Store(spark, tmp_path).commit("fast"):
        pass
    assert Store(spark, tmp_path).commits() == {1: "fast"}


def test_rejects_path_traversal_in_table_name():
    with pytest.raises(ValueError, match="no table name"):
        Table("../elsewhere", ENTRY)


def test_commit_names_match_exactly(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit("job-10"):
        pass
    assert store.has_commit("job-10") and not any(
        map(store.has_commit, ["10", "job-1", "job-*"])
    )


def test_upserts_merge_before_and_after_compaction(spark, tmp_path):
    store = Store(spark, tmp_path / "odd [name]", max_parts=2)
    for amount in (1, 2, 3, 4):
        with store.commit() as commit:
            for table in (LATEST, TOTALS):
                commit.upsert(
                    table,
                    create_df(
                        spark, [("every", amount), (f"rest{amount % 3}", amount)], ENTRY
                    ),
                )
    assert len(list(store.parts(TOTALS))) == 2
    assert_same_rows(
        store.read(TOTALS), [("every", 10), ("rest0", 3), ("rest1", 5), ("rest2", 2)]
    )
    assert_same_rows(
        store.read(LATEST), [("every", 4), ("rest0", 3), ("rest1", 4), ("rest2", 2)]
    )
    assert collect_rows(
        store.read(TOTALS, matching=create_df(spark, [("rest1",)], "name string"))
    ) == [("rest1", 5)]
    assert collect_rows(
        store.unknown(TOTALS, create_df(spark, [("every", 0), ("new", 0)], ENTRY))
    ) == [("new", 0)]


def numbered_entries(spark, row_count):
    return spark.range(row_count).selectExpr("string(id) AS name", "id AS amount")


def test_small_upserts_do_not_rewrite_large_base_part(spark, tmp_path):
    store = Store(spark, tmp_path, max_parts=3)
    for row_count in (50_000, 3, 2, 2, 1, 1, 1):
        with store.commit() as commit:
            commit.upsert(TOTALS, numbered_entries(spark, row_count))
    *newer_parts, oldest_part = store.parts(TOTALS)
    assert len(newer_parts) <= 2 and oldest_part.folder.endswith(
        f"-{store.commits()[1]}/totals"
    )
    assert_same_rows(
        store.read(TOTALS).filter("length(name) = 1 AND name < '4'"),
        zip("0123", (0, 4, 4, 3)),
    )
    assert store.read(
        TOTALS
    ).count() == 50_000 and "LeftAnti, BuildRight" in executed_plan(store.read(TOTALS))


@pytest.mark.parametrize(("max_keys", "is_broadcast"), [(2, True), (1, False)])
def test_lookup_broadcasts_keys_only_within_threshold(
    spark, tmp_path, monkeypatch, max_keys, is_broadcast
):
    monkeypatch.setattr("sparksieve.storage.screening.MAX_BROADCAST_KEYS", max_keys)
    store = Store(spark, tmp_path)
    lookup_df = create_df(spark, [("7", 0), ("new", 0)], ENTRY)
    with store.commit() as commit:
        commit.replace(TOTALS, numbered_entries(spark, 50_000))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = store.read(TOTALS, matching=lookup_df.select("name"))
        unmatched_df = store.unknown(TOTALS, lookup_df)
        assert (collect_rows(matched_df), collect_rows(unmatched_df)) == (
            [("7", 7)],
            [("new", 0)],
        )
        assert (
            ("Broadcast" in executed_plan(matched_df))
            == ("Broadcast" in executed_plan(unmatched_df))
            == is_broadcast
        )


def test_bucketed_table_parts_are_merged_by_key(spark, tmp_path):
    store = Store(spark, tmp_path, max_parts=3)
    table = TOTALS.bucketed()
    for upsert_count in range(1, 6):
        with store.commit() as commit:
            commit.upsert(table, numbered_entries(spark, 40))
        totals = [(str(i), upsert_count * i) for i in range(40)]
        assert_same_rows(store.read(table), totals)
        assert_same_rows(
            store.read(table, matching=numbered_entries(spark, 9).select("name")),
            totals[:9],
        )


def is_shuffled(plan, scan_name):
    """Return whether the plan has an Exchange between any FileScan matching ``scan_name`` and its nearest join."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    for scan_index in (
        i
        for i, (_, line) in enumerate(lines)
        if "FileScan" in line and scan_name in line
    ):
        depth = lines[scan_index][0]
        for level, line in reversed(lines[:scan_index]):
            if level < depth and "Join" in line:
                break
            if level < depth and "Exchange" in line:
                return True
            depth = min(depth, level)
    return False


@pytest.mark.parametrize(
    "table",
    [
        LEDGER,
        COUNTED_EVENTS,
        FIRST_USES,
        EARLIEST_USES,
        ALERTS,
        ALL_SESSIONS,
        SESSIONS,
        MEMBERS,
        LABELS,
    ],
    ids=lambda table: table.name,
)
def test_large_lookup_does_not_shuffle_state_table(spark, tmp_path, monkeypatch, table):
    def generate_rows(start, stop):
        source_exprs = {"binary": "string(id)"}
        dtypes = {field.name: field.dataType.simpleString() for field in table.schema}
        exprs = [
            f"CAST({source_exprs.get(dtype, 'id')} AS {dtype}) AS {name}"
            for name, dtype in dtypes.items()
        ]
        return spark.range(start, stop).selectExpr(*exprs)

    monkeypatch.setattr("sparksieve.storage.screening.MAX_BROADCAST_KEYS", 0)
    store = Store(spark, tmp_path / "it's a [store]")
    keys_df = generate_rows(250, 350).select(*table.key)
    for start in (0, 100, 200):
        with store.commit() as commit:
            commit.upsert(table, generate_rows(start, start + 100))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df in (store.unknown(table, keys_df), store.read(table, matching=keys_df)):
            plan = executed_plan(df)
            assert (
                len(collect_rows(df)) == 50
                and "Bucketed: true" in plan
                and not is_shuffled(plan, "sparksieve_")
            )
    assert spark.catalog.listTables() == []


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaMismatchError), Store(spark, tmp_path).commit() as commit:
        commit.append(LOG, create_df(spark, [("a", "1")], "name string, amount string"))


def test_folder_topic_assigns_sequence_numbers_and_publishes_idempotently(
    spark, tmp_path
):
    topic = FolderTopic(spark, tmp_path)
    for name, values in [("one", "ab"), ("none", ""), ("one", "xy"), ("two", "c")]:
        topic.publish(
            create_df(
                spark,
                [(b"k", value) for value in values],
                "msg_key binary, msg_value string",
            ),
            name,
        )
    messages = sorted(collect_rows(topic.read()))
    assert [message[2] for message in messages] == ["a", "b", "c"]
    assert len({message[0] for message in messages}) == 3


def test_kafka_records_round_trip_through_messages(spark):
    records_df = create_df(
        spark,
        [
            (b"\xff", "é".encode(), 1, 0, None),
            (None, None, 0, 0, None),
            (b"", b"", 0, 1, None),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    for schema in (TEXT_MESSAGE, BINARY_MESSAGE):
        messages_df = from_kafka_records(records_df, schema)
        assert messages_df.schema.simpleString() == schema.simpleString()
        assert messages_df.select("msg_seq").distinct().count() == 3
        assert collect_rows(to_kafka_records(messages_df)) == collect_rows(
            records_df.select("key", "value")
        )


def test_parses_servers_topic_and_options_from_kafka_uri(spark):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/stops?maxOffsetsPerTrigger=500"
    )
    assert isinstance(topic, KafkaTopic) and topic.name == "stops"
    assert topic.options["kafka.bootstrap.servers"] == "a.example:9092,b.example:9092"
    assert topic.options["maxOffsetsPerTrigger"] == "500"
    with pytest.raises(ValueError, match="is not kafka://"):
        open_topic(spark, "kafka://a.example:9092")


def test_save_writes_to_session_checkpoint_dir(spark):
    files = save(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_folders_created_in_scope(spark, tmp_path):
    before = create_scratch_folder(spark, "before")
    with scratch_scope():
        inside = create_scratch_folder(spark, "inside")
    folders = [before, inside, create_scratch_folder(spark, "after")]
    assert [Path(folder.removeprefix("file:")).exists() for folder in folders] == [
        True,
        False,
        True,
    ]
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
