"""End-to-end CLI tests for file-to-table and topic-to-topic pipelines. All input is synthetic."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from sparksieve.cli import COMMANDS, main
from sparksieve.jobs.loads import ErrorThresholdExceeded
from sparksieve.plans import accounts_sql, companies_sql, stops_sql
from sparksieve.schemas import BINARY_MESSAGE, PERSON_EXPORT, STOP
from sparksieve.sources.topics import FolderTopic
from tests.support import plain
from tests.support.stops import latest_stops, merged_history
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command, *extra_args: main(
        [arg.replace("~", str(tmp_path)) for arg in [*command.split(), *extra_args]]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table: spark.read.parquet(f"{tmp_path}/store/*/{table}")


@pytest.fixture
def exported(run, spark, tmp_path):
    def export_table(table):
        run(f"export {table} --store ~/store --output ~/exported-{table}")
        return spark.read.parquet(f"{tmp_path}/exported-{table}")

    return export_table


@pytest.fixture
def table_path(odd_tables):
    return lambda name: f"{odd_tables.path}/{name}.parquet"


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command.name, "--help"])
        assert command.run.__doc__.splitlines()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("export alerts --store ~/store", "has no table alerts"),
        ("load-csv ~ --headers typed --store ~/store --table t", "needs a --schema"),
        (
            "dedup ~/a ~/b --store ~/store --checkpoint ~/c --hours 1 --ledger ~/l",
            "keeps no ledger",
        ),
    ],
)
def test_rejects_invalid_argument_combinations(run, capsys, command, message):
    with pytest.raises(SystemExit, match="2"):
        run(command)
    assert message in capsys.readouterr().err


def test_query_prints_results(run, odd_tables, capsys):
    run("query gender_counts", odd_tables.path)
    assert "person_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "text"),
    [
        ("load-json --option allowSingleQuotes=true", "{'n': 1}\n{"),
        ("load-xml --row-tag row", "<row><n>1</n></row><row>"),
        ("load-csv --headers same --sep ; --infer-types", "n\n1\n2;3"),
        (
            "load-permissive csv --option comment=# --option inferSchema=true",
            "# note\n1\n2,3",
        ),
    ],
)
def test_load_commands_store_valid_records_and_audit_errors(
    run, stored, tmp_path, command, text
):
    (tmp_path / "input").write_text(text)
    run(f"{command} ~/input --store ~/store --table numbers")
    assert (
        collect_rows(stored("numbers")) == [(1,)] and stored("audit_log").count() == 1
    )


def test_fully_corrupt_batch_is_audited(run, stored, tmp_path):
    (tmp_path / "input").write_text("{\nnot json")
    run("load-json ~/input --store ~/store --table numbers")
    assert stored("audit_log").count() == 2


def test_batch_exceeding_error_threshold_is_not_loaded(run, stored, tmp_path):
    (tmp_path / "input").write_text('{"n": 1}\n{')
    with pytest.raises(ErrorThresholdExceeded, match="1 of the 2 records of numbers"):
        run("load-json ~/input --store ~/store --table numbers --max-error-share 0.4")
    run("load-json ~/input --store ~/store --table numbers --max-error-share 0.5")
    assert stored("numbers").count() == stored("audit_log").count() == 1


def test_repair_loads_fixed_records_and_audits_remaining_errors(
    run, exported, tmp_path
):
    (tmp_path / "input").write_text('{"n": 1}\n{"n": 2,}\nnot json')
    run("load-json ~/input --store ~/first --table numbers")
    run("repair ~/first --store ~/store --table numbers --schema", "n int")
    assert collect_rows(exported("numbers")) == [(2,)]
    assert collect_rows(exported("audit_log").select("value")) == [("not json",)]


def test_watch_and_merge_books(run, stored, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "both").write_text('{"n": 1}\n<book id="b"></book>')
    run("watch ~/landing --store ~/store --checkpoint ~/position --schema", "n int")
    run("merge-books ~/landing --store ~/store")
    assert collect_rows(stored("loaded_records").select("n")) == [(1,)]
    assert collect_rows(stored("catalog").select("book_id")) == [("b",)]


def test_account_report_and_person_merge(run, tmp_path):
    (tmp_path / "persons.csv").write_text(
        ",".join(PERSON_EXPORT.names) + "\n1,ada,,,,,,,,,\n2,bo,,,,,,,,,"
    )
    (tmp_path / "logins.csv").write_text("person_id,ip,timestamp\n1,b,\n2,b,\n2,a,")
    run("account-report ~/persons.csv ~/logins.csv --store ~/store --output ~/report")
    assert_same_rows(pq.read_table(tmp_path / "report"), [("b", "ada"), ("b", "bo")])
    run("merge-persons ~/persons.csv --store ~/store --output ~/changes")
    assert_same_rows(
        pq.read_table(tmp_path / "changes"), [(1, "inserted"), (2, "inserted")]
    )


def test_connected_components_commands(run, tmp_path):
    (tmp_path / "edges").write_text(
        '{"source":"c","target":"b"}\n{"source":"a","target":"b"}'
    )
    run("components ~/edges --output ~/labels")
    assert_same_rows(
        pq.read_table(tmp_path / "labels"), [("a", "a"), ("b", "a"), ("c", "a")]
    )
    run("groups ~/edges --page-size 2 --method star --output ~/groups")
    assert_same_rows(
        pq.read_table(tmp_path / "groups"), [("a", 1, 2, "a, b"), ("a", 2, 1, "c")]
    )


@pytest.mark.parametrize(
    ("command", "inputs", "table", "statement"),
    [
        ("track-alerts", ["logins"], "alerts", accounts_sql.STREAM_SHARED_IP_ALERTS),
        (
            "track-addresses",
            ["persons", "logins"],
            "other_addresses",
            accounts_sql.STREAM_NEW_IP_LOGINS,
        ),
        (
            "track-sessions",
            ["logins"],
            "shared_sessions",
            accounts_sql.STREAM_IP_SESSIONS,
        ),
        ("track-components", ["suits"], "labels", companies_sql.STREAM_COMPONENTS),
    ],
    ids=["alerts", "addresses", "sessions", "components"],
)
def test_track_commands_match_reference_sql(
    run, exported, table_path, odd_tables, command, inputs, table, statement
):
    run(f"{command} --store ~/store --checkpoint ~/position", *map(table_path, inputs))
    expected = odd_tables.sql(statement)
    assert_same_rows(exported(table).drop("used_since"), collect_rows(expected))


def test_store_is_initialised_only_once(
    run, exported, table_path, odd_tables, tmp_path
):
    args = (
        table_path("suit_lines"),
        "--start",
        table_path("companies"),
        table_path("suits"),
    )
    run("merge-register --store ~/store --output ~/first", *args)
    run("merge-register --store ~/store --output ~/second", *args)
    first_unmatched_count, second_unmatched_count = (
        pq.read_table(tmp_path / name)["registered_id"].null_count
        for name in ("first", "second")
    )
    assert first_unmatched_count > 0 and second_unmatched_count == 0
    assert (
        exported("companies").count()
        == len(odd_tables.records("companies")) + first_unmatched_count
    )


def test_scoring_commands_use_models_saved_by_training_commands(
    run, table_path, odd_tables, tmp_path
):
    input_paths = table_path("persons"), table_path("logins")
    run(
        "train-classifier --model ~/classifier",
        *input_paths,
        table_path("account_reviews"),
    )
    run("score-accounts --model ~/classifier --output ~/scores", *input_paths)
    scores = dict(collect_rows(pq.read_table(tmp_path / "scores")))
    assert scores.keys() == {person["id"] for person in odd_tables.records("persons")}
    assert all(0 <= score <= 1 for score in scores.values())

    run(
        "train-takeovers --model ~/forest",
        *input_paths,
        table_path("recent_logins"),
        table_path("login_reviews"),
    )
    run(
        "score-takeovers --model ~/forest --output ~/takeovers",
        *input_paths,
        table_path("recent_logins"),
    )
    scores = dict(collect_rows(pq.read_table(tmp_path / "takeovers")))
    assert scores.keys() == {
        login["login_id"] for login in odd_tables.records("recent_logins")
    }

    run("train-forecast --model ~/boardings", table_path("train_stops"))
    run("forecast --model ~/boardings --output ~/forecast", table_path("train_stops"))
    predictions = pq.read_table(tmp_path / "forecast")["predicted_on"].to_pylist()
    assert (
        len(predictions) == len(odd_tables.records("train_stops"))
        and min(predictions) >= 0
    )


def test_materialises_tables_from_stop_topics(
    spark, run, exported, table_path, odd_tables, tmp_path
):
    FolderTopic(spark, tmp_path / "json").publish(
        spark.read.parquet(table_path("stop_json"))
    )
    FolderTopic(spark, tmp_path / "avro", BINARY_MESSAGE).publish(
        spark.read.parquet(table_path("stop_avro"))
    )
    run("track-ridership ~/json --store ~/store --checkpoint ~/c1")
    run("track-trains ~/avro --store ~/store --checkpoint ~/c2")
    run("merge-stops ~/json ~/avro --store ~/store --start", table_path("train_stops"))

    assert_same_rows(
        exported("ridership"),
        collect_rows(odd_tables.sql(stops_sql.STREAM_LINE_RIDERSHIP)),
    )
    expected_latest = [stop[:2] for stop in latest_stops(odd_tables)]
    assert_same_rows(
        exported("latest_stops").select("train_id", "msg_seq"), expected_latest
    )
    assert_same_rows(
        exported("history").select(*STOP.names, "origin", "updates"),
        merged_history(odd_tables),
    )


def test_multi_stage_topic_pipeline(spark, run, odd_tables, tmp_path):
    run("publish-stops", f"{odd_tables.path}/train_stops.parquet", "~/json")
    run("relay ~/json ~/copy --checkpoint ~/c1")
    run(
        "dedup ~/copy ~/unique --store ~/store --checkpoint ~/c2 --ledger",
        f"{odd_tables.path}/seen_digests.parquet",
    )
    run("hash-payloads ~/unique ~/hashes --checkpoint ~/c3")
    run("json-to-avro ~/unique ~/avro --checkpoint ~/c4")
    run("ingest-stops ~/json ~/ingested --store ~/ingest --checkpoint ~/c5")
    run("avro-to-json ~/avro ~/decoded --quarantine ~/undecodable --checkpoint ~/c6")
    run("dedup-in-state ~/json ~/once --checkpoint ~/c7")

    stops = {tuple(stop.values()) for stop in odd_tables.records("train_stops")}
    expected_hashes = [
        (sha256(plain.stop_to_json(stop).encode()).hexdigest(),) for stop in stops
    ]
    assert_same_rows(
        FolderTopic(spark, tmp_path / "hashes").read().select("msg_value"),
        expected_hashes,
    )
    for topic in ("avro", "ingested"):
        messages = (
            FolderTopic(spark, tmp_path / topic, BINARY_MESSAGE)
            .read()
            .select("msg_key", "msg_value")
        )
        assert_same_rows(
            messages, [(stop[2].encode(), plain.stop_to_avro(stop)) for stop in stops]
        )
    for topic in ("decoded", "once"):
        payloads = FolderTopic(spark, tmp_path / topic).read().select("msg_value")
        assert_same_rows(payloads, [(plain.stop_to_json(stop),) for stop in stops])
