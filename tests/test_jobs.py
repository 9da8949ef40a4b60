"""Test that batch jobs quarantine rejected records, are independent of load order, and are idempotent."""

import pytest
from pyspark.sql import functions as F

from sparksieve.jobs import company_register, file_upserts, ledger, stop_history
from sparksieve.jobs.loads import AUDIT_LOG, load_messages, load_with_audit
from sparksieve.jobs.quarantine import REJECTED_BYTES, REJECTED_RECORDS, REJECTED_TEXT
from sparksieve.operators.messages import read_avro_messages
from sparksieve.operators.ridership import check_same_stops
from sparksieve.schemas import (
    BOOK_ELEMENT,
    COMPANY,
    NAME_LINE,
    PERSON_EXPORT,
    STOP,
    SUIT,
    SUIT_LINE,
)
from sparksieve.sources.csv_reader import read_typed_csv
from sparksieve.sources.files import FileArchive
from sparksieve.sources.json_reader import read_json
from sparksieve.sources.tables import load_table
from sparksieve.sources.xml_reader import read_xml
from sparksieve.storage.store import Store
from tests.support import plain
from tests.support.odd_tables import START
from tests.support.tables import assert_same_rows, create_df, collect_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def other_store(spark, tmp_path):
    return Store(spark, tmp_path / "other")


@pytest.fixture
def table(spark, odd_tables):
    return lambda name: load_table(spark, odd_tables.path, name)


def assert_same_tables(store, other_store, *tables):
    for table in tables:
        assert_same_rows(
            store.read(table).drop("time"),
            collect_rows(other_store.read(table).drop("time")),
        )


def test_audited_load_writes_one_table_per_feed_and_one_audit_log(table, store):
    archive = FileArchive(table("landing_files"))
    loads = {
        "names": read_json(archive.folder("names_json"), NAME_LINE),
        "books": read_xml(archive.folder("books_xml"), BOOK_ELEMENT, row_tag="book"),
    }
    for name, output_table in load_with_audit(store, loads).items():
        assert_same_rows(store.read(output_table), collect_rows(loads[name].success))
    ((_, error_count),) = collect_rows(store.read(AUDIT_LOG).groupBy("time").count())
    assert error_count == sum(load.errors.count() for load in loads.values())


def test_undecodable_messages_are_quarantined_with_their_raw_bytes(
    odd_tables, table, store
):
    _, quarantine_table = load_messages(
        store, read_avro_messages(table("stop_avro"), STOP)
    )
    values = [message["msg_value"] for message in odd_tables.records("stop_avro")]
    assert_same_rows(
        store.read(quarantine_table).select("value"),
        [(v,) for v in values if not plain.stop_from_avro(v)],
    )


def test_book_merge_is_order_independent_and_idempotent(table, store, other_store):
    books = FileArchive(table("landing_files")).folder("books_xml")
    file_upserts.merge_books(
        store, FileArchive(books.files.filter(F.col("landed_at") > START))
    )
    file_upserts.merge_books(store, books)
    file_upserts.merge_books(other_store, books)
    assert_same_tables(store, other_store, file_upserts.CATALOG, REJECTED_RECORDS)


def test_person_export_merge_is_idempotent(table, store):
    exports = FileArchive(table("landing_files")).folder("persons_csv")
    file_upserts.init_persons(store, table("persons"))
    first_run_rows = collect_rows(file_upserts.merge_person_exports(store, exports))
    assert {row[-1] for row in first_run_rows} == {"inserted", "updated", "unchanged"}
    assert_same_rows(
        file_upserts.merge_person_exports(store, exports),
        [(*row[:-1], "unchanged") for row in first_run_rows],
    )
    assert (
        store.read(REJECTED_RECORDS).count()
        == read_typed_csv(exports, PERSON_EXPORT).errors.count()
    )


def test_stop_message_merge_is_order_independent_and_idempotent(
    odd_tables, table, store, other_store
):
    topics = table("stop_json"), table("stop_avro")
    for target_store, conditions in (
        (store, ["msg_seq > 300", "true"]),
        (other_store, ["true"]),
    ):
        stop_history.init_history(target_store, table("train_stops"))
        for condition in conditions:
            stop_history.merge_stop_messages(
                target_store, *[topic.filter(condition) for topic in topics]
            )
    assert_same_tables(store, other_store, stop_history.HISTORY)
    for quarantine_table, topic, decode in (
        (REJECTED_TEXT, "stop_json", plain.stop_from_json),
        (REJECTED_BYTES, "stop_avro", plain.stop_from_avro),
    ):
        messages = [
            (message["msg_seq"], message["msg_value"])
            for message in odd_tables.records(topic)
        ]
        assert_same_rows(
            store.read(quarantine_table).select("msg_seq", "value"),
            [pair for pair in messages if not decode(pair[1])],
        )


def test_ledger_merge_is_idempotent(table, store):
    ledger.init_ledger(store, table("seen_digests"))
    ledger.merge_into_ledger(store, table("raw_messages"))
    first_run_rows = collect_rows(store.read(ledger.LEDGER))
    ledger.merge_into_ledger(store, table("raw_messages"))
    assert_same_rows(store.read(ledger.LEDGER), first_run_rows)
    assert (
        sum(processed_at > START for *_, processed_at in first_run_rows)
        == len(first_run_rows) - table("seen_digests").count()
    )


def test_company_merge_avoids_id_collisions_and_is_idempotent(
    spark, store, other_store
):
    # Synthetic input: one valid lawsuit and one corrupt line.
    lines_df = create_df(
        spark,
        [(1, '{"source":"old","target":"new","type":"claim"}'), (2, "{")],
        SUIT_LINE,
    )
    register_df = create_df(spark, [(7, "old", None, None)], COMPANY)
    company_register.init_register(other_store, register_df, create_df(spark, [], SUIT))
    (*_, candidate_id), _ = sorted(
        collect_rows(company_register.merge_lawsuit_lines(other_store, lines_df))
    )

    company_register.init_register(
        store, register_df, create_df(spark, [(None, candidate_id, None, None)], SUIT)
    )
    (*_, new_id), existing_row = sorted(
        collect_rows(company_register.merge_lawsuit_lines(store, lines_df))
    )
    assert new_id != candidate_id and existing_row == ("old", 7, 7)
    assert_same_rows(
        company_register.merge_lawsuit_lines(store, lines_df),
        [existing_row, ("new", new_id, new_id)],
    )
    assert_same_rows(
        store.read(company_register.COMPANY_REGISTER),
        [(7, "old", None, None), (new_id, "new", None, None)],
    )
    expected_lawsuits = [
        (None, candidate_id, None, None, None),
        (7, new_id, "claim", None, 1),
    ]
    assert_same_rows(store.read(company_register.LAWSUITS), expected_lawsuits)


def test_round_trip_check_fails_on_modified_stop(table):
    stops_df = table("train_stops")
    with pytest.raises(ValueError, match="are not the"):
        check_same_stops(stops_df, stops_df.replace("a1 ", "a1"))
