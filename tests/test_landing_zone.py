"""Test which data landing zone ingestion scans and how it handles edge cases. All input files are synthetic."""

from datetime import timedelta
from functools import partial
from itertools import accumulate

import pytest

from sparksieve.jobs.landing_zone import summarise_daily_ingestion, ingest_files
from sparksieve.schemas import LANDED_FILE, NAME_LINE
from sparksieve.sources.json_reader import read_json
from sparksieve.storage.store import Store
from tests.support.odd_tables import START
from tests.support.tables import (
    assert_same_rows,
    executed_plan,
    create_df,
    collect_rows,
)

read_names = partial(read_json, schema=NAME_LINE)
FEEDS = {"east": read_names, "west": read_names}
LATER = START + timedelta(days=1)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def create_landed_files_df(spark, files):
    return create_df(spark, files, LANDED_FILE.toNullable())


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_feed_reader_scans_only_its_own_files(spark, store):
    scanned_row_counts = []

    def read(archive):
        scanned_row_counts.append(count_scanned_rows(archive.files))
        return read_names(archive)

    files = [
        (
            f"file-{number}",
            "west" if number % 3 else "east",
            START,
            f'{{"id":{number}}}',
        )
        for number in range(30)
    ]
    ingest_files(
        create_landed_files_df(spark, files), store, dict.fromkeys(FEEDS, read)
    )
    assert scanned_row_counts == [10, 20]


def test_previously_ingested_content_is_filtered_before_joins(
    spark, store, monkeypatch
):
    files = [("old", "east", START, '{"id":1}'), ("new", "east", LATER, '{"id":2}')]
    ingest_files(create_landed_files_df(spark, files[:1]), store, FEEDS)
    files_df = create_landed_files_df(spark, files)
    joined_paths = []
    original_join = type(files_df).join

    def spy_on_join(df, *args):
        if "file_text" in df.columns:
            joined_paths.extend(collect_rows(df.select("file_path")))
        return original_join(df, *args)

    monkeypatch.setattr(type(files_df), "join", spy_on_join)
    ingest_files(files_df, store, FEEDS)
    assert joined_paths == [("new",)]


def test_daily_summary_counts_records_of_all_feeds_and_runs_in_one_scan(spark, store):
    assert collect_rows(summarise_daily_ingestion(store, FEEDS)) == []
    for run in range(2):
        files = [
            (f"{folder}/{run}", folder, START, f'{{"id":{run}}}\nbroken')
            for folder in FEEDS
        ]
        ingest_files(create_landed_files_df(spark, files), store, FEEDS)
    summary_df = summarise_daily_ingestion(store, FEEDS)
    assert_same_rows(
        summary_df, [(folder, START.date(), 2, 0, 2, 2) for folder in FEEDS]
    )
    assert executed_plan(summary_df).count("ReadSchema: struct<_file_path:string>") == 1


def test_late_arriving_files_are_loaded(spark, store):
    batches = [
        [("punctual", "east", LATER, '{"id":1}')],
        [("late", "east", START, '{"id":2}'), ("next", "west", LATER, '{"id":3}')],
        [("no time", "west", None, '{"id":4}')],
    ]
    for available_files in accumulate(batches):
        ingest_files(create_landed_files_df(spark, available_files), store, FEEDS)
    feed_dates = [
        ("east", LATER.date()),
        ("east", START.date()),
        ("west", LATER.date()),
        ("west", None),
    ]
    assert_same_rows(
        summarise_daily_ingestion(store, FEEDS),
        [(*feed_date, 1, 0, 1, 0) for feed_date in feed_dates],
    )


def test_files_with_nulls_and_duplicate_paths(spark, store):
    files = [
        *[("twice", "east", START, '{"id":1}\nbroken')] * 2,
        ("twice", "elsewhere", START, '{"id":2}'),
        ("no folder", None, START, '{"id":3}'),
        (None, "east", START, '{"id":4}'),
        ("no time", "east", None, '{"id":5}'),
        ("no text", "west", START, None),
        ("empty", "west", START, ""),
    ]
    ingest_files(create_landed_files_df(spark, files), store, FEEDS)
    expected = [
        ("east", START.date(), 2, 1, 4, 4),
        ("east", None, 1, 0, 1, 0),
        ("west", START.date(), 2, 0, 0, 0),
    ]
    assert_same_rows(summarise_daily_ingestion(store, FEEDS), expected)


def test_run_with_only_redelivered_files_loads_nothing(spark, store):
    files = [("first", "east", START, '{"id":1}'), ("again", "east", LATER, '{"id":1}')]
    for available_files in ([], files[:1], files, files):
        ingest_files(create_landed_files_df(spark, available_files), store, FEEDS)
    assert len(store.commits()) == 2
    expected = [("east", START.date(), 1, 0, 1, 0), ("east", LATER.date(), 0, 1, 0, 0)]
    assert_same_rows(summarise_daily_ingestion(store, FEEDS), expected)
