"""Test the file ingestion queries against line-by-line reference implementations in plain Python."""

import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import timedelta
from hashlib import sha256
from itertools import groupby
from xml.etree import ElementTree

import pytest

from sparksieve.plans import files
from sparksieve.schemas import PERSON_EXPORT
from tests.support import plain
from tests.support.odd_tables import START, write_tables
from tests.support.tables import assert_same_rows, collect_rows

BOOK_COLUMNS = ["id", "title", "description"]


def three_fields(line):
    values = plain.csv_texts(line)
    return tuple(value or None for value in values) if len(values) == 3 else None


def read_names(text):
    return [(line, plain.name_record(line)) for line in plain.lines(text)]


def read_book_elements(text):
    return [
        (element, plain.book_record(element)) for element in plain.book_elements(text)
    ]


def read_without_header(text):
    return [(line, three_fields(line)) for line in plain.lines(text)]


def split_header(text):
    header, *lines = plain.lines(text) or ['"']
    return plain.csv_texts(header), lines


def read_book_lines(text):
    names, lines = split_header(text)
    return [
        (line, three_fields(line) if names == BOOK_COLUMNS else None) for line in lines
    ]


def read_mixed_lines(text):
    names, lines = split_header(text)

    def build_record(fields):
        if not fields or len(fields) != len(names):
            return None
        values = [
            None if value == "true" or not (value or was_quoted) else value
            for value, was_quoted in fields
        ]
        by_name = dict(
            zip([name.lower() for name in reversed(names)], reversed(values))
        )
        return tuple(by_name.get(name) for name in files.MIXED_COLUMNS)

    return [(line, build_record(plain.parse_csv_fields(line))) for line in lines]


def make_integer_parser(bits, required=False):
    def convert(text):
        if not text and not required:
            return None
        if not re.fullmatch("[+-]?[0-9]+", text) or not plain.is_integer(
            int(text), bits
        ):
            raise ValueError(text)
        return int(text)

    return convert


def optional_text(text):
    return text or None


def optional_time(text):
    return (
        plain.parse_utc_timestamp(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
        if text
        else None
    )


PERSON_FIELDS = dict.fromkeys(PERSON_EXPORT.names, optional_text) | {
    "id": make_integer_parser(64, True),
    "street_number": make_integer_parser(32),
}
LOGIN_FIELDS = {
    "person_id": make_integer_parser(64),
    "ip": optional_text,
    "timestamp": optional_time,
}
READERS = {
    "names_json": read_names,
    "books_xml": read_book_elements,
    "books_csv": read_book_lines,
}


def read_typed(text, fields):
    names, lines = split_header(text)
    null_record = (None,) * len(fields)
    for values in map(plain.csv_texts, lines):
        if any(names.count(name) != 1 for name in fields):
            yield "bad_header", null_record
        elif len(values) != len(names):
            yield "bad_line", null_record
        else:
            try:
                yield "good", tuple(
                    convert(values[names.index(name)])
                    for name, convert in fields.items()
                )
            except ValueError:
                yield "bad_value", null_record


def list_files_oldest_first(tables, folder):
    return sorted(
        tables.files(folder), key=lambda file: (file["landed_at"], file["file_path"])
    )


def read_valid_exports(tables, folder, fields):
    parsed = [
        line
        for file in list_files_oldest_first(tables, folder)
        for line in read_typed(file["file_text"], fields)
    ]
    return [record for status, record in parsed if status == "good"]


def corrupt_records(tables, *folders):
    return [
        (file["file_path"], text)
        for folder in folders
        for file in tables.files(folder)
        for text, record in READERS[folder](file["file_text"])
        if not record
    ]


@pytest.mark.parametrize(
    ("query", "folder", "read", "width"),
    [
        (files.json_quarantine_load, "names_json", read_names, 2),
        (files.xml_quarantine_load, "books_xml", read_book_elements, 7),
        (files.csv_quarantine_load, "books_csv", read_book_lines, 3),
        (files.csv_headerless_load, "books_csv", read_without_header, 3),
        (files.csv_mixed_header_load, "mixed_csv", read_mixed_lines, 5),
    ],
)
def test_every_record_is_loaded_or_quarantined(
    spark, tables, query, folder, read, width
):
    def build_expected_row(text, record):
        return (
            (*record, None, None)
            if record
            else (*[None] * width, "Corrupt record", text)
        )

    expected = [
        (file["file_path"], *build_expected_row(text, record))
        for file in tables.files(folder)
        for text, record in read(file["file_text"])
    ]
    assert_same_rows(query(spark, tables.path), expected)


@pytest.mark.parametrize(
    ("query", "folder", "fields"),
    [
        (files.person_csv_typed_load, "persons_csv", PERSON_FIELDS),
        (files.login_csv_typed_load, "logins_csv", LOGIN_FIELDS),
    ],
)
def test_typed_loads(spark, tables, query, folder, fields):
    expected = [
        (file["file_path"], status, *record)
        for file in tables.files(folder)
        for status, record in read_typed(file["file_text"], fields)
    ]
    assert_same_rows(query(spark, tables.path), expected)


def test_export_rejections(spark, tables):
    statuses = [
        (file["file_path"], status)
        for file in tables.files("logins_csv")
        for status, _ in read_typed(file["file_text"], LOGIN_FIELDS)
    ]
    rejections_df = files.export_rejections(spark, tables.path).selectExpr(
        "file_path", "split(error_message, ':')[0]"
    )
    assert_same_rows(rejections_df, [row for row in statuses if row[1] != "good"])


def test_quarantine_split(spark, tables):
    parsed = [
        line
        for file in tables.files("names_json")
        for line in read_names(file["file_text"])
    ]
    expected = [
        ("success", *record, None) if record else ("errors", None, None, text)
        for text, record in parsed
    ]
    assert_same_rows(files.quarantine_split(spark, tables.path), expected)


def test_audit_log(spark, tables):
    expected = [
        ("sparksieve-tests", "Corrupt record", text)
        for _, text in corrupt_records(tables, *READERS)
    ]
    assert_same_rows(files.error_audit_log(spark, tables.path), expected)


def test_multi_account_report_from_exports(spark, tables):
    logins = read_valid_exports(tables, "logins_csv", LOGIN_FIELDS)
    accounts = defaultdict(set)
    user_names = defaultdict(list)
    for person_id, ip, _ in logins:
        accounts[ip].add(person_id)
    for person_id, user_name, *_ in read_valid_exports(
        tables, "persons_csv", PERSON_FIELDS
    ):
        user_names[person_id].append(user_name)
    expected = [
        (ip, name)
        for person_id, ip, _ in logins
        if ip and len(accounts[ip]) > 1
        for name in user_names[person_id]
    ]
    report = files.multi_account_report_from_csv(spark, tables.path).toArrow()
    assert_same_rows(report, expected)
    assert report["ip"].to_pylist() == sorted(ip for ip, _ in expected)


def test_json_schema_inference(spark, tables):
    values_by_field = defaultdict(list)
    for file in tables.files("names_json"):
        for line in plain.lines(file["file_text"]):
            for name, value in (plain.json_object(line) or {}).items():
                values_by_field[name].append(value)

    def profile_field(name, values):
        non_null_values = [value for value in values if value is not None]
        type_names = {
            int: "double",
            float: "double",
            bool: "boolean",
            list: "array",
            dict: "struct",
            str: "string",
        }
        observed_types = {type_names[type(value)] for value in non_null_values}
        inferred_type = observed_types.pop() if len(observed_types) == 1 else "string"
        is_integral = non_null_values and all(
            plain.is_integer(value, 64) for value in non_null_values
        )
        return (
            name,
            "bigint" if is_integral else inferred_type,
            len(values),
            len(non_null_values),
        )

    assert_same_rows(
        files.json_schema_inference(spark, tables.path),
        [profile_field(*item) for item in values_by_field.items()],
    )


def comparable(value):
    """Normalise a JSON value to ignore what schema inference may change: null fields, key case and scalar types."""
    if isinstance(value, str):
        with suppress(ValueError):
            value = json.loads(value, parse_constant=int)
    if isinstance(value, dict):
        fields = [
            (name.lower().rstrip("_"), comparable(child))
            for name, child in value.items()
            if child is not None
        ]
        return frozenset(fields)
    if isinstance(value, list):
        return tuple(map(comparable, value))
    return value


def test_inferred_json_keeps_every_well_formed_line(spark, tables):
    lines = [
        (file["file_path"], line)
        for file in tables.files("names_json")
        for line in plain.lines(file["file_text"])
    ]
    loaded = collect_rows(files.json_inferred_load(spark, tables.path))
    actual = [
        (path, record and comparable(json.loads(record)), text)
        for path, record, text in loaded
    ]
    objects = [(path, plain.json_object(line), line) for path, line in lines]
    expected = [
        (path, None, line) if obj is None else (path, comparable(obj), None)
        for path, obj, line in objects
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    ("query", "folder", "title_at"),
    [
        (files.xml_inferred_load, "books_xml", 2),
        (files.csv_inferred_load, "books_csv", 1),
    ],
)
def test_inferred_loads_match_explicit_schema_loads(
    spark, sample_tables, query, folder, title_at
):
    parsed = [
        line
        for file in sample_tables.files(folder)
        for line in READERS[folder](file["file_text"])
    ]
    loaded = collect_rows(query(spark, sample_tables.path))
    actual = [
        text or json.loads(record).get("title") or None for _, record, text in loaded
    ]
    assert Counter(actual) == Counter(
        record[title_at] if record else text for text, record in parsed
    )


def test_reconciliation(spark, tables):
    expected = []
    for folder, read in (READERS | {"mixed_csv": read_mixed_lines}).items():
        for file in tables.files(folder):
            validity_counts = Counter(
                bool(record) for _, record in read(file["file_text"])
            )
            status = [["empty", "failed"], ["clean", "partial"]][
                True in validity_counts
            ][False in validity_counts]
            expected.append(
                (
                    file["file_path"],
                    folder,
                    validity_counts[True],
                    validity_counts[False],
                    status,
                )
            )
    assert_same_rows(files.file_load_reconciliation(spark, tables.path), expected)


def test_daily_quarantine_rates(spark, tables):
    expected = []
    for folder, read in (READERS | {"mixed_csv": read_mixed_lines}).items():
        file_counts = Counter()
        record_counts = Counter()
        corrupt_counts = Counter()
        for file in tables.files(folder):
            day, parsed = file["landed_at"].date(), read(file["file_text"])
            file_counts[day] += 1
            record_counts[day] += len(parsed)
            corrupt_counts[day] += sum(not record for _, record in parsed)
        for day in file_counts:
            rate = (
                corrupt_counts[day] / record_counts[day] if record_counts[day] else None
            )
            baseline_count = record_counts.total() - record_counts[day]
            baseline_rate = (
                (corrupt_counts.total() - corrupt_counts[day]) / baseline_count
                if baseline_count
                else None
            )
            is_degraded = (
                corrupt_counts[day] >= 10
                and baseline_rate is not None
                and rate >= 2 * baseline_rate
            )
            expected.append(
                (
                    folder,
                    day,
                    file_counts[day],
                    record_counts[day],
                    corrupt_counts[day],
                    rate,
                    baseline_rate,
                    is_degraded,
                )
            )
    assert_same_rows(files.daily_quarantine_rates(spark, tables.path), expected)


def test_header_drift(spark, tables):
    arrival_times = defaultdict(lambda: defaultdict(list))
    for file in tables.records("landing_files"):
        names, _ = split_header(file["file_text"])
        if names and file["folder"].endswith("_csv"):
            arrival_times[file["folder"]][
                ",".join(names).encode().lower().decode()
            ].append(file["landed_at"])

    def diff_columns(header, other_header):
        return ",".join(sorted(set(header.split(",")) - set(other_header.split(","))))

    expected = []
    for folder, times_by_header in arrival_times.items():
        _, baseline_header = min(
            (-len(times), header) for header, times in times_by_header.items()
        )
        for header, times in times_by_header.items():
            differences = diff_columns(baseline_header, header), diff_columns(
                header, baseline_header
            )
            expected.append(
                (
                    folder,
                    header,
                    len(times),
                    min(times),
                    header == baseline_header,
                    *differences,
                )
            )
    assert_same_rows(files.csv_header_drift(spark, tables.path), expected)


def test_redeliveries(spark, tables):
    original_paths, expected = {}, []
    for file in sorted(
        tables.records("landing_files"),
        key=lambda file: (file["landed_at"], file["file_path"]),
    ):
        path, text = file["file_path"], file["file_text"]
        original_path = original_paths.setdefault((file["folder"], text), path)
        expected.append(
            (
                path,
                sha256(text.encode()).hexdigest(),
                original_path,
                original_path != path,
            )
        )
    assert_same_rows(files.redelivered_files(spark, tables.path), expected)


def test_multiline_recovery(spark, tables):
    expected = []
    for file in tables.files("books_csv"):
        (names, lines), start = split_header(file["file_text"]), 0
        while names == BOOK_COLUMNS and start < len(lines):
            for end in range(start, len(lines)):
                if three_fields(lines[end]):
                    break
                if record := three_fields("\n".join(lines[start : end + 1])):
                    expected.append(
                        (file["file_path"], start + 2, end - start + 1, *record)
                    )
                    start = end
                    break
            start += 1
    assert_same_rows(files.csv_multiline_recovery(spark, tables.path), expected)


def test_repair_reports_every_corrupt_record_and_loads_only_valid_text(spark, tables):
    results = files.corrupt_record_repair(spark, tables.path).toArrow()
    assert_same_rows(
        results.select(["file_path", "raw_text"]),
        corrupt_records(tables, "names_json", "books_xml"),
    )
    parsers = {"json": plain.name_record, "xml": plain.book_record}
    for result in results.to_pylist():
        if result["is_repaired"]:
            fields = [
                value
                for value in parsers[result["format"]](result["repaired_text"])
                if value is not None
            ]
            assert result["repairs"] and fields == list(
                json.loads(result["record"]).values()
            )


def test_repair_recovers_most_records(spark, sample_tables):
    results_df = files.corrupt_record_repair(spark, sample_tables.path).selectExpr(
        "format", "int(is_repaired) AS won"
    )
    repair_rates = dict(collect_rows(results_df.groupBy("format").avg("won")))
    assert repair_rates["json"] > 0.7 and repair_rates["xml"] > 0.95


def test_book_catalog_upsert(spark, tables):
    latest_books, version_counts = {}, Counter()
    for file in list_files_oldest_first(tables, "books_xml"):
        for _, book in read_book_elements(file["file_text"]):
            if book and book[0]:
                book_id, author, title, genre, price, *_ = book
                latest_books[book_id] = title, author, genre, price, file["file_path"]
                version_counts[book_id] += 1
    expected = [
        (book_id, *book, version_counts[book_id])
        for book_id, book in latest_books.items()
    ]
    assert_same_rows(files.book_catalog_upsert(spark, tables.path), expected)


def test_person_upsert(spark, tables):
    before = {
        person["id"]: tuple(person.values()) for person in tables.records("persons")
    }
    after = before | {
        person[0]: person
        for person in read_valid_exports(tables, "persons_csv", PERSON_FIELDS)
    }
    expected = [
        (
            *person,
            (
                "inserted"
                if key not in before
                else "unchanged" if person == before[key] else "updated"
            ),
        )
        for key, person in after.items()
    ]
    assert_same_rows(files.person_export_upsert(spark, tables.path), expected)


def test_stream_file_quarantine(spark, tables):
    expected = []
    for file in tables.files("names_json"):
        records = [record for _, record in read_names(file["file_text"])]
        ids = [record[0] for record in records if record]
        if records:
            expected.append(
                (
                    file["file_path"],
                    len(ids),
                    len(records) - len(ids),
                    len(set(ids) - {None}),
                )
            )
    assert_same_rows(files.stream_file_quarantine(spark, tables.path), expected)


def test_reader_options_change_values_but_not_quarantined_records(spark, tables):
    def read_numbers_as_strings(line):
        obj = json.loads(line, parse_int=str, parse_float=str)
        return obj.get("id"), obj.get("score")

    def read_untrimmed(text):
        element = ElementTree.fromstring(text)
        return element.get("id") or None, {
            child.tag: child.text for child in element
        }.get("description")

    def read_with_empty_marker(line):
        return [
            value or ("(empty)" if was_quoted else None)
            for value, was_quoted in plain.parse_csv_fields(line)
        ][::2]

    feeds = [
        ("names_json", plain.lines, plain.json_object, read_numbers_as_strings),
        ("books_xml", plain.book_elements, plain.book_record, read_untrimmed),
        (
            "books_csv",
            lambda text: plain.lines(text)[1:],
            three_fields,
            read_with_empty_marker,
        ),
    ]
    expected = [
        (
            (file["file_path"], None, None, "Corrupt record", text)
            if parse(text) is None
            else (file["file_path"], *read(text), None, None)
        )
        for folder, split, parse, read in feeds
        for file in tables.files(folder)
        for text in split(file["file_text"])
    ]
    assert_same_rows(files.reader_options_load(spark, tables.path), expected)


def test_lenient_load_applies_every_option(spark, tmp_path):
    # Synthetic input: a mismatched header, padded values, a doubled quote and a row with too few fields.
    file = (
        "books_csv/" + "long" * 70,
        "books_csv",
        START,
        'a,b,c\n 1 , padded ,"say ""hi"", twice"\n2,ragged',
    )
    expected = [
        ("1", "padded", 'say "hi", twice', None, None),
        (None, None, None, "Corrupt record", "2,ragged"),
    ]
    loaded_df = files.csv_lenient_load(
        spark, str(write_tables(tmp_path, {"landing_files": [file]}))
    )
    assert_same_rows(loaded_df, [(file[0], *row) for row in expected])


def test_landing_zone_deduplicates_files_by_content(spark, tables, monkeypatch):
    def make_typed_reader(fields):
        return lambda text: [
            (None, status == "good") for status, _ in read_typed(text, fields)
        ]

    monkeypatch.setattr(files, "FIRST_RUN_TIME", START + timedelta(1))
    export_readers = {
        "persons_csv": make_typed_reader(PERSON_FIELDS),
        "logins_csv": make_typed_reader(LOGIN_FIELDS),
    }
    daily_counts = defaultdict(Counter)
    for folder, read in (
        READERS | export_readers | {"mixed_csv": read_mixed_lines}
    ).items():
        seen_contents = set()
        for file in list_files_oldest_first(tables, folder):
            text = file["file_text"]
            outcomes = (
                ["skipped"]
                if text in seen_contents
                else ["loaded", *[bool(record) for _, record in read(text)]]
            )
            daily_counts[folder, file["landed_at"].date()].update(outcomes)
            seen_contents.add(text)
    expected = [
        (*key, *[counts[outcome] for outcome in ("loaded", "skipped", True, False)])
        for key, counts in daily_counts.items()
    ]
    assert_same_rows(files.landing_zone_ingest(spark, tables.path), expected)


def test_person_version_history_with_login_counts(spark, tables):
    snapshots = defaultdict(dict)
    logins = defaultdict(list)
    for person in tables.records("persons"):
        snapshots[person["id"]][None] = tuple(person.values())
    for file in list_files_oldest_first(tables, "persons_csv"):
        for status, person in read_typed(file["file_text"], PERSON_FIELDS):
            if status == "good":
                snapshots[person[0]][file["landed_at"]] = person
    for login in tables.records("logins"):
        if login["login_time"]:
            logins[login["person_id"]].append((login["login_time"], login["ip"]))
    expected = []
    for key, history in snapshots.items():
        versions = [
            next(group)
            for _, group in groupby(history.items(), lambda snapshot: snapshot[1])
        ]
        for version, ((start, person), (end, _)) in enumerate(
            zip(versions, [*versions[1:], (None, None)]), 1
        ):
            ips = [
                ip
                for time, ip in logins[key]
                if (not start or start <= time) and (not end or time < end)
            ]
            expected.append(
                (
                    key,
                    version,
                    start,
                    end,
                    person[1],
                    person[5],
                    person[4],
                    len(ips),
                    len({*ips} - {None}),
                )
            )
    assert_same_rows(files.person_version_history(spark, tables.path), expected)
