"""Tests for the file readers that quarantine corrupt records. All records, valid or corrupt, are synthetic."""

import gzip
from datetime import date, datetime, timezone
from functools import partial

import pytest
from pyspark.sql.types import StructType

from sparksieve.functions.csv_text import CsvDialect
from sparksieve.operators.multiline import recover_multiline
from sparksieve.schemas import (
    BOOK_LINE,
    ERROR_RECORD,
    LANDED_FILE,
    LOGIN,
    LOGIN_EXPORT,
    NAME_LINE,
    SchemaMismatchError,
    conform_to_schema,
)
from sparksieve.session import temporary_settings
from sparksieve.sources.csv_reader import (
    EXTRA_FIELDS_COLUMN,
    read_csv,
    read_mixed_csv,
    read_typed_csv,
)
from sparksieve.sources.files import FileArchive, FolderSource
from sparksieve.sources.json_reader import read_json
from sparksieve.sources.option_reader import read_with_options
from sparksieve.sources.restore import restore_files, open_restored_folder
from sparksieve.sources.xml_reader import read_xml
from sparksieve.streaming.batches import Schedule, for_each_batch
from tests.support import plain
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture
def folder(spark, tmp_path):
    def create_source(*texts, **options):
        for index, text in enumerate(texts):
            (tmp_path / f"{index}.txt").write_bytes(text.encode())
        return FolderSource(spark, tmp_path, **options)

    return create_source


def collect_error_texts(result):
    return sorted(value for (value,) in collect_rows(result.errors.select("value")))


def test_reads_json_from_folder_or_multiple_paths(spark, tmp_path, folder):
    malformed = ['{"id": 3, "name": "ada"', '{"id: 2, "name": "bo"}']
    folder_source = folder('{"id": 1, "name": "cy"}', "\n".join(malformed))
    for source in (
        folder_source,
        FolderSource(spark, tmp_path / "0.txt", tmp_path / "1.txt"),
    ):
        result = read_json(source)
        assert result.success.dtypes == [("id", "bigint"), ("name", "string")]
        assert collect_rows(result.success) == [(1, "cy")]
        assert collect_error_texts(result) == malformed


@pytest.mark.parametrize(
    ("text", "good", "corrupt"), [('{"id":1}\n{}', 2, 0), ("oops\n{", 0, 2), ("", 0, 0)]
)
def test_reads_valid_corrupt_and_empty_json(folder, text, good, corrupt):
    result = read_json(folder(text))
    assert (result.success.count(), result.errors.count(), result.base.count()) == (
        good,
        corrupt,
        good + corrupt,
    )


def test_error_records_have_application_metadata_and_stable_timestamp(spark, folder):
    errors_df = read_json(folder("a\nb"), NAME_LINE).errors
    assert errors_df.schema.simpleString() == ERROR_RECORD.simpleString()
    ((app_name, app_id, timestamp, message),) = {
        row[:4] for _ in range(2) for row in collect_rows(errors_df)
    }
    assert (app_name, app_id, message) == (
        "sparksieve-tests",
        spark.sparkContext.applicationId,
        "Corrupt record",
    )
    assert 0 <= (datetime.now(timezone.utc) - timestamp).total_seconds() < 600


def test_result_is_cached_only_inside_context_manager(folder):
    with read_json(folder('{"id":1}\nx'), NAME_LINE) as result:
        assert result.judged.storageLevel.useMemory
    assert not result.judged.storageLevel.useMemory
    assert result.success.count() == result.errors.count() == 1


@pytest.mark.parametrize(
    "declared",
    [None, "`a.b` string, place struct<zone bigint>, score double, tags array<string>"],
)
def test_preserves_nested_json(folder, declared):
    source = folder(
        '{"a.b":"x","place":{"zone":3},"score":1.5,"tags":["p","q"]}\n{"cut":1} and more'
    )
    result = read_json(source, declared and StructType.fromDDL(declared))
    assert collect_rows(result.success) == [("x", {"zone": 3}, 1.5, ["p", "q"])]


def test_json_keys_differing_only_in_case_get_separate_columns(folder):
    result = read_json(folder('{"id":1,"at":[{"X":2,"x":3}]}\n{"Id":4,"ID":5}'))
    assert collect_rows(result.success.select("id", "Id_", "ID__", "at.X_")) == [
        (1, None, None, [2]),
        (None, 4, 5, None),
    ]


def test_rejects_unsupported_json_options(folder):
    with pytest.raises(ValueError, match="only read_permissive takes multiLine$"):
        read_json(folder("{}"), multiLine=True, encoding="UTF-8")


def test_validates_nested_and_required_fields(folder):
    result = read_json(
        folder('{"tags":[1]}\n{"tags":"one"}\n{}'),
        StructType.fromDDL("tags array<int> not null"),
    )
    assert collect_rows(result.success) == [([1],)]
    assert collect_error_texts(result) == ['{"tags":"one"}', "{}"]


def test_applies_reader_and_file_options_except_mode(folder):
    source = folder(
        "{'id': 1, 'name': 'a'}\nnot json", '{"id": 2}', pathGlobFilter="0.*"
    )
    result = read_json(source, NAME_LINE, allowSingleQuotes=True, mode="FAILFAST")
    assert collect_rows(result.success) == [(1, "a")]
    assert collect_error_texts(result) == ["not json"]


def test_malformed_xml_does_not_affect_adjacent_records(folder):
    malformed = [
        '<item id="a 5" disk"><price>1</price></item>',
        "<item id='it's'><odd>2</odd></item>",
    ]
    valid = [
        f'<item id="i{n}">\n<price>{n}.5</price><sold>2020-01-0{n}</sold></item>'
        for n in range(1, 6)
    ]
    source = folder(
        f"<all>{''.join(valid[:3])}</all>",
        f"<all>{' '.join(malformed + valid[3:])}</all>",
    )
    result = read_xml(source, row_tag="item")
    assert_same_rows(
        result.success, [(f"i{n}", n + 0.5, date(2020, 1, n)) for n in range(1, 6)]
    )
    assert collect_error_texts(result) == malformed


def test_xml_supports_empty_elements_nesting_and_options(folder):
    source = folder(
        '<rows><row n="1" /><row n="2"><tag>a</tag><tag>b</tag><at><x>3</x></at></row></rows>'
    )
    result = read_xml(source, row_tag="row", attributePrefix="@")
    assert result.success.columns == ["@n", "at", "tag"]
    assert collect_rows(result.success) == [(1, None, None), (2, {"x": 3}, ["a", "b"])]


def test_csv_defaults_to_most_common_column_count(folder):
    result = read_csv(folder("id,name\n01,a\n2,b,c\n"))
    assert result.success.columns == ["_c0", "_c1"]
    assert collect_rows(result.success) == [("id", "name"), ("01", "a")]


def test_csv_validation_is_unaffected_by_column_pruning(folder):
    source = folder(
        'id,title,text\n1,a,b\n2,"two\nlines",c\n"3",",,\n4,d,e,f\n5,g,h',
        "id,text,title\n6,i,j",
    )
    result = read_csv(source, header=True)
    assert_same_rows(result.success.select("id"), [("1",), ("5",)])
    assert result.errors.count() == 5


def test_mixed_headers_are_aligned_by_name(folder):
    source = folder(
        '"id","title","text"\n1,a,b\n"",true,',
        "ID,Text,Title\n2,d,c",
        "id,title,by,text\n3,e,f,g",
    )
    result = read_mixed_csv(source, dialect=CsvDialect(null_value="true"))
    assert result.success.columns == ["by", "id", "text", "title"]
    expected = [
        (None, "1", "b", "a"),
        (None, "", None, None),
        (None, "2", "d", "c"),
        ("f", "3", "g", "e"),
    ]
    assert_same_rows(result.success, expected)


def test_infers_csv_types_with_custom_dialect(folder):
    source = folder(
        "a|b|c|d|e|f|g\n1|1|1|true|2020-01-31|'x|''y'|\n2|3000000000|1.5|FALSE||7|\nragged"
    )
    result = read_csv(
        source, header=True, infer_types=True, dialect=CsvDialect(sep="|", quote="'")
    )
    assert [
        dtype for _, dtype in result.success.dtypes
    ] == "int bigint double boolean date string string".split()
    assert collect_rows(result.success)[0] == (
        1,
        1,
        1.0,
        True,
        date(2020, 1, 31),
        "x|'y",
        None,
    )


def test_header_errors_list_missing_or_duplicate_columns(folder):
    source = folder("person_id\n1", "ip,person_id,timestamp,ip\na,1,,b", 'ip,"open\n1')
    assert_same_rows(
        read_typed_csv(source, LOGIN_EXPORT).errors.select("error_message", "value"),
        [
            ("bad_header: missing columns: ip, timestamp", "1"),
            ("bad_header: repeated columns: ip", "a,1,,b"),
            ("bad_header: malformed header", "1"),
        ],
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 100])
def test_strips_byte_order_mark_from_header(folder, whole_file_bytes):
    source = folder(
        "\ufeffid,title,description\n1,a,b", whole_file_bytes=whole_file_bytes
    )
    for result in (read_csv(source, BOOK_LINE, header=True), read_mixed_csv(source)):
        assert collect_rows(result.success.select(*BOOK_LINE.names)) == [
            ("1", "a", "b")
        ]


def test_reads_compressed_and_uncompressed_files_together(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"id,title\r\n1,a\r\n \r\n2"))
    (tmp_path / "b.csv").write_bytes(b"by,id\rc,3")
    source = FolderSource(spark, tmp_path)
    assert_same_rows(
        read_mixed_csv(source).success, [(None, "1", "a"), ("c", "3", None)]
    )
    assert_same_rows(
        read_csv(source).success,
        [("id", "title"), ("1", "a"), ("by", "id"), ("c", "3")],
    )
    assert collect_error_texts(read_csv(source)) == ["2"]


def test_split_csv_files_preserve_line_numbers(spark, tmp_path, folder, odd_tables):
    texts = [file["file_text"] for file in odd_tables.files("books_csv")] + [
        "\n" * 600 + "late header\nline"
    ]
    expected = [
        (f"file:{tmp_path}/{index}.txt", lines[0], position, line)
        for index, lines in enumerate(
            plain.lines(text.removeprefix("\ufeff")) for text in texts
        )
        for position, line in enumerate(lines[1:], 2)
    ]
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "250",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = folder(*texts, whole_file_bytes=50).lines_under_header(
            lambda line: line
        )
        assert_same_rows(
            lines_df.select("_file_path", "_header", "_position", "_text"), expected
        )


def test_split_xml_files_preserve_truncated_records_verbatim(spark, folder, odd_tables):
    texts = [file["file_text"] for file in odd_tables.files("books_xml")[:6]]
    texts += ["<book>1</book>", "<book>1</book><book>2"]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "250"}):
        elements_df = (
            folder(*texts, whole_file_bytes=0)
            .elements("book")
            .orderBy("_file_path", "_position")
        )
        assert [text for *_, text in collect_rows(elements_df)] == [
            element for text in texts for element in plain.book_elements(text)
        ]


def test_restore_prevents_path_traversal(spark, tmp_path):
    target = tmp_path / "with space"
    target.mkdir()
    files_df = spark.createDataFrame(
        [("../escape", "feed", None, "a\r\né"), ("b", "other", None, "")], LANDED_FILE
    )
    restore_files(FileArchive(files_df), {"feed": f"file:{target}"})
    assert [(path.parent, path.read_bytes()) for path in tmp_path.rglob("*.txt")] == [
        (target, "a\r\né".encode())
    ]


def test_multiline_recovery_keeps_unrecovered_lines_quarantined(folder):
    recovery = recover_multiline(
        folder('id,title,description\n1,"a\nb",c\n2,"open\n3,d,e\nf",g', "other\n4"),
        BOOK_LINE,
    )
    assert collect_rows(recovery.recovered.drop("_file_path")) == [
        (2, 2, "1", "a\nb", "c")
    ]
    assert_same_rows(recovery.errors.select("value"), [('2,"open',), ('f",g',), ("4",)])


def test_multiline_recovery_spans_chunk_boundaries(folder, monkeypatch):
    monkeypatch.setattr("sparksieve.operators.multiline.LINES_PER_STRETCH", 3)
    # Any two adjacent lines form a valid record, so every second candidate overlaps and must be discarded.
    recovery = recover_multiline(
        folder("id,title,description" + '\n",x,' * 9), BOOK_LINE
    )
    assert_same_rows(
        recovery.recovered.select("first_line", "line_count"),
        [(2, 2), (4, 2), (6, 2), (8, 2)],
    )
    assert collect_rows(recovery.errors.select("_position")) == [(10,)]


def test_conform_to_schema_resolves_by_name_and_reports_all_mismatches(spark):
    logins_df = spark.sql(
        "SELECT current_timestamp() AS login_time, 'x' AS ip, 1 AS person_id, 0 AS extra"
    )
    assert (
        conform_to_schema(logins_df, LOGIN).schema.simpleString()
        == LOGIN.simpleString()
    )
    with pytest.raises(
        SchemaMismatchError, match="ip is missing; person_id is string, not bigint"
    ):
        conform_to_schema(logins_df.selectExpr("login_time", "ip AS person_id"), LOGIN)


def test_archive_whole_file_split_and_streaming_reads_return_same_lines(
    spark, tmp_path
):
    texts = ['\ufeff{"id":1}\n' * 40, "\ufeff\ufeff", '\n\ufeff{"id":2}\r\n{"id":3}']
    archive = FileArchive(
        spark.createDataFrame(
            [(text[:3], "feed", None, text) for text in texts], LANDED_FILE
        )
    )
    landing = f"file:{tmp_path}/landing"
    expected = [(line,) for text in texts for line in plain.lines(text)]
    restore_files(archive, {"feed": landing})
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        for source in (
            archive,
            FolderSource(spark, landing),
            FolderSource(spark, landing, whole_file_bytes=0),
        ):
            assert_same_rows(source.lines().select("_text"), expected)
    streamed = []
    lines_df = open_restored_folder(spark, landing).stream_lines().select("_text")
    for_each_batch(
        lines_df,
        Schedule(tmp_path / "position"),
        lambda df, _: streamed.extend(collect_rows(df)),
    ).awaitTermination()
    assert sorted(streamed) == sorted(expected)


def test_csv_readers_support_two_thousand_columns(folder):
    names = [f"c{i:04d}" for i in range(2000)]
    values = tuple(range(2000))
    valid_line = ",".join(map(str, values))
    source = folder("\n".join([",".join(names), valid_line, f"{valid_line}x"]))
    schema = StructType.fromDDL(
        ", ".join(f"{name} {('int', 'long')[i % 2]}" for i, name in enumerate(names))
    )
    for reader in (partial(read_csv, header=True), read_typed_csv, read_mixed_csv):
        result = reader(source, schema)
        assert collect_rows(result.success) == [values] and collect_error_texts(
            result
        ) == [f"{valid_line}x"]


@pytest.mark.parametrize("max_columns", [4096, 5])
def test_mixed_csv_tolerates_headerless_files(folder, max_columns):
    source = folder("z\n1", *[f"a{i},b{i},c{i}\n1,2,3" for i in range(300)])
    records = (
        read_mixed_csv(source, expected=["z"], max_columns=max_columns)
        .success.toArrow()
        .to_pylist()
    )
    assert len(records[0]) == min(901, max_columns + 1) and "z" in records[0]
    fields = [
        pair
        for record in records
        for pair in [*record.pop(EXTRA_FIELDS_COLUMN, []), *record.items()]
        if pair[1]
    ]
    extra_fields = [
        (f"{name}{i}", value) for i in range(300) for name, value in zip("abc", "123")
    ]
    assert sorted(fields) == sorted([("z", "1"), *extra_fields])


def test_reads_json_values_as_raw_strings(folder):
    values = ["1.50", "-1E+2", "true", '{ "a": [1.0, "x\\"]"] }', "[ ]"]
    lines = [f'{{"v" : {value} }}' for value in [*values, "null", '"\\u0041 1"']]
    options = {
        "primitivesAsString": True,
        "MODE": "FAILFAST",
        "columnNameOfCorruptRecord": "v",
    }
    source = folder("\n".join([*lines, '{"v":tru}']))
    result = read_with_options(
        source, "json", StructType.fromDDL("v string"), **options
    )
    assert_same_rows(result.success, [(value,) for value in [*values, None, "A 1"]])
    assert collect_error_texts(result) == ['{"v":tru}']


def test_applies_supported_csv_options_and_rejects_others(folder):
    source = folder("n;t\n1;'a;b'\n2;-")
    result = read_with_options(
        source, "csv", header=True, sep=";", quote="'", nullValue="-", inferSchema=True
    )
    assert_same_rows(result.success, [(1, "a;b"), (2, None)])
    with pytest.raises(ValueError, match="comment"):
        read_with_options(source, "csv", comment="#")
