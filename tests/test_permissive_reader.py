"""Tests for permissive reads with Spark's built-in readers. All records, valid or corrupt, are synthetic."""

import gzip
from datetime import date

import pytest
from pyspark.sql.types import StructType

from sparksieve.sources.permissive_reader import read_permissive
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(text_format, *contents, suffix="txt", **options):
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.{suffix}").write_bytes(content)
        return read_permissive(spark, text_format, tmp_path, **options)

    return write_and_read


def collect_error_texts(result):
    return sorted(value for (value,) in collect_rows(result.errors.select("value")))


def test_reads_multiline_json_and_ignores_mode_option(read):
    result = read(
        "json",
        b'[{"id": 1},\n {"id": 2}]',
        b'{"id":\n',
        multiLine=True,
        mode="FAILFAST",
    )
    assert_same_rows(result.success, [(1,), (2,)])
    assert collect_error_texts(result) == ['{"id":\n']


@pytest.mark.parametrize(
    ("text", "good", "corrupt"), [(b'{"id":1}', 1, 0), (b"oops\n{", 0, 2)]
)
def test_reads_valid_and_fully_corrupt_gzip_files(read, text, good, corrupt):
    result = read("json", gzip.compress(text), suffix="json.gz")
    assert (result.success.count(), result.errors.count()) == (good, corrupt)


def test_csv_supports_encodings_comments_escapes_and_date_formats(read):
    text = '# export\nname;born\n"Zo\xeb \\"Z\\"";31/01/2020\nragged\n'.encode(
        "latin-1"
    )
    options = {
        "encoding": "ISO-8859-1",
        "sep": ";",
        "comment": "#",
        "dateFormat": "dd/MM/yyyy",
    }
    result = read("csv", text, header=True, inferSchema=True, **options)
    assert collect_rows(result.success) == [('Zoë "Z"', date(2020, 1, 31))]
    assert collect_error_texts(result) == ["ragged"]


@pytest.mark.parametrize(
    ("text_format", "text"),
    [("csv", b"1,2\n3,x\n4"), ("json", b'{"a":1,"b":2}\n{"a":3,"b":"x"}\n{"a":4')],
)
def test_validation_is_unaffected_by_column_pruning(read, text_format, text):
    result = read(text_format, text, schema=StructType.fromDDL("a int, b int"))
    assert collect_rows(result.success.select("a")) == [(1,)]
    assert result.errors.count() == 2


def test_reordered_csv_columns_raise_header_mismatch(read):
    with pytest.raises(Exception, match="CSV header does not conform"):
        read("csv", b"id,title\n1,a", b"title,id\nb,2", header=True).success.collect()


def test_malformed_xml_does_not_affect_adjacent_records(read):
    text = b'<all><row id="a"><n>1</n></row><row id="5" disk"><n>2</n></row><row id="c"><n>3</n></row></all>'
    result = read("xml", text, rowTag="row")
    assert collect_rows(result.success) == [("a", 1), ("c", 3)]
    assert [
        path.rpartition("/")[2]
        for path, *_ in collect_rows(result.errors_with("_file_path"))
    ] == ["0.txt"]
