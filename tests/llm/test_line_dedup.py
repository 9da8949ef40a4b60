"""Test line deduplication against Python and SQL references, and check the selectivity of its Bloom filters."""

import math

import pytest

from sparksieve.llm import queries, queries_sql
from sparksieve.llm.corpus import WHITE_SPACE
from sparksieve.llm.line_dedup import dedup_lines, find_duplicate_candidates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    lower,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows

DOCS_WITH_DUPLICATE_LINES = [
    (
        100,
        "Shared Menu Line\nown line of this text\nshared menu line\n123456789\nÉléphant rose",
    ),
    (
        101,
        " \tSHARED MENU LINE\r\n123456789\n\néléphant rose\nshared menu line\n😀😀😀😀😀",
    ),
    (101, "another text with this id\nshared menu line\n😀😀😀😀😀"),
    (102, "shared menu line"),
    (102, "shared menu line"),
    (103, " shared menu line\n1234567890"),
    (None, "1234567890\nno id at all"),
    (200, EDGE_CASE_ROWS[8][1]),
    *[
        (1000 + number, f"a line in every text\nline number {number}")
        for number in range(300)
    ],
]


def reference_dedup(docs):
    def dedup_key(line):
        return lower(line.strip(WHITE_SPACE))

    min_doc_ids = {}
    for doc_id, text in sorted(
        docs, key=lambda doc: math.inf if doc[0] is None else doc[0]
    ):
        for line in (text or "").split("\n"):
            min_doc_ids.setdefault(dedup_key(line), doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(dedup_key(line)) < 10 or min_doc_ids[dedup_key(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "settings", [{}, {"lines_per_word": 500, "max_broadcast_words": 0}]
)
def test_dedup_is_exact_with_edge_case_rows_and_saturated_bloom_filter(spark, settings):
    docs = EDGE_CASE_ROWS + DOCS_WITH_DUPLICATE_LINES
    assert_same_rows(
        dedup_lines(create_texts_df(spark, docs), **settings), reference_dedup(docs)
    )


def test_shared_line_report_matches_sql(spark, sample_tables):
    expected = sample_tables.sql(queries_sql.SHARED_LINE_REPORT, ["documents"])
    assert_same_rows(
        queries.shared_line_report(spark, sample_tables.path), collect_rows(expected)
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    numbers_df = spark.range(0, 600_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id % 597000) AS number"
    )
    digests_df = numbers_df.selectExpr(
        "number", "unhex(sha2(string(number), 256)) AS digest"
    )
    counts_df = find_duplicate_candidates(digests_df, 600_000).selectExpr(
        "count_if(number < 3000)", "count_if(number >= 3000)"
    )
    true_positives, false_positives = counts_df.first()
    assert true_positives == 204_000 and false_positives < 4_000


def test_preserves_extra_columns(spark):
    result_df = dedup_lines(
        with_conflicting_columns(create_texts_df(spark, DOCS_WITH_DUPLICATE_LINES[:4]))
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_dropped"]
    expected = [
        (*row, "extra") for row in reference_dedup(DOCS_WITH_DUPLICATE_LINES[:4])
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped", "_row"), expected
    )
