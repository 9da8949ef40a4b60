"""Test the pipeline stages on injected test cases, and every query on empty tables. All texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from sparksieve.llm.__main__ import QUERIES, main
from sparksieve.llm.corpus import load_table
from sparksieve.storage.scratch import save
from tests.llm.support import (
    EDGE_CASE_ROWS,
    token_ids,
    with_conflicting_columns,
    write_tables,
)
from tests.support.tables import collect_rows


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path).path).collect() == []


def test_cli_writes_query_result(spark, tmp_path):
    tables = write_tables(tmp_path, documents=[(7, "one line", "en", "web", 8)])
    main(["shared_line_report", tables.path, str(tmp_path / "report")])
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "report")).drop("kept_sha256")
    ) == [(7, 1, 0)]


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    rng = random.Random(0)

    def random_text(num_words):
        return " ".join(f"w{rng.randrange(300)}" for _ in range(num_words))

    original = random_text(2000)
    texts = {
        100 + i: random_text(40) + " you stupid idiot" * (i % 4 == 0)
        for i in range(120)
    }
    texts |= {
        300: f"{random_text(30)}\nAll rights reserved",
        301: f"all rights reserved \n{random_text(30)}",
    }
    texts |= {310: original, 311: f"{original} more"}
    documents = [
        (doc_id, text, "en", "ab"[doc_id % 9 > 0], len(text))
        for doc_id, text in texts.items()
    ]
    documents += [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    labels = [(100 + i, 1, int(i % 4 == 0)) for i in range(100)]
    tables = write_tables(tmp_path, documents=documents, labels=labels)

    stage_dfs = [with_conflicting_columns(load_table(spark, tables.path, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(save(stage(spark, stage_dfs[-1], tables.path)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, line_deduped, doc_deduped, mixed = (
        Counter(collect_rows(df["doc_id", "text"])) for df in stage_dfs[:-1]
    )

    assert {doc_id for doc_id, _ in raw - filtered} == set(range(100, 220, 4))
    assert (
        list(line_deduped - filtered) == [(301, texts[301].partition("\n")[2])]
        and line_deduped.total() == filtered.total()
    )
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    assert {doc_id for doc_id, _ in line_deduped - doc_deduped} == {
        1,
        2,
        4,
        311,
    } and max(doc_deduped.values()) == 1
    assert mixed.keys() <= doc_deduped.keys() and mixed[117, texts[117]] == 3
    (packed_token_count,) = stage_dfs[-1].groupBy().sum("length").first()
    assert packed_token_count == sum(
        len(token_ids(text)) for _, text in mixed.elements()
    )
