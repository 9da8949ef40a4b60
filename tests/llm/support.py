"""Small test corpora and Python reference implementations of the operators. All texts are synthetic."""

import os
import re
import string
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparksieve.llm.corpus import TABLE_SCHEMAS, WORD_PATTERN
from tests.support.tables import Tables, create_arrow_table, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "  Outer SPACE and\ttabs\x0b\x0c, twice  spaced \n\n",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ no break em \x1c \x00 😀 漢字",
    "It's the end <|endoftext|> or\n  <|endoftext|> not.\n ",
    " ".join(f"long{i % 7919}" + ".\n" * (i % 50 == 0) for i in range(70_000)),
]
# Covers an extreme ID, a null ID, a duplicate ID with different text, and an exact duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-(2**63), "least id"),
    (None, "no id at all"),
    (3, "other text"),
    (4, "Two words"),
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "_row",
    "__row",
    "key",
    "_key",
    "size",
    "block",
    "fingerprint",
    "n_lines",
    "count",
    "doc",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_texts_df(spark, rows):
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def write_tables(output_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return Tables(output_dir)


def sample_texts(tables):
    return [(doc["doc_id"], doc["text"]) for doc in tables.records("documents")]


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(WORD_PATTERN, lower(text))


def vocabulary_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(str(vocabulary_file(name)))


@cache
def token_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def uses_python_workers(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
