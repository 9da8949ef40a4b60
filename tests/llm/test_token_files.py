"""Test tokenisation against the library's whole-text encoding, and exact round trips through token shards."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from sparksieve.llm import queries, tokenizing
from sparksieve.llm.planes import pack_arrays, unpack_arrays
from sparksieve.llm.token_files import ShardReader, read_token_files, write_token_files
from sparksieve.llm.tokenizing import PieceEncoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    sample_texts,
    create_texts_df,
    token_ids,
    tokenizer,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \n\t\r,.'as1é\x1c\x85\xa0  　“漢😀<",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(vocabulary_file().read_text("utf-8"))


def assert_encoding_matches_library(encoder, reference_tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=8)
)
def test_piecewise_encoding_matches_whole_text_encoding(encoder, texts):
    assert_encoding_matches_library(encoder, tokenizer(), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_each_tokenizer_with_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 40)
    small_cache_encoder = PieceEncoder(vocabulary_file(name).read_text("utf-8"))
    for texts in (EDGE_CASE_TEXTS[1:], EDGE_CASE_TEXTS[-2:0:-1]):
        assert_encoding_matches_library(small_cache_encoder, tokenizer(name), texts)


def test_array_packing_round_trip():
    arrays = [[], [0, 0], [255], [256, 1], [-1, 2**63 - 1], list(range(70_000))]
    assert [array.tolist() for array in unpack_arrays(pack_arrays(*arrays))] == arrays


def test_edge_case_rows_round_trip_across_shards_and_chunks(spark, tmp_path):
    path = str(tmp_path / "token shards [1]")
    docs_df = with_conflicting_columns(
        create_texts_df(
            spark, EDGE_CASE_ROWS + [(20 + i, EDGE_CASE_TEXTS[-1]) for i in range(9)]
        )
    )
    manifest = write_token_files(
        docs_df, path, Vocabulary.load(spark), chunk_tokens=1000, shard_tokens=1
    ).collect()
    stored_rows = collect_rows(read_token_files(spark, path).orderBy("start"))

    assert len(manifest) > 1
    assert [row[0] for row in stored_rows] == [
        -(2**63),
        0,
        1,
        2,
        3,
        3,
        4,
        4,
        *range(5, 9),
        *range(20, 29),
        None,
    ]
    assert [row[1] for row in stored_rows] == [
        0,
        *accumulate(row[2] for row in stored_rows[:-1]),
    ]
    expected = {
        (doc_id, np.array(token_ids(text), "<u4").tobytes())
        for doc_id, text, *_ in collect_rows(docs_df)
    }
    assert {(doc_id, ids) for doc_id, _, _, ids in stored_rows} == expected
    assert_same_rows(read_token_files(spark, path, range(4, 22)), stored_rows[6:14])
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, Vocabulary.load(spark))


def test_shard_reader_supports_random_access_and_detects_corruption(spark, tmp_path):
    docs_df = create_texts_df(spark, EDGE_CASE_ROWS[8:9])
    ids = token_ids(EDGE_CASE_TEXTS[8])
    shard_path = (
        tmp_path
        / "out"
        / write_token_files(
            docs_df, str(tmp_path / "out"), Vocabulary.load(spark), 4096
        )
        .first()
        .file
    )
    data = bytearray(shard_path.read_bytes())
    assert len(data) < 2 * len(ids)
    data[100] ^= 1
    reader = ShardReader(pa.BufferReader(data))
    assert set(reader.chunks["n_tokens"][:-1]) == {4096}
    assert reader.ids(4096, 20_000).tolist() == ids[4096:20_000]
    with pytest.raises(zstandard.ZstdError):
        reader.ids(4095, 4097)


def test_token_file_report_covers_entire_token_stream(spark, sample_tables):
    encoded = [
        (doc_id, np.array(token_ids(text), "<u4"))
        for doc_id, text in sorted(sample_texts(sample_tables))
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert_same_rows(queries.token_file_report(spark, sample_tables.path), expected)
