"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, and most words repeat often. Texts are therefore split
at guaranteed pre-tokenizer boundaries, and only the pieces missing from the worker's cache are encoded.
The resulting ids are identical to encoding the full text. Other tokenizer types receive unsplit texts.
"""

import json
import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sparksieve.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    chunk_by_size,
    split_text_batches,
)

ID_TYPE = "<u4"
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BATCH_BYTES = 4 << 20
_LIBRARY_CALL_BYTES = 16 << 10
_REMEMBERED_BYTES = 6 << 20


def _make_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _make_byte_mask(string.ascii_letters.encode())
_VISIBLE = _make_byte_mask(range(0x21, 0x7F))
# In UTF-8, every non-ASCII whitespace character starts with one of the four excluded lead bytes.
_STARTS_NON_SPACE = _VISIBLE | _make_byte_mask(
    set(range(0xC2, 0xF5)) - {0xC2, 0xE1, 0xE2, 0xE3}
)
_SPLIT_BEFORE_CHARS = " \n,."


class EncodedBatch(NamedTuple):
    """A batch of tokenized documents: ``doc_ids``, flattened token ``ids`` and document boundary ``offsets``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition (``shared``) and the ``end_id`` appended to every document."""

    shared: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> "Vocabulary":
        """Load and broadcast a tokenizer JSON file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(
            spark.sparkContext.broadcast({"definition": file.read_text("utf-8")}),
            end_id,
        )

    def _encoder(self) -> "PieceEncoder":
        """Return the worker's encoder, stored on the broadcast value so that it and its cache persist across tasks."""
        if "encoder" not in self.shared.value:
            self.shared.value["encoder"] = PieceEncoder(self.shared.value["definition"])
        return self.shared.value["encoder"]

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode a partition of ``doc_id`` and non-null ``text`` rows in order. ``end_id`` is the only token added."""
        for batch in split_text_batches(batches, _BATCH_BYTES):
            ids, offsets = self._encoder().encode(batch["text"])
            yield EncodedBatch(
                batch["doc_id"],
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )


def _uses_byte_level_splitting(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        (config.get("type"), config.get("use_regex"), config.get("add_prefix_space"))
        == ("ByteLevel", True, False)
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(_SPLIT_BEFORE_CHARS)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level regex starts a new word regardless of the surrounding text."""
    candidates = np.flatnonzero(data[1:-1] <= max(_SPLIT_BEFORE_CHARS.encode())) + 1
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    leading_space = (
        (curr_byte == ord(" "))
        & _STARTS_NON_SPACE[next_byte]
        & ~is_text_start[candidates + 1]
    )
    line_end = (curr_byte == ord("\n")) & _VISIBLE[prev_byte]
    punctuation = ((curr_byte == ord(",")) | (curr_byte == ord("."))) & _LETTER[
        prev_byte
    ]
    return candidates[leading_space | line_end | punctuation]


class PieceEncoder:
    """Encoder that splits texts into pieces and keeps their token ids in a size-bounded cache."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _uses_byte_level_splitting(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._starts_added_token = _make_byte_mask(
            token.content.encode()[0] for token in added_tokens
        )
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets of the text boundaries."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            # Whitespace before an added token is pre-tokenized like trailing whitespace, so do not split it.
            boundaries = _find_word_boundaries(data, text_offsets)
            is_split[boundaries] = ~self._starts_added_token[data[boundaries + 1]]
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)

        ids = self._look_up(to_binary_array(data, split_offsets))
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        # Pieces seen first tend to be the most frequent, so evict the newest cache entries.
        num_cached = int(
            np.searchsorted(
                np.cumsum(pc.binary_length(self._pieces).to_numpy()), _REMEMBERED_BYTES
            )
        )
        dict_encoded = pa.concat_arrays(
            [self._pieces[:num_cached], pieces]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids[:num_cached], *self._encode_new(self._pieces[num_cached:])]
        )
        return self._piece_ids.take(dict_encoded.indices[num_cached:])

    def _encode_new(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for batch_slice in chunk_by_size(
            pc.binary_length(pieces).to_numpy(), _LIBRARY_CALL_BYTES
        ):
            texts = (
                pieces[batch_slice]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                np.array(encoding.word_ids, np.int64), np.arange(len(texts) + 1)
            )
            yield pa.LargeListArray.from_arrays(
                offsets, np.array(encoding.ids, ID_TYPE)
            )
