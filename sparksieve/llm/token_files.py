"""Read and write token ids as binary shard files of compressed byte planes, sorted by ascending ``doc_id``.

Each shard is self-contained, little-endian, and has the following layout:

1. Fixed-size chunks of 32-bit ids (the last may be shorter). Each chunk is transposed into four byte
   planes, and each plane is stored as one zstandard frame with a checksum.
2. The chunk index, one ``CHUNK_ENTRY`` per chunk, which lets readers seek to any range of ids.
3. The document index, one ``DOCUMENT_ENTRY`` per document.
4. The trailer (``TRAILER_FORMAT``): chunk count, document count and ``MAGIC``.

The ``manifest`` Parquet table next to the shards lists each shard and its offset in the global token
stream. It is written last, so a directory without it is incomplete.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparksieve.llm.arrays import to_binary_array, sizes_to_offsets, chunk_by_size
from sparksieve.llm.corpus import select_id_and_text
from sparksieve.llm.planes import compress_planes, decompress_planes
from sparksieve.llm.tokenizing import ID_TYPE, EncodedBatch, Vocabulary
from sparksieve.storage.paths import NewFolder, escape_glob, qualify_path
from sparksieve.storage.scratch import write_parquet
from sparksieve.storage.sizing import get_shuffle_partitions

MAGIC = b"TOKPLN01"
NUM_PLANES = 4
CHUNK_ENTRY = np.dtype(
    [("offset", "<u8"), ("n_tokens", "<u4"), ("plane_bytes", "<u4", NUM_PLANES)]
)
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
TRAILER_FORMAT = "<QQ8s"

_MANIFEST_SCHEMA = (
    "file string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)
_TOKENS_PER_READ = 2 << 20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _get_doc_ids(documents: np.ndarray) -> pa.Array:
    return pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])


def _write_shard(
    file: pa.NativeFile,
    batches: Iterable[EncodedBatch],
    chunk_tokens: int,
    shard_tokens: int,
) -> np.ndarray:
    """Write batches until the shard is full or the input is exhausted, and return its document index."""
    chunks = []
    documents = []
    buffer = np.zeros(0, ID_TYPE)

    def write_chunk(ids: np.ndarray) -> None:
        planes = compress_planes(ids, NUM_PLANES)
        chunks.append((file.tell(), len(ids), [len(plane) for plane in planes]))
        file.write(b"".join(planes))

    for doc_ids, ids, offsets in batches:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            np.asarray(doc_ids.is_valid()),
            np.diff(offsets),
        ]
        documents.append(np.rec.fromarrays(columns, DOCUMENT_ENTRY))
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= chunk_tokens:
            write_chunk(buffer[:chunk_tokens])
            buffer = buffer[chunk_tokens:]
        if len(chunks) * chunk_tokens + len(buffer) >= shard_tokens:
            break
    if len(buffer):
        write_chunk(buffer)
    doc_index = np.concatenate(documents)
    trailer = struct.pack(TRAILER_FORMAT, len(chunks), len(doc_index), MAGIC)
    file.write(np.array(chunks, CHUNK_ENTRY).tobytes() + doc_index.tobytes() + trailer)
    return doc_index


class ShardReader:
    """Random-access reader for an open shard file. Exposes its indexes as ``chunks`` and ``documents``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - struct.calcsize(TRAILER_FORMAT)
        chunk_count, document_count, magic = struct.unpack(
            TRAILER_FORMAT,
            file.read_at(struct.calcsize(TRAILER_FORMAT), trailer_offset),
        )
        if magic != MAGIC:
            raise ValueError("this is not a whole token shard")
        chunk_bytes = chunk_count * CHUNK_ENTRY.itemsize
        document_bytes = document_count * DOCUMENT_ENTRY.itemsize
        indexes = file.read_at(
            chunk_bytes + document_bytes, trailer_offset - chunk_bytes - document_bytes
        )
        self.chunks = np.frombuffer(indexes[:chunk_bytes], CHUNK_ENTRY)
        self.documents = np.frombuffer(indexes[chunk_bytes:], DOCUMENT_ENTRY)
        self._chunk_starts = sizes_to_offsets(self.chunks["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the non-empty range ``[start, stop)``, reading only the chunks that overlap it."""
        first, last = (
            np.searchsorted(self._chunk_starts, [start, stop - 1], "right") - 1
        )
        ids = np.concatenate(
            [self._read_chunk(chunk) for chunk in self.chunks[first : last + 1]]
        )
        return ids[start - self._chunk_starts[first] :][: stop - start]

    def _read_chunk(self, chunk: np.void) -> np.ndarray:
        bounds = sizes_to_offsets(chunk["plane_bytes"])
        data = self._file.read_at(int(bounds[-1]), int(chunk["offset"]))
        return decompress_planes(
            [data[start:stop] for start, stop in zip(bounds, bounds[1:])],
            chunk["n_tokens"],
            ID_TYPE,
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    chunk_tokens: int = 1 << 16,
    shard_tokens: int = 1 << 26,
) -> DataFrame:
    """Tokenize each row's full ``text``, write shards to the new directory ``path``, and return the manifest.

    A single sort range-partitions the documents by id, and each task streams its partition into shards of about
    ``shard_tokens``. Shards are written to a temporary file and renamed when complete. Task retries write
    identical bytes.

    Null text is treated as empty and encodes to just the end id. Rows with a null ``doc_id`` sort last.
    Rows with duplicate ids are all written, ordered by text hash. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    if chunk_tokens < 1:
        raise ValueError("chunk_tokens must be positive")
    output_uri = NewFolder(docs.sparkSession, path).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = vocabulary.encode(batches)
        for shard_id, first_batch in enumerate(encoded):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_id:05d}.tokens"
            fs, base_path = _resolve_filesystem(output_uri)
            temp_path = f"{base_path}/.{name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                doc_index = _write_shard(
                    file, chain([first_batch], encoded), chunk_tokens, shard_tokens
                )
            fs.move(temp_path, f"{base_path}/{name}")
            id_bounds = pc.min_max(_get_doc_ids(doc_index))
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_documents": [len(doc_index)],
                    "n_tokens": [doc_index["n_tokens"].sum()],
                    "first_doc_id": pa.array([id_bounds["min"]], pa.int64()),
                    "last_doc_id": pa.array([id_bounds["max"]], pa.int64()),
                }
            )

    sorted_docs = select_id_and_text(docs).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.spark_partition_id()
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    return write_parquet(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
            "start", start
        ),
        f"{output_uri}/manifest",
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: range | None = None
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``.

    If a contiguous ``doc_ids`` range is given, only the shards and chunks containing those documents are read.
    """
    input_uri = qualify_path(spark, path)
    shards = spark.read.parquet(f"{escape_glob(input_uri)}/manifest")
    if doc_ids is not None:
        shards = shards.filter(
            (F.col("last_doc_id") >= doc_ids.start)
            & (F.col("first_doc_id") < doc_ids.stop)
        )

    def read_shard(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
        documents = reader.documents
        offsets = sizes_to_offsets(reader.documents["n_tokens"])
        if doc_ids is not None:
            first, last = np.searchsorted(
                documents["doc_id"][documents["has_id"]], [doc_ids.start, doc_ids.stop]
            )
            documents = documents[first:last]
            offsets = offsets[first:]
        for batch_slice in chunk_by_size(documents["n_tokens"], _TOKENS_PER_READ):
            bounds = offsets[batch_slice.start : batch_slice.stop + 1]
            ids = to_binary_array(reader.ids(bounds[0], bounds[-1]), bounds - bounds[0])
            columns = [
                _get_doc_ids(documents[batch_slice]),
                shard_start + bounds[:-1],
                np.diff(bounds),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, base_path = _resolve_filesystem(input_uri)
            with fs.open_input_file(f"{base_path}/{shard['file']}") as file:
                yield from read_shard(ShardReader(file), shard["start"])

    partitioned_shards = shards.select("file", "start").repartition(
        get_shuffle_partitions(shards), "file"
    )
    return partitioned_shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
