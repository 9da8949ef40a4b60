"""Prefilter a large table by a small set of join keys at scan time, to avoid shuffling the whole table.

Only 64-bit key hashes are broadcast, and only after they are counted, so the broadcast size is bounded
regardless of key length. Hash collisions are possible, so matching rows still need an exact join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.storage.scratch import save_with_count
from sparksieve.storage.sizing import UNKNOWN_BYTES, estimated_bytes

MAX_BROADCAST_KEYS = 2_000_000
# Minimum ratio of table size to key set size at which counting the keys is worthwhile.
_SIZE_RATIO = 10


@dataclass(frozen=True)
class KeyScreen:
    """A row filter backed by the broadcast ``hashes`` of selected values of the ``key`` columns."""

    key: list[str]
    hashes: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, scans: list[DataFrame]) -> "KeyScreen | None":
        """Build a filter for ``scans``, or return ``None`` if ``keys`` is too large to broadcast or to be worthwhile."""
        if (
            sum(map(estimated_bytes, scans)) / _SIZE_RATIO
            < estimated_bytes(keys)
            < UNKNOWN_BYTES
        ):
            return None
        typed_keys = [
            F.col(name).cast(scans[0].schema[name].dataType) for name in keys.columns
        ]
        hashes_df, hash_count = save_with_count(
            keys.select(F.xxhash64(*typed_keys).alias("_key_hash")).distinct()
        )
        return (
            cls(keys.columns, F.broadcast(hashes_df))
            if hash_count <= MAX_BROADCAST_KEYS
            else None
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.hashes, F.xxhash64(*self.key) == F.col("_key_hash"), how)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows with a matching key hash, which may include false positives."""
        return self._join(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that are guaranteed not to match any key."""
        return self._join(df, "left_anti")


def prefilter_by_keys(scans: list[DataFrame], keys: DataFrame) -> list[DataFrame]:
    """Filter ``scans`` to the rows that may match ``keys``, or return them unchanged if filtering is too costly."""
    key_filter = KeyScreen.of(keys, scans)
    return [key_filter.possible(scan) for scan in scans] if key_filter else scans
