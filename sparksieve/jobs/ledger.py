"""Persistent ledger of processed payload digests (``schemas.SEEN_DIGEST``), used for deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.operators.payloads import filter_unseen, with_digest
from sparksieve.operators.sketches import BloomFilter
from sparksieve.schemas import SEEN_DIGEST
from sparksieve.storage.scratch import save
from sparksieve.storage.store import Commit, Store, Table

LEDGER = Table.insert_only("ledger", SEEN_DIGEST, "digest").bucketed()


def init_ledger(store: Store, seen_digests: DataFrame) -> None:
    """Overwrite ``LEDGER`` with the rows of an existing ledger."""
    with store.commit() as commit:
        commit.replace(LEDGER, seen_digests)


def record_digests(commit: Commit, new: DataFrame) -> None:
    """Mark digests as processed at the current time. They must be distinct and not already in the ledger."""
    commit.upsert(
        LEDGER,
        new.select(
            "digest", F.lit(1).alias("processed"), F.now().alias("processed_at")
        ),
    )


def merge_into_ledger(
    store: Store, messages: DataFrame, commit_name: str | None = None
) -> DataFrame:
    """Insert the payload digests that are not yet in the ledger and return only the inserted rows."""
    with store.commit(commit_name) as commit:
        record_digests(
            commit,
            store.unknown(LEDGER, with_digest(messages).select("digest").distinct()),
        )
    return store.read_commit(LEDGER, commit.name)


def filter_unseen_messages(
    store: Store, bloom_filter: BloomFilter, messages: DataFrame
) -> DataFrame:
    """Return the messages whose payload is not in the ledger, looking up only the Bloom filter's possible matches.

    The result is exact. ``bloom_filter`` must have been built from the current state of the ledger.
    """
    hashed_messages = with_digest(messages)
    candidates = save(bloom_filter.possible_values(hashed_messages, "digest"))
    return filter_unseen(
        hashed_messages, save(store.read(LEDGER, matching=candidates).select("digest"))
    ).select(*messages.columns)
