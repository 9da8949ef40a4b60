"""Commands for copying, hashing and deduplicating topics with arbitrary text payloads."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from sparksieve.cli.command import (
    SCHEDULE_ARGS,
    SOURCE_ARG,
    STORE_ARG,
    TARGET_ARG,
    Argument,
    UsageError,
    command,
    schedule_from_args,
)
from sparksieve.jobs.ledger import LEDGER, init_ledger
from sparksieve.schemas import SEEN_DIGEST
from sparksieve.sources.tables import read_parquet
from sparksieve.sources.topics import open_topic
from sparksieve.storage.store import Store
from sparksieve.streaming import relay as relay_streams
from sparksieve.streaming.dedup import (
    deduplicate,
    deduplicate_with_ttl,
    deduplicate_in_state,
)


@command(SOURCE_ARG, TARGET_ARG, *SCHEDULE_ARGS)
def relay(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic, dropping messages with null values."""
    messages = open_topic(spark, args.source).stream()
    target_topic = open_topic(spark, args.target)
    relay_streams.relay(
        messages, target_topic, schedule_from_args(args)
    ).awaitTermination()


@command(SOURCE_ARG, TARGET_ARG, *SCHEDULE_ARGS)
def hash_payloads(spark: SparkSession, args: Namespace) -> None:
    """Publish the SHA-256 hash of each payload in a topic, preserving the message key."""
    messages = open_topic(spark, args.source).stream()
    target_topic = open_topic(spark, args.target)
    relay_streams.hash_payloads(
        messages, target_topic, schedule_from_args(args)
    ).awaitTermination()


@command(
    SOURCE_ARG,
    TARGET_ARG,
    STORE_ARG,
    *SCHEDULE_ARGS,
    Argument(
        "--ledger", "a Parquet table of seen digests for a new store to start from"
    ),
    Argument(
        "--hours",
        "hold a payload back only this long, instead of keeping a ledger",
        type=float,
    ),
)
def dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a topic by payload using the store's ledger, or a TTL if --hours is set."""
    if args.ledger and args.hours is not None:
        raise UsageError("--hours keeps no ledger, so it cannot start from one")
    messages = open_topic(spark, args.source).stream()
    target_topic = open_topic(spark, args.target)
    store = Store(spark, args.store)
    if args.ledger and not store.has_table(LEDGER):
        init_ledger(store, read_parquet(spark, args.ledger, SEEN_DIGEST))
    if args.hours is None:
        query = deduplicate(messages, target_topic, store, schedule_from_args(args))
    else:
        query = deduplicate_with_ttl(
            messages,
            target_topic,
            store,
            schedule_from_args(args),
            timedelta(hours=args.hours),
        )
    query.awaitTermination()


@command(SOURCE_ARG, TARGET_ARG, *SCHEDULE_ARGS)
def dedup_in_state(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a topic by payload using checkpointed state. Suited to trigger intervals of seconds."""
    messages = open_topic(spark, args.source).stream()
    target_topic = open_topic(spark, args.target)
    deduplicate_in_state(
        messages, target_topic, schedule_from_args(args)
    ).awaitTermination()
