"""Micro-batch processing with exactly-once semantics.

After a restart, Spark replays the unfinished batch with the same rows. Each batch therefore gets
a name that is stable across retries, which topics and stores use as an idempotency key.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparksieve.sources.topics import Topic
from sparksieve.storage.scratch import scratch_scope
from sparksieve.storage.store import Commit, Store

Update = Callable[[DataFrame, Commit], None]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming job.

    With an ``interval`` such as ``"1 minute"`` the job keeps running; otherwise it processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def for_each_batch(
    stream: DataFrame,
    schedule: Schedule,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch and its name."""

    def process_named_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a job with a fresh checkpoint does not reuse batch names.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "cannot tell which query a batch belongs to; is PYSPARK_PIN_THREAD off?"
            )
        with scratch_scope():
            process_batch(batch, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_named_batch).trigger(**trigger)
    return writer.start(checkpointLocation=str(schedule.checkpoint))


def publish_stream(
    messages: DataFrame, output: Topic, schedule: Schedule
) -> StreamingQuery:
    """Start a query that appends a stream of messages to a topic."""
    return for_each_batch(messages, schedule, output.publish)


def commit_once(store: Store, update: Update, batch: DataFrame, name: str) -> None:
    """Apply ``update`` to a batch in one commit to ``store``, skipping batches that are already committed."""
    if store.has_commit(name):
        _log.info("skipping batch %s, which %s has already", name, store.path)
        return
    with store.commit(name) as commit:
        update(batch, commit)


def maintain_store(
    stream: DataFrame, store: Store, schedule: Schedule, update: Update
) -> StreamingQuery:
    """Start a query that applies ``update`` to each batch in one commit to ``store``.

    ``update`` always sees the state committed by the previous batch. If it also publishes to a topic
    under the commit's name, a failure between publishing and committing causes no data loss or duplicates.
    """
    return for_each_batch(stream, schedule, partial(commit_once, store, update))
