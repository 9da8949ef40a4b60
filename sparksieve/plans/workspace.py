"""Scratch storage for a query's topics, tables and checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparksieve.schemas import TEXT_MESSAGE
from sparksieve.sources.topics import FolderTopic
from sparksieve.storage.scratch import create_scratch_folder
from sparksieve.storage.store import Store
from sparksieve.streaming.batches import Schedule


class Workspace:
    """A shared scratch directory created for a single query run, with a ``store`` for its tables."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark, "workspace")
        self.store = Store(spark, self.path("store"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self._folder}/{name}"

    def topic(self, name: str, schema: StructType = TEXT_MESSAGE) -> FolderTopic:
        """Return the named topic in the workspace."""
        return FolderTopic(self._spark, self.path(f"topic-{name}"), schema)

    def replay(self, messages: DataFrame, *order_by: str) -> DataFrame:
        """Replay a message table as bounded micro-batches ordered by ``order_by``, regardless of file layout."""
        topic = self.topic("replayed", messages.schema)
        topic.publish_in_order(messages, *order_by)
        return topic.stream()

    def schedule(self, name: str = "job") -> Schedule:
        """Return a schedule that resumes from the named checkpoint and processes all available data."""
        return Schedule(self.path(f"checkpoint-{name}"))
