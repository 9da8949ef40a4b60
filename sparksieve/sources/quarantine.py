"""What a quarantining reader returns: the good rows, and an audit record for each corrupt one."""

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT_RECORD = "Corrupt record"


@dataclass(frozen=True)
class ReadResult:
    """The records of one load. Each of them is in exactly one of ``success`` and ``errors``.

    ``judged`` has a row per record: where it came from, and either the struct ``_record`` or an
    ``_error_message`` with the raw ``_corrupt_record``. Everything is lazy. To parse only once while
    using both sides, call ``persist`` and ``unpersist`` or use the result in a ``with`` block.
    """

    judged: DataFrame
    time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @classmethod
    def of(
        cls, parsed: DataFrame, raw: str = "_text", error: Column | None = None
    ) -> "ReadResult":
        """Judge parsed rows by their ``_valid`` flag, or by an ``error`` that is null for good rows."""
        if error is None:
            error = F.when(~F.col("_valid"), CORRUPT_RECORD)
        is_good = F.col("_error_message").isNull()
        sides = {
            "_record": F.when(is_good, F.col("_record")),
            "_corrupt_record": F.when(~is_good, F.col(raw)),
        }
        return cls(
            parsed.withColumn("_error_message", error)
            .withColumns(sides)
            .drop("_valid", raw)
        )

    @property
    def base(self) -> DataFrame:
        """All records unsplit: their fields (null if corrupt), their origin and any error."""
        return self.judged.select(
            "_record.*", *[name for name in self.judged.columns if name != "_record"]
        )

    @property
    def success(self) -> DataFrame:
        """The good records, with their own fields only."""
        return self.success_with()

    @property
    def errors(self) -> DataFrame:
        """The corrupt records as ``schemas.ERROR_RECORD``, all stamped with the load's ``time``."""
        return self.errors_with()

    def success_with(self, *origin: str | Column) -> DataFrame:
        """``success`` after some columns of origin, such as ``_file_path``."""
        return self.judged.filter(F.col("_error_message").isNull()).select(
            *origin, "_record.*"
        )

    def errors_with(self, *origin: str) -> DataFrame:
        """``errors`` after some columns of origin, such as ``_file_path``."""
        context = self.judged.sparkSession.sparkContext
        return self.judged.filter(F.col("_error_message").isNotNull()).select(
            *origin,
            F.lit(context.appName).alias("application_name"),
            F.lit(context.applicationId).alias("application_id"),
            F.lit(self.time).alias("time"),
            F.col("_error_message").alias("error_message"),
            F.col("_corrupt_record").alias("value"),
        )

    def persist(self) -> "ReadResult":
        """Keep the parsed records on the executors from their first use on."""
        self.judged.persist()
        return self

    def unpersist(self) -> None:
        """Release the parsed records. The result stays usable, and parses again when needed."""
        self.judged.unpersist()

    def __enter__(self) -> "ReadResult":
        return self.persist()

    def __exit__(self, *exception: object) -> None:
        self.unpersist()
