"""Reports on landed files (``schemas.LANDED_FILE``): load reconciliation, schema drift and duplicate deliveries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.functions.csv_text import CsvDialect
from sparksieve.functions.text import ascii_lower, sha256_hex
from sparksieve.functions.times import utc_date
from sparksieve.operators.relational import (
    join_null_safe,
    first_per_key,
    filter_not_null,
    with_group_aggregates,
)
from sparksieve.sources.files import FileArchive
from sparksieve.sources.quarantine import ReadResult
from sparksieve.storage.scratch import save


def reconcile_file_loads(
    files: DataFrame, loads: Mapping[str, ReadResult]
) -> DataFrame:
    """Return the good and corrupt record counts and a load status for each file in the folders of ``loads``."""
    records = reduce(
        DataFrame.union,
        [load.judged.select("_file_path", "_error_message") for load in loads.values()],
    )
    counts = records.groupBy(F.col("_file_path").alias("file_path")).agg(
        F.count_if(F.col("_error_message").isNull()).alias("good_records"),
        F.count("_error_message").alias("corrupt_records"),
    )
    no_good_records = F.col("good_records") == 0
    no_corrupt_records = F.col("corrupt_records") == 0
    status = (
        F.when(no_good_records & no_corrupt_records, "empty")
        .when(no_corrupt_records, "clean")
        .when(no_good_records, "failed")
    )
    expected = files.filter(F.col("folder").isin(*loads)).select(
        "file_path", "folder", "landed_at"
    )
    return (
        expected.join(counts, "file_path", "left")
        .fillna(0)
        .withColumn("status", status.otherwise("partial"))
    )


def daily_corruption_rates(
    reconciled: DataFrame, factor: int = 2, min_corrupt: int = 10
) -> DataFrame:
    """Return the corrupt record rate per folder and UTC day, with the folder's other days as a baseline.

    ``reconciled`` is the output of ``reconcile_file_loads``. A day is flagged ``is_degraded`` if it has at least
    ``min_corrupt`` corrupt records and at least ``factor`` times the baseline rate.
    """
    daily_counts = reconciled.groupBy(
        "folder", utc_date("landed_at").alias("landing_day")
    ).agg(
        F.count("*").alias("files"),
        F.sum(F.col("good_records") + F.col("corrupt_records")).alias("records"),
        F.sum("corrupt_records").alias("corrupt_records"),
    )

    def sum_other_days(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("folder")) - F.col(column)

    rate = F.try_divide("corrupt_records", "records")
    baseline_rate = F.try_divide(
        sum_other_days("corrupt_records"), sum_other_days("records")
    )
    is_degraded = F.coalesce(
        (F.col("corrupt_records") >= min_corrupt) & (rate >= factor * baseline_rate),
        F.lit(False),
    )
    return daily_counts.withColumns(
        {
            "corrupt_share": rate,
            "usual_share": baseline_rate,
            "is_degraded": is_degraded,
        }
    )


def _header_difference(layout: str, other_layout: str) -> Column:
    return F.array_join(
        F.sort_array(F.array_except(F.split(layout, ","), F.split(other_layout, ","))),
        ",",
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Count files per folder and CSV header layout, and diff each layout against the folder's most common one."""
    layout = ascii_lower(F.array_join(CsvDialect().names(F.col("_text")), ","))
    headers = FileArchive(files).headers()
    layouts = headers.groupBy("folder", layout.alias("layout")).agg(
        F.count("*").alias("file_count"), F.min("landed_at").alias("first_landed")
    )
    layouts = filter_not_null(save(layouts), "layout")
    baseline = first_per_key(
        layouts, ["folder"], F.desc("file_count"), "layout"
    ).selectExpr("folder", "layout AS usual")
    return join_null_safe(layouts, baseline, ["folder"]).select(
        *layouts.columns,
        (F.col("layout") == F.col("usual")).alias("is_usual"),
        _header_difference("usual", "layout").alias("missing_columns"),
        _header_difference("layout", "usual").alias("extra_columns"),
    )


def detect_redeliveries(files: DataFrame) -> DataFrame:
    """Return each file's content digest and the earliest file in its folder with the same content."""
    digests = save(
        files.select(
            "file_path",
            "folder",
            "landed_at",
            sha256_hex("file_text").alias("digest_hex"),
        )
    )
    original_path = F.min(F.struct("landed_at", "file_path"))["file_path"]
    return with_group_aggregates(
        digests, ["digest_hex", "folder"], original_path=original_path
    ).selectExpr(
        "file_path",
        "digest_hex",
        "original_path",
        "original_path != file_path AS is_repeat",
    )


def profile_json_fields(members: DataFrame) -> DataFrame:
    """Infer each field's type and count its occurrences and non-null values, given ``explode_json_members`` output."""
    type_counts = members.groupBy("name", "kind").count()
    types = F.sort_array(F.collect_set("kind"))
    inferred_type = F.when(F.size(types) == 1, F.get(types, 0)).when(
        types == F.lit(["bigint", "double"]), "double"
    )
    return type_counts.groupBy(F.col("name").alias("field")).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.sum("count").alias("present"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)).alias(
            "non_null"
        ),
    )
