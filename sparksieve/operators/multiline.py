"""Recovery of CSV records that were quarantined only because a quoted field contains a line break."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.columns import with_columns_evaluated_once
from sparksieve.functions.csv_text import CsvDialect
from sparksieve.functions.times import floor_div
from sparksieve.operators.ordering import with_running_total
from sparksieve.operators.relational import with_group_aggregates
from sparksieve.sources.csv_reader import read_csv_column
from sparksieve.sources.files import FileSource
from sparksieve.sources.quarantine import ReadResult
from sparksieve.storage.scratch import save

# Large files are distributed across tasks in buckets of this many lines.
LINES_PER_STRETCH = 100_000
_DEFAULT_DIALECT = CsvDialect()


@dataclass(frozen=True)
class RecoveryResult:
    """The ``recovered`` records with their ``first_line`` and ``line_count``, and the remaining ``errors``."""

    recovered: DataFrame
    errors: DataFrame


def _with_running_count_per_file(
    df: DataFrame, order_col: str, condition: Column, name: str
) -> DataFrame:
    """Add a per-file running count of the rows that match ``condition``, including the current row."""
    bucket = floor_div(F.col(order_col), LINES_PER_STRETCH)
    return with_running_total(
        df, ["_file_path"], [order_col], bucket, condition.cast("long"), name
    )


def _find_multiline_candidates(lines: DataFrame, quote: str) -> DataFrame:
    """Concatenate, with LF, each run of consecutive lines from one line with an odd quote count to the next.

    A multiline record's first line opens a quoted field, its last line closes one, and the lines between have
    balanced quotes. These runs are therefore the only candidates, and adjacent runs share only a boundary line.
    """
    has_odd_quotes = (
        F.length("_text") - F.length(F.replace("_text", F.lit(quote)))
    ) % 2 == 1
    run_ids = F.when(has_odd_quotes, F.array(F.col("opened") - 1, "opened")).otherwise(
        F.array("opened")
    )
    lines = save(
        _with_running_count_per_file(
            lines, "_position", has_odd_quotes, "opened"
        ).withColumn("_run", F.explode(run_ids))
    )

    # Filter to closed, contiguous runs first, to avoid collecting every line after an unclosed quote.
    is_complete_run = (F.count_if(has_odd_quotes) == 2) & (
        F.max("_position") - F.min("_position") + 1 == F.count("*")
    )
    lines = with_group_aggregates(
        lines, ["_file_path", "_run"], is_unbroken=is_complete_run
    ).filter("is_unbroken")
    sorted_lines = F.sort_array(F.collect_list(F.struct("_position", "_text")))
    return lines.groupBy("_file_path", "_run").agg(
        F.min("_position").alias("first_line"),
        F.count("*").alias("line_count"),
        F.array_join(sorted_lines["_text"], "\n").alias("_text"),
    )


def _drop_overlapping_candidates(candidates: DataFrame) -> DataFrame:
    """Keep every other candidate in each chain of overlapping candidates, starting with the first."""
    numbered = _with_running_count_per_file(candidates, "_run", F.lit(True), "_place")
    chained = numbered.withColumn("_chain", F.col("_run") - F.col("_place"))
    chained = with_group_aggregates(
        chained, ["_file_path", "_chain"], _first_run=F.min("_run")
    )
    return chained.filter("(_run - _first_run) % 2 = 0").drop(
        "_run", "_place", "_chain", "_first_run"
    )


def recover_multiline(
    source: FileSource, schema: StructType, dialect: CsvDialect = _DEFAULT_DIALECT
) -> RecoveryResult:
    """Reassemble multiline records from corrupt lines, in files whose header matches ``schema``.

    The shortest valid runs are chosen in line order, and no line is used twice. Only corrupt lines are
    considered and shuffled, so an unclosed quote never consumes a valid line.
    """
    lines = source.lines_under_header(
        lambda line: dialect.names(line).eqNullSafe(F.lit(schema.names))
    )
    lines = with_columns_evaluated_once(
        lines,
        is_whole=F.array_size(dialect.split(F.col("_text"))).eqNullSafe(len(schema)),
    )
    corrupt_lines = save(
        lines.filter("NOT (_header AND is_whole)").select(
            "_file_path", "_header", "_position", "_text"
        )
    )

    parsed = read_csv_column(
        _find_multiline_candidates(corrupt_lines.filter("_header"), dialect.quote),
        "_text",
        schema,
        dialect=dialect,
    )
    recovered = save(
        _drop_overlapping_candidates(
            save(parsed.success_with("_file_path", "_run", "first_line", "line_count"))
        )
    )

    recovered_lines = recovered.selectExpr(
        "_file_path",
        "explode(sequence(first_line, first_line + line_count - 1)) AS _position",
    )
    unrecovered_lines = corrupt_lines.join(
        recovered_lines, recovered_lines.columns, "left_anti"
    ).withColumns({"_record": F.struct(), "_valid": F.lit(False)})
    return RecoveryResult(
        recovered,
        ReadResult.of(unrecovered_lines).errors_with("_file_path", "_position"),
    )
