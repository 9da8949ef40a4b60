"""Save and load fitted models as directories of Parquet tables, so later jobs can reuse them without refitting."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparksieve.storage.paths import escape_glob
from sparksieve.storage.scratch import write_parquet


def write_model(
    spark: SparkSession, path: str, parameters: dict[str, Any], **tables: DataFrame
) -> None:
    """Write a model's large ``tables`` and bounded-size ``parameters``, including NumPy arrays, under a new path.

    The parameters are written last, so a partially written model cannot be loaded.
    """
    params_json = json.dumps(parameters, default=lambda array: array.tolist())
    for name, table in {
        **tables,
        "parameters": spark.createDataFrame([(params_json,)], "json string").coalesce(
            1
        ),
    }.items():
        write_parquet(table, f"{path}/{name}")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table written by ``write_model``."""
    return spark.read.parquet(escape_glob(f"{path}/{name}"))


def read_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the parameters written by ``write_model``. Values round-trip exactly; arrays and tuples become lists."""
    return json.loads(read_table(spark, path, "parameters").first()["json"])
