"""Helpers for reading tables without Spark and for collecting and comparing results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparksieve.schemas import TABLES


class Tables:
    """Reader for a directory of Parquet tables."""

    def __init__(self, path):
        self.path = str(path)

    def records(self, table_name):
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()

    def files(self, folder):
        return [
            file for file in self.records("landing_files") if file["folder"] == folder
        ]

    def sql(self, statement, table_names=TABLES):
        with duckdb.connect() as connection:
            for table_name in table_names:
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{self.path}/{table_name}.parquet'"
                )
            return pa.table(connection.sql(statement))


def create_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a JVM-backed DataFrame so that repeated reads do not start Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema).coalesce(2)


def collect_rows(result):
    """Collect a DataFrame or an Arrow table into a list of tuples with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows with the same duplicate counts, ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(map(tuple, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:4]}\n{len(missing)} missing: {missing[:4]}"
        )


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
