"""Commands for running predefined queries and exporting stored tables."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sparksieve.cli.command import (
    OUTPUT_ARG,
    STORE_ARG,
    Argument,
    UsageError,
    command,
    write_or_show,
    summary,
)
from sparksieve.jobs import file_upserts, ledger, stop_history, summaries
from sparksieve.plans.catalog import QUERIES
from sparksieve.storage.paths import escape_glob
from sparksieve.storage.store import Store, Table
from sparksieve.streaming import components, logins, sessions, stops

# Keyed tables that require merge-on-read. All other tables are read as written.
UPSERTED_TABLES = {
    member.name: member
    for module in (
        file_upserts,
        ledger,
        stop_history,
        summaries,
        components,
        logins,
        sessions,
        stops,
    )
    for member in vars(module).values()
    if isinstance(member, Table) and member.key
}


@command(
    Argument("name", "one of the queries below", choices=QUERIES, metavar="NAME"),
    Argument("tables", "the folder of the Parquet tables"),
    OUTPUT_ARG,
    epilog="\n".join(f"{name}\n    {summary(func)}" for name, func in QUERIES.items()),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    write_or_show(QUERIES[args.name](spark, args.tables), args)


@command(
    Argument("table", "its name in the store, such as alerts or rejected_records"),
    STORE_ARG,
    OUTPUT_ARG,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of a stored table, with all upserts merged."""
    store = Store(spark, args.store)
    part_paths = [
        escape_glob(part.folder)
        for part in store.parts(Table(args.table, StructType()))
    ]
    if not part_paths:
        raise UsageError(f"{args.store} has no table {args.table}")
    raw_df = spark.read.parquet(*part_paths, mergeSchema=True)
    table = UPSERTED_TABLES.get(args.table)
    # Compare columns too, since a user-loaded table may have the same name as an upserted table.
    write_or_show(
        store.read(table) if table and raw_df.columns == table.schema.names else raw_df,
        args,
    )
