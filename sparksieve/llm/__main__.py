"""Run one corpus query over the tables in a folder, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sparksieve.cli.command import summary
from sparksieve.llm import queries
from sparksieve.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query in the active session, or in a new one."""
    listing = "\n".join(
        f"{name}: {summary(function)}" for name, function in QUERIES.items()
    )
    parser = ArgumentParser(
        "sparksieve.llm",
        None,
        __doc__,
        listing,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of those below"
    )
    parser.add_argument("tables", help="the folder of the tables")
    parser.add_argument("output", help="a new path for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
