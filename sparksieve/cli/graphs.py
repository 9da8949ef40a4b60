"""Commands for the company dispute graph."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from sparksieve.cli.command import (
    OUTPUT_ARG,
    PATHS_ARG,
    SCHEDULE_ARGS,
    STORE_ARG,
    Argument,
    command,
    write_or_show,
    schedule_from_args,
)
from sparksieve.graph.components import METHODS, connected_components
from sparksieve.graph.disputes import build_lawsuit_edges
from sparksieve.graph.property_graph import edges_from_json
from sparksieve.jobs.company_register import (
    COMPANY_REGISTER,
    merge_lawsuit_lines,
    init_register,
)
from sparksieve.operators.ordering import list_member_pages
from sparksieve.schemas import COMPANY, SUIT, SUIT_LINE
from sparksieve.sources.files import FolderSource
from sparksieve.sources.tables import read_parquet, stream_parquet
from sparksieve.storage.store import Store
from sparksieve.streaming import components as component_stream

_METHOD_ARG = Argument(
    "--method",
    "the algorithm; all give the same rows",
    choices=METHODS,
    default=METHODS[0],
)


def _compute_component_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    edges = edges_from_json(
        FolderSource(spark, *args.paths).lines().select("_text"), "_text"
    )
    return connected_components(edges, args.method)


@command(PATHS_ARG, _METHOD_ARG, OUTPUT_ARG)
def components(spark: SparkSession, args: Namespace) -> None:
    """Label each vertex of a JSON-lines edge list (source, target) with its connected component."""
    write_or_show(_compute_component_labels(spark, args), args)


@command(
    PATHS_ARG,
    _METHOD_ARG,
    Argument("--page-size", "the most names in one row", type=int, default=1000),
    OUTPUT_ARG,
)
def groups(spark: SparkSession, args: Namespace) -> None:
    """List the members of each connected component of a JSON-lines edge list (source, target)."""
    write_or_show(
        list_member_pages(
            _compute_component_labels(spark, args), "component", "id", args.page_size
        ),
        args,
    )


@command(
    Argument("lines", "the Parquet table of JSON disputes"),
    STORE_ARG,
    Argument(
        "--start",
        "Parquet tables for a new store to start from",
        nargs=2,
        metavar=("COMPANIES", "SUITS"),
    ),
    OUTPUT_ARG,
)
def merge_register(spark: SparkSession, args: Namespace) -> None:
    """Merge disputes into the companies and suits tables, and list the id for each company name."""
    store = Store(spark, args.store)
    if args.start and not store.has_table(COMPANY_REGISTER):
        companies_path, lawsuits_path = args.start
        init_register(
            store,
            read_parquet(spark, companies_path, COMPANY),
            read_parquet(spark, lawsuits_path, SUIT),
        )
    write_or_show(
        merge_lawsuit_lines(
            store, read_parquet(spark, args.lines, SUIT_LINE, spread=True)
        ),
        args,
    )


@command(Argument("suits", "the Parquet table of suits"), STORE_ARG, *SCHEDULE_ARGS)
def track_components(spark: SparkSession, args: Namespace) -> None:
    """Track each company's connected component in the labels table as lawsuits arrive."""
    edges = build_lawsuit_edges(stream_parquet(spark, args.suits, SUIT))
    component_stream.track_components(
        edges, Store(spark, args.store), schedule_from_args(args)
    ).awaitTermination()
