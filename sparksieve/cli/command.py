"""Helpers for declaring CLI commands, plus shared argument definitions."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparksieve.streaming.batches import Schedule

Runner = Callable[[SparkSession, Namespace], None]


class UsageError(ValueError):
    """Raised when a command's arguments are invalid or incompatible."""


class Argument:
    """A positional argument or a flag, with its settings for ``argparse``."""

    def __init__(self, flag: str, description: str, **settings: object) -> None:
        self.flag = flag
        self.settings = {"help": description, **settings}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from the name and docstring of ``run``."""

    run: Runner
    arguments: tuple[Argument, ...]
    epilog: str | None

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


def command(
    *arguments: Argument, epilog: str | None = None
) -> Callable[[Runner], Command]:
    """Return a decorator that turns a function into a command with the given arguments."""
    return lambda func: Command(func, arguments, epilog)


def summary(func: Callable[..., object]) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).partition("\n")[0]


PATHS_ARG = Argument("paths", "files, folders or globs", nargs="+")
STORE_ARG = Argument("--store", "the folder of the job's tables", required=True)
OUTPUT_ARG = Argument(
    "--output",
    "a new path for the result as Parquet; without it, the first rows are shown",
)
MODEL_ARG = Argument(
    "--model", "the folder of the model, which training creates", required=True
)
SOURCE_ARG = Argument("source", "the TOPIC to read")
TARGET_ARG = Argument("target", "the TOPIC to publish to")
SCHEDULE_ARGS = (
    Argument(
        "--checkpoint", "the folder that keeps the reading position", required=True
    ),
    Argument(
        "--interval",
        "keep running with a batch this often, such as '1 minute'; else stop when caught up",
    ),
)


def schedule_from_args(args: Namespace) -> Schedule:
    """Build a schedule from the parsed ``SCHEDULE_ARGS``."""
    return Schedule(args.checkpoint, args.interval)


def schema_from_args(args: Namespace) -> StructType | None:
    """Parse the ``--schema`` DDL string, or return None if none was given."""
    return StructType.fromDDL(args.schema) if args.schema else None


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` to ``--output`` as Parquet, or show its first rows if no path was given."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)
