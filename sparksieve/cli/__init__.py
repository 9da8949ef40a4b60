"""Run sparksieve's jobs. A TOPIC is a folder or kafka://SERVERS/NAME; a STORE is a folder of tables."""

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sparksieve.cli import accounts, files, graphs, stops, tables, topics
from sparksieve.cli.command import Command, UsageError, summary
from sparksieve.session import build_session

COMMANDS = [
    found
    for module in (tables, files, accounts, graphs, topics, stops)
    for found in vars(module).values()
    if isinstance(found, Command)
]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sparksieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name,
            help=summary(command.run),
            description=inspect.getdoc(command.run),
            epilog=command.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command.run)
        for argument in command.arguments:
            subparser.add_argument(argument.flag, **argument.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sparksieve").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except UsageError as error:
        parser.error(str(error))
