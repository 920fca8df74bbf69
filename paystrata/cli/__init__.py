"""The ``paystrata`` CLI: one subcommand per job, callable from a shell or scheduler."""

import argparse
import inspect
import logging
import sys
import textwrap
from collections.abc import Sequence

from paystrata.catalog import QUERIES
from paystrata.cli.commands import COMMANDS
from paystrata.cli.options import name_and_value
from paystrata.quality.checks import ChecksFailed
from paystrata.session import build_session
from paystrata.sources.locks import LakeLocked
from paystrata.sources.tables import MissingTable, SchemaMismatch

# Operational failures rather than bugs, so they are reported without a stack trace.
_HANDLED_ERRORS = (ChecksFailed, LakeLocked, MissingTable, SchemaMismatch)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paystrata", description="Run the payment lake's jobs."
    )
    parser.add_argument(
        "--master", help="Spark master; by default left to spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting, which overrides the recommended one",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    subparsers.add_parser("list", help="Describe every query.")
    return parser


def _describe_queries() -> None:
    for name, query in sorted(QUERIES.items()):
        print(name, textwrap.indent(inspect.getdoc(query), "    "), "", sep="\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _describe_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("paystrata").setLevel(logging.INFO)
    spark = build_session(f"paystrata {args.command}", args.master, dict(args.conf))
    try:
        args.run(spark, args)
    except _HANDLED_ERRORS as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
