"""Daily product recommendations for advertisers: run the jobs and query their results."""

import argparse
import logging
from collections.abc import Sequence

from adrank.cli import batch, named, questions, streams
from adrank.cli.options import OPTIONS
from adrank.monitoring import logger


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler for the parsed arguments."""
    parser = argparse.ArgumentParser(prog="adrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in (
        batch.COMMANDS | streams.COMMANDS | questions.COMMANDS
    ).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    named.add_query_subcommands(
        subparsers.add_parser("query", help="Run a named query.")
    )
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=named.list_all
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, writing results to stdout and progress logs to stderr."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    args.run(args)
