"""The named queries as commands. A query's parameters become its options."""

import argparse
import inspect
from datetime import date

from adrank.cli.options import Arguments, json_file
from adrank.queries import Query, catalog
from adrank.session import build_session

# How an option is read, by the type of the parameter that it stands for.
_ARGPARSE_KWARGS_BY_TYPE = {
    date: dict(type=date.fromisoformat),
    date | None: dict(type=date.fromisoformat),
    tuple[date, ...]: dict(type=date.fromisoformat, nargs="+"),
    int: dict(type=int),
    str: dict(),
    str | None: dict(),
    dict[str, str] | None: dict(type=json_file, metavar="JSON_FILE"),
}


def add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """Give ``parser`` one subcommand per named query."""
    names = parser.add_subparsers(
        required=True, metavar="name", help="see the command 'queries'"
    )
    for name, query in sorted(catalog().items()):
        command = names.add_parser(name, description=query.__doc__)
        command.set_defaults(run=run_query, query=query)
        command.add_argument(
            "--data-dir", required=True, help="folder with the Parquet tables"
        )
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        for parameter in _get_query_parameters(query):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def run_query(args: Arguments) -> None:
    """Run a query, and save its result or show the first rows."""
    settings = {
        each.name: getattr(args, each.name)
        for each in _get_query_parameters(args.query)
    }
    result = args.query(build_session(), args.data_dir, **settings)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def list_all(_args: Arguments) -> None:
    """Print each query's name with the first line of its description."""
    for name, query in sorted(catalog().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """What a query takes besides the session and the folder of its tables."""
    return list(inspect.signature(query).parameters.values())[2:]
