"""Command-line interface. Each query and job is a subcommand with options derived from its signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from airloom.plans.intake import take_in_files
from airloom.queries import get_all_queries
from airloom.session import build_session

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def build_parser(
    queries: dict[str, Callable] | None = None, prog: str = "airloom"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query. Defaults to the sensor network queries and file ingestion."""
    parser = argparse.ArgumentParser(
        prog=prog, description="Run a job or a query over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in (
        queries or get_all_queries() | {"take_in_files": take_in_files}
    ).items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query)
        _add_parameters(subparser, query)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new Parquet folder"
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, func: Callable) -> None:
    """Add required parameters as positional arguments and the rest as options. Dataclasses expand to their fields."""
    for parameter in inspect.signature(func).parameters.values():
        if dataclasses.is_dataclass(parameter.annotation):
            _add_parameters(subparser, parameter.annotation)
        elif parameter.default is not parameter.empty:
            option = "--" + parameter.name.replace("_", "-")
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
            subparser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )
        elif parameter.name != "spark":
            subparser.add_argument(parameter.name)


def _call_with_options(func: Callable, options: dict):
    kwargs = {
        name: (
            _call_with_options(parameter.annotation, options)
            if dataclasses.is_dataclass(parameter.annotation)
            else options[name]
        )
        for name, parameter in inspect.signature(func).parameters.items()
    }
    return func(**kwargs)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one query, and save its result or show the first rows."""
    options = vars((parser or build_parser()).parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airloom").setLevel(logging.INFO)
    result_df = _call_with_options(query, options | {"spark": build_session()})
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
