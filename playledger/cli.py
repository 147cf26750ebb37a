"""CLI that exposes each report and job as a subcommand, with options derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from playledger.session import build_session

COMMAND_MODULES = (
    "engagement.queries",
    "journeys.queries",
    "subscriptions.queries",
    "quality.queries",
    "sampling.queries",
    "models.queries",
    "models.commands",
    "streaming.queries",
    "plans.queries",
    "plans.commands",
    "adhoc",
)


def public_functions(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a `playledger` module, excluding imported ones."""
    module = import_module(f"playledger.{module_name}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(modules: Sequence[str] = COMMAND_MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each public function in `modules`."""
    parser = argparse.ArgumentParser(
        prog="playledger", description="Run a report or job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module_name in modules:
        for name, function in public_functions(module_name).items():
            doc = inspect.getdoc(function)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            for parameter in list(inspect.signature(function).parameters.values())[1:]:
                _add_parameter(subparser, parameter)
            subparser.add_argument(
                "--output", help="write the result to this new folder"
            )
            subparser.add_argument(
                "--format", choices=("parquet", "csv", "json"), default="parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="rows to print otherwise"
            )
            subparser.set_defaults(function=function)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = COMMAND_MODULES
) -> None:
    """Run the selected command and print or write its result."""
    arguments = vars(build_parser(modules).parse_args(argv))
    function = arguments.pop("function")
    output_path, output_format, num_rows = map(
        arguments.pop, ("output", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    result_df = function(build_session(), **arguments)
    if output_path:
        result_df.write.save(output_path, output_format, header=True)
    else:
        result_df.show(num_rows, truncate=False)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]

    if param_type is bool:
        options = {"action": "store_true"}
    elif param_type in (date, datetime):
        options = {"type": param_type.fromisoformat}
    elif get_origin(param_type) is Literal:
        options = {"choices": get_args(param_type)}
    elif get_origin(param_type) is Sequence:
        (item_type,) = get_args(param_type)
        item_opts = (
            {"choices": get_args(item_type)}
            if get_args(item_type)
            else {"type": item_type}
        )
        options = {"nargs": "+", **item_opts}
    elif get_origin(param_type) is Mapping:
        options = {"type": json.loads, "metavar": "JSON"}
    else:
        options = {"type": param_type}

    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        options |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(flag, **options)
