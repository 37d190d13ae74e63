"""CLI exposing the commands in `ledgerline.commands`, plus `query` to run any registered query.

Arguments are derived from function signatures: regular parameters become positional arguments and
keyword-only parameters become options. The exit code is 1 if validation fails or a job cannot run,
and 2 for usage errors.
"""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ledgerline.commands import COMMANDS
from ledgerline.functions import parse_day
from ledgerline.history.table import BackdatedRunError, BrokenHistoryError
from ledgerline.plans.registry import QUERIES
from ledgerline.quality.results import ValidationError
from ledgerline.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerline").setLevel(logging.INFO)

    function = arguments.pop("function")
    save_to = arguments.pop("save_to", None)
    show_rows = arguments.pop("show_rows", None)
    try:
        result = function(build_session(), **arguments)
    except (
        ValidationError,
        BackdatedRunError,
        BrokenHistoryError,
        AnalysisException,
    ) as error:
        log.error("%s", error)
        return 1
    if save_to:
        result.write.parquet(save_to)
    elif show_rows:
        result.show(show_rows, truncate=60)
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerline", description="Purchase history and GMV on Spark."
    )
    command_subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        _add_subcommand(command_subparsers.add_parser, command)
    query_parser = command_subparsers.add_parser(
        "query", help="Run a ready-made query; `query --help` lists them."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for function in QUERIES.values():
        _add_subcommand(query_subparsers.add_parser, function)
    return parser


def _add_subcommand(
    add_parser: Callable[..., ArgumentParser], function: Callable
) -> None:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0]
    parser = add_parser(function.__name__, help=summary, description=description)
    parser.set_defaults(function=function)

    signature = inspect.signature(function)
    _spark, *parameters = signature.parameters.values()
    for parameter in parameters:
        argument_options = _get_argument_options(parameter.annotation)
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, **argument_options)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, **argument_options)
        else:
            parser.add_argument(flag, default=parameter.default, **argument_options)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
        parser.add_argument(
            "--show-rows", type=int, default=50, help="rows to print otherwise"
        )


def _get_argument_options(annotation) -> dict:
    """Return the `add_argument` keyword arguments for parsing a value of the annotated type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": parse_day if annotation is date else annotation}
