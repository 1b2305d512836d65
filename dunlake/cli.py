"""Command-line interface: run `python -m dunlake <job> <arguments>`, or the equivalent with `spark-submit`.

A job's required parameters become positional arguments, its optional parameters become options, and its docstring
becomes the help text. Callbacks (`on_*`) and keyword-only parameters are only available from Python.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dunlake.commands import COMMANDS, COMMAND_GROUPS
from dunlake.session import build_session

PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("job")]
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dunlake").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output:
        result.write.parquet(output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dunlake",
        description="Jobs of a debt-collection lake on Apache Spark.",
        epilog=_format_command_overview(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="job", required=True, help="one of the jobs below"
    )
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=parser.formatter_class,
        )
        _add_arguments(subparser, job)
    return parser


def _format_command_overview() -> str:
    lines = []
    for section, jobs in COMMAND_GROUPS.items():
        lines += [
            "",
            f"{section}:",
            *[
                f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ],
        ]
    return "\n".join(lines)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job, eval_str=True)
    _session, *parameters = signature.parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, **_argparse_options(parameter.annotation)
            )
        elif (
            not parameter.name.startswith("on_")
            and parameter.kind is not parameter.KEYWORD_ONLY
        ):
            flag = f"--{parameter.name.replace('_', '-')}"
            arg_options = _argparse_options(parameter.annotation)
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of previewing it",
        )


def _argparse_options(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation."""
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    value_type = next(
        (type_arg for type_arg in get_args(annotation) if type_arg is not NoneType),
        annotation,
    )
    if value_type is bool:
        return {"action": "store_true"}
    if value_type is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if value_type is timedelta:
        return {
            "type": lambda seconds: timedelta(seconds=float(seconds)),
            "metavar": "SECONDS",
        }
    return {"type": value_type}
