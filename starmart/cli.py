"""Command-line interface with one subcommand per job, exposing its parameters as arguments."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from starmart.jobs import discover_jobs
from starmart.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job selected on the command line, then save or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=False)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with subcommands and help text derived from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="starmart", description="Load and analyse a web shop's data with Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, rows to print"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    options = _ARGPARSE_OPTIONS_BY_TYPE[typing.get_origin(param_type) or param_type]
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **options
        )


def _parse_json_object(argument: str) -> dict:
    """Parse an inline JSON object or a JSON file. Files keep passwords out of the process list."""
    is_inline = argument.lstrip().startswith("{")
    return json.loads(argument if is_inline else Path(argument).read_text("utf-8"))


_ARGPARSE_OPTIONS_BY_TYPE: Mapping[type, Mapping[str, str | Callable]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    Sequence: {"nargs": "*"},
    Mapping: {"type": _parse_json_object, "metavar": "JSON_OR_FILE"},
}
