"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries.

A job's positional parameters become positional arguments and its keyword-only parameters become
options. The exit code is 0 on success, 1 when a comparison finds a difference, and 2 on failure.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
import traceback
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyloom import jobs, plans
from keyloom.errors import KeyloomError
from keyloom.jobs.history import audit_history, client_requests, operation_stats
from keyloom.session import build_session
from keyloom.sources.tables import write_table
from keyloom.streaming.running import RunningJob, run_until_stopped

# Jobs that return a single row of metrics for the CLI to print.
_REPORT_MODULES = (operation_stats, audit_history, client_requests)


def discover_public_functions(package: ModuleType) -> dict[str, Callable]:
    """Return the public functions in a module or package that take ``spark``, keyed by name."""
    submodules = pkgutil.iter_modules(
        getattr(package, "__path__", []), f"{package.__name__}."
    )
    modules = [
        package,
        *(importlib.import_module(module.name) for module in submodules),
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def query(spark: SparkSession, plan: Callable, data_dir: str, output: str) -> None:
    """Run a predefined query on a directory of the standard tables and write the result."""
    write_table(plan(spark, data_dir), output)


def build_parser(
    jobs: ModuleType = jobs, plans: ModuleType = plans
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting for the job's session; may be repeated",
    )
    job_subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_public_functions(jobs).items():
        subparser = job_subparsers.add_parser(
            name.replace("_", "-"), **_get_help_kwargs(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(subparser, parameter)

    query_parser = job_subparsers.add_parser("query", **_get_help_kwargs(query))
    query_parser.set_defaults(job=query)
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in discover_public_functions(plans).items():
        subparser = query_subparsers.add_parser(name, **_get_help_kwargs(function))
        subparser.set_defaults(plan=function)
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    arguments = vars((parser or build_parser()).parse_args(argv))
    job = arguments.pop("job")
    conf = dict(arguments.pop("conf"))
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"keyloom {job.__name__}", conf
        )
        return _finalize_job(job, job(spark, **arguments))
    except (KeyloomError, ValueError) as error:
        print(f"keyloom: {error}", file=sys.stderr)
    except Exception:
        # An uncaught exception would exit with code 1, which is reserved for "differ".
        traceback.print_exc()
    return 2


def _finalize_job(job: Callable, result: object) -> int:
    if isinstance(result, bool):
        print("match" if result else "differ")
        return 0 if result else 1
    if isinstance(result, StreamingQuery | RunningJob):
        run_until_stopped(result)
    elif job in _REPORT_MODULES:
        for name, value in result.first().asDict().items():
            print(f"{name}: {value}")
    return 0


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    summary = inspect.getdoc(function).splitlines()[0]
    return {"help": summary, "description": summary}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = _PARSERS.get(parameter.annotation, str)
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name, type=arg_type)
    elif parameter.annotation is bool:
        subparser.add_argument(option, action="store_true")
    else:
        subparser.add_argument(option, type=arg_type, default=parameter.default)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    datetime: _instant,
    datetime | None: _instant,
}
