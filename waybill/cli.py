"""Command-line interface: ``python -m waybill JOB SOURCE_DIR [--warehouse DIR] [options]``.

Each job's keyword options become flags, so ``limit_delete_rate(..., limit=3)`` is ``--limit 3``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal, InvalidOperation
from itertools import chain
from pathlib import Path
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from waybill import plans, streaming
from waybill.errors import JobError
from waybill.functions.periods import Period
from waybill.operators.mutation import Statement
from waybill.session import build_session

Job = Callable[..., DataFrame]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages."""
    modules = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return find_jobs_in_modules(
        *(importlib.import_module(module.name) for module in chain(*modules))
    )


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions whose first parameters are ``(spark, source_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5m``, ``2h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def amount(text: str) -> Decimal:
    """Parse an exact decimal number."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def key_file(path: str) -> bytes:
    """Read a key from a file to avoid exposing it on the command line."""
    try:
        return Path(path).read_bytes()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, value = text.split("=", 1)
    return name.strip(), value.strip()


class _StoreMapping(argparse.Action):
    def __call__(
        self, parser: Any, namespace: Any, values: Any, option_string: Any = None
    ) -> None:
        setattr(namespace, self.dest, dict(values))


# Parser and metavar for each option type that needs custom string conversion.
_ARGUMENT_PARSERS: dict[type, tuple[Callable[[str], Any], str]] = {
    Period: (Period.parse, "YYYY-MM|START/END"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DD[THH:MM]"),
    timedelta: (duration, "N{s,m,h,d}"),
    Decimal: (amount, "NUMBER"),
    bytes: (key_file, "FILE"),
    Statement: (Statement.from_json, "JSON"),
}


def _flag_settings(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` settings for an option of the given type."""
    origin = get_origin(type_hint)
    if origin is UnionType:
        return _flag_settings(get_args(type_hint)[0])
    if origin is Sequence:
        return {"nargs": "*", **_flag_settings(get_args(type_hint)[0])}
    if origin is Mapping:
        return {
            "nargs": "+",
            "type": assignment,
            "action": _StoreMapping,
            "metavar": "NAME=SQL",
        }
    if type_hint is bool:
        return {"action": "store_true"}
    converter, metavar = _ARGUMENT_PARSERS.get(type_hint, (type_hint, None))
    return {"type": converter, "metavar": metavar}


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    type_hints = get_type_hints(job)
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "source_dir", help="folder that holds each table as NAME.parquet"
    )
    if "warehouse_dir" in parameters:
        subparser.add_argument(
            "--warehouse",
            dest="warehouse_dir",
            required=parameters["warehouse_dir"].default is not None,
            help="folder of published tables; without it the job is a trial run",
        )
    subparser.add_argument(
        "--save", metavar="DIR", help="write the result to this new folder"
    )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            settings = _flag_settings(type_hints[name])
            if parameter.default is parameter.empty:
                settings |= {"required": True}
            else:
                settings |= {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
            subparser.add_argument(f"--{name.replace('_', '-')}", **settings)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="waybill", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, then show the first rows of its result or save the full result as Parquet."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("waybill")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        result = job(build_session(f"waybill {job.__name__}"), **options)
    except JobError as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    finally:
        logger.setLevel(previous_level)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=60)
