"""Command-line interface: ``python -m duebook <job> --data DIR``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from duebook.session import build_session
from duebook.sources.formats import FORMATS
from duebook.sources.published import publish

_AREAS = (
    "analytics",
    "drilldown",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)
_PACKAGES = tuple(f"duebook.{area}" for area in _AREAS)
_PREFIX = "run_"
_OPTION_TYPES = {date: date.fromisoformat, Decimal: Decimal, int: int, str: str}


def find_jobs(
    packages: Sequence[str] = _PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover the ``run_<job>`` entry points in the given packages, keyed by job name."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.startswith(_PREFIX)
                    and "data_dir" in inspect.signature(member).parameters
                ):
                    jobs[name.removeprefix(_PREFIX)] = member
    return dict(sorted(jobs.items()))


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI argument for each parameter after ``data_dir``, inferring types from defaults."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = date.today() if name == "as_of" else parameter.default
        if name == "output_dir":
            subparser.add_argument(
                "--output", dest=name, required=True, help="folder for its tables"
            )
        elif default is inspect.Parameter.empty:
            subparser.add_argument(name)
        elif default is None:
            subparser.add_argument(flag)
        elif default is False:
            subparser.add_argument(flag, action="store_true")
        elif isinstance(default, Mapping):
            default_text = json.dumps(dict(default))
            subparser.add_argument(
                flag, type=json.loads, default=default, help=f"default: {default_text}"
            )
        elif type(default) in _OPTION_TYPES:
            converter = _OPTION_TYPES[type(default)]
            subparser.add_argument(
                flag, type=converter, default=default, help=f"default: {default}"
            )
        else:
            converter = _OPTION_TYPES[type(default[0])]
            default_text = " ".join(map(str, default))
            subparser.add_argument(
                flag,
                nargs="*",
                type=converter,
                default=default,
                help=f"default: {default_text}",
            )


def build_parser(packages: Sequence[str] = _PACKAGES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the tables"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", help="store the result here, instead of showing it"
        )
        subparser.add_argument(
            "--format", choices=FORMATS, default="parquet", help="for --save"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _PACKAGES
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job, path, file_format = (options.pop(name) for name in ("job", "save", "format"))
    result = job(build_session(), **options)
    if path:
        publish(result, path, file_format)
    else:
        result.show(truncate=False)
