"""Run a job by name: ``foldwise <job> --data-dir <tables> [--output-dir <folder>] [--set name=value]``."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from foldwise import plans, streaming
from foldwise.checks import require_one_of
from foldwise.session import get_session

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose required parameters are exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        required = [
            p.name
            for p in inspect.signature(function).parameters.values()
            if p.default is p.empty
        ]
        if (
            function.__module__ == module.__name__
            and name[0] != "_"
            and required == ["spark", "data_dir"]
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_default_settings(job: Job) -> dict[str, Any]:
    """Return the optional parameters of a job with their defaults."""
    return {
        p.name: p.default
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    }


def apply_settings(
    current: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    """Return a copy of ``current`` with ``overrides`` applied. Dataclass settings are merged field by field."""
    updated = dict(current)
    for name, value in overrides.items():
        require_one_of("setting", name, current)
        if dataclasses.is_dataclass(current[name]):
            if not isinstance(value, Mapping):
                raise ValueError(
                    f"Set the fields of {name!r}, which are {list(vars(current[name]))}"
                )
            value = dataclasses.replace(
                current[name], **apply_settings(vars(current[name]), value)
            )
        updated[name] = value
    return updated


def apply_override(overrides: dict[str, Any], assignment: str) -> None:
    """Add ``a.b=value`` to the nested ``overrides``. The value is parsed as JSON, falling back to a string."""
    path, _, raw_value = assignment.partition("=")
    *parents, name = path.split(".")
    for parent in parents:
        overrides = overrides.setdefault(parent, {})
    try:
        overrides[name] = json.loads(raw_value)
    except json.JSONDecodeError:
        overrides[name] = raw_value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Run one job and show its first rows."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description, settings = inspect.getdoc(job), get_default_settings(job)
        help_lines = [
            f"  {setting} = {default!r}"
            for setting, default in settings.items()
            if setting != "output_dir"
        ]
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog="\n".join(["settings:", *help_lines]) if help_lines else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder that holds the input tables"
        )
        if "output_dir" in settings:
            command.add_argument(
                "--output-dir",
                help="where to write; by default a new folder on shared storage",
            )
        command.add_argument(
            "--settings", type=Path, metavar="FILE", help="a JSON file of settings"
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="one more setting",
        )
        command.add_argument(
            "--result",
            metavar="PATH",
            help="write the returned rows to this new Parquet folder",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    overrides = json.loads(args.settings.read_text()) if args.settings else {}
    for assignment in args.set:
        apply_override(overrides, assignment)
    if getattr(args, "output_dir", None):
        overrides["output_dir"] = args.output_dir
    try:
        settings = apply_settings(get_default_settings(job), overrides)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    result = job(get_session(args.master), args.data_dir, **settings)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()
