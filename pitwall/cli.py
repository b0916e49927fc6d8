"""Command-line interface: ``python -m pitwall <job> --data-dir ...``.

Each public job is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pitwall import plans, streaming
from pitwall.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

_OPTION_TYPES = {
    "int": {"type": int},
    "int | None": {
        "type": lambda value: None if value == "none" else int(value),
        "metavar": "NUMBER|none",
    },
    "float": {"type": float},
    "str": {},
    "str | None": {},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[int, str]": {"type": json.loads, "metavar": "JSON"},
}


def discover_jobs() -> Jobs:
    """Return the functions that the job modules export in ``__all__``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(
                {name: getattr(module, name) for name in getattr(module, "__all__", ())}
            )
    return jobs


def build_parser(available: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitwall", description="Run a job, and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
                **_OPTION_TYPES[parameter.annotation],
            )
        subparser.add_argument(
            "--save-to",
            help="write the result as a new Parquet table instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Run one of the ``available`` jobs, which default to the racing archive jobs."""
    options = vars(build_parser(available).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pitwall").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
