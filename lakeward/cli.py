"""Command-line interface: ``python -m lakeward load | run | watch | stale | jobs``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from lakeward import plans, streaming
from lakeward.plans.load import LoadSettings, load_and_report
from lakeward.session import build_session
from lakeward.sinks.lake import write_dataset
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.broker import decode_messages
from lakeward.sources.configured import open_stream
from lakeward.streaming.sinks import write_to_console

MAX_DISPLAY_ROWS = 20
MAX_COLUMN_WIDTH = 40


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``plans`` and ``streaming`` whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_api = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_api and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def read_settings(path: str) -> dict[str, Any]:
    """Read a JSON settings file, expanding ``${NAME}`` in strings from environment variables (e.g. secrets)."""

    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise ValueError(f"{path} needs the environment variable {match[1]}")
        return json.dumps(os.environ[match[1]])[1:-1]

    return json.loads(
        re.sub(r"\$\{(\w+)\}", resolve_env_var, Path(path).read_text(encoding="utf-8"))
    )


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeward", description="Ingest, protect, validate and store data."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_assignment,
        action="append",
        default=[],
        help="Spark setting NAME=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that 'run' knows")
    commands.add_parser("load", help="run the main load").add_argument(
        "settings", help="JSON file"
    )
    commands.add_parser(
        "watch", help="print a load's stream until stopped"
    ).add_argument("settings", help="JSON file")
    commands.add_parser(
        "stale", help="list a lake table's folders of superseded rows"
    ).add_argument("path")
    run_parser = commands.add_parser("run", help="run one job on a folder of tables")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "arguments",
        type=_assignment,
        nargs="*",
        help="the job's own NAME=VALUE, such as lake_dir=...",
    )
    run_parser.add_argument(
        "--output",
        help="write the whole result here as Parquet instead of showing its first rows",
    )
    return parser


def _parse_job_arguments(
    job: Callable[..., DataFrame], raw_arguments: Sequence[tuple[str, str]]
) -> dict[str, Any]:
    """Build a job's keyword arguments, parsing each value as JSON unless its default is a string or ``None``."""
    parameters = inspect.signature(job).parameters
    arguments = {}
    for name, text in raw_arguments:
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} takes {list(parameters)[2:]}, not {name!r}"
            )
        arguments[name] = (
            text
            if isinstance(parameters[name].default, str | None)
            else json.loads(text)
        )
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("lakeward").setLevel(logging.INFO)

    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    try:
        if options.command == "run":
            job = discover_jobs().get(options.job)
            if job is None:
                raise ValueError(
                    f"No job is named {options.job!r}; see 'lakeward jobs'"
                )
            arguments = _parse_job_arguments(job, options.arguments)
        elif options.command != "stale":
            settings = LoadSettings(**read_settings(options.settings))
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    uses_delta = options.command == "load" and settings.table_format == "delta"
    spark = build_session(options.master, dict(options.conf), delta=uses_delta)
    if options.command == "load":
        load_and_report(spark, settings).show()
    elif options.command == "stale":
        for path in SnapshotTable(spark, options.path).stale_paths():
            print(path)
    elif options.command == "watch":
        write_to_console(
            decode_messages(open_stream(spark, settings.stream_source))
        ).start().awaitTermination()
    elif options.output:
        write_dataset(
            job(spark, options.data_dir, **arguments), options.output, mode="error"
        )
    else:
        job(spark, options.data_dir, **arguments).show(
            MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH
        )
