"""Command-line interface: `run` executes a configured workflow, and each job has its own subcommand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from enum import Enum
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from hangarcast import session, workflow
from hangarcast.domain import DEFAULT_TARGET, Target
from hangarcast.plans import (
    exploration,
    ingest,
    labels,
    matrix,
    models,
    monitoring,
    records,
    scoring,
    streams,
    training,
)
from hangarcast.settings import STAGE_SETTINGS, load_settings

PLAN_MODULES = (
    ingest,
    matrix,
    labels,
    exploration,
    models,
    training,
    records,
    scoring,
    monitoring,
    streams,
)

_DEFAULT_HELP = "default: %(default)s"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the plan modules whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose a job's keyword arguments as command-line options."""
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder of the fleet's Parquet tables")
    parser.add_argument(
        "--save-to",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "output":
            parser.add_argument(
                "--output",
                help="where the job keeps its tables; default: a new scratch folder",
            )
        elif name == "target":
            parser.add_argument(
                "--subsystem", default=DEFAULT_TARGET.subsystem, help=_DEFAULT_HELP
            )
            parser.add_argument(
                "--horizon-days",
                type=int,
                default=DEFAULT_TARGET.horizon_days,
                help=_DEFAULT_HELP,
            )
        else:
            is_list = get_origin(parameter.annotation) is Sequence
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=(
                    arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
                ),
                nargs="+" if is_list else None,
                choices=list(arg_type) if issubclass(arg_type, Enum) else None,
                default=parameter.default,
                help=_DEFAULT_HELP,
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hangarcast", description="Predictive maintenance on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    run_parser = subparsers.add_parser(
        "run", help="Prepare, train and classify as a settings file says."
    )
    run_parser.add_argument("settings", help="a TOML file")
    run_parser.add_argument(
        "--batch-id",
        default=argparse.SUPPRESS,
        help="the same id again resumes that run",
    )
    run_parser.add_argument(
        "--stages", nargs="+", choices=list(STAGE_SETTINGS), default=argparse.SUPPRESS
    )
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _get_spark_session() -> SparkSession:
    """Get or create the session. The master, memory and shared directory come from spark-submit or cluster defaults."""
    return (
        SparkSession.builder.appName("hangarcast")
        .config(map=session.OPTIONS)
        .getOrCreate()
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hangarcast").setLevel(logging.INFO)

    try:
        settings = (
            load_settings(options.pop("settings"), **options)
            if "settings" in options
            else None
        )
        if "subsystem" in options:
            options["target"] = Target(
                options.pop("subsystem"), options.pop("horizon_days")
            )
    except ValueError as error:
        parser.error(str(error))

    if settings is not None:
        workflow.run(_get_spark_session(), settings)
    else:
        _run_job(**options)


def _run_job(
    job: Callable[..., DataFrame], save_to: str | None, **job_kwargs: Any
) -> None:
    result = job(_get_spark_session(), **job_kwargs)
    if save_to is None:
        result.show(truncate=False)
    else:
        result.write.parquet(save_to)
