"""Command-line interface: python -m wastetrail JOB DATA_DIR [options]."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from wastetrail.configuration import read_configuration
from wastetrail.plans.rebuild import STAGES
from wastetrail.session import build_session
from wastetrail.warehouse.stores import JdbcStore

PACKAGES = (
    "plans",
    "sources",
    "harmonise",
    "standardise",
    "warehouse",
    "figures",
    "quality",
    "analytics",
    "streaming",
    "models",
)
PASSWORD_ENV_VAR = "WASTETRAIL_DB_PASSWORD"


def discover_jobs(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    jobs = {}
    for package in packages:
        module = import_module(f"wastetrail.{package}.jobs")
        for name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and name[0] != "_"
            ):
                jobs[name] = job
    return jobs


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Run the job specified on the command line, and preview or write its result."""
    options = vars(build_parser(packages).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wastetrail").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    url = options.pop("jdbc_url", None)
    user = options.pop("jdbc_user", None)
    if url:
        credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
        options["store"] = JdbcStore(
            spark, url, {k: v for k, v in credentials.items() if v}
        )
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def build_parser(packages: Sequence[str] = PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="wastetrail", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="folder with the input tables")
    subparser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparser.add_argument(
        "--result-dir", help="new folder for the result, else it is previewed"
    )
    if "output_dir" in parameters:
        subparser.add_argument(
            "--output-dir", help="workspace for the tables that the job publishes"
        )
    if "run_id" in parameters:
        subparser.add_argument(
            "--run-id", help="name of this run; repeat it to resume the run"
        )
    if "store" in parameters:
        subparser.add_argument(
            "--jdbc-url", help="load into this database instead of Parquet"
        )
        subparser.add_argument(
            "--jdbc-user", help=f"the password is read from {PASSWORD_ENV_VAR}"
        )
    if "configuration" in parameters:
        subparser.add_argument(
            "--configuration",
            type=read_configuration,
            default=argparse.SUPPRESS,
            help="TOML file of the layouts, unit factors and scores that differ from the defaults",
        )
    if "stages" in parameters:
        subparser.add_argument(
            "--stages", nargs="+", choices=STAGES, default=STAGES, help="run only these"
        )
    if "delivery_start" in parameters:
        subparser.add_argument(
            "--delivery-start",
            type=_instant,
            required=True,
            help="ISO date or time, in UTC",
        )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
