"""List the available jobs, run a job, or generate synthetic sample data."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gearpulse.functions.readings import DAMAGED, HEALTHY
from gearpulse.operators.generation import STUDY_ROWS, generate_readings
from gearpulse.plans import (
    datasets,
    evaluation,
    experiments,
    exploration,
    ingestion,
    live,
    maintenance,
    master_data,
    monitoring,
    scoring,
    training,
)
from gearpulse.session import build_session
from gearpulse.sources.tables import table_path

Job = Callable[..., DataFrame | None]

JOB_MODULES = (
    ingestion,
    master_data,
    datasets,
    exploration,
    training,
    experiments,
    evaluation,
    scoring,
    monitoring,
    maintenance,
    live,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``data_dir``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
        if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all condition-monitoring jobs, keyed by name."""
    return discover_jobs(*JOB_MODULES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in ``argv``."""
    run_command("gearpulse", __doc__, {"generate": generate} | get_all_jobs(), argv)


def run_command(
    program: str,
    description: str,
    jobs: dict[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Parse ``argv``, run the selected job, and show or save its result."""
    options = vars(_build_parser(program, description, jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    if options.pop("verbose"):
        logging.getLogger("gearpulse").setLevel(logging.INFO)
    job_name = options.pop("command")
    output_path = options.pop("save_to")
    result_df = jobs[job_name](build_session(f"{program} {job_name}"), **options)
    if result_df is None:
        return
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def generate(
    spark: SparkSession,
    data_dir: str,
    healthy_rows: int = STUDY_ROWS[HEALTHY],
    damaged_rows: int = STUDY_ROWS[DAMAGED],
) -> None:
    """Write synthetic readings to a new data directory."""
    for reading_type, n_rows in ((HEALTHY, healthy_rows), (DAMAGED, damaged_rows)):
        readings_df = generate_readings(spark.range(n_rows), reading_type)
        readings_df.write.parquet(
            table_path(data_dir, f"{reading_type.lower()}_readings")
        )


def _build_parser(
    program: str, description: str, jobs: dict[str, Job]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--verbose", action="store_true", help="log reports and written tables"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job).replace("``", "")
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("data_dir", help="the folder of tables")
        subparser.set_defaults(save_to=None)
        if job is not generate:
            subparser.add_argument(
                "--save-to", help="write the result to this new folder"
            )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option, inferring its type from the default: string, number, or tuple of numbers."""
    flag = "--" + name.replace("_", "-")
    if isinstance(default, tuple):
        parser.add_argument(flag, type=type(default[0]), nargs="+", default=default)
    else:
        parser.add_argument(
            flag, type=str if default is None else type(default), default=default
        )
