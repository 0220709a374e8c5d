"""Command-line interface. Exposes each public function in ``metrolag.plans`` as a job, with parameters as options."""

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from metrolag.plans import (
    arrivals,
    etl,
    features,
    forecasts,
    history,
    ingest,
    models,
    network,
    routes,
    streams,
    trips,
)
from metrolag.workspace import CHECKPOINT_SETTING, OUTPUT_SETTING

log = logging.getLogger(__name__)

Jobs = dict[str, Callable[..., DataFrame]]

# Default output directory when no path or shared directory is set. A temporary directory would lose the outputs.
LOCAL_OUTPUT = "metrolag-output"


def discover_jobs(*modules: types.ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    ingest,
    arrivals,
    etl,
    history,
    features,
    models,
    forecasts,
    network,
    routes,
    trips,
    streams,
)


def _get_job_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_job_parameters(target):
        param_type, nargs = parameter.annotation, None
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        if param_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
            continue
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if typing.get_origin(param_type) is list:
            param_type = typing.get_args(param_type)[0]
            nargs = "+"
        required = parameter.default is parameter.empty
        parser.add_argument(
            option,
            type=dt.date.fromisoformat if param_type is dt.date else param_type,
            nargs=nargs,
            required=required,
            default=None if required else parameter.default,
        )


def _build_kwargs(options: argparse.Namespace, target: Callable) -> dict:
    def resolve_value(parameter: inspect.Parameter) -> object:
        cls = parameter.annotation
        return (
            cls(**_build_kwargs(options, cls))
            if dataclasses.is_dataclass(cls)
            else getattr(options, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(target)
    }


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metrolag", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(job_parser, job)
        job_parser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def configure_persistent_output(spark: SparkSession) -> None:
    """Set a default output directory in local mode, so outputs without an explicit path persist after exit."""
    if not any(
        spark.conf.get(setting, None)
        for setting in (OUTPUT_SETTING, CHECKPOINT_SETTING)
    ):
        if spark.sparkContext.master.startswith("local"):
            spark.conf.set(OUTPUT_SETTING, str(Path(LOCAL_OUTPUT).absolute()))
            log.info(
                "Outputs without a location go to %s", spark.conf.get(OUTPUT_SETTING)
            )


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job. The master and all other Spark options come from ``spark-submit`` as usual."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("metrolag").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"metrolag {options.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    configure_persistent_output(spark)
    job = jobs[options.job]
    result = job(spark, **_build_kwargs(options, job))
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=False)
