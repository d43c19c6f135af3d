"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans import (
    audits,
    checkins,
    end_to_end,
    evaluation,
    exports,
    loads,
    maps,
    pages,
    ratings,
    recommendations,
    scoring,
    serving,
    similarity,
    tuning,
    upserts,
    views,
)
from venuelens.schemas import SCHEMAS
from venuelens.session import build_session
from venuelens.sources.tables import Database
from venuelens.streaming import alerts, changes, ingest, monitors
from venuelens.streaming.feeds import DEFAULT_TRIGGER, Pace

_JOB_MODULES = (
    *(
        exports,
        loads,
        upserts,
        checkins,
        ratings,
        tuning,
        scoring,
        evaluation,
        similarity,
    ),
    *(
        recommendations,
        pages,
        serving,
        maps,
        audits,
        views,
        end_to_end,
        alerts,
        changes,
        ingest,
        monitors,
    ),
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters), None) == "spark"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    parser = _build_parser(modules)
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("venuelens").setLevel(logging.INFO)
    name = arguments.pop("job")
    spark_conf = dict(arguments.pop("conf"))
    try:
        _run_job(
            build_session(f"venuelens {name}", settings=spark_conf),
            discover_jobs(modules)[name],
            **arguments,
        )
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{name}: {error}\n")


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    save_to: str | None,
    show: int,
    **arguments,
) -> None:
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        arguments["pace"] = Pace(*[arguments.pop(field) for field in Pace._fields])
    if "grid" in parameters:
        arguments["grid"] = tuning.Grid(
            *[arguments.pop(field) for field in tuning.Grid._fields]
        )
    if "data_dir" in parameters:
        database = Database(spark, arguments["data_dir"])
        database.check_schemas(*[name for name in SCHEMAS if database.has(name)])
    result_df = job(spark, **arguments)
    if save_to:
        result_df.write.parquet(save_to)
    elif show:
        result_df.show(show, truncate=40)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("venuelens", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.split("\n\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the job's result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="or print N rows of it (default: 20)",
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_parameter(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    option = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty or name == "out_dir":
        parser.add_argument(name)
    elif default is DEFAULT_TRIGGER:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="default: all that have arrived",
        )
        parser.add_argument(
            "--interval",
            help="such as '1 minute', to keep running; default: catch up and stop",
        )
        _add_parameter(parser, "compact_every", DEFAULT_TRIGGER.compact_every)
    elif isinstance(default, tuning.Grid):
        for field, values in default._asdict().items():
            _add_parameter(parser, field, values)
    elif default is None:
        parser.add_argument(option)
    elif default is False:
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            option,
            type=type(default[0]),
            nargs="+",
            default=default,
            help=f"default: {default}",
        )
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )
