"""Command-line interface: `python -m matchform --help`."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import studies
from matchform.plans import (
    audits,
    corrections,
    evaluation,
    features,
    files,
    models,
    preparation,
    profiles,
    streams,
)
from matchform.session import build_session
from matchform.sources.outputs import Outputs

_FOLDER_JOBS = {
    "model-table": studies.write_model_table,
    "explore": studies.explore,
    "smoke": studies.smoke_test,
    "export-cv": studies.export_cv_results,
    "diagnose": studies.diagnose,
    "forecast": studies.forecast_with_best,
}
_QUERY_MODULES = (
    files,
    features,
    audits,
    profiles,
    preparation,
    corrections,
    models,
    evaluation,
    streams,
)


def get_queries_by_name(
    modules: Sequence[ModuleType] = _QUERY_MODULES,
) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _run_folder_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.function(options.raw_folder, Outputs(spark, options.output))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.output is None:
        return options.function(spark, options.data_dir)
    writes_tables = "output_dir" in inspect.signature(options.function).parameters
    kwargs = {"output_dir": options.output} if writes_tables else {}
    result = options.function(spark, options.data_dir, **kwargs)
    return Outputs(spark, options.output).table("result", result)


def _build_parser(
    folder_jobs: Mapping[str, Callable], query_modules: Sequence[ModuleType]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchform", description="Pre-match features and outcome models, on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in folder_jobs.items():
        command = commands.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        command.add_argument("raw_folder", help="a folder of season CSV files")
        command.add_argument("output", help="the folder for the results")
        command.set_defaults(run=_run_folder_job, function=job)
    query_parser = commands.add_parser(
        "query", help="Run a named query on a folder of Parquet tables."
    )
    query_commands = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_queries_by_name(query_modules).items():
        command = query_commands.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--output", help="a folder for the result and any tables it writes"
        )
        command.set_defaults(run=_run_query, function=function)
    return parser


def main(
    argv: Sequence[str] | None = None,
    folder_jobs: Mapping[str, Callable] = _FOLDER_JOBS,
    query_modules: Sequence[ModuleType] = _QUERY_MODULES,
) -> None:
    options = _build_parser(folder_jobs, query_modules).parse_args(argv)
    try:
        result = options.run(build_session(), options)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        raise SystemExit(f"matchform: {exc}") from exc
    result.show(options.show, truncate=False)
