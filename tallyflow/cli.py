"""Command-line interface: ``python -m tallyflow JOB --option value ...``.

Each ``run_*`` and ``start_*`` function in the job modules becomes a subcommand. Options are generated
from the function signature, which keeps the CLI in sync with the jobs.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.plans.workspace import release_workspace
from tallyflow.session import get_session
from tallyflow.sources.text import scan_text_recursive
from tallyflow.streaming.replay import replay_messages
from tallyflow.streaming.sinks import StreamRun
from tallyflow.streaming.sources import stream_messages, stream_rows

JOB_MODULES = (
    "words.jobs",
    "words.daily",
    "words.files",
    "words.estimates",
    "users.jobs",
    "users.loading",
    "users.history",
    "users.audits",
    "users.export",
    "learning.genres",
    "sources.named_files",
    "sinks.compaction",
    "sinks.data_source",
    "sinks.merge",
    "streaming.jobs",
    "streaming.file_arrivals",
    "streaming.professions",
)
QUERY_PACKAGES = (
    "words",
    "users",
    "events",
    "streaming",
    "learning",
    "sources",
    "sinks",
    "operators",
    "functions",
)

# Maps each streaming parameter to the lake table that defines the schema of its input files.
_STREAM_SCHEMA_NAMES = {
    "messages": "topic_messages",
    "events": "file_events",
    "user_lines": "user_lines",
}
_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}
_INPUT_HELP = (
    "a Parquet path, table:NAME, or text:FOLDER for the lines of a tree of files"
)
_STREAM_HELP = "a folder in which Parquet files arrive"
_BACKFILL_HELP = "take the messages as an archive: replay them in order of delivery and close all windows"


def _get_public_functions(module_name: str) -> dict[str, Callable]:
    module = import_module(f"tallyflow.{module_name}")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_lake_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the lake query functions, keyed by name."""
    return {
        n: f
        for package in QUERY_PACKAGES
        for n, f in _get_public_functions(f"{package}.queries").items()
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a lake query and write the result as Parquet, overwriting the output directory."""
    discover_lake_queries()[name](spark, data_dir).write.mode("overwrite").parquet(
        output
    )


def discover_commands() -> dict[str, Callable]:
    """Return the jobs keyed by command name, e.g. ``name-counts`` for ``run_name_counts``."""
    functions = {
        n: f for module in JOB_MODULES for n, f in _get_public_functions(module).items()
    }
    return {
        name.removeprefix("run_")
        .replace("start_", "stream_")
        .replace("_", "-"): function
        for name, function in {**functions, "run_query": run_query}.items()
        if name.startswith(("run_", "start_"))
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _is_streaming_job(job: Callable) -> bool:
    return job.__name__.startswith("start_")


def _is_stream_parameter(job: Callable, parameter: inspect.Parameter) -> bool:
    return _is_streaming_job(job) and parameter.name in _STREAM_SCHEMA_NAMES


def _add_option(
    parser: argparse.ArgumentParser, job: Callable, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    option_kwargs = {"required": True} if required else {"default": parameter.default}
    if annotation is StreamRun:
        parser.add_argument(
            "--checkpoint", required=True, help="where the job keeps its progress"
        )
        if "messages" in inspect.signature(job).parameters:
            parser.add_argument("--backfill", action="store_true", help=_BACKFILL_HELP)
        parser.add_argument(
            "--interval", help="like '10 seconds'; without it, stop when caught up"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif annotation is DataFrame:
        help_text = (
            _STREAM_HELP if _is_stream_parameter(job, parameter) else _INPUT_HELP
        )
        parser.add_argument(flag, help=help_text, **option_kwargs)
    elif get_origin(annotation) is list:
        parser.add_argument(
            flag,
            nargs="+",
            type=_PARSERS.get(get_args(annotation)[0], str),
            **option_kwargs,
        )
    elif job is run_query and parameter.name == "name":
        parser.add_argument(
            flag, choices=list(discover_lake_queries()), metavar="NAME", **option_kwargs
        )
        parser.epilog = "\n".join(
            f"{name}: {_get_docstring_summary(query)}"
            for name, query in discover_lake_queries().items()
        )
    elif annotation is not SparkSession:
        parser.add_argument(
            flag,
            type=_PARSERS.get(get_origin(annotation) or annotation, str),
            **option_kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyflow", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_commands().items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, backfill=False)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, job, parameter)
    return parser


def _read_input(spark: SparkSession, location: str) -> DataFrame:
    source_type, _, name = location.partition(":")
    if source_type == "table":
        return spark.table(name)
    if source_type == "text":
        lines_df = scan_text_recursive(spark, name)
        return lines_df.withColumn("line_no", lines_df["byte_offset"])
    return spark.read.parquet(location)


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is StreamRun:
        return StreamRun(args.checkpoint, args.interval)
    value = getattr(args, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    if args.backfill or not _is_stream_parameter(args.job, parameter):
        return _read_input(spark, value)
    if parameter.name == "messages" and value.startswith("{"):
        return stream_messages(spark, **json.loads(value))
    return stream_rows(spark, value, _STREAM_SCHEMA_NAMES[parameter.name])


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, polling round-robin so a failure in any of them is raised."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job to completion and show its report if it returns one."""
    job = args.job
    job_kwargs = {
        name: _resolve_argument(spark, args, p)
        for name, p in inspect.signature(job).parameters.items()
    }
    if args.backfill:
        replay_messages(
            job_kwargs["messages"],
            lambda stream, run: job(**job_kwargs | {"messages": stream, "run": run}),
            progress=args.checkpoint,
        )
    elif _is_streaming_job(job):
        _await_all(job(**job_kwargs))
    elif isinstance(report := job(**job_kwargs), DataFrame):
        report.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job and remove its intermediate files."""
    args = build_parser().parse_args(argv)
    spark = get_session(f"tallyflow {args.job.__name__}")
    try:
        execute(spark, args)
    finally:
        release_workspace(spark)
        spark.stop()
