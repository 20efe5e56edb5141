"""Text and CSV writers, with readers that load their output back losslessly."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.functions.columns import evaluate_once
from tallyflow.functions.text import format_count, parse_count
from tallyflow.operators.schemas import Schema
from tallyflow.plans.workspace import materialize
from tallyflow.session import default_settings
from tallyflow.sources.text import Paths, scan_text, bulk_listing_settings

# Timestamp format used in run directory names.
RUN_STAMP_FORMAT = "%Y%m%d-%H%M%S"

# RFC 4180 with a header. Nothing is trimmed; null is an empty field and the empty string is "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_CSV_FILE = 2_000_000
_SUCCESS_MARKER = "_SUCCESS"
# Even a few rows can span many partition directories, so stop AQE from coalescing small write tasks.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}


def sink_text(lines_df: DataFrame, path: str) -> None:
    """Overwrite a directory with text files, writing one line per row of a single string column."""
    lines_df.write.mode("overwrite").text(path)


def sink_count_lines(counts_df: DataFrame, path: str) -> None:
    """Overwrite a directory with one ``key: count`` line per row of a (key, count) DataFrame."""
    sink_text(counts_df.select(format_count(*counts_df.columns)), path)


def read_count_lines(
    spark: SparkSession, paths: Paths, key_col: str = "word"
) -> DataFrame:
    """Read ``key: count`` lines back. A line without an integer count fails the job."""
    parsed_df = scan_text(spark, paths).select(
        evaluate_once(parse_count("body")).alias("line")
    )
    return parsed_df.select(F.col("line.key").alias(key_col), "line.count")


def _csv_writer(
    df: DataFrame, rows_per_file: int = _ROWS_PER_CSV_FILE
) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        **_CSV_DIALECT, maxRecordsPerFile=rows_per_file, partitionOverwriteMode="static"
    )


def sink_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a directory with CSV files, each with a header, optionally in ``key=value`` partitions."""
    if not partition_by:
        _csv_writer(df).csv(path)
        return
    # Rebalancing produces one file per small partition and splits large partitions across tasks.
    with default_settings(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
        _csv_writer(df.hint("rebalance", *partition_by)).partitionBy(*partition_by).csv(
            path
        )


def sink_csv_single(report_df: DataFrame, path: str) -> None:
    """Overwrite a directory with exactly one CSV file. A single task writes it, so use this only for reports.

    Uses ``repartition`` rather than ``coalesce`` to preserve upstream parallelism.
    """
    _csv_writer(report_df.repartition(1), rows_per_file=0).csv(path)


def read_csv_output(
    spark: SparkSession, path: str, schema: Schema, *, line_breaks: bool = False
) -> DataFrame:
    """Read CSV sink output with an explicit schema, preserving values exactly as written.

    Set ``line_breaks`` if values may span multiple lines.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT,
        multiLine=line_breaks,
        # Spark parses nullValue as null even when quoted, so use a sentinel that matches no real value.
        nullValue=uuid4().hex,
        # This defaults to the NUL character, which would then be dropped when adjacent to a quote.
        charToEscapeQuoteEscaping='"',
    )
    with bulk_listing_settings(spark):
        return reader.csv(path)


def replace_csv_partitions(
    df: DataFrame, root: str, partition_col: str, partition_values: Iterable
) -> None:
    """Overwrite the partitions for the given values in one pass, leaving other partitions unchanged.

    A value with no rows gets a header-only partition. Each completed partition gets a success
    marker, which :func:`list_completed_partitions` checks for.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.collect_set(partition_col).alias("values"))
    writer = _csv_writer(observed_df).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).csv(root)
    for value in partition_values:
        partition_dir = f"{root}/{partition_col}={value}"
        if value not in observation.get["values"]:
            sink_csv(df.drop(partition_col).limit(0), partition_dir)
        storage.write_text_file(df.sparkSession, f"{partition_dir}/{_SUCCESS_MARKER}")


def list_completed_partitions(
    spark: SparkSession, root: str, partition_col: str
) -> list[str]:
    """Return the partition values, as strings, whose directories contain a success marker."""
    return [
        dir_name.removeprefix(f"{partition_col}=")
        for dir_name in storage.list_subfolders(spark, root)
        if dir_name.startswith(f"{partition_col}=")
        and storage.exists(spark, f"{root}/{dir_name}/{_SUCCESS_MARKER}")
    ]


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def format_run_stamp(run_time: datetime) -> str:
    """Format a run timestamp in UTC for use in the run's directory name."""
    return as_utc(run_time).strftime(RUN_STAMP_FORMAT)


def sink_run_snapshot(df: DataFrame, root: str, run_time: datetime) -> None:
    """Write a run's result as CSV to ``root/run=STAMP``. A retry overwrites only that directory."""
    sink_csv(df, f"{root}/run={format_run_stamp(run_time)}")


def sink_fanout(df: DataFrame, *sinks: Callable[[DataFrame], None]) -> None:
    """Materialize a DataFrame once and pass the same rows to each sink, in order."""
    materialized_df = materialize(df, "fanout")
    for sink in sinks:
        sink(materialized_df)
