"""Queries that round-trip a lake table through each sink, each paired with SQL for the expected result."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.relational import union_tagged
from tallyflow.plans.workspace import scratch_folder, scratch_table
from tallyflow.sinks import data_source, files, tables
from tallyflow.sources.lake import SCHEMAS, load
from tallyflow.sources.text import scan_text

LISTING_RUNS = (
    datetime(2022, 3, 7, tzinfo=timezone.utc),
    datetime(2022, 3, 11, tzinfo=timezone.utc),
)


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all text lines through text files."""
    path = scratch_folder(spark, "text")
    files.sink_text(load(spark, data_dir, "text_lines").select("body"), path)
    return scan_text(spark, path)


SINK_TEXT_SQL = "SELECT body FROM text_lines"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all users through CSV files."""
    path = scratch_folder(spark, "csv")
    files.sink_csv(load(spark, data_dir, "users"), path)
    return files.read_csv_output(spark, path, SCHEMAS["users"], line_breaks=True)


SINK_CSV_SQL = "SELECT * FROM users"


def sink_csv_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the file count per genre through a single CSV file."""
    path = scratch_folder(spark, "report")
    report_df = load(spark, data_dir, "text_files").groupBy("genre").count()
    files.sink_csv_single(report_df, path)
    return files.read_csv_output(spark, path, report_df.schema, line_breaks=True)


SINK_CSV_SINGLE_SQL = "SELECT genre, count(*) AS count FROM text_files GROUP BY genre"


def sink_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cities to a table, overwrite its data and schema with users, and read it back."""
    table = scratch_table(spark, "replaced")
    for source_table in ("cities", "users"):
        tables.sink_table_overwrite(load(spark, data_dir, source_table), table)
    return spark.table(table)


SINK_TABLE_OVERWRITE_SQL = "SELECT * FROM users"


def sink_table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and load a table with cities twice. The result contains each row once."""
    table = scratch_table(spark, "reloaded")
    for _ in range(2):
        tables.sink_table_truncate(
            load(spark, data_dir, "cities"), table, SCHEMAS["cities"]
        )
    return spark.table(table)


SINK_TABLE_TRUNCATE_SQL = "SELECT * FROM cities"


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cities to a table twice. The result contains each row twice."""
    table = scratch_table(spark, "appended")
    for _ in range(2):
        tables.sink_table_append(
            load(spark, data_dir, "cities"), table, SCHEMAS["cities"]
        )
    return spark.table(table)


SINK_TABLE_APPEND_SQL = "SELECT * FROM cities UNION ALL SELECT * FROM cities"


def sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line count per file to both a text sink and a table, and join the two outputs."""
    path = scratch_folder(spark, "line_counts")
    table = scratch_table(spark, "line_counts")
    files.sink_fanout(
        load(spark, data_dir, "text_lines").groupBy("file_path").count(),
        lambda df: files.sink_count_lines(df, path),
        lambda df: tables.sink_table_overwrite(df, table),
    )
    text_counts_df = files.read_count_lines(spark, path).toDF("file_path", "in_text")
    return text_counts_df.join(
        spark.table(table).toDF("file_path", "in_table"), "file_path", "full"
    )


SINK_FANOUT_SQL = """
    SELECT file_path, count(*) AS in_text, count(*) AS in_table FROM text_lines GROUP BY file_path"""


def sink_run_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the file listing as of two run times, one directory per run, and read both back."""
    root = scratch_folder(spark, "listings")
    listing_df = load(spark, data_dir, "text_files")
    for run_time in LISTING_RUNS:
        snapshot_df = listing_df.filter(F.col("created_at") < run_time).select(
            "file_path"
        )
        files.sink_run_snapshot(snapshot_df, root, run_time)
    return files.read_csv_output(
        spark, root, "file_path string, run string", line_breaks=True
    )


SINK_RUN_SNAPSHOT_SQL = """
    SELECT file_path, strftime(run_time, '%Y%m%d-%H%M%S') AS run
    FROM text_files JOIN unnest([TIMESTAMP '2022-03-07', TIMESTAMP '2022-03-11']) r(run_time)
        ON timezone('UTC', created_at) < run_time"""


def sink_data_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all users twice to ORC in replace mode and twice to JSON in append mode, and union the outputs."""
    users_df = load(spark, data_dir, "users")
    outputs = {}
    targets = {
        "replaced": ("orc", {}, "replace"),
        "appended": ("json", {"compression": "gzip"}, "append"),
    }
    for target, (source, options, mode) in targets.items():
        options = options | {"path": scratch_folder(spark, target)}
        for _ in range(2):
            data_source.sink_data_source(users_df, source, options, mode)
        outputs[target] = spark.read.load(options["path"], source, users_df.schema)
    return union_tagged(outputs, "target").select("target", *users_df.columns)


SINK_DATA_SOURCE_SQL = (
    "SELECT unnest(['replaced', 'appended', 'appended']) AS target, * FROM users"
)
