"""Streaming word counts for incoming text files. Each micro-batch reads only the files it references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow import storage
from tallyflow.events.notifications import (
    notification_file_path,
    filter_valid_notifications,
    decode_file_events,
)
from tallyflow.functions.paths import encode_partition_value
from tallyflow.functions.text import format_count
from tallyflow.functions.tokenizers import tokens_word
from tallyflow.operators.joins import join_lookup
from tallyflow.plans.workspace import materialize
from tallyflow.session import scoped_settings
from tallyflow.sinks.folders import read_text_folders, sink_text_folders
from tallyflow.sources.named_files import read_lines_from_folder, read_lines_from_table
from tallyflow.sources.store import resolve_executor_path
from tallyflow.sources.text import bulk_listing_settings
from tallyflow.streaming.sinks import (
    BatchTable,
    StreamRun,
    stream_sink_batches,
    stream_sink_transformed,
)
from tallyflow.streaming.sources import stream_text_files
from tallyflow.words.counts import count_words
from tallyflow.words.per_file import aggregate_per_file

RUN_LOG_SCHEMA = "message_id bigint, file_path string, status string, words bigint, distinct_words bigint"
_FOLDER_NAMES_AS_TEXT = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def _format_count_lines(counts: DataFrame) -> DataFrame:
    return counts.select("file_path", format_count("word", "count").alias("line"))


def _build_word_count_lines(lines: DataFrame) -> DataFrame:
    return _format_count_lines(count_words(lines, "file_path")).sortWithinPartitions(
        "file_path"
    )


def _read_file_lines(
    files: DataFrame, store: str, *, stored: bool = False, join_small: bool = False
) -> DataFrame:
    store_type, _, table = store.partition(":")
    if store_type == "table":
        lines = read_lines_from_table(files, table, stored=stored)
        return lines.withColumn("whole", F.lit(False)) if join_small else lines
    lines = read_lines_from_folder(files, store, join_small=join_small)
    return materialize(lines, "lines") if stored else lines


def _compute_file_word_stats(lines: DataFrame) -> DataFrame:
    """Compute ``words`` and ``distinct_words`` per file. Single-row (``whole``) files need no shuffle."""
    tokenized = lines.withColumn("tokens", tokens_word("body"))
    whole_file_stats = tokenized.filter("whole").select(
        "file_path",
        F.size("tokens").alias("words"),
        F.size(F.array_distinct("tokens")).alias("distinct_words"),
    )
    words = tokenized.filter("NOT whole").select(
        "file_path", F.explode_outer("tokens").alias("word")
    )
    counts = words.groupBy("file_path", "word").agg(F.count("word").alias("count"))
    agg_stats = counts.groupBy("file_path").agg(
        F.sum("count").alias("words"), F.count("word").alias("distinct_words")
    )
    return agg_stats.unionByName(whole_file_stats)


def start_file_arrivals(
    events: DataFrame, table: str, run: StreamRun, store: str, output: str
) -> list[StreamingQuery]:
    """Write word counts for each file referenced by a notification, one output folder per file.

    ``store`` is the root folder of the storage buckets, or ``table:NAME`` for a table of lines. A file's
    'word: count' lines overwrite ``output/source=FILE``, so duplicate notifications are idempotent.
    ``table`` records the file paths, and invalid notifications are quarantined in ``TABLE_rejects``.
    """
    spark = events.sparkSession
    files_table = BatchTable(spark, table, "file_path string", run)
    rejects_table = BatchTable(
        spark, f"{table}_rejects", f"{events.schema.toDDL()}, error string", run
    )
    storage.make_folder(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = materialize(batch_df, "notifications")
        rejects_table.write(
            decoded.filter("error IS NOT NULL").select(*events.columns, "error"),
            batch_id,
        )
        files_table.write(
            filter_valid_notifications(decoded).select("file_path").distinct(), batch_id
        )
        lines = _read_file_lines(files_table.rows_of(batch_id), store, stored=True)
        run_file_results_export(
            _format_count_lines(aggregate_per_file(lines, count_words, stored=False)),
            output,
        )

    return [stream_sink_batches(decode_file_events(events), process_batch, run)]


def read_file_results(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Read every ``line`` written by :func:`start_file_arrivals`, with its original ``file_path``."""
    spark.catalog.refreshTable(table)
    if executor_path := resolve_executor_path(spark, output):
        return read_text_folders(
            spark.table(table).select("file_path"), executor_path, "source"
        )
    with bulk_listing_settings(spark), scoped_settings(spark, _FOLDER_NAMES_AS_TEXT):
        lines = spark.read.text(output)
    if "source" not in lines.columns:
        return spark.createDataFrame([], "file_path string, line string")
    path_lookup = spark.table(table).select(
        encode_partition_value("file_path").alias("source"), "file_path"
    )
    joined = join_lookup(
        lines, path_lookup.filter("source != file_path").distinct(), "source", "left"
    )
    return joined.select(
        F.coalesce("file_path", "source").alias("file_path"),
        F.col("value").alias("line"),
    )


def start_file_run_log(
    events: DataFrame, table: str, run: StreamRun, store: str
) -> list[StreamingQuery]:
    """Count the words in each notification's file and append the outcome to a log table.

    The ``status`` is ``counted``, ``missing`` or ``invalid``. Notifications are deduplicated by
    ``message_id``. Missing files and invalid messages do not fail the stream.
    """
    log_table = BatchTable(events.sparkSession, table, RUN_LOG_SCHEMA, run)

    def log_runs(batch_df: DataFrame, batch_id: int) -> None:
        notifications = materialize(batch_df, "notifications")
        file_stats = _compute_file_word_stats(
            _read_file_lines(notifications, store, join_small=True)
        )
        status = (
            F.when(F.isnull("file_path"), "invalid")
            .when(F.isnull("words"), "missing")
            .otherwise("counted")
        )
        runs = join_lookup(
            notifications, materialize(file_stats, "figures"), "file_path", "left"
        )
        log_table.write(
            runs.select(
                "message_id",
                "file_path",
                status.alias("status"),
                "words",
                "distinct_words",
            ),
            batch_id,
        )

    file_events = decode_file_events(events).select(
        "message_id", notification_file_path()
    )
    return [
        stream_sink_batches(file_events.dropDuplicates(["message_id"]), log_runs, run)
    ]


def start_folder_watch(
    spark: SparkSession, folder: str, table: str, run: StreamRun
) -> list[StreamingQuery]:
    """Watch a folder and append each new file's path and 'word: count' lines to a table."""
    return [
        stream_sink_transformed(
            stream_text_files(spark, folder), _build_word_count_lines, table, run
        )
    ]


def run_file_results_export(results: DataFrame, output: str) -> None:
    """Write results as 'word: count' text, with one ``source=FILE`` partition per input file.

    Only the partitions present in ``results`` are overwritten.
    """
    sink_text_folders(results.select("file_path", "line"), output, "source")
