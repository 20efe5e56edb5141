"""Streaming jobs that consume messages, each maintaining one result table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.decoding import is_invalid_utf8
from tallyflow.plans.sizing import estimate_partition_count
from tallyflow.plans.workspace import materialize_bucketed
from tallyflow.session import scoped_settings
from tallyflow.sinks.merge import (
    MergeSpec,
    changes_table_name,
    ensure_merged_table,
    merge_into,
)
from tallyflow.streaming import word_windows
from tallyflow.streaming.sinks import (
    StreamRun,
    claim_table,
    stream_sink_batches,
    stream_sink_transformed,
    stream_sink_table,
)
from tallyflow.streaming.topic_health import topic_health
from tallyflow.streaming.windows import NO_DELAY
from tallyflow.words.occurrences import explode_word_frequencies

RUNNING_TOTALS = MergeSpec(
    "word string, count bigint, deliveries bigint, first_published timestamp, last_published timestamp",
    ["word"],
    {
        "count": "sum(count)",
        "deliveries": "sum(deliveries)",
        "first_published": "min(first_published)",
        "last_published": "max(last_published)",
    },
)

# With a single stateful operator, Spark can drop late rows using the current watermark, not the previous one.
_SINGLE_STATEFUL_OPERATOR_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}
# Merge sessions within each partition before the shuffle to avoid skew from frequent words.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_wordcount(
    messages: DataFrame,
    table: str,
    run: StreamRun,
    delay: str,
    rejects_table: str | None = None,
) -> list[StreamingQuery]:
    """Append each 30-second window's word counts to a table exactly once, when the window closes.

    Messages with invalid UTF-8 are quarantined in ``rejects_table`` (default: ``TABLE_rejects``).
    """
    counts = word_windows.word_counts(messages, delay)
    rejects = messages.filter(is_invalid_utf8("payload"))
    with scoped_settings(messages.sparkSession, _SINGLE_STATEFUL_OPERATOR_SETTINGS):
        return [
            stream_sink_table(counts, table, run.part("counts")),
            stream_sink_table(
                rejects, rejects_table or f"{table}_rejects", run.part("rejects")
            ),
        ]


def start_wordcount_once(
    messages: DataFrame, table: str, run: StreamRun, delay: str
) -> list[StreamingQuery]:
    """Append windowed word counts after deduplicating redelivered messages."""
    return [
        stream_sink_table(
            word_windows.deduplicated_word_counts(messages, delay), table, run
        )
    ]


def start_sliding_counts(
    messages: DataFrame, table: str, run: StreamRun, delay: str
) -> list[StreamingQuery]:
    """Append counts of repeated words over a two-minute window that slides every 30 seconds."""
    return [stream_sink_table(word_windows.sliding_counts(messages, delay), table, run)]


def start_window_top_words(
    messages: DataFrame, table: str, run: StreamRun, delay: str
) -> list[StreamingQuery]:
    """Append the five most frequent words in each 30-second window."""
    counts = word_windows.word_counts(messages, delay)
    return [
        stream_sink_transformed(counts, word_windows.rank_closed_windows, table, run)
    ]


def start_trending_words(
    messages: DataFrame, table: str, run: StreamRun, delay: str
) -> list[StreamingQuery]:
    """Append the words whose count spikes between consecutive 30-second windows."""
    return [stream_sink_table(word_windows.trending_words(messages, delay), table, run)]


def start_word_sessions(
    messages: DataFrame, table: str, run: StreamRun, delay: str
) -> list[StreamingQuery]:
    """Append the session windows for each word."""
    with scoped_settings(messages.sparkSession, _LOCAL_SESSION_MERGE_SETTINGS):
        return [
            stream_sink_table(word_windows.word_sessions(messages, delay), table, run)
        ]


def start_hourly_rollup(
    messages: DataFrame, table: str, run: StreamRun, delay: str
) -> list[StreamingQuery]:
    """Append hourly word counts with each word's peak 30-second window."""
    return [stream_sink_table(word_windows.hourly_rollup(messages, delay), table, run)]


def start_unknown_words(
    messages: DataFrame, table: str, run: StreamRun, delay: str, lines: DataFrame
) -> list[StreamingQuery]:
    """Append windowed counts of out-of-vocabulary words (those absent from ``lines``).

    The vocabulary is materialized once at startup and bucketed to avoid shuffling it in each micro-batch.
    """
    known_words = word_windows.build_vocabulary(lines)
    vocabulary = materialize_bucketed(
        known_words, ["word"], estimate_partition_count(lines), "vocabulary"
    )
    return [
        stream_sink_table(
            word_windows.unknown_words(messages, delay, vocabulary), table, run
        )
    ]


def start_window_vocabulary(
    messages: DataFrame, table: str, run: StreamRun, delay: str
) -> list[StreamingQuery]:
    """Append the approximate distinct word count for each 30-second window."""
    return [
        stream_sink_table(word_windows.window_vocabulary(messages, delay), table, run)
    ]


def start_topic_health(
    messages: DataFrame, table: str, run: StreamRun, delay: str = NO_DELAY
) -> list[StreamingQuery]:
    """Append volume, payload quality and lag metrics for each 30-second delivery-time window."""
    return [stream_sink_table(topic_health(messages, delay), table, run)]


def start_running_totals(
    messages: DataFrame, table: str, run: StreamRun
) -> list[StreamingQuery]:
    """Maintain a table of all-time word totals. Late messages are never dropped.

    State is kept in the table itself. Each micro-batch upserts only its own words, and retries are idempotent.
    """
    spark = messages.sparkSession
    ensure_merged_table(spark, table, RUNNING_TOTALS)
    claim_table(spark, changes_table_name(table), run)
    words = explode_word_frequencies(
        messages, word_windows.payload_words(), "publish_time"
    )
    changes = words.select(
        "word",
        F.col("occurrences").alias("count"),
        F.col("holders").alias("deliveries"),
        F.col("publish_time").alias("first_published"),
        F.col("publish_time").alias("last_published"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = (
            F.expr(expr).alias(name) for name, expr in RUNNING_TOTALS.aggregates.items()
        )
        merge_into(
            batch_df.groupBy("word").agg(*agg_exprs), table, RUNNING_TOTALS, batch_id
        )
        spark.catalog.refreshTable(changes_table_name(table))

    return [stream_sink_batches(changes, upsert_batch, run)]
