"""Streaming jobs replayed over the lake tables, each followed by reference SQL for its final result."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import sql_fragments as sql
from tallyflow.functions.text import parse_count
from tallyflow.functions.times import format_utc, utc_hour
from tallyflow.plans.workspace import scratch_folder, scratch_table
from tallyflow.sources.lake import load, load_text
from tallyflow.sources.named_files import run_lines_layout
from tallyflow.streaming import jobs, sinks, sources, windows, word_windows
from tallyflow.streaming.file_arrivals import read_file_results, start_file_arrivals
from tallyflow.streaming.professions import start_current_profession_counts
from tallyflow.streaming.replay import (
    assign_equal_width_batches,
    replay,
    replay_messages,
    compute_watermark_delay,
)
from tallyflow.users.records import extract_export_day


def _run_replay(
    messages: DataFrame, job: Callable, batch_key: Column | None = None, **job_kwargs
) -> DataFrame:
    """Replay all archived messages through a job and return its result table."""
    table = scratch_table(messages.sparkSession, "stream_result")
    replay_messages(
        messages, lambda stream, run: job(stream, table, run, **job_kwargs), batch_key
    )
    return _read_result_table(messages.sparkSession, table)


def _run_replay_without_late_data(
    spark: SparkSession, data_dir: str, job: Callable, **job_kwargs
) -> DataFrame:
    """Call :func:`_run_replay` with a watermark delay long enough that no message is late."""
    messages = load(spark, data_dir, "topic_messages")
    return _run_replay(
        messages, job, delay=compute_watermark_delay(messages), **job_kwargs
    )


def _make_append_job(transform: Callable[[DataFrame, str], DataFrame]) -> Callable:
    """Create a job that appends ``transform(messages, delay)`` to its table."""
    return lambda stream, table, run, delay: [
        sinks.stream_sink_table(transform(stream, delay), table, run)
    ]


def _read_result_table(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(sinks.BATCH_COLUMN)


def _window_counts_sql(messages: str) -> str:
    return f"""
        SELECT word, count(*) AS count, window_start, window_end
        FROM {sql.token_rows(sql.ASCII_TOKENS, messages)} GROUP BY ALL"""


def wordcount_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for each 30-second window."""
    return _run_replay_without_late_data(spark, data_dir, jobs.start_wordcount)


WORDCOUNT_STREAMING_SQL = _window_counts_sql(sql.MESSAGES)


def stream_late_data(
    spark: SparkSession, data_dir: str, delay: str = windows.NO_DELAY
) -> DataFrame:
    """Return windowed word counts from hourly micro-batches, dropping late messages."""
    delivery_hour = F.unix_seconds(utc_hour("delivered_at"))
    return _run_replay(
        load(spark, data_dir, "topic_messages"),
        jobs.start_wordcount,
        delivery_hour,
        delay=delay,
    )


STREAM_LATE_DATA_SQL = _window_counts_sql(f"""(
    FROM {sql.MESSAGES} QUALIFY window_end > coalesce(max(publish_time) OVER (
        ORDER BY epoch_us(delivered_at) // 3600000000
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity'))""")


def stream_wordcount_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windowed word counts after deduplicating redelivered messages."""
    return _run_replay_without_late_data(spark, data_dir, jobs.start_wordcount_once)


STREAM_WORDCOUNT_ONCE_SQL = _window_counts_sql(
    f"(SELECT DISTINCT * EXCLUDE (delivery, delivered_at) FROM {sql.MESSAGES})"
)


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of repeated words over a two-minute window that slides every 30 seconds."""
    return _run_replay_without_late_data(spark, data_dir, jobs.start_sliding_counts)


STREAM_SLIDING_COUNTS_SQL = f"""
    SELECT word, count(*) AS count, start AS window_start, start + INTERVAL 120 SECOND AS window_end
    FROM (SELECT word, window_start - to_seconds(unnest([0, 30, 60, 90])) AS start
        FROM {sql.MESSAGE_WORDS})
    GROUP BY word, start HAVING count(*) > 1"""


def stream_window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each window."""
    return _run_replay_without_late_data(spark, data_dir, jobs.start_window_top_words)


STREAM_WINDOW_TOP_WORDS_SQL = f"""
    SELECT window_start,
        (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word))::INT AS rank,
        word, count
    FROM ({WORDCOUNT_STREAMING_SQL}) QUALIFY rank <= 5"""


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose count spikes between consecutive windows."""
    return _run_replay_without_late_data(spark, data_dir, jobs.start_trending_words)


STREAM_TRENDING_WORDS_SQL = f"""
    WITH counts AS ({WORDCOUNT_STREAMING_SQL})
    SELECT c.window_start, c.word, c.count, coalesce(p.count, 0) AS previous_count
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.window_end = c.window_start
    WHERE c.count >= 5 AND c.count >= 3 * previous_count"""


def stream_word_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows for each word."""
    return _run_replay_without_late_data(spark, data_dir, jobs.start_word_sessions)


STREAM_WORD_SESSIONS_SQL = f"""
    SELECT word, min(publish_time) AS session_start, max(publish_time) AS last_seen, count(*) AS count
    FROM (
        SELECT *, count(*) FILTER (gap > 30000000)
            OVER (PARTITION BY word ORDER BY publish_time) AS session
        FROM (
            SELECT word, publish_time, epoch_us(publish_time)
                - epoch_us(lag(publish_time) OVER (PARTITION BY word ORDER BY publish_time)) AS gap
            FROM {sql.MESSAGE_WORDS}))
    GROUP BY word, session HAVING count(*) > 1"""


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly word counts with each word's peak window."""
    return _run_replay_without_late_data(spark, data_dir, jobs.start_hourly_rollup)


STREAM_HOURLY_ROLLUP_SQL = f"""
    SELECT {sql.time_bucket("window_start", 3600)} AS hour_start, word, sum(w.count)::BIGINT AS count,
        count(*) AS windows, max(w.count) AS peak_count,
        first(window_start ORDER BY w.count DESC, window_start) AS peak_start
    FROM ({WORDCOUNT_STREAMING_SQL}) w GROUP BY 1, 2"""


def stream_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windowed counts of words that are absent from the text corpus."""
    lines = load_text(spark, data_dir)
    return _run_replay_without_late_data(
        spark, data_dir, jobs.start_unknown_words, lines=lines
    )


STREAM_UNKNOWN_WORDS_SQL = f"""
    SELECT window_start, lower(word) AS word, count(*) AS count FROM {sql.MESSAGE_WORDS}
    WHERE lower(word) NOT IN (SELECT lower(word) FROM {sql.token_rows(sql.ASCII_TOKENS)})
    GROUP BY 1, 2"""


def stream_approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct word count for each window."""
    return _run_replay_without_late_data(spark, data_dir, jobs.start_window_vocabulary)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, payload quality and lag metrics for each 30-second delivery-time window."""
    return _run_replay(load(spark, data_dir, "topic_messages"), jobs.start_topic_health)


STREAM_TOPIC_HEALTH_SQL = f"""
    SELECT {sql.time_bucket("delivered_at")} AS window_start, count(*) AS deliveries,
        count(*) FILTER (size = 0) AS empty_payloads,
        count(*) FILTER (size > 0 AND body IS NULL) AS invalid_payloads,
        sum(size)::BIGINT AS payload_bytes, count(*) FILTER (lag > 30000000) AS slow_deliveries,
        max(lag) AS max_lag_micros
    FROM (
        SELECT delivered_at, body, coalesce(octet_length(payload), 0) AS size,
            epoch_us(delivered_at) - epoch_us(publish_time) AS lag
        FROM {sql.MESSAGES})
    GROUP BY 1"""


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time word totals after the final micro-batch."""
    messages = load(spark, data_dir, "topic_messages")
    table = scratch_table(spark, "totals")
    batch_key = assign_equal_width_batches(messages, F.unix_seconds("delivered_at"))
    replay(
        messages,
        batch_key,
        lambda stream, run: jobs.start_running_totals(stream, table, run),
    )
    return _read_result_table(spark, table)


STREAM_RUNNING_TOTALS_SQL = f"""
    SELECT word, count(*) AS count, count(DISTINCT delivery) AS deliveries,
        min(publish_time) AS first_published, max(publish_time) AS last_published
    FROM {sql.MESSAGE_WORDS} GROUP BY word"""


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for each file referenced by a notification, read from its output folder."""
    events = load(spark, data_dir, "file_events")
    lines_table = scratch_table(spark, "lines_by_file")
    run_lines_layout(load(spark, data_dir, "text_lines"), lines_table)
    table = scratch_table(spark, "announced_files")
    output = scratch_folder(spark, "file_results")
    batch_key = assign_equal_width_batches(events, F.unix_seconds("publish_time"))
    replay(
        events,
        batch_key,
        lambda stream, run: start_file_arrivals(
            stream, table, run, f"table:{lines_table}", output
        ),
    )
    parsed = read_file_results(spark, table, output).select(
        "file_path", parse_count("line").alias("line")
    )
    return parsed.select("file_path", F.col("line.key").alias("word"), "line.count")


STREAM_FILE_ARRIVALS_SQL = f"""
    SELECT file_path, word, count(*) AS count
    FROM {sql.WORDS} SEMI JOIN {sql.DECODED_EVENTS} USING (file_path) GROUP BY ALL"""


def stream_current_profession_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts by current profession and city after all user files are processed."""
    lines = load(spark, data_dir, "user_lines")
    cities = load(spark, data_dir, "cities")
    table = scratch_table(spark, "current_professions")
    replay(
        lines,
        assign_equal_width_batches(lines, extract_export_day()),
        lambda stream, run: start_current_profession_counts(stream, table, run, cities),
    )
    return _read_result_table(spark, table)


STREAM_CURRENT_PROFESSION_COUNTS_SQL = f"""
    SELECT profession, city, count(DISTINCT id) AS count
    FROM {sql.last_records("id")} LEFT JOIN cities USING (id) GROUP BY ALL"""


def _read_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # Use a glob pattern so the path is accepted whether the table is a single file or a folder.
    return sources.stream_messages(spark, f"{data_dir}/{{topic_messages.parquet}}")


def _drain_to_table(df: DataFrame, num_runs: int = 1) -> DataFrame:
    """Run a stream to completion ``num_runs`` times on the same checkpoint and return its result table."""
    spark = df.sparkSession
    table = scratch_table(spark, "messages")
    run = sinks.StreamRun(scratch_folder(spark, "progress"))
    for _ in range(num_runs):
        sinks.stream_sink_table(df, table, run).awaitTermination()
    return _read_result_table(spark, table)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages directly from the archive and return them with hex-encoded payloads."""
    return _drain_to_table(
        _read_archive_stream(spark, data_dir).withColumn("payload", F.hex("payload"))
    )


STREAM_MESSAGES_SQL = "SELECT * REPLACE (hex(payload) AS payload) FROM topic_messages"


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to its 30-second tumbling window."""
    window = windows.tumbling_window("publish_time")
    windowed = _read_archive_stream(spark, data_dir).select(
        "message_id", "publish_time", window
    )
    return _drain_to_table(windows.window_bounds(windowed))


TUMBLING_WINDOW_SQL = (
    f"SELECT message_id, publish_time, window_start, window_end FROM {sql.MESSAGES}"
)


def stream_sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all deliveries to a log table and return it. Restarting the stream adds no duplicates."""
    payload_size = F.octet_length("payload").alias("payload_bytes")
    return _drain_to_table(
        _read_archive_stream(spark, data_dir).select(
            "message_id", "delivered_at", payload_size
        ),
        2,
    )


STREAM_SINK_TABLE_SQL = """
    SELECT message_id, delivered_at, octet_length(payload)::INT AS payload_bytes FROM topic_messages"""


def stream_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for ten-minute tumbling windows with a five-minute offset."""

    def transform(messages: DataFrame, delay: str) -> DataFrame:
        words = word_windows.message_words(messages, delay)
        counts = windows.window_count(
            words, "publish_time", "word", "10 minutes", "5 minutes"
        )
        return windows.window_start(counts)

    return _run_replay_without_late_data(spark, data_dir, _make_append_job(transform))


STREAM_WINDOW_COUNT_SQL = f"""
    SELECT {sql.time_bucket("publish_time - INTERVAL 5 MINUTE", 600)} + INTERVAL 5 MINUTE
        AS window_start, word, count(*) AS count
    FROM {sql.MESSAGE_WORDS} GROUP BY 1, 2"""


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windowed word counts with the window bounds formatted as UTC strings."""

    def transform(messages: DataFrame, delay: str) -> DataFrame:
        bounds = {name: format_utc(name) for name in ("window_start", "window_end")}
        return word_windows.word_counts(messages, delay).withColumns(bounds)

    return _run_replay_without_late_data(spark, data_dir, _make_append_job(transform))


WINDOW_BOUNDS_SQL = f"""
    SELECT word, count,
        strftime(timezone('UTC', window_start), '%Y-%m-%d %H:%M:%S.%f UTC') AS window_start,
        strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S.%f UTC') AS window_end
    FROM ({WORDCOUNT_STREAMING_SQL})"""
