"""Event queries over the lake tables, with reference SQL for the expected results."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow import sql_fragments as sql
from tallyflow.events import messages, notifications
from tallyflow.sources.lake import load


def decode_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file notification into an object path or an error reason."""
    decoded_df = notifications.decode_file_events(load(spark, data_dir, "file_events"))
    return decoded_df.select("message_id", "bucket", "name", "path", "error")


DECODE_FILE_EVENTS_SQL = f"""
    SELECT message_id, bucket, name, 'gs://' || file_path AS path, error FROM {sql.DECODED_EVENTS}"""


def file_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile files with events, flagging missing or duplicate notifications and unlisted files."""
    events = load(spark, data_dir, "file_events")
    files = load(spark, data_dir, "text_files")
    return notifications.file_event_reconciliation(events, files)


FILE_EVENT_RECONCILIATION_SQL = f"""
    SELECT file_path, count(DISTINCT message_id) AS notifications,
        CASE WHEN created_at IS NULL THEN 'unlisted' WHEN notifications = 0 THEN 'unannounced'
            WHEN notifications = 1 THEN 'once' ELSE 'repeated' END AS status,
        min(publish_time) AS first_published,
        epoch_us(first_published) - epoch_us(created_at) AS delay_micros
    FROM text_files FULL JOIN (FROM {sql.DECODED_EVENTS} WHERE error IS NULL) USING (file_path)
    GROUP BY file_path, created_at"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message to text, flagging invalid UTF-8 payloads."""
    return messages.decode_messages(
        load(spark, data_dir, "topic_messages"), mark_invalid=True
    )


DECODE_MESSAGES_SQL = f"""
    SELECT message_id,
        strftime(timezone('UTC', publish_time), '%Y-%m-%d %H:%M:%S.%f UTC') AS published,
        CASE WHEN payload IS NULL THEN 'missing' WHEN body IS NULL THEN 'invalid' ELSE 'ok' END
            AS status,
        body AS text
    FROM {sql.MESSAGES}"""


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery lag quantiles per publish hour."""
    return messages.delivery_lag_quantiles(load(spark, data_dir, "topic_messages"))


def late_messages_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries a windowed aggregation would drop for each candidate watermark delay."""
    return messages.late_messages_by_delay(load(spark, data_dir, "topic_messages"))


LATE_MESSAGES_BY_DELAY_SQL = f"""
    WITH margins AS (
        SELECT max(epoch_us(publish_time)) OVER (ORDER BY epoch_us(delivered_at) // 60000000
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(window_end) AS margin
        FROM {sql.MESSAGES})
    SELECT delay_seconds, (SELECT count(*) FROM margins) AS deliveries,
        (SELECT count(*) FROM margins WHERE margin >= delay_seconds::BIGINT * 1000000) AS late_deliveries
    FROM unnest([0, 30, 60, 300, 900, 1800, 3600, 7200]) d(delay_seconds)"""


def message_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered messages per publish hour."""
    return messages.message_redeliveries(load(spark, data_dir, "topic_messages"))


MESSAGE_REDELIVERIES_SQL = f"""
    SELECT {sql.time_bucket("publish_time", 3600)} AS hour_start, count(*) AS messages,
        sum(copies)::BIGINT AS deliveries, count(*) FILTER (copies > 1) AS repeated_messages,
        max(gap) AS longest_gap_micros
    FROM (
        SELECT publish_time, count(*) AS copies,
            epoch_us(max(delivered_at)) - epoch_us(min(delivered_at)) AS gap
        FROM topic_messages GROUP BY message_id, publish_time, payload)
    GROUP BY 1"""
