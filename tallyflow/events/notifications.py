"""File arrival notifications: base64-encoded JSON objects with ``bucket`` and ``name`` fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.columns import evaluate_once
from tallyflow.functions.decoding import (
    is_json_object,
    extract_json_fields,
    json_string,
    try_decode_base64,
    try_decode_utf8,
)
from tallyflow.functions.times import micros_between

_REQUIRED_FIELDS = ("bucket", "name")


def decode_file_events(events: DataFrame, scheme: str = "gs") -> DataFrame:
    """Decode ``event_data`` into ``bucket``, ``name`` and ``path`` columns, or set ``error`` if invalid.

    The error identifies the first failed check: ``missing``, ``base64``, ``utf8``, ``json``, or
    ``fields`` if bucket or name isn't a non-empty string.
    """
    parsed_df = (
        events.withColumn("_bytes", evaluate_once(try_decode_base64("event_data")))
        .withColumn("_text", evaluate_once(try_decode_utf8("_bytes")))
        .withColumn(
            "_object", evaluate_once(extract_json_fields("_text", _REQUIRED_FIELDS))
        )
        .withColumns(
            {name: json_string(F.col("_object")[name]) for name in _REQUIRED_FIELDS}
        )
    )
    bucket, name = map(F.col, _REQUIRED_FIELDS)
    error = (
        F.when(F.coalesce("event_data", F.lit("")) == "", "missing")
        .when(F.col("_bytes").isNull(), "base64")
        .when(F.col("_text").isNull(), "utf8")
        .when(~is_json_object("_text"), "json")
        .when((bucket != "") & (name != ""), None)
        .otherwise("fields")
    )
    path = F.concat(F.lit(f"{scheme}://"), bucket, F.lit("/"), name)
    file_location = F.when(
        F.col("error").isNull(), F.struct(bucket, name, path.alias("path"))
    )
    validated_df = parsed_df.withColumn("error", evaluate_once(error)).withColumn(
        "_announced", file_location
    )
    return validated_df.select(*events.columns, "_announced.*", "error")


def notification_file_path() -> Column:
    """Return the ``file_path`` of a decoded notification, or null if the notification is invalid."""
    return F.concat("bucket", F.lit("/"), "name").alias("file_path")


def filter_valid_notifications(decoded_df: DataFrame) -> DataFrame:
    """Keep valid decoded notifications and add a ``file_path`` column."""
    return decoded_df.filter("error IS NULL").withColumn(
        "file_path", notification_file_path()
    )


def file_event_reconciliation(events: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile notifications with the file listing, reporting count, status and delay for files in either."""
    notification_stats_df = (
        filter_valid_notifications(decode_file_events(events))
        .groupBy("file_path")
        .agg(
            F.count_distinct("message_id").alias("notifications"),
            F.min("publish_time").alias("first_published"),
        )
    )
    status = (
        F.when(F.col("created_at").isNull(), "unlisted")
        .when(F.col("notifications").isNull(), "unannounced")
        .when(F.col("notifications") == 1, "once")
        .otherwise("repeated")
    )
    return files.join(notification_stats_df, "file_path", "full").select(
        "file_path",
        F.zeroifnull("notifications").alias("notifications"),
        status.alias("status"),
        "first_published",
        micros_between("created_at", "first_published").alias("delay_micros"),
    )
