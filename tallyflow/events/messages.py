"""Decoding and delivery metrics for topic messages (binary ``payload``, ``publish_time``, ``delivered_at``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.decoding import is_invalid_utf8, try_decode_utf8
from tallyflow.functions.times import (
    MICROS_PER_SECOND,
    floor_micros,
    format_utc,
    micros_between,
    utc_hour,
)
from tallyflow.operators.cleaning import row_error_policy

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def delivery_lag() -> Column:
    """Return the lag between publish time and delivery time, in microseconds."""
    return micros_between("publish_time", "delivered_at")


def decode_messages(messages: DataFrame, mark_invalid: bool = False) -> DataFrame:
    """Decode messages to text with a UTC timestamp and a ``status`` of ``ok``, ``missing`` or ``invalid``.

    An invalid UTF-8 payload fails the job unless ``mark_invalid`` is set. Payloads are never repaired.
    """
    is_invalid = is_invalid_utf8("payload")
    if not mark_invalid:
        error_message = F.format_string(
            "the payload of message %s isn't UTF-8", "message_id"
        )
        messages = row_error_policy(messages, is_invalid, "fail", error_message)
    status = (
        F.when(F.col("payload").isNull(), "missing")
        .when(is_invalid, "invalid")
        .otherwise("ok")
    )
    return messages.select(
        "message_id",
        format_utc("publish_time").alias("published"),
        status.alias("status"),
        try_decode_utf8("payload").alias("text"),
    )


def delivery_lag_quantiles(
    messages: DataFrame, permilles: Sequence[int] = (500, 900, 950, 990, 999)
) -> DataFrame:
    """Compute approximate delivery lag quantiles per publish hour, for tuning the watermark delay."""
    probabilities = [permille / 1000 for permille in permilles]
    hourly_df = messages.groupBy(utc_hour("publish_time").alias("hour_start")).agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx(delivery_lag(), probabilities, _QUANTILE_ACCURACY).alias(
            "lag_micros"
        ),
    )
    quantiles = F.arrays_zip(F.lit(list(permilles)).alias("permille"), "lag_micros")
    exploded_df = hourly_df.select("hour_start", "deliveries", F.inline(quantiles))
    return exploded_df.select("hour_start", "permille", "deliveries", "lag_micros")


def late_messages_by_delay(
    messages: DataFrame,
    delays: Sequence[int] = (0, 30, 60, 300, 900, 1800, 3600, 7200),
    window_seconds: int = 30,
    batch_seconds: int = 60,
) -> DataFrame:
    """Count the deliveries a windowed aggregation would drop for each watermark delay, in seconds.

    Deliveries are grouped by arrival time into micro-batches of ``batch_seconds``. A delivery is late if
    its window ends at or before the maximum publish time of all previous batches minus the delay.
    """
    window_end = (
        floor_micros("publish_time", window_seconds)
        + window_seconds * MICROS_PER_SECOND
    )
    batch_start = floor_micros("delivered_at", batch_seconds)
    counts_df = messages.groupBy(
        batch_start.alias("batch"), window_end.alias("window_end")
    ).agg(
        F.count("*").alias("count"),
        F.max(F.unix_micros("publish_time")).alias("latest"),
    )
    # This unpartitioned window processes only one row per batch interval, regardless of message volume.
    prior_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    watermarks_df = counts_df.groupBy("batch").agg(
        F.max(F.max("latest")).over(prior_batches).alias("watermark")
    )

    def build_delay_metrics(delay: int) -> Column:
        is_late = F.col("watermark") - F.col("window_end") >= delay * MICROS_PER_SECOND
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("count")).alias("deliveries"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("count")))).alias(
                "late_deliveries"
            ),
        )

    metrics_df = counts_df.join(watermarks_df, "batch").agg(
        F.array(*map(build_delay_metrics, delays)).alias("outcomes")
    )
    return metrics_df.select(F.inline("outcomes"))


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Return redelivery counts and the longest first-to-last delivery gap per publish hour.

    The longest gap is how long a consumer must retain state to deduplicate redeliveries.
    """
    per_message_df = messages.groupBy(
        "message_id", "publish_time", F.sha2("payload", 256)
    ).agg(
        F.count("*").alias("copies"),
        micros_between(F.min("delivered_at"), F.max("delivered_at")).alias("gap"),
    )
    return per_message_df.groupBy(utc_hour("publish_time").alias("hour_start")).agg(
        F.count("*").alias("messages"),
        F.sum("copies").alias("deliveries"),
        F.count_if(F.col("copies") > 1).alias("repeated_messages"),
        F.max("gap").alias("longest_gap_micros"),
    )
