"""Health metrics for the message stream, windowed by delivery time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.events.messages import delivery_lag
from tallyflow.functions.decoding import is_invalid_utf8
from tallyflow.functions.times import MICROS_PER_SECOND
from tallyflow.streaming.windows import (
    NO_DELAY,
    with_watermark,
    tumbling_window,
    window_start,
)


def topic_health(
    messages: DataFrame, delay: str = NO_DELAY, lag_threshold_seconds: int = 30
) -> DataFrame:
    """Compute volume, payload quality and lag metrics for each 30-second ``delivered_at`` window."""
    payload_size = F.zeroifnull(F.octet_length("payload"))
    grouped = with_watermark(messages, "delivered_at", delay).groupBy(
        tumbling_window("delivered_at")
    )
    metrics = grouped.agg(
        F.count("*").alias("deliveries"),
        F.count_if(payload_size == 0).alias("empty_payloads"),
        F.count_if(is_invalid_utf8("payload")).alias("invalid_payloads"),
        F.sum(payload_size).alias("payload_bytes"),
        F.count_if(delivery_lag() > lag_threshold_seconds * MICROS_PER_SECOND).alias(
            "slow_deliveries"
        ),
        F.max(delivery_lag()).alias("max_lag_micros"),
    )
    return window_start(metrics)
