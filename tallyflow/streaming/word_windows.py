"""Windowed word aggregations over a message stream.

A word is a sequence of ASCII letters and apostrophes; null or non-UTF-8 payloads yield no words.
The event time column is ``publish_time``, and ``delay`` is the watermark delay for late messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.decoding import try_decode_utf8
from tallyflow.functions.text import to_lower
from tallyflow.functions.tokenizers import tokens_ascii
from tallyflow.operators.aggregates import filter_min_count
from tallyflow.operators.ranking import top_k_per_group
from tallyflow.streaming.windows import (
    WINDOW,
    WINDOW_SECONDS,
    with_watermark,
    tumbling_window,
    window_bounds,
    window_count,
    window_start,
)
from tallyflow.words.occurrences import occurrences

# 2**12 HyperLogLog registers use about 2 KB and give an average relative error of 1.6%.
_REGISTER_BITS = 12


def payload_words() -> Column:
    """Tokenize the message payload into an array of words."""
    return tokens_ascii(try_decode_utf8("payload"))


def message_words(messages: DataFrame, delay: str) -> DataFrame:
    """Return one row per ``word`` occurrence. Messages without words still advance the watermark."""
    watermarked = with_watermark(messages, "publish_time", delay)
    return watermarked.select("publish_time", F.explode(payload_words()).alias("word"))


def word_counts(messages: DataFrame, delay: str, duration: str = WINDOW) -> DataFrame:
    """Count each word per window and include the window bounds."""
    return window_bounds(
        window_count(message_words(messages, delay), "publish_time", "word", duration)
    )


def deduplicated_word_counts(messages: DataFrame, delay: str) -> DataFrame:
    """Count words like :func:`word_counts`, after deduplicating redelivered messages.

    Uses an aggregation rather than ``dropDuplicates``, so duplicates of a frequently redelivered
    message are combined map-side before the shuffle.
    """
    watermarked = with_watermark(messages, "publish_time", delay)
    dedup_keys = ["message_id", F.unix_micros("publish_time"), "payload"]
    deduplicated = watermarked.groupBy(
        tumbling_window("publish_time"), *dedup_keys
    ).count()
    words = deduplicated.select("window", F.explode(payload_words()).alias("word"))
    return window_bounds(words.groupBy("window", "word").count())


def sliding_counts(
    messages: DataFrame, delay: str, duration: str = "2 minutes", min_count: int = 2
) -> DataFrame:
    """Count words that occur at least ``min_count`` times per sliding window (30-second slide)."""
    tumbling_counts = window_count(
        message_words(messages, delay), "publish_time", "word"
    )
    counts = tumbling_counts.groupBy(F.window("window", duration, WINDOW), "word").agg(
        F.sum("count").alias("count")
    )
    return window_bounds(filter_min_count(counts, min_count))


def rank_closed_windows(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent words per window in a micro-batch of :func:`word_counts`.

    All rows of a window are evicted from the state store in the same batch, so each ranking is final.
    """
    top_words = top_k_per_group(counts, "window_start", [F.desc("count"), "word"], k)
    return top_words.select("window_start", "rank", "word", "count")


def trending_words(
    messages: DataFrame, delay: str, min_count: int = 5, growth_factor: int = 3
) -> DataFrame:
    """Return words whose window count reaches ``min_count`` and ``growth_factor`` times the previous one.

    Both counts come from a sliding window of twice the duration, one from each half.
    """
    sliding_window = F.window("publish_time", f"{2 * WINDOW_SECONDS} seconds", WINDOW)
    midpoint = F.col("window.start") + F.expr(f"INTERVAL {WINDOW}")
    counts = (
        message_words(messages, delay)
        .select(sliding_window, "word", "publish_time")
        .groupBy("window", "word")
        .agg(
            F.count_if(F.col("publish_time") >= midpoint).alias("count"),
            F.count_if(F.col("publish_time") < midpoint).alias("previous_count"),
        )
    )
    is_trending = F.col("count") >= F.greatest(
        F.lit(min_count), growth_factor * F.col("previous_count")
    )
    return counts.filter(is_trending).select(
        midpoint.alias("window_start"), "word", "count", "previous_count"
    )


def word_sessions(
    messages: DataFrame, delay: str, gap: str = WINDOW, min_count: int = 2
) -> DataFrame:
    """Return per-word session windows with at least ``min_count`` occurrences, at most ``gap`` apart."""
    sessions = (
        message_words(messages, delay)
        .groupBy(F.session_window("publish_time", gap), "word")
        .agg(F.max("publish_time").alias("last_seen"), F.count("*").alias("count"))
    )
    start = F.col("session_window.start").alias("session_start")
    return filter_min_count(sessions, min_count).select(
        "word", start, "last_seen", "count"
    )


def hourly_rollup(messages: DataFrame, delay: str) -> DataFrame:
    """Roll up 30-second counts by hour and word, with the peak window (the earliest on ties)."""
    counts = window_count(message_words(messages, delay), "publish_time", "word")
    peak_sort_key = F.struct(
        "count", (-F.unix_micros("window.start")).alias("earliness")
    )
    hourly_counts = (
        counts.withColumn("busyness", peak_sort_key)
        .groupBy(tumbling_window("window", "1 hour"), "word")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("windows"),
            F.max("busyness").alias("peak"),
        )
    )
    peak_columns = {
        "peak_count": F.col("peak.count"),
        "peak_start": F.timestamp_micros(-F.col("peak.earliness")),
    }
    return (
        window_start(hourly_counts, "hour_start").withColumns(peak_columns).drop("peak")
    )


def build_vocabulary(lines: DataFrame) -> DataFrame:
    """Return the distinct lowercased ASCII words in a static text dataset."""
    words = occurrences(lines, tokenizer=tokens_ascii)
    return words.select(to_lower("word").alias("word")).distinct()


def unknown_words(messages: DataFrame, delay: str, vocabulary: DataFrame) -> DataFrame:
    """Count lowercased out-of-vocabulary words per window.

    The anti join runs after aggregation, which reduces a frequent word to one row per window.
    """
    words = message_words(messages, delay).withColumn("word", to_lower("word"))
    counts = window_start(window_count(words, "publish_time", "word"))
    return counts.join(vocabulary, "word", "left_anti").select(counts.columns)


def window_vocabulary(messages: DataFrame, delay: str) -> DataFrame:
    """Count words per window and estimate the distinct count with a fixed-size HyperLogLog sketch."""
    by_window = message_words(messages, delay).groupBy(tumbling_window("publish_time"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("word", _REGISTER_BITS))
    return window_start(
        by_window.agg(F.count("*").alias("words"), estimate.alias("distinct_words"))
    )
