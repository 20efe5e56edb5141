"""Approximate word statistics computed from bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.tokenizers import tokens_word
from tallyflow.operators.sketches import (
    count_min_lookup,
    count_min_table,
    frequent_values,
)
from tallyflow.sinks.tables import sink_table_overwrite, sink_table_partitions
from tallyflow.words.occurrences import get_lines_with_arrival_day, occurrences

# 2**14 HyperLogLog registers take about 8 KB and give a typical relative error of 0.8%.
_HLL_LG_CONFIG_K = 14


def run_daily_summaries(lines: DataFrame, files: DataFrame, table: str) -> None:
    """Write a total word count and a HyperLogLog sketch of distinct words for each file arrival day.

    Partitions for days not covered by ``files`` are left unchanged.
    """
    words = occurrences(get_lines_with_arrival_day(lines, files), "day")
    summaries = words.groupBy("day").agg(
        F.count("*").alias("words"),
        F.hll_sketch_agg("word", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    sink_table_partitions(summaries, table, ["day"])


def estimate_daily_vocabulary(summaries: DataFrame) -> DataFrame:
    """Return each day's word count, estimated distinct words and estimated cumulative vocabulary."""
    # The unpartitioned window stays small, with one summary row per day.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("day"))
    return summaries.select(
        "day",
        "words",
        F.hll_sketch_estimate("sketch").alias("distinct_words"),
        F.hll_sketch_estimate(cumulative_sketch).alias("vocabulary"),
    )


def estimate_vocabulary_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the total word count and estimated vocabulary size for an inclusive date range."""
    return summaries.filter(F.col("day").between(start_date, end_date)).agg(
        F.zeroifnull(F.sum("words")).alias("words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vocabulary"),
    )


def find_frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find words that make up at least ``min_share`` of the text, without counting every distinct word."""
    frequent_words = frequent_values(
        lines.select(tokens_word("body").alias("word")), "word", min_share
    )
    return frequent_words.withColumnRenamed("total", "total_words")


def run_frequency_summary(lines: DataFrame, table: str) -> None:
    """Overwrite ``table`` with a fixed-size count-min sketch for estimating any word's count."""
    sink_table_overwrite(count_min_table(occurrences(lines), "word"), table)


def estimate_word_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Estimate the count of each distinct ``word`` using only a stored count-min sketch."""
    return count_min_lookup(sketch, words, "word").withColumnRenamed(
        "total", "total_words"
    )
