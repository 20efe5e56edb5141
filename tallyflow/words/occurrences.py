"""Tokenize lines into word occurrences, the first step of every text job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName, evaluate_once
from tallyflow.functions.text import to_lower
from tallyflow.functions.times import utc_day
from tallyflow.functions.tokenizers import Tokenizer, tokens_word
from tallyflow.operators.joins import join_lookup


def occurrences(
    lines: DataFrame, *keep_cols: str, tokenizer: Tokenizer = tokens_word
) -> DataFrame:
    """Explode lines into one row per token, with ``keep_cols`` followed by a ``word`` column."""
    return lines.select(*keep_cols, F.explode(tokenizer("body")).alias("word"))


def explode_lowercase_words(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per Unicode word, lowercased after tokenization."""
    return occurrences(lines, *keep_cols).withColumn("word", to_lower("word"))


def explode_word_frequencies(
    df: DataFrame, words: Column, *keep_cols: str
) -> DataFrame:
    """Explode ``words`` into ``word`` rows with ``occurrences`` and ``holders`` indicator columns.

    For each word, ``occurrences`` sums to its total count and ``holders`` to the number of input rows
    containing it. Each row emits all its words and then its distinct words, so one aggregation
    computes both counts without the shuffle of row identifiers that a distinct count would require.
    """
    tokenized = df.select(*keep_cols, evaluate_once(words).alias("words"))
    concatenated = tokenized.select(
        *keep_cols,
        F.array_size("words").alias("length"),
        F.concat("words", F.array_distinct("words")).alias("listed"),
    )
    exploded = concatenated.select(
        *keep_cols, "length", F.posexplode_outer("listed").alias("place", "word")
    )
    is_occurrence = (F.col("place") < F.col("length")).cast("bigint")
    return exploded.filter("word IS NOT NULL").select(
        *keep_cols,
        "word",
        is_occurrence.alias("occurrences"),
        (1 - is_occurrence).alias("holders"),
    )


def tokenize_lowercase(line: ColumnOrName) -> Column:
    """Tokenize a line into an array of lowercased Unicode words, preserving their order."""
    return F.transform(tokens_word(line), lambda word: to_lower(word))


def lower_counts(lines: DataFrame, *per: str) -> DataFrame:
    """Return the ``count`` of each lowercased ``word``, optionally grouped by the ``per`` columns."""
    return explode_lowercase_words(lines, *per).groupBy(*per, "word").count()


def get_lines_with_arrival_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join lines to the file listing and return each ``body`` with its file's UTC arrival ``day``."""
    arrival_days = files.select("file_path", utc_day("created_at").alias("day"))
    return join_lookup(
        lines.select("file_path", "body"), arrival_days, "file_path"
    ).drop("file_path")
