"""End-to-end word count jobs that read text files and write to folders and tables."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.decoding import decode_utf8
from tallyflow.sinks.files import (
    read_count_lines,
    sink_count_lines,
    sink_csv,
    sink_fanout,
)
from tallyflow.sinks.tables import ensure_table, sink_table_append, sink_table_overwrite
from tallyflow.sources.text import scan_text
from tallyflow.words import counts

WORD_COUNT_SCHEMA = "word string, count bigint"
CLEANED_COUNT_SCHEMA = "body string, count int"


def run_wordcount_letters(spark: SparkSession, text: str, output: str) -> None:
    """Count each token's first run of letters and overwrite ``output`` with the counts as CSV."""
    sink_csv(counts.count_letter_runs(scan_text(spark, text)), output)


def run_wordcount_raw(spark: SparkSession, text: str, output: str) -> None:
    """Count raw space-separated tokens and overwrite ``output`` with the counts as CSV."""
    sink_csv(counts.count_raw_tokens(scan_text(spark, text)), output)


def run_wordcount_words(spark: SparkSession, text: str, output: str) -> None:
    """Count Unicode words and overwrite ``output`` with one 'word: count' line per word."""
    sink_count_lines(counts.count_words(scan_text(spark, text)), output)


def run_wordcount_repeated(
    spark: SparkSession, text: str, output: str, table: str
) -> None:
    """Count repeated uppercased words, write the counts to ``output`` and append them to ``table``.

    The append runs last because it is the only step that isn't idempotent on retry.
    """
    ensure_table(spark, table, WORD_COUNT_SCHEMA)
    sink_fanout(
        counts.count_repeated_words(scan_text(spark, text)),
        lambda df: sink_count_lines(df, output),
        lambda df: sink_table_append(df, table, WORD_COUNT_SCHEMA),
    )


def run_wordcount_sql(
    spark: SparkSession,
    text: str,
    output: str,
    statement: str = counts.TOKEN_COUNT_STATEMENT,
) -> None:
    """Count tokens with a SQL statement and overwrite ``output`` with 'key: count' lines."""
    sink_count_lines(counts.count_with_sql(scan_text(spark, text), statement), output)


def run_wordcount_cleaned(spark: SparkSession, text: str, table: str) -> None:
    """Count lowercased tokens that contain a word character and append the counts to ``table``.

    Invalid UTF-8, a count that overflows a 32-bit integer or a table schema mismatch fails the job,
    and nothing is appended.
    """
    lines = scan_text(spark, text).select(decode_utf8("body").alias("body"))
    sink_table_append(counts.count_cleaned_tokens(lines), table, CLEANED_COUNT_SCHEMA)


def run_count_consolidation(
    spark: SparkSession, output_dirs: list[str], table: str
) -> None:
    """Sum the 'word: count' outputs of several runs and overwrite ``table`` with the totals.

    Each run writes a word once, so a word's line count (the ``outputs`` column) is the number of
    outputs containing it. A line without an integer count fails the job before the table is modified.
    """
    lines = read_count_lines(spark, output_dirs)
    totals = lines.groupBy("word").agg(
        F.sum("count").alias("count"), F.count("*").alias("outputs")
    )
    sink_table_overwrite(totals, table)
