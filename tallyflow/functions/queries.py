"""Queries that apply each column function to a lake table, with reference SQL for the expected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import sql_fragments as sql
from tallyflow.functions import decoding, text, times, tokenizers
from tallyflow.sources.lake import load, load_text


def _tokenize_lines(
    spark: SparkSession, data_dir: str, tokenizer: tokenizers.Tokenizer
) -> DataFrame:
    return load_text(spark, data_dir).select(
        "file_path", "line_no", tokenizer("body").alias("tokens")
    )


def _tokenize_lines_sql(tokens_sql: str) -> str:
    return f"SELECT file_path, line_no, {tokens_sql} AS tokens FROM text_lines"


def tokens_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on single spaces."""
    return _tokenize_lines(spark, data_dir, tokenizers.tokens_space)


TOKENS_SPACE_SQL = _tokenize_lines_sql(sql.SPACE_TOKENS)


def first_letter_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on single spaces and extract the first sequence of letters from each token."""
    letter_tokens = F.transform("tokens", tokenizers.first_letter_run)
    return tokens_space(spark, data_dir).withColumn("tokens", letter_tokens)


FIRST_LETTER_RUN_SQL = _tokenize_lines_sql(
    rf"list_transform({sql.SPACE_TOKENS}, lambda piece: regexp_extract(piece, '\p{{L}}+'))"
)


def tokens_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into Unicode words."""
    return _tokenize_lines(spark, data_dir, tokenizers.tokens_word)


TOKENS_WORD_SQL = _tokenize_lines_sql(sql.WORD_TOKENS)


def tokens_nonword_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on sequences of non-word characters."""
    return _tokenize_lines(spark, data_dir, tokenizers.tokens_nonword_split)


TOKENS_NONWORD_SPLIT_SQL = _tokenize_lines_sql(sql.NONWORD_TOKENS)


def tokens_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sequences of ASCII letters and apostrophes from each line."""
    return _tokenize_lines(spark, data_dir, tokenizers.tokens_ascii)


TOKENS_ASCII_SQL = _tokenize_lines_sql(sql.ASCII_TOKENS)


def to_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line to uppercase."""
    return load(spark, data_dir, "text_lines").withColumn("body", text.to_upper("body"))


TO_UPPER_SQL = (
    "SELECT * REPLACE (upper(replace(body, 'ß', 'SS')) AS body) FROM text_lines"
)


def to_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line to lowercase."""
    return load(spark, data_dir, "text_lines").withColumn("body", text.to_lower("body"))


TO_LOWER_SQL = "SELECT * REPLACE (lower(body) AS body) FROM text_lines"


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one 'profession: count' line per profession."""
    counts_df = load(spark, data_dir, "users").groupBy("profession").count()
    return counts_df.select(text.format_count("profession", "count").alias("line"))


FORMAT_COUNT_SQL = """
    SELECT coalesce(profession, 'null') || ': ' || count(*) AS line FROM users GROUP BY profession"""


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload as UTF-8, returning null for invalid payloads."""
    messages = load(spark, data_dir, "topic_messages")
    return messages.select(
        "message_id", decoding.try_decode_utf8("payload").alias("text")
    )


DECODE_UTF8_SQL = f"SELECT message_id, body AS text FROM {sql.MESSAGES}"


def format_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file with its creation time formatted as a UTC string."""
    files = load(spark, data_dir, "text_files")
    return files.select("file_path", times.format_utc("created_at").alias("created"))


FORMAT_UTC_SQL = """
    SELECT file_path, strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f UTC') AS created
    FROM text_files"""
