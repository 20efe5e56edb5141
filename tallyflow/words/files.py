"""Word statistics by file and folder: top words, keywords, the inverted index and the folder rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.columns import evaluate_once
from tallyflow.functions.paths import ancestor_folders, parent_folder
from tallyflow.operators.joins import join_long_tail, narrow_to
from tallyflow.operators.packing import sort_packed
from tallyflow.operators.ranking import top_k_per_group
from tallyflow.plans.sizing import small_split_settings
from tallyflow.plans.workspace import materialize
from tallyflow.session import default_settings
from tallyflow.sinks.tables import sink_table_overwrite
from tallyflow.words.counts import count_words
from tallyflow.words.occurrences import (
    lower_counts,
    tokenize_lowercase,
    occurrences,
    explode_word_frequencies,
)
from tallyflow.words.per_file import count_lowercase_words_per_file, aggregate_per_file

# Parquet v2 delta-encodes the sorted paths when there are too many for dictionary encoding.
_PARQUET_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}


def get_top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each file's ``k`` most frequent lowercased words, with their share of its word count."""
    counts = lower_counts(lines, "file_path")
    totals = counts.groupBy("file_path").agg(F.sum("count").alias("total"))
    top_words = top_k_per_group(counts, "file_path", [F.desc("count"), "word"], k)
    share = (F.col("count") / F.col("total")).alias("share")
    return top_words.join(totals, "file_path").select(
        "file_path", "rank", "word", "count", share
    )


def _with_document_frequency(
    postings: DataFrame, *, ordered: bool = False
) -> DataFrame:
    """Add each word's document frequency to materialized postings (one row per word and file).

    The join preserves every row, so the range partition bounds for an ``ordered`` result can be
    computed from the postings without executing the join.
    """
    doc_freqs = materialize(
        postings.groupBy("word").agg(F.count("*").alias("word_files")), "word_files"
    )
    joined = join_long_tail(postings, doc_freqs, "word", "word_files")
    if not ordered:
        return joined
    num_postings = doc_freqs.agg(F.sum("word_files")).first()[0] or 0
    return sort_packed(
        joined, "word", "file_path", keyed_like=postings, total=num_postings
    )


def extract_file_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each file's top ``k`` words by TF-IDF, excluding words that appear in every file.

    Scores are compared to six decimal places, so floating-point noise doesn't affect the ranking.
    """
    counts = count_lowercase_words_per_file(lines)
    num_files = F.lit(counts.agg(F.count_distinct("file_path")).first()[0])
    candidates = (
        _with_document_frequency(counts)
        .withColumn("files", num_files)
        .filter("word_files < files")
    )
    scored = candidates.withColumn(
        "score", F.col("count") * F.ln(F.col("files") / F.col("word_files"))
    )
    scored = scored.withColumn("millionths", F.floor(F.col("score") * 1_000_000 + 0.5))
    # Paths share common prefixes, so leading the sort key with a hash speeds up the sort.
    scored = scored.withColumn("path_hash", F.xxhash64("file_path"))
    keywords = top_k_per_group(
        scored, ["path_hash", "file_path"], [F.desc("millionths"), "word"], k
    )
    with small_split_settings(lines.sparkSession):
        return materialize(
            keywords.select("file_path", "rank", "word", "count", "score"), "keywords"
        )


def _build_postings(lines: DataFrame, *per: str) -> DataFrame:
    words = explode_word_frequencies(lines, tokenize_lowercase("body"), *per, "line_no")
    return words.groupBy("word", *per).agg(
        F.sum("occurrences").alias("count"),
        F.sum("holders").alias("lines"),
        F.min("line_no").alias("first_line_no"),
    )


def build_inverted_index(lines: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Build an inverted index with one row per lowercased word and file.

    Each row has the term frequency, line count, first line number and document frequency.
    ``ordered`` sorts the rows by word and file.
    """
    lines = lines.select("file_path", "line_no", "body")
    postings = aggregate_per_file(
        lines, _build_postings, count=F.sum, lines=F.sum, first_line_no=F.min
    )
    return _with_document_frequency(postings, ordered=ordered)


def run_inverted_index(lines: DataFrame, table: str) -> None:
    """Overwrite ``table`` with the inverted index from each word to the files and lines containing it.

    Rows are sorted by word, so a lookup skips all but a few row groups, while the postings of a word
    that appears in every input file are still spread across many output files.
    """
    index = build_inverted_index(lines, ordered=True)
    with default_settings(lines.sparkSession, _PARQUET_WRITE_CONF):
        sink_table_overwrite(index, table)


def compute_folder_word_rollup(lines: DataFrame) -> DataFrame:
    """Count files, lines, bytes, words and distinct words under each folder and for the whole store.

    Words are pre-aggregated by parent folder, so only those counts are exploded to ancestor folders.
    """
    file_sizes = lines.groupBy("file_path").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("body") + 1).alias("bytes")
    )
    folder_sizes = (
        file_sizes.withColumn("folder", F.explode(ancestor_folders("file_path")))
        .groupBy("folder")
        .agg(
            F.count("*").alias("files"),
            F.sum("lines").alias("lines"),
            F.sum("bytes").alias("bytes"),
        )
    )
    word_stats = (
        count_words(
            lines.withColumn("folder", evaluate_once(parent_folder("file_path"))),
            "folder",
        )
        .withColumn("folder", F.explode(ancestor_folders("folder")))
        .groupBy("folder")
        .agg(
            F.sum("count").alias("words"),
            F.count_distinct("word").alias("distinct_words"),
        )
    )
    return folder_sizes.join(word_stats, "folder", "left").fillna(0)


def count_name_mentions(users: DataFrame, lines: DataFrame) -> DataFrame:
    """For each first name, count its users, its mentions in the text and the files that mention it."""
    names = users.select("firstname").dropna().groupBy("firstname")
    names = names.agg(F.count("*").alias("name_count"))
    words = occurrences(lines, "file_path").withColumnRenamed("word", "firstname")
    words = narrow_to(words, names, "firstname")
    mentions = words.groupBy("firstname").agg(
        F.count("*").alias("mentions"), F.count_distinct("file_path").alias("files")
    )
    return names.join(mentions, "firstname", "left").fillna(0)
