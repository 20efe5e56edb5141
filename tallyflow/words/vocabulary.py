"""Corpus-wide vocabulary reports: top words, lengths, ranks, case variants and tokenizer comparisons."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import to_upper
from tallyflow.functions.tokenizers import TOKENIZERS, tokens_nonword_split
from tallyflow.operators.aggregates import count_by_key, filter_min_count
from tallyflow.operators.joins import join_lookup
from tallyflow.operators.ranking import rank_all, top_k
from tallyflow.plans.workspace import materialize
from tallyflow.words.counts import count_words
from tallyflow.words.occurrences import lower_counts, occurrences


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent tokens, splitting on non-word characters and breaking ties by code point."""
    counts = count_by_key(occurrences(lines, tokenizer=tokens_nonword_split), "word")
    return top_k(counts, [F.desc("count"), "word"], k)


def compute_word_length_histogram(lines: DataFrame) -> DataFrame:
    """Count tokens by length in code points, splitting on non-word characters."""
    tokens = occurrences(lines, tokenizer=tokens_nonword_split)
    return count_by_key(tokens, F.length("word").alias("len"))


def compute_word_rank_coverage(lines: DataFrame) -> DataFrame:
    """Rank lowercased words by frequency and compute the cumulative text coverage at each rank."""
    counts = materialize(lower_counts(lines), "counts")
    ranked = rank_all(
        counts, [F.desc("count"), "word"], running_sums={"covered": "count"}
    )
    coverage = F.col("covered") / counts.agg(F.sum("count")).scalar()
    return ranked.select("word", "count", "rank", coverage.alias("coverage"))


def find_word_case_variants(lines: DataFrame) -> DataFrame:
    """Return uppercased words with multiple case variants and the most frequent variant of each."""
    sort_key = F.struct(
        (-F.col("count")).alias("negated"), F.col("word").alias("spelling")
    )
    variants = (
        count_words(lines)
        .groupBy(to_upper("word").alias("word"))
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("spellings"),
            F.min(sort_key).alias("top"),
        )
    )
    top_variant_cols = {
        "top_spelling": F.col("top.spelling"),
        "top_count": -F.col("top.negated"),
    }
    return variants.filter("spellings > 1").withColumns(top_variant_cols).drop("top")


def fit_zipf_law(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(count) on ln(rank) per genre, over words seen at least twice."""
    genres = files.filter("genre IS NOT NULL").select("file_path", "genre")
    lines_with_genre = join_lookup(
        lines.select("file_path", "body"), genres, "file_path"
    )
    counts = filter_min_count(lower_counts(lines_with_genre, "genre"))
    y, x = F.ln("count"), F.ln("rank")
    fits = (
        rank_all(counts, [F.desc("count"), "word"], group="genre")
        .groupBy("genre")
        .agg(
            F.count("*").alias("points"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_r2(y, x).alias("r_squared"),
            (F.min("count") < F.max("count")).alias("varies"),
        )
    )
    return fits.filter("varies").drop("varies")


def _count_by_tokenizer(lines: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return one row per distinct token with a count column for each named tokenizer, in a single scan."""
    names = list(names)
    tokens_by_tokenizer = F.posexplode(
        F.array(*(TOKENIZERS[name]("body") for name in names))
    )
    tokens = lines.select(tokens_by_tokenizer.alias("rule", "tokens"))
    return (
        tokens.select("rule", F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(
            *(
                F.count_if(F.col("rule") == i).alias(f"{name}_count")
                for i, name in enumerate(names)
            )
        )
    )


def compare_tokenizers(lines: DataFrame) -> DataFrame:
    """Count the total, distinct, empty and single-occurrence tokens for each tokenizer."""

    def build_stats_struct(name: str) -> Column:
        count = F.col(f"{name}_count")
        return F.struct(
            F.lit(name).alias("tokenizer"),
            F.zeroifnull(F.sum(count)).alias("tokens"),
            F.count_if(count > 0).alias("distinct_tokens"),
            F.zeroifnull(F.sum(F.when(F.col("word") == "", count))).alias(
                "empty_tokens"
            ),
            F.count_if(count == 1).alias("single_tokens"),
        )

    counts = _count_by_tokenizer(lines, TOKENIZERS)
    return counts.agg(
        F.array(*map(build_stats_struct, TOKENIZERS)).alias("rows")
    ).select(F.inline("rows"))


def find_tokenizer_disagreements(
    lines: DataFrame, names: Iterable[str] = ("letters", "word", "ascii")
) -> DataFrame:
    """Return tokens whose counts differ between the named tokenizers, with each tokenizer's count."""
    counts = _count_by_tokenizer(lines, names)
    count_cols = counts.columns[1:]
    return counts.filter(F.least(*count_cols) != F.greatest(*count_cols))
