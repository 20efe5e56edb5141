"""Six word count variants that tokenize text differently and so produce different results.

Each needs one scan and one shuffle of partial aggregates, so frequent words don't cause skew.
"""

from pyspark.sql import DataFrame

from tallyflow.functions.text import to_lower, to_upper
from tallyflow.functions.tokenizers import (
    WHITESPACE_RUN,
    tokens_letters,
    tokens_nonword_split,
    tokens_space,
)
from tallyflow.operators.aggregates import (
    count_by_key,
    count_by_keys,
    filter_min_count,
    sql_aggregate,
)
from tallyflow.operators.cleaning import drop_rows_matching
from tallyflow.operators.relational import split_to_rows
from tallyflow.words.occurrences import occurrences

TOKEN_COUNT_STATEMENT = (
    "SELECT word AS key, count(*) AS count FROM {tokens} GROUP BY word"
)


def count_letter_runs(lines: DataFrame, *per: str) -> DataFrame:
    """Count the first run of letters in each space-separated token, as ``real_words``."""
    letter_runs = occurrences(lines, *per, tokenizer=tokens_letters)
    return count_by_keys(letter_runs, *per, "word").withColumnRenamed(
        "word", "real_words"
    )


def count_raw_tokens(lines: DataFrame) -> DataFrame:
    """Count space-separated tokens without normalization, including empty tokens."""
    return count_by_key(occurrences(lines, tokenizer=tokens_space), "word")


def count_words(lines: DataFrame, *per: str) -> DataFrame:
    """Count Unicode words case-sensitively, optionally grouped by the ``per`` columns."""
    return count_by_keys(occurrences(lines, *per), *per, "word")


def count_repeated_words(lines: DataFrame, minimum: int = 2) -> DataFrame:
    """Count uppercased Unicode words and keep those that occur at least ``minimum`` times."""
    counts = count_by_key(occurrences(lines), to_upper("word").alias("word"))
    return filter_min_count(counts, minimum)


def count_with_sql(
    lines: DataFrame, statement: str = TOKEN_COUNT_STATEMENT
) -> DataFrame:
    """Split on non-word characters and run SQL over the tokens, exposed as ``{tokens}(word)``."""
    return sql_aggregate(
        statement, tokens=occurrences(lines, tokenizer=tokens_nonword_split)
    )


def count_cleaned_tokens(lines: DataFrame) -> DataFrame:
    """Count lowercased, whitespace-separated tokens containing an ASCII word character, as ``body``."""
    tokens = split_to_rows(lines.select("body"), "body", WHITESPACE_RUN)
    lowercase_tokens = tokens.select(to_lower("body").alias("body"))
    return count_by_key(drop_rows_matching(lowercase_tokens, "body", r"\W*"), "body")
