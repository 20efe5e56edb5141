"""Six line tokenizers. They produce different results and are not interchangeable.

Each tokenizer maps a string to an array of strings; use ``F.explode`` to get one row per token. None
of them changes case, normalizes the text or treats combining marks as letters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName

Tokenizer = Callable[[ColumnOrName], Column]

# Token and separator patterns. Character classes are explicit because Java's \w is ASCII-only.
LETTER_RUN = r"\p{L}+"
WORD = r"[\p{L}\p{N}_']+"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
ASCII_WORD = r"[A-Za-z']+"
WHITESPACE_RUN = r"\s+"


def tokens_space(line: ColumnOrName) -> Column:
    """Split on single spaces, preserving punctuation and empty tokens."""
    return F.split(line, " ")


def first_letter_run(token: ColumnOrName) -> Column:
    """Extract the first sequence of Unicode letters (``x`` from ``x-ray``), or an empty string if none."""
    return F.regexp_extract(token, LETTER_RUN, 0)


def tokens_letters(line: ColumnOrName) -> Column:
    """Extract the first sequence of letters from each space-separated token that has one.

    A single regex pass captures the letters and skips the rest of each token, avoiding a separate split.
    """
    return F.regexp_extract_all(line, F.lit(f"({LETTER_RUN})[^ ]*"), 1)


def tokens_word(line: ColumnOrName) -> Column:
    """Extract sequences of Unicode letters, numbers, underscores and apostrophes."""
    return F.regexp_extract_all(line, F.lit(WORD), 0)


def tokens_nonword_split(line: ColumnOrName) -> Column:
    """Split on sequences of non-word characters. A leading or trailing separator yields an empty token."""
    return F.split(line, NON_WORD_RUN)


def tokens_ascii(line: ColumnOrName) -> Column:
    """Extract sequences of ASCII letters and apostrophes. Accented letters act as separators."""
    return F.regexp_extract_all(line, F.lit(ASCII_WORD), 0)


def tokens_whitespace(line: ColumnOrName) -> Column:
    """Split on sequences of ASCII whitespace. Leading or trailing whitespace yields an empty token."""
    return F.split(line, WHITESPACE_RUN)


TOKENIZERS: dict[str, Tokenizer] = {
    "space": tokens_space,
    "letters": tokens_letters,
    "word": tokens_word,
    "nonword": tokens_nonword_split,
    "ascii": tokens_ascii,
    "whitespace": tokens_whitespace,
}
