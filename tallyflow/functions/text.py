"""Column expressions for case conversion, integer parsing and the ``key: count`` line format."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyflow.functions.columns import ColumnOrName, as_column

COUNT_SEPARATOR = ": "


def to_upper(text: ColumnOrName) -> Column:
    """Convert to uppercase using full Unicode case mapping, so ``ß`` becomes ``SS``."""
    return F.upper(text)


def to_lower(text: ColumnOrName) -> Column:
    """Convert to lowercase using full Unicode case mapping."""
    return F.lower(text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire string."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: ColumnOrName, integer_type: DataType | str = "int") -> Column:
    """Parse ASCII digits with an optional sign, returning null for any other input or on overflow.

    This is stricter than a plain cast, which would accept ``" 7"``.
    """
    return F.when(
        is_full_match(text, "[+-]?[0-9]+"), as_column(text).try_cast(integer_type)
    )


def format_count(key: ColumnOrName, count: ColumnOrName) -> Column:
    """Format a ``key: count`` line. A null key is written as ``null``."""
    key_text = F.coalesce(as_column(key).cast("string"), F.lit("null"))
    return F.concat(key_text, F.lit(COUNT_SEPARATOR), as_column(count).cast("string"))


def parse_count(line: ColumnOrName) -> Column:
    """Split a ``key: count`` line at its last separator into a struct of ``key`` and ``count``.

    A line that doesn't end in the separator and a 64-bit integer fails the job.
    """
    line = as_column(line)
    count_text = F.substring_index(line, COUNT_SEPARATOR, -1)
    count = F.when(line.contains(COUNT_SEPARATOR), parse_integer(count_text, "bigint"))
    key = F.left(line, F.length(line) - F.length(count_text) - len(COUNT_SEPARATOR))
    parse_error = F.raise_error(
        F.concat(F.lit("line without an integer count: "), line)
    )
    return F.when(count.isNull(), parse_error).otherwise(
        F.struct(key.alias("key"), count.alias("count"))
    )
