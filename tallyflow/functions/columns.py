"""Helpers for functions that accept a Column or a column name."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_names(names: Names) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def sql_string(text: str) -> str:
    """Quote a string as a SQL literal, for statements that can't be parameterized, such as view definitions.

    Braces are also escaped to prevent Spark's ``${name}`` variable substitution.
    """
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of recomputing it.

    Catalyst inlines a projected expression into every filter that references it, but does not
    inline generator output.
    """
    return F.explode(F.array(expr))
