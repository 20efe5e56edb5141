"""Projections, unions and branches."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName, as_column
from tallyflow.plans.workspace import materialize


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select and rename columns, given as ``{new name: column}``."""
    return df.select(
        *(as_column(column).alias(name) for name, column in columns.items())
    )


def derive_column(df: DataFrame, name: str, expression: Column | str) -> DataFrame:
    """Add or replace a column using a Column expression or a SQL string."""
    return df.withColumn(
        name, F.expr(expression) if isinstance(expression, str) else expression
    )


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, ignoring any that do not exist."""
    return df.drop(*names)


def key_by(
    df: DataFrame, key: ColumnOrName, value: ColumnOrName | None = None
) -> DataFrame:
    """Map each row to a ``key`` and a ``value``. The value defaults to a struct of the whole row."""
    return project(df, {"key": key, "value": F.struct("*") if value is None else value})


def to_record(df: DataFrame, *names: str) -> DataFrame:
    """Rename columns by position. Given multiple names, a single struct column is flattened first."""
    if len(df.columns) == 1 and len(names) > 1:
        df = df.toDF("record").select("record.*")
    return df.toDF(*names)


def split_to_rows(df: DataFrame, column: str, separator: str) -> DataFrame:
    """Split a column on a regular expression and explode it into one row per token."""
    return df.withColumn(column, F.explode(F.split(column, separator)))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, others, first)


def union_tagged(inputs: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union named DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        *(df.select(F.lit(tag).alias(column), "*") for tag, df in inputs.items())
    )


def split_outputs(
    df: DataFrame, branches: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> dict[str, DataFrame]:
    """Materialize the input once and derive named outputs from it. A row may appear in several outputs."""
    materialized_df = materialize(df, "branches")
    return {tag: branch(materialized_df) for tag, branch in branches.items()}
