"""Grouped counts and sums. All use map-side partial aggregation, so hot keys do not cause skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName


def count_by_keys(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count rows per combination of keys, as ``count``. Null is treated as a regular key."""
    return df.groupBy(*keys).count()


def count_by_key(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Count rows per key, as ``count``."""
    return count_by_keys(df, key)


def count_non_null(
    df: DataFrame, key: ColumnOrName, column: ColumnOrName, alias: str = "count"
) -> DataFrame:
    """Count a column's non-null values per key. Counting the key itself yields 0 for the null group."""
    return df.groupBy(key).agg(F.count(column).alias(alias))


def sum_by_key(
    df: DataFrame, key: ColumnOrName, value: ColumnOrName, alias: str = "sum"
) -> DataFrame:
    """Sum a value per key."""
    return df.groupBy(key).agg(F.sum(value).alias(alias))


def filter_min_count(
    counts_df: DataFrame, min_count: int = 2, column: str = "count"
) -> DataFrame:
    """Keep the groups with a count of at least ``min_count``."""
    return counts_df.filter(F.col(column) >= min_count)


def sql_aggregate(statement: str, **relations: DataFrame) -> DataFrame:
    """Run a SQL statement over DataFrames referenced by placeholders, e.g. ``... FROM {tokens}``."""
    if not relations:
        raise ValueError("the statement needs at least one relation")
    spark = next(iter(relations.values())).sparkSession
    return spark.sql(statement, **relations)
