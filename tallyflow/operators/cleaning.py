"""Row filtering, type casting, and error policies for invalid rows."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from tallyflow.functions.columns import ColumnOrName, as_column
from tallyflow.functions.text import is_full_match, parse_integer

ErrorPolicy = Literal["skip", "fail"]


def filter_non_empty(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Keep the rows whose value is neither null nor the empty string."""
    return df.filter(as_column(column) != "")


def drop_rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def drop_rows_matching(
    df: DataFrame, column: ColumnOrName, pattern: str, *, full_match: bool = True
) -> DataFrame:
    """Drop rows whose value matches a regex in full, or anywhere if ``full_match`` is false. Nulls are kept."""
    matches = (
        is_full_match(column, pattern)
        if full_match
        else as_column(column).rlike(pattern)
    )
    return drop_rows_where(df, matches)


def row_error_policy(
    df: DataFrame,
    is_invalid: Column,
    policy: ErrorPolicy,
    message: Column | None = None,
) -> DataFrame:
    """Skip invalid rows, or fail the job on the first one with a message that describes it.

    The error is raised from a filter, so column pruning cannot remove the check.
    """
    if policy == "skip":
        return drop_rows_where(df, is_invalid)
    if policy != "fail":
        raise ValueError(f"the policy must be 'skip' or 'fail', not {policy!r}")
    if message is None:
        message = F.concat(F.lit("bad row: "), F.to_json(F.struct(*df.columns)))
    return df.filter(F.when(is_invalid, F.raise_error(message)).otherwise(True))


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to the target type, returning null on failure. Numbers are never wrapped or clamped."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return parse_integer(value, target_type)
    return value.try_cast(target_type)


def cast_column(
    df: DataFrame,
    column: str,
    target_type: DataType | str,
    on_error: ErrorPolicy = "fail",
) -> DataFrame:
    """Cast a column, preserving nulls and applying ``on_error`` to rows that fail to convert."""
    target_type = (
        DataType.fromDDL(target_type) if isinstance(target_type, str) else target_type
    )
    value = F.col(column)
    converted = try_convert(value, df.schema[column].dataType, target_type)
    message = F.concat(
        F.lit(f"{column} is no {target_type.simpleString()}: "), value.cast("string")
    )
    valid_df = row_error_policy(
        df, value.isNotNull() & converted.isNull(), on_error, message
    )
    return valid_df.withColumn(column, converted)
