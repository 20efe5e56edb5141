"""Strict and lenient parsing of a column of CSV lines into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyflow.functions.columns import evaluate_once
from tallyflow.functions.csv_fields import (
    field_at,
    has_valid_quoting,
    is_blank,
    split_fields,
)
from tallyflow.operators.cleaning import ErrorPolicy, row_error_policy, try_convert
from tallyflow.operators.schemas import Schema, as_struct


def _with_split_fields(df: DataFrame, column: str, separator: str) -> DataFrame:
    return df.withColumn("_fields", evaluate_once(split_fields(column, separator)))


def _cast_and_validate_fields(
    column: str, schema: Schema, separator: str
) -> tuple[list[Column], Column]:
    """Return a split line's fields cast to their declared types, and its error reason (null if valid)."""
    struct_type = as_struct(schema)
    error_reason = (
        F.when(is_blank(column), "blank")
        .when(~has_valid_quoting(column, separator), "quoting")
        .when(F.array_size("_fields") != len(struct_type), "field_count")
    )
    values = []
    for position, field in enumerate(struct_type):
        raw_value = field_at("_fields", position)
        value = try_convert(raw_value, StringType(), field.dataType)
        values.append(value.alias(field.name))
        if field.dataType != StringType():
            error_reason = error_reason.when(
                raw_value.isNotNull() & value.isNull(), field.name
            )
    return values, error_reason


def validate_csv_column(
    df: DataFrame, column: str, schema: Schema, *, separator: str = ","
) -> DataFrame:
    """Add each line's fields, mapped to the schema by position, and a ``reason`` for malformed lines.

    The reason is the first failing check: ``blank``, ``quoting``, ``field_count``, or the name of
    a field that cannot be cast to its declared type. Empty fields are null.
    """
    values, error_reason = _cast_and_validate_fields(column, schema, separator)
    split_df = _with_split_fields(df, column, separator)
    return split_df.select(*df.columns, *values, error_reason.alias("reason"))


def parse_csv_column(
    df: DataFrame,
    column: str,
    schema: Schema,
    *,
    separator: str = ",",
    on_error: ErrorPolicy = "fail",
) -> DataFrame:
    """Replace a column of CSV lines with typed fields. See :func:`validate_csv_column` for the checks."""
    values, error_reason = _cast_and_validate_fields(column, schema, separator)
    message = F.concat(
        F.lit("malformed CSV line ("), error_reason, F.lit("): "), F.col(column)
    )
    split_df = _with_split_fields(df, column, separator)
    valid_df = row_error_policy(split_df, error_reason.isNotNull(), on_error, message)
    return valid_df.select(*(name for name in df.columns if name != column), *values)


def extract_fields_by_position(
    df: DataFrame,
    names: Sequence[str],
    positions: Column | None = None,
    *,
    separator: str = ",",
) -> DataFrame:
    """Replace the ``body`` column with the named fields as strings, without validating the line.

    Takes the leading fields by default, or those at the indices in the ``positions`` array column.
    Blank lines are skipped, empty and missing fields are null, and extra fields are ignored.
    """
    split_df = _with_split_fields(df.filter(~is_blank("body")), "body", separator)
    values = [
        field_at("_fields", index if positions is None else positions[index]).alias(
            name
        )
        for index, name in enumerate(names)
    ]
    return split_df.select(*(name for name in df.columns if name != "body"), *values)
