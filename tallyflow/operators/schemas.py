"""Schema validation and enforcement, including the ``NOT NULL`` constraints that file formats ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tallyflow.operators.cleaning import ErrorPolicy, row_error_policy, try_convert

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """A schema given as such or as DDL text, like ``id int NOT NULL, city string``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _cast_and_validate(df: DataFrame, field: StructField) -> tuple[Column, Column]:
    """Return the column cast to its declared type, and an error code that is null for valid values."""
    value = F.col(field.name)
    source_type = df.schema[field.name].dataType
    converted = try_convert(value, source_type, field.dataType)
    is_numeric_cast = isinstance(source_type, NumericType) and isinstance(
        field.dataType, NumericType
    )
    null_error = F.lit(None if field.nullable else f"null_{field.name}").cast("string")
    cast_error = (
        f"{field.name}_overflow" if is_numeric_cast else f"{field.name}_invalid"
    )
    error = F.when(value.isNull(), null_error).when(converted.isNull(), cast_error)
    return converted.alias(field.name), error


def check_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast each row to the schema, adding the original row (``source``) and first error, if any (``fault``).

    The error code is ``null_NAME`` for a missing required value, ``NAME_overflow`` for a number out
    of range and ``NAME_invalid`` for any other failed cast. Invalid values become null.
    """
    values, errors = zip(
        *(_cast_and_validate(df, field) for field in as_struct(schema))
    )
    return df.select(
        F.struct("*").alias("source"), *values, F.coalesce(*errors).alias("fault")
    )


def conform_schema(
    df: DataFrame, schema: Schema, on_error: ErrorPolicy = "fail"
) -> DataFrame:
    """Select and cast exactly the declared columns, handling invalid rows according to ``on_error``."""
    values, errors = zip(
        *(_cast_and_validate(df, field) for field in as_struct(schema))
    )
    first_error = F.coalesce(*errors)
    row_json = F.to_json(F.struct(*df.columns))
    message = F.concat(
        F.lit("row doesn't fit the schema, "), first_error, F.lit(": "), row_json
    )
    return row_error_policy(df, first_error.isNotNull(), on_error, message).select(
        *values
    )
