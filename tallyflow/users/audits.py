"""Data-quality reports on the user files and the warehouse.

Comparisons union and aggregate their two inputs instead of joining them, so duplicate ids increase
a count rather than causing join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.csv_fields import split_fields
from tallyflow.functions.text import parse_integer, to_lower
from tallyflow.operators.csv_lines import parse_csv_column
from tallyflow.operators.joins import join_lookup
from tallyflow.operators.relational import union_tagged
from tallyflow.operators.schemas import check_schema, conform_schema
from tallyflow.sinks.tables import sink_table_truncate
from tallyflow.users.records import (
    CITY_SCHEMA,
    CITY_TEXT_SCHEMA,
    USER_DETAIL_FIELDS,
    USER_FIELDS,
    USER_TEXT_SCHEMA,
    data_lines,
    filter_v1_lines,
    get_latest_records,
    parse_user_records,
)


def _count_rows_per_input(**inputs: DataFrame) -> DataFrame:
    """Return each distinct row across the inputs, with one occurrence count column per input."""
    unioned = union_tagged(inputs, "side")
    counts = (F.count_if(F.col("side") == name).alias(name) for name in inputs)
    return unioned.groupBy(unioned.columns[1:]).agg(*counts)


def warehouse_reconciliation(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Reconcile each id's warehouse rows against its latest record in the source files."""
    detail_columns = [
        F.nullif(name, F.lit("")).alias(name) for name in USER_DETAIL_FIELDS
    ]
    record_counts = _count_rows_per_input(
        stored=users.filter("id IS NOT NULL").select("id", *detail_columns),
        exported=get_latest_records(parse_user_records(lines), "id"),
    )
    id_counts = record_counts.groupBy("id").agg(
        F.sum("stored").alias("table_rows"),
        F.sum(F.col("stored") * F.col("exported")).alias("agreeing_rows"),
        F.sum("exported").alias("records"),
    )
    status = (
        F.when(F.col("table_rows") == 0, "files_only")
        .when(F.col("records") == 0, "table_only")
        .when(F.col("agreeing_rows") == F.col("table_rows"), "same")
        .otherwise("differs")
    )
    return id_counts.select("id", "table_rows", "agreeing_rows", status.alias("status"))


def city_reconciliation(city_lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Reconcile each id's distinct cities in the warehouse against the valid city lines."""
    exported = parse_csv_column(
        data_lines(city_lines).select("body"), "body", CITY_SCHEMA, on_error="skip"
    )
    city_counts = _count_rows_per_input(
        exported=exported, stored=cities.withColumn("city", F.nullif("city", F.lit("")))
    )
    in_files = F.col("exported") > 0
    in_table = F.col("stored") > 0
    status = (
        F.when(~F.bool_or(in_table), "files_only")
        .when(~F.bool_or(in_files), "table_only")
        .when(F.bool_and(in_files & in_table), "same")
        .otherwise("differs")
    )
    by_id = city_counts.filter("id IS NOT NULL").groupBy("id")
    return by_id.agg(
        F.count_if(in_files).alias("file_cities"),
        F.count_if(in_table).alias("table_cities"),
        status.alias("status"),
    )


def file_layouts(lines: DataFrame) -> DataFrame:
    """Report each distinct user file header and its schema drift from the six standard fields.

    Jobs that read fields by position are correct only for files whose header is ``standard``.
    """
    by_header = lines.filter("byte_offset = 0").groupBy(F.col("body").alias("header"))
    actual_fields = split_fields("header")
    expected_fields = F.lit(list(USER_FIELDS))
    return by_header.agg(
        F.count("*").alias("files"), F.min("file_path").alias("example_file")
    ).withColumns(
        {
            "standard": actual_fields == expected_fields,
            "missing_fields": F.array_join(
                F.sort_array(F.array_except(expected_fields, actual_fields)), ","
            ),
            "extra_fields": F.array_join(
                F.sort_array(F.array_except(actual_fields, expected_fields)), ","
            ),
        }
    )


def spelling_corrections(users: DataFrame, cities: DataFrame) -> DataFrame:
    """Map professions and cities that differ only in case or padding to their most frequent spelling.

    The result can be used as a lookup table for ``lookup_replace``.
    """
    fields = {"profession": users.select("profession"), "city": cities.select("city")}
    values = union_tagged(
        {name: df.toDF("value") for name, df in fields.items()}, "field"
    ).dropna()
    counts = (
        values.groupBy("field", "value")
        .count()
        .withColumn("folded", to_lower(F.trim("value")))
    )
    most_frequent = F.min(F.struct((-F.col("count")).alias("negated"), "value"))[
        "value"
    ]
    canonical_spellings = counts.groupBy("field", "folded").agg(
        most_frequent.alias("correction")
    )
    corrections = join_lookup(counts, canonical_spellings, ["field", "folded"]).filter(
        "value != correction"
    )
    return corrections.select("field", "value", "correction", "count")


def join_key_audit(user_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Return the raw user ids that match more city lines when joined as integers than as strings."""

    def extract_raw_ids(lines: DataFrame, schema: str) -> DataFrame:
        parsed = parse_csv_column(data_lines(lines), "body", schema, on_error="skip")
        return parsed.select(F.col("id").alias("id_text"))

    raw_id_counts = _count_rows_per_input(
        user_count=extract_raw_ids(filter_v1_lines(user_lines), USER_TEXT_SCHEMA),
        text_matches=extract_raw_ids(city_lines, CITY_TEXT_SCHEMA),
    )
    numeric_ids = raw_id_counts.withColumn("number", parse_integer("id_text")).filter(
        "number IS NOT NULL"
    )
    # Each window partition has one row per string representation of a number (sign, leading zeros).
    number_matches = F.sum("text_matches").over(Window.partitionBy("number"))
    match_counts = numeric_ids.withColumn("number_matches", number_matches).drop(
        "number"
    )
    return match_counts.filter("user_count > 0 AND number_matches > text_matches")


def city_coverage(users: DataFrame, cities: DataFrame) -> DataFrame:
    """Report the unmatched rows and fan-out of joining users to cities, without running the join."""
    id_counts = _count_rows_per_input(
        users=users.select("id"), cities=cities.select("id")
    )
    user_rows = F.col("users")
    city_rows = F.col("cities")
    status = (
        F.when(F.col("id").isNull(), "null_id")
        .when(city_rows == 0, "no_city")
        .when(user_rows == 0, "no_user")
        .when((user_rows == 1) & (city_rows == 1), "one_to_one")
        .otherwise("repeated")
    )
    match_count = F.when(F.col("id").isNull(), 0).otherwise(city_rows)
    return id_counts.groupBy(status.alias("status")).agg(
        F.count("id").alias("ids"),
        F.sum(user_rows).alias("user_rows"),
        F.sum(city_rows).alias("city_rows"),
        F.sum(user_rows * match_count).alias("inner_rows"),
        F.sum(user_rows * F.greatest(match_count, F.lit(1))).alias("left_rows"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column as strings: null, empty, padded and distinct counts, and the top value."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    unpivoted = string_df.unpivot([], df.columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    # Add a zero-count null placeholder per column so that an empty table is still profiled.
    column_names = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    unpivoted = unpivoted.unionByName(
        column_names.withColumn("rows", F.lit(0)), allowMissingColumns=True
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.sum("rows").alias("rows")
    )

    value, row_count = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("negated"), value))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return value_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("total_rows"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(value == "").alias("empty_rows"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_rows"
        ),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["negated"]).alias("top_count"),
    )


def run_conform_table(
    df: DataFrame, schema: str, table: str, report_faults: bool = False
) -> DataFrame:
    """Reload a table with rows conformed to ``schema``, and return every row with its validation error.

    A nonconforming row fails the job before the table is modified, unless ``report_faults`` is
    set, in which case it is excluded from the table.
    """
    output_df = conform_schema(df, schema, on_error="skip") if report_faults else df
    sink_table_truncate(output_df, table, schema)
    return check_schema(df, schema)
