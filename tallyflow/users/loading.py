"""Ingestion of raw user lines with two error policies: quarantine invalid lines, or reject their day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.csv_lines import validate_csv_column, parse_csv_column
from tallyflow.plans.workspace import materialize
from tallyflow.sinks.tables import (
    sink_table_overwrite,
    sink_table_partition,
    sink_table_partitions,
)
from tallyflow.users.records import (
    USER_FIELDS,
    USER_SCHEMA,
    validate_user_lines,
    data_lines,
    extract_export_day,
    filter_v1_lines,
)


def run_load_with_quarantine(
    lines: DataFrame, users_table: str, quarantine_table: str
) -> None:
    """Overwrite ``users_table`` with valid, typed records and ``quarantine_table`` with invalid lines.

    Quarantined lines keep their raw text, location and error reason so they can be fixed at the source.
    """
    is_invalid = F.col("reason").isNotNull()
    validated = validate_user_lines(lines).select(
        F.when(~is_invalid, F.struct(*USER_FIELDS)).alias("user"),
        F.when(
            is_invalid, F.struct("file_path", "byte_offset", "body", "reason")
        ).alias("rejected"),
    )
    validated = materialize(validated, "checked")
    for struct_column, table in (("user", users_table), ("rejected", quarantine_table)):
        sink_table_overwrite(
            validated.filter(F.col(struct_column).isNotNull()).select(
                f"{struct_column}.*"
            ),
            table,
        )


def _filter_dated_lines(lines: DataFrame) -> DataFrame:
    return (
        filter_v1_lines(lines)
        .select("*", extract_export_day())
        .filter("data_time IS NOT NULL")
    )


def audit_daily_exports(lines: DataFrame) -> DataFrame:
    """Count data lines and invalid lines per export day, and locate the first invalid line."""
    is_data = F.col("byte_offset") != 0
    is_invalid = is_data & F.col("reason").isNotNull()
    file_stats = (
        validate_csv_column(filter_v1_lines(lines), "body", USER_SCHEMA)
        .groupBy("file_path")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("byte_offset"))).alias("first_bad_offset"),
        )
    )
    error_location = F.struct(
        F.col("file_path").alias("first_bad_file"), "first_bad_offset"
    )
    daily_stats = (
        _filter_dated_lines(file_stats)
        .groupBy("data_time")
        .agg(
            F.sum("data_lines").alias("data_lines"),
            F.sum("bad_lines").alias("bad_lines"),
            F.min(F.when(F.col("bad_lines") > 0, error_location)).alias("place"),
        )
    )
    return daily_stats.select("data_time", "data_lines", "bad_lines", "place.*")


def run_load_clean_days(lines: DataFrame, table: str) -> DataFrame:
    """Load each day with no invalid lines into its own table partition, and report on all days.

    A day with an invalid line is skipped without blocking the others. Only the partitions of loaded
    days are overwritten. Returns the :func:`audit_daily_exports` report with each day's ``loaded_rows``.
    """
    audit = materialize(audit_daily_exports(lines), "audit")
    # Safe to collect: the audit has one row per calendar day.
    clean_day_counts = dict(
        audit.filter("bad_lines = 0").select("data_time", "data_lines").collect()
    )
    clean_lines = data_lines(_filter_dated_lines(lines)).filter(
        F.col("data_time").isin(list(clean_day_counts))
    )
    users = parse_csv_column(
        clean_lines.select("data_time", "body"), "body", USER_SCHEMA
    )
    sink_table_partitions(users, table, ["data_time"])
    for day in (day for day, line_count in clean_day_counts.items() if line_count == 0):
        sink_table_partition(users.drop("data_time").limit(0), table, data_time=day)

    target_df = lines.sparkSession.table(table)
    loaded_counts = target_df.groupBy("data_time").agg(
        F.count("*").alias("loaded_rows")
    )
    return audit.join(loaded_counts, "data_time", "left").fillna(0, "loaded_rows")
