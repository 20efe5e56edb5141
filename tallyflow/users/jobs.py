"""End-to-end user jobs that read CSV files or tables and write to directories or tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.operators.csv_lines import validate_csv_column
from tallyflow.operators.joins import join_left
from tallyflow.operators.relational import union_all
from tallyflow.plans.workspace import materialize
from tallyflow.sinks.files import (
    list_completed_partitions,
    replace_csv_partitions,
    sink_count_lines,
    sink_csv,
    sink_csv_single,
)
from tallyflow.sinks.tables import sink_table_overwrite, sink_table_truncate
from tallyflow.sources.catalog import define_csv_table, inline_table, scan_table
from tallyflow.sources.csv_files import (
    scan_csv_header,
    scan_csv_positional,
    scan_csv_typed,
)
from tallyflow.sources.text import scan_data_lines
from tallyflow.users import counts
from tallyflow.users.records import (
    CITY_FIELDS,
    CITY_SCHEMA,
    DAY_PARTITION_PATTERN,
    USER_FIELDS,
    USER_SCHEMA,
    USER_TEXT_SCHEMA,
    extract_export_day,
)

ENRICHED_USER_SCHEMA = f"{USER_SCHEMA}, city string"
ALL_VERSIONS_FIELDS = (*USER_FIELDS, "newsletter")

# Polish translations of professions, used in the mapped output.
PROFESSION_LABELS = {"police officer": "policjant", "developer": "programista"}


def run_name_counts(spark: SparkSession, source_table: str, result_table: str) -> None:
    """Count the first names in a catalog table and overwrite the result table with the counts."""
    spark.catalog.refreshTable(source_table)
    sink_table_overwrite(
        counts.name_counts(scan_table(spark, source_table)), result_table
    )


def run_define_user_table(spark: SparkSession, version_path: str, table: str) -> None:
    """Register an external table over the daily user files of one schema version."""
    define_csv_table(
        spark, table, f"{version_path}/{DAY_PARTITION_PATTERN}", USER_TEXT_SCHEMA
    )


def run_profession_city_counts(
    spark: SparkSession, users_path: str, cities_path: str, output_path: str
) -> None:
    """Count users per profession and city and overwrite ``output_path`` with a single CSV file.

    Columns are resolved by header name, and ids are compared as strings.
    """
    users = scan_csv_header(spark, users_path, ["id", "profession"])
    cities = scan_csv_header(spark, cities_path, CITY_FIELDS)
    sink_csv_single(counts.profession_city_counts(users, cities), output_path)


def _list_day_partitions(spark: SparkSession, version_path: str) -> dict[int, str]:
    """Map the day of each existing partition to its glob-escaped path."""
    return {
        int(name.removeprefix("data_time=")): storage.escape_glob(
            f"{version_path}/{name}"
        )
        for name in storage.list_subfolders(spark, version_path)
        if re.fullmatch(DAY_PARTITION_PATTERN, name)
    }


def run_profession_city_backfill(
    spark: SparkSession,
    version_path: str,
    cities_path: str,
    output_path: str,
    first_day: int = 0,
    last_day: int = 99999999,
    redo: bool = False,
) -> list[int]:
    """Backfill user counts per profession and city for a date range, one CSV partition per day.

    Completed partitions are skipped unless ``redo`` is set, so an interrupted backfill can resume.
    All pending days share a single scan of the cities. Returns the days written.
    """
    storage.make_folder(spark, output_path)
    completed_days = (
        set()
        if redo
        else set(map(int, list_completed_partitions(spark, output_path, "data_time")))
    )
    pending_partitions = {
        day: path
        for day, path in _list_day_partitions(spark, version_path).items()
        if first_day <= day <= last_day and day not in completed_days
    }
    if pending_partitions:
        users = scan_csv_header(
            spark, list(pending_partitions.values()), ["id", "profession"], version_path
        )
        cities = scan_csv_header(spark, cities_path, CITY_FIELDS)
        users_with_day = users.select("*", extract_export_day(prefix=""))
        report = counts.profession_city_counts(users_with_day, cities, "data_time")
        replace_csv_partitions(report, output_path, "data_time", pending_partitions)
    return list(pending_partitions)


def _quarantine_malformed_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine malformed lines and return the ``profession`` of valid ones, reading the files once."""
    error = F.when(
        F.isnotnull("reason"), F.struct("file_path", "reason", "body")
    ).alias("fault")
    validated = materialize(
        validate_csv_column(lines, "body", USER_TEXT_SCHEMA).select(
            "profession", error
        ),
        "checked",
    )
    sink_csv(validated.filter("fault IS NOT NULL").select("fault.*"), quarantine_path)
    return validated.filter("fault IS NULL").select("profession").fillna("")


def run_profession_counts(
    spark: SparkSession,
    first_paths: list[str],
    second_paths: list[str],
    output_path: str,
    skip_malformed: bool = False,
    labels: Mapping[str, str] = PROFESSION_LABELS,
) -> dict[str, DataFrame]:
    """Count the users in two CSV inputs by profession, with translated and original labels.

    Overwrites ``mapped`` and ``original`` under ``output_path`` with 'label: count' lines and returns
    both results. A malformed line fails the job. With ``skip_malformed``, such lines overwrite the
    CSV directory ``malformed`` instead, each with its ``file_path`` and ``reason``.
    """
    if skip_malformed:
        lines = union_all(
            *(scan_data_lines(spark, paths) for paths in (first_paths, second_paths))
        )
        users = _quarantine_malformed_lines(lines, f"{output_path}/malformed")
    else:
        users = union_all(
            *(
                scan_csv_positional(spark, paths, USER_FIELDS)
                for paths in (first_paths, second_paths)
            )
        )
    outputs = counts.profession_counts(users, inline_table(spark, labels))
    for name, df in outputs.items():
        sink_count_lines(df.select("label", "count"), f"{output_path}/{name}")
    return outputs


def run_enrich_users(
    spark: SparkSession, users_root: str, cities_path: str, table: str
) -> None:
    """Parse all user files under ``users_root``, add each user's city, and truncate and reload a table.

    Malformed lines are skipped, ids are compared as integers, and users without a city are kept.
    Fails if the target table has a different schema.
    """
    users = scan_csv_typed(spark, users_root, USER_SCHEMA, on_error="skip")
    cities = scan_csv_typed(spark, cities_path, CITY_SCHEMA, on_error="skip")
    enriched = join_left(users, cities, "id", compute_once=True)
    sink_table_truncate(enriched, table, ENRICHED_USER_SCHEMA)


def run_user_versions_union(spark: SparkSession, users_root: str, table: str) -> None:
    """Load the user files of all schema versions into one table, partitioned by version and day.

    Columns are resolved from each file's header, and missing columns are filled with null.
    """
    partition_paths = [
        path
        for version in storage.list_subfolders(spark, users_root)
        if re.fullmatch("version=[0-9]{1,9}", version)
        for path in _list_day_partitions(spark, f"{users_root}/{version}").values()
    ]
    version = (
        F.regexp_extract("file_path", r"\Aversion=([0-9]+)/", 1)
        .cast("int")
        .alias("version")
    )
    users = scan_csv_header(spark, partition_paths, ALL_VERSIONS_FIELDS, users_root)
    output_df = users.select(
        *ALL_VERSIONS_FIELDS, version, extract_export_day(prefix="version=[0-9]+/")
    )
    sink_table_overwrite(output_df, table, partition_by=["version", "data_time"])
