"""Schemas for the user exports, and helpers that parse their raw lines into ordered records.

Exports are stored under ``users/version=V/data_time=yyyyMMdd/``, possibly in subfolders. Version 1
has a fixed column order; later versions map columns by header name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.csv_lines import validate_csv_column

USER_DETAIL_FIELDS = ("firstname", "lastname", "email", "email2", "profession")
USER_FIELDS = ("id", *USER_DETAIL_FIELDS)
USER_SCHEMA = "id int, " + ", ".join(f"{field} string" for field in USER_DETAIL_FIELDS)
USER_TEXT_SCHEMA = ", ".join(f"{field} string" for field in USER_FIELDS)

CITY_FIELDS = ("id", "city")
CITY_SCHEMA = "id int, city string"
CITY_TEXT_SCHEMA = "id string, city string"

USERS_V1_PREFIX = "users/version=1/"
DAY_PARTITION_PATTERN = "data_time=" + "[0-9]" * 8


def extract_export_day(prefix: str = USERS_V1_PREFIX) -> Column:
    """Extract the ``data_time`` partition value directly after ``prefix`` in ``file_path``, or null."""
    day_str = F.regexp_extract("file_path", rf"\A{prefix}data_time=([0-9]{{8}})/", 1)
    return day_str.try_cast("int").alias("data_time")


def filter_v1_lines(lines: DataFrame) -> DataFrame:
    """Return lines from all files under the version 1 prefix, even those outside a date partition."""
    return lines.filter(F.col("file_path").startswith(USERS_V1_PREFIX))


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter(F.col("byte_offset") != 0)


def validate_user_lines(lines: DataFrame) -> DataFrame:
    """Parse version 1 data lines into typed fields, setting ``reason`` on invalid lines."""
    return validate_csv_column(data_lines(filter_v1_lines(lines)), "body", USER_SCHEMA)


def parse_user_records(lines: DataFrame) -> DataFrame:
    """Return the fields, ``data_time`` and ``place`` of valid version 1 lines with an id and a day.

    ``place`` is the ordering key: a record supersedes those with the same id and a lower ``place``.
    """
    valid_records = validate_user_lines(lines).filter(
        "reason IS NULL AND id IS NOT NULL"
    )
    dated_records = valid_records.select("*", extract_export_day()).filter(
        "data_time IS NOT NULL"
    )
    ordering_key = F.struct("data_time", "file_path", "byte_offset").alias("place")
    return dated_records.select(*USER_FIELDS, "data_time", ordering_key)


def get_latest_records(records: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record's detail fields per key, using an aggregate to avoid skew on hot keys."""
    latest_details = F.max_by(F.struct(*USER_DETAIL_FIELDS), "place").alias("last")
    return records.groupBy(*keys).agg(latest_details).select(*keys, "last.*")
