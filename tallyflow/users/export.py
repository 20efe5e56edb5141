"""Lossless CSV export of users, partitioned by city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.paths import encode_partition_value
from tallyflow.operators.joins import join_left
from tallyflow.sinks.files import read_csv_output, sink_csv
from tallyflow.users.records import USER_DETAIL_FIELDS, USER_FIELDS

_FILE_SCHEMA = "id bigint, " + ", ".join(
    f"{name} string" for name in (*USER_DETAIL_FIELDS, "city_name")
)


def run_city_export(users: DataFrame, cities: DataFrame, output_path: str) -> None:
    """Overwrite ``output_path`` with the users as CSV, in one ``city=NAME`` partition per city.

    Users with a missing or empty city go to Spark's default (null) partition. Not every string is
    a valid directory name, so the files also store the exact value as ``city_name``.
    """
    user_cities = cities.select("id", F.nullif("city", F.lit("")).alias("city_name"))
    enriched = join_left(users.select(*USER_FIELDS), user_cities, "id")
    sink_csv(
        enriched.withColumn("city", encode_partition_value("city_name")),
        output_path,
        partition_by=["city"],
    )


def read_city_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported users and their ``city``, preserving the exact original values."""
    df = read_csv_output(spark, path, f"{_FILE_SCHEMA}, city string", line_breaks=True)
    return df.select(*USER_FIELDS, F.col("city_name").alias("city"))
