"""Read data lake tables, stored as ``NAME.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.plans.sizing import repartition_if_small
from tallyflow.plans.workspace import scratch_table
from tallyflow.storage import qualify

SCHEMAS = {
    "text_lines": "file_path string, line_no bigint, body string",
    "text_files": "file_path string, created_at timestamp, genre string",
    "file_events": "message_id bigint, publish_time timestamp, event_data string",
    "topic_messages": (
        "message_id bigint, publish_time timestamp, delivered_at timestamp, payload binary"
    ),
    "user_lines": "file_path string, byte_offset bigint, body string",
    "city_lines": "file_path string, byte_offset bigint, body string",
    "users": (
        "id bigint, firstname string, lastname string, email string, email2 string, "
        "profession string"
    ),
    "cities": "id bigint, city string",
    "profession_labels": "profession string, local_label string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``text_lines``, repartitioning small inputs so that tokenization uses all cores."""
    return repartition_if_small(load(spark, data_dir, "text_lines"))


def register_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register a table in the catalog for this run without copying data, and return its name."""
    name = scratch_table(spark, table)
    path = qualify(spark, f"{data_dir}/{table}.parquet")
    spark.catalog.createTable(name, path, "parquet", StructType.fromDDL(SCHEMAS[table]))
    return name
