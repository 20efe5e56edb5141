"""Streaming sources with explicit schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.paths import uri_to_path
from tallyflow.operators.schemas import as_struct
from tallyflow.sources.lake import SCHEMAS


def stream_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files from a folder recursively, using the schema of a lake table."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        folder, recursiveFileLookup=True
    )


def stream_messages(
    spark: SparkSession,
    path: str | None = None,
    *,
    source: str = "parquet",
    options: Mapping[str, str] | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream ``message_id``, ``publish_time``, ``delivered_at`` and ``payload`` from any source.

    Files under ``path`` are read with that schema. For a source with its own schema, such as a message
    broker, ``columns`` maps output columns to SQL expressions, e.g. ``{"payload": "value"}``.
    Unmapped columns are null.
    """
    schema = as_struct(SCHEMAS["topic_messages"])
    reader = spark.readStream.format(source).options(**(options or {}))
    if columns is None:
        return reader.schema(schema).load(path, recursiveFileLookup=True)
    return reader.load(path).select(
        *(
            F.expr(columns.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def stream_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files from a folder recursively, with one row (``file_path``, ``body``) per line."""
    lines = spark.readStream.text(folder, recursiveFileLookup=True)
    file_path = uri_to_path("_metadata.file_path").alias("file_path")
    return lines.select(file_path, F.col("value").alias("body"))
