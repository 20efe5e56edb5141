"""Writers for catalog tables."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.schemas import Schema, as_struct, conform_schema
from tallyflow.plans.workspace import materialize
from tallyflow.session import scoped_settings

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class SchemaMismatch(ValueError):
    """Raised when an existing table's columns or types differ from the expected schema."""


def get_table_details(spark: SparkSession, name: str) -> dict:
    """Return the catalog metadata for a table or view."""
    details_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
    )
    return json.loads(details_df.first()[0])


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location."""
    return get_table_details(spark, name)["location"].rstrip("/")


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the ``TBLPROPERTIES`` of a table or view."""
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}).collect()
    )


def require_schema(spark: SparkSession, name: str, schema: Schema) -> None:
    """Raise :class:`SchemaMismatch` if a table's column names, order or types differ from ``schema``."""
    actual = spark.table(name).schema.simpleString()
    expected = as_struct(schema).simpleString()
    if actual != expected:
        raise SchemaMismatch(f"table {name} has the schema {actual}, not {expected}")


def ensure_table(
    spark: SparkSession, name: str, schema: Schema, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty table if it is missing. Raise if an existing one has a different schema.

    Partition columns must come last in the schema, matching Spark's column order.
    """
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    columns_ddl = as_struct(schema).toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause}",
        args={"name": name},
    )
    require_schema(spark, name, schema)


def sink_table_overwrite(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a table's data and schema. Rows are materialized first, so a bad row leaves the table intact."""
    materialize(rows, "load").write.saveAsTable(
        name, mode="overwrite", partitionBy=list(partition_by) or None
    )


def sink_table_truncate(rows: DataFrame, name: str, schema: Schema) -> None:
    """Truncate and reload a table with a fixed schema. A row that doesn't conform fails the job.

    Rows are conformed and materialized first, so such a failure leaves the existing data intact.
    """
    spark = rows.sparkSession
    ensure_table(spark, name, schema)
    conformed_df = materialize(conform_schema(rows, schema), "load")
    with scoped_settings(spark, {_OVERWRITE_MODE: "static"}):
        conformed_df.write.insertInto(name, overwrite=True)


def sink_table_append(rows: DataFrame, name: str, schema: Schema) -> None:
    """Append rows to a table with a fixed schema. Not idempotent: a rerun appends duplicates."""
    ensure_table(rows.sparkSession, name, schema)
    conform_schema(rows, schema).write.insertInto(name)


def sink_table_partitions(
    rows: DataFrame, name: str, partition_by: Sequence[str]
) -> None:
    """Dynamically overwrite the partitions present in ``rows``, leaving other partitions unchanged."""
    spark = rows.sparkSession
    reordered_df = rows.select(*rows.drop(*partition_by).columns, *partition_by)
    ensure_table(spark, name, reordered_df.schema, partition_by)
    with scoped_settings(spark, {_OVERWRITE_MODE: "dynamic"}):
        reordered_df.write.insertInto(name, overwrite=True)


def sink_table_partition(rows: DataFrame, name: str, **partition: int) -> None:
    """Overwrite one integer-valued static partition of an existing table, even if ``rows`` is empty."""
    spec = ", ".join(
        f"`{column}` = {int(value)}" for column, value in partition.items()
    )
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE IDENTIFIER(:name) PARTITION ({spec}) SELECT * FROM {{rows}}",
        args={"name": name},
        rows=rows,
    )
