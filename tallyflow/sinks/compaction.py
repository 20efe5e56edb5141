"""Compaction of the small files that appends create in partitioned tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.columns import sql_string
from tallyflow.functions.paths import parent_folder, uri_to_path
from tallyflow.operators.joins import join_lookup
from tallyflow.plans.sizing import salt
from tallyflow.plans.workspace import materialize
from tallyflow.sinks.tables import get_table_details

# The catalog's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_partition_file_stats(spark: SparkSession, table: str) -> DataFrame:
    """Return each partition's number of non-empty ``files``, their total ``bytes`` and their ``folder``."""
    partition_cols = get_table_details(spark, table).get("partition_columns", [])
    spark.catalog.refreshTable(table)
    files_df = (
        spark.table(table)
        .select(*partition_cols, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files_df.groupBy(partition_cols).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        parent_folder(uri_to_path(F.min("file_path"))).alias("folder"),
    )


def run_compaction(
    spark: SparkSession, table: str, target_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Compact partitions that have more files than their size requires, and return their previous file stats.

    A single job writes the new files alongside the old ones, then each partition's catalog location is
    switched atomically. Readers see every row exactly once throughout, and an interrupted run is safe to
    retry. The old ``folder`` is left for the table owner to remove. Appends must be paused during the run.
    """
    details = get_table_details(spark, table)
    partition_cols = details.get("partition_columns")
    if not partition_cols or "num_buckets" in details or target_bytes < 1:
        raise ValueError(
            "compaction needs a partitioned table without buckets, and a positive file size"
        )
    stats_df = get_partition_file_stats(spark, table)
    fragmented_df = stats_df.withColumn(
        "_files", F.ceil(F.col("bytes") / target_bytes)
    ).filter("files > _files")
    plan_df = materialize(
        fragmented_df.withColumn("_number", F.monotonically_increasing_id()), "crowded"
    )
    if plan_df.isEmpty():
        return plan_df.select(stats_df.columns)

    df = spark.table(table)
    root = f"{details['location'].rstrip('/')}/_compacted/{uuid4().hex}"
    joined_df = join_lookup(
        df,
        plan_df.select(*partition_cols, "_files", "_number"),
        partition_cols,
        null_is_value=True,
    )
    salted_df = joined_df.withColumn("_file", salt(df, F.col("_files"))).repartition(
        "_number", "_file"
    )
    options = {
        **details.get("storage_properties", {}),
        "path": root,
        "maxRecordsPerFile": "0",
    }
    writer = (
        salted_df.drop(*partition_cols, "_files", "_file")
        .write.format(details["provider"])
        .options(**options)
    )
    writer.partitionBy("_number").save()

    value_exprs = (
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
        for name in partition_cols
    )
    for partition_id, *partition_values in plan_df.select(
        "_number", *value_exprs
    ).toLocalIterator():
        spec = ", ".join(
            f"`{name}` = {sql_string(value)}"
            for name, value in zip(partition_cols, partition_values)
        )
        spark.sql(
            f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {sql_string(f'{root}/_number={partition_id}')}"
        )
    return plan_df.select(stats_df.columns)
