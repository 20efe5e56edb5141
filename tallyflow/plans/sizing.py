"""Size estimates for choosing between a broadcast and a shuffle, and for setting parallelism."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallyflow.session import scoped_settings

# By default, Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Below this size, task startup overhead outweighs the processing time.
_MIN_BYTES_PER_TASK = 256 * 1024
# Minimum in-memory size of a row or value, regardless of file compression.
_SLOT_BYTES = 8
# The broadcast threshold applies to file size; decoded rows may be up to this many times larger.
_MAX_EXPANSION_FACTOR = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Unknown sizes are reported as very large."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_decoded_bytes(column: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size as a fixed-width slot plus any variable-length or nested data."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(dtype, (StringType, BinaryType)):
        return slot_bytes + F.zeroifnull(F.octet_length(column))
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_decoded_bytes(column[field.name], field.dataType)
                for field in dtype
            ),
            slot_bytes,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = F.aggregate(
            column,
            slot_bytes,
            lambda acc, x: acc + _estimate_decoded_bytes(x, dtype.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(dtype, MapType):
        key_bytes = _estimate_decoded_bytes(
            F.map_keys(column), ArrayType(dtype.keyType)
        )
        return key_bytes + _estimate_decoded_bytes(
            F.map_values(column), ArrayType(dtype.valueType)
        )
    return slot_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast by file size, row count and decoded size.

    Millions of similar rows, or a few long and repetitive ones, compress to almost nothing, so data that
    passes the file size check is also scanned and measured.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if estimate_size_bytes(df) > threshold:
        return False
    df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    row_bytes = sum(
        (
            _estimate_decoded_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(0),
    )
    row_count, decoded_bytes = df.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    return (
        row_count * _SLOT_BYTES <= threshold
        and decoded_bytes <= _MAX_EXPANSION_FACTOR * threshold
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for layouts that adaptive execution cannot resize, such as buckets or state.

    Large inputs use the full shuffle parallelism. Small inputs get fewer partitions to avoid small files.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK + 2
    )
    return min(
        get_shuffle_parallelism(spark),
        max(min_partitions, size_bytes // _MIN_SPLIT_BYTES),
    )


def estimate_task_count(spark: SparkSession, size: int, max_per_task: int) -> int:
    """Estimate tasks for ``size`` bytes or rows, at most ``max_per_task`` each, using all cores if worthwhile."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK + 2
    )
    return max(min_tasks, size // max_per_task + 1)


def small_split_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the input split size, for sorting data that is much larger in memory than on disk."""
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        2 * _MIN_SPLIT_BYTES,
    )
    return scoped_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use all cores, before expensive per-row work.

    An input that already has enough splits is returned unchanged, so large data is never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if _MIN_BYTES_PER_TASK < size_bytes < num_cores * _MIN_SPLIT_BYTES // 2:
        return df.repartition(num_cores)
    return df


def content_hash(df: DataFrame) -> Column:
    """Return a hash of each row's numeric and string columns."""
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    return F.xxhash64(F.lit(0), *hash_cols)


def salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt in ``[0, num_buckets)`` for each row, to distribute rows that share a key.

    The content hash spreads distinct rows and the partition ID spreads duplicates. Unlike a random
    salt, it is deterministic across task retries, so no rows are lost or duplicated.
    """
    return F.pmod(
        F.shiftright(content_hash(df), 1) + F.spark_partition_id(), F.lit(num_buckets)
    )
