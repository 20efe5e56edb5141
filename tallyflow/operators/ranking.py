"""Ranks and running sums that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName, Names, as_names
from tallyflow.plans.workspace import materialize


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, group: Names, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies a ``row_number`` limit of up to 1,000 before the shuffle, so each task
    shuffles at most ``k`` rows even for the largest group.
    """
    rank = F.row_number().over(Window.partitionBy(*as_names(group)).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def rank_all(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    *,
    group: Names = (),
    running_sums: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, along with any requested running sums.

    The rows are range-partitioned and each partition is ranked independently. When a group spans
    multiple partitions, its totals from the preceding partitions are added as offsets.
    """
    keys = as_names(group)
    sum_columns = {"rank": F.lit(1), **(running_sums or {})}
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    ).withColumn("_group", F.struct(*keys) if keys else F.lit(0))

    totals = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(value).alias(name) for name, value in sum_columns.items())
    )
    preceding_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_columns)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one row per partition.
    offsets = totals.select(
        "_group", "_range", preceding_totals.alias("_before")
    ).filter("_before.rank > 0")

    running_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_columns = {
        name: F.coalesce(F.sum(value).over(running_window), F.lit(0))
        + F.coalesce(F.col("_before")[name], F.lit(0))
        for name, value in sum_columns.items()
    }
    joined = partitioned.join(F.broadcast(offsets), ["_group", "_range"], "left")
    return joined.withColumns(output_columns).drop("_group", "_range", "_before")
