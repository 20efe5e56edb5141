"""Frequency sketches whose size is independent of a column's cardinality."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.plans.workspace import materialize

# Count-min sketch dimensions. With N values, the probability of overestimating by more than
# N / 20,000 is below 1 in 10,000. Persisted sketches depend on both constants.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 2**18


def _misra_gries(df: DataFrame, num_counters: int) -> DataFrame:
    """Return lower-bound counts for up to ``num_counters`` values per task, plus its total keyed by null."""
    schema = pa.schema({"value": pa.string(), "count": pa.int64()})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, total = schema.empty_table(), 0
        for batch in batches:
            [column] = batch.columns
            items = (
                column.flatten() if pa.types.is_list(column.type) else column
            ).drop_null()
            total += len(items)
            batch_counts = pa.table(items.value_counts().flatten(), schema=schema)
            grouped = pa.concat_tables([summary, batch_counts]).group_by(
                "value", use_threads=False
            )
            merged = grouped.aggregate([("count", "sum")])
            counts = merged["count_sum"].to_numpy()
            if len(counts) > num_counters:
                counts = (
                    counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
                )
            summary = pa.table([merged["value"], counts], schema=schema).filter(
                counts > 0
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [total]], schema=schema)

    return df.mapInArrow(summarize_partition, "value string, count bigint")


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return strings with a relative frequency of at least ``support``, with an ``estimate`` and the ``total``.

    The column holds strings or string arrays. It is scanned once, with ``4 / support`` counters per
    task (Misra and Gries, 1982). Regardless of row order, there are no false negatives, no value
    with a frequency below ``0.75 * support`` is reported, and counts are underestimated by at most
    ``0.25 * support * total``.
    """
    summaries = materialize(
        _misra_gries(df.select(column), int(np.ceil(4 / support))), "counters"
    )
    total = summaries.filter("value IS NULL").agg(F.sum("count")).scalar()
    estimates = summaries.filter("value IS NOT NULL").groupBy(
        F.col("value").alias(column)
    )
    estimates = estimates.agg(F.sum("count").alias("estimate")).withColumn(
        "total", total
    )
    return estimates.filter(F.col("estimate") >= 0.75 * support * F.col("total"))


def _count_min_cells(column: str) -> Column:
    """Hash a value to one cell per count-min row and explode the flattened cell indices."""
    width = F.lit(COUNT_MIN_WIDTH)
    buckets = [
        F.pmod(F.xxhash64(F.lit(row), column), width) for row in range(COUNT_MIN_DEPTH)
    ]
    cells = [(row * width + bucket).cast("int") for row, bucket in enumerate(buckets)]
    return F.explode(F.array(*cells)).alias("cell")


def count_min_table(df: DataFrame, column: str) -> DataFrame:
    """Build a count-min sketch (Cormode and Muthukrishnan, 2005) as rows of ``cell`` and ``count``.

    The sketch is an ordinary grouped count, so two sketches can be merged by summing counts per cell.
    """
    return df.select(_count_min_cells(column)).groupBy("cell").count()


def count_min_lookup(sketch: DataFrame, query_df: DataFrame, column: str) -> DataFrame:
    """Return an upper-bound count ``estimate`` and the ``total`` for each distinct value in ``query_df``."""
    total = sketch.filter(F.col("cell") < COUNT_MIN_WIDTH).agg(F.sum("count")).scalar()
    # Safe to broadcast: the sketch has at most depth * width rows of two numbers each.
    counts = query_df.select(column, _count_min_cells(column)).join(
        F.broadcast(sketch), "cell", "left"
    )
    estimates = counts.groupBy(column).agg(
        F.min(F.zeroifnull("count")).alias("estimate")
    )
    return estimates.withColumn("total", F.coalesce(total, F.lit(0)))
