"""Per-file word aggregations that shuffle the text only once.

The raw text is far smaller than its exploded (file path, word) rows. Each task gets a bounded amount of
text, so its counts fit in memory, and each file's rows are stored together.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.plans.sizing import salt, estimate_task_count
from tallyflow.plans.workspace import materialize
from tallyflow.words.occurrences import lower_counts

_TEXT_BYTES_PER_TASK = 12 * 1024 * 1024


def _repartition_by_file(lines: DataFrame) -> tuple[DataFrame, bool]:
    """Repartition by file and salt ``_piece`` (null for small files), and report whether any file was salted."""
    size_expr = F.sum(F.zeroifnull(F.octet_length("body")) + 1)
    file_sizes = materialize(
        lines.groupBy("file_path").agg(size_expr.alias("bytes")), "file_sizes"
    )
    total_bytes, max_file_bytes = (
        file_sizes.agg(F.sum("bytes"), F.max("bytes")).fillna(1).first()
    )
    num_tasks = estimate_task_count(
        lines.sparkSession, total_bytes, _TEXT_BYTES_PER_TASK
    )
    bucket_bytes = math.ceil(total_bytes / num_tasks / 4)
    bucket_counts = file_sizes.select(
        "file_path", F.ceil(F.col("bytes") / bucket_bytes).alias("_pieces")
    )
    joined = lines.join(
        F.broadcast(bucket_counts.filter("_pieces > 1")), "file_path", "left"
    )
    salted = joined.withColumn("_piece", salt(lines, F.col("_pieces"))).drop("_pieces")
    return (
        salted.repartition(num_tasks, "file_path", "_piece"),
        max_file_bytes > bucket_bytes,
    )


def aggregate_per_file(
    lines: DataFrame,
    agg_fn: Callable[..., DataFrame],
    /,
    *,
    stored: bool = True,
    **merge_fns: Callable[[str], Column],
) -> DataFrame:
    """Compute ``agg_fn(lines, "file_path")``, where ``agg_fn`` groups by the given columns plus its own keys.

    Files larger than a quarter of a task's input are salted and partially aggregated. ``merge_fns`` maps each
    metric column to the aggregate that merges its partial results. ``lines`` is scanned twice, so materialize
    it first if it is expensive to compute.

    Pass ``stored=False`` to skip materializing a result that is only read once. Any large files are then selected
    in a third scan and aggregated by ``agg_fn`` directly, without ``merge_fns``. Each line is still shuffled and
    aggregated only once.
    """
    partitioned, has_salted_files = _repartition_by_file(lines)
    partial_aggs = agg_fn(partitioned, "file_path", "_piece")
    if stored:
        partial_aggs = materialize(partial_aggs, "tallies")
    small_file_aggs = partial_aggs.filter("_piece IS NULL").drop("_piece")
    if not has_salted_files:
        return small_file_aggs
    if not stored:
        return small_file_aggs.unionByName(
            agg_fn(partitioned.filter("_piece IS NOT NULL"), "file_path")
        )
    large_file_groups = partial_aggs.filter("_piece IS NOT NULL").groupBy(
        partial_aggs.drop("_piece", *merge_fns).columns
    )
    merged = materialize(
        large_file_groups.agg(
            *(fn(name).alias(name) for name, fn in merge_fns.items())
        ),
        "merged",
    )
    return small_file_aggs.unionByName(merged)


def count_lowercase_words_per_file(lines: DataFrame) -> DataFrame:
    """Return the materialized ``count`` of each lowercased ``word`` per ``file_path``."""
    return aggregate_per_file(
        lines.select("file_path", "body"), lower_counts, count=F.sum
    )
