"""Sharding by weighted rendezvous hashing, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.frames import Carried, let, with_ordered_index
from tallyflow.plans.sizing import content_hash

# A double represents an integer of this many bits plus 0.5 exactly, so a uniform draw is never 0 or 1.
_HASH_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the highest-scoring shard for a key, where shard ``i`` has weight ``weights[i]``.

    The score is ``ln(u) / weight`` for a uniform hash ``u`` of the key and the shard, so shards receive
    keys in proportion to their weights. Scores are independent: adding a shard moves rows only into
    it, and setting a weight to 0 moves rows only out of it. Keys are hashed as strings, so changing
    their type does not reassign rows. Null is treated as a regular key.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights cannot be negative, and one must be positive")

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard), 64 - _HASH_BITS)
            uniform = (bits + 0.5) / float(2**_HASH_BITS)
            return F.when(
                weight > 0,
                F.struct((F.log(uniform) / weight).alias("bid"), shard.alias("shard")),
            )

        return F.array_max(
            F.transform(F.lit([float(weight) for weight in weights]), score_shard)
        )["shard"]

    return let(F.xxhash64(F.lit(seed), key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    *,
    key_column: str = "doc_id",
    seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a seeded hash of the key, giving each shard a reproducible random order. Rows
    with the same key, including null, share a shard and get adjacent slots. No task sorts a whole
    shard: range partitions are numbered independently, then offset by the sizes of preceding ranges.
    """
    key = F.col(key_column)
    passthrough = Carried(
        df,
        shard=rendezvous_shard(key, weights, seed),
        place=F.xxhash64(key, F.lit(seed)),
    )
    # Duplicate rows are interchangeable, so breaking ties by partition id does not affect the result.
    tiebreakers = {
        "content": content_hash(passthrough.rows.drop("shard")),
        "origin": F.spark_partition_id(),
    }
    indexed_df = with_ordered_index(
        passthrough.rows.withColumns(tiebreakers),
        ["shard", "place", *tiebreakers],
        "number",
    )

    range_stats = indexed_df.groupBy("shard", "range").agg(
        F.max("number").alias("last"), F.count("*").alias("rows")
    )
    last_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - 1
    # Safe to broadcast: rows are sorted by shard, so there are fewer groups than ranges plus shards.
    offsets = F.broadcast(
        range_stats.select("shard", "range", (last_slot - F.col("last")).alias("shift"))
    )
    joined_df = indexed_df.join(offsets, ["shard", "range"])
    return passthrough.restore(
        joined_df, shard="shard", slot=F.col("number") + F.col("shift")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard, each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
