"""Test rendezvous hashing properties and contiguous slot assignment."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyflow.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tallyflow.session import scoped_settings
from tests.comparing import to_multiset, get_physical_plan
from tests.llm.corpora import EDGE_CASE_DOCS, assert_preserves_extra_columns, documents


def shards(spark, weights, key_expr="id"):
    return [
        row[0]
        for row in spark.range(20_000)
        .select(rendezvous_shard(F.expr(key_expr), weights))
        .collect()
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    assert Counter(shards(spark, [1, 0, 3, 6])) == pytest.approx(
        {0: 2000, 2: 6000, 3: 12_000}, rel=0.06
    )


def test_resharding_moves_rows_only_to_added_or_from_removed_shards(spark):
    before, after_add, after_remove = (
        shards(spark, weights) for weights in ([1] * 8, [1] * 9, [0] + [1] * 7)
    )
    assert Counter(
        new for old, new in zip(before, after_add) if old != new
    ) == pytest.approx({8: 20_000 / 9}, rel=0.06)
    assert {old for old, new in zip(before, after_remove) if old != new} == {0}
    assert (
        shards(spark, [1] * 8, "int(id)")
        == shards(spark, [1] * 8, "string(id)")
        == before
    )


def test_slots_are_contiguous_across_ranges_and_independent_of_partitioning(spark):
    input_df = spark.range(3000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        first, second = (
            assign_shards(df, [1, 2]).collect()
            for df in (input_df, input_df.repartition(3))
        )
    assert_contiguous_slots(first)
    assert len(first) == 3000 and to_multiset(first) == to_multiset(second)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_assigns_slot_to_every_edge_case_row(spark, rows):
    sharded_df = assign_shards(documents(spark, rows), [1] * 3)
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(
        rows
    ) and "Python" not in get_physical_plan(sharded_df)
    assert_contiguous_slots(sharded_df.collect())
    assert_preserves_extra_columns(sharded_df)


def test_writes_shards_as_partition_directories(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50), [1, 1], key_column="id")
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/shards").select(sharded_df.columns)
    ) == to_multiset(sharded_df)


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.lit(1), weights)
