"""Tests for broadcast and salted joins against nested-loop reference results."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyflow.operators import joins
from tallyflow.plans.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)
from tallyflow.plans.workspace import materialize
from tallyflow.session import scoped_settings
from tallyflow.sources.catalog import inline_table
from tallyflow.sources.lake import load
from tests.comparing import to_multiset, get_physical_plan


def generate_skewed_rows(seed, hot_keys):
    rng = random.Random(seed)
    keys = [*hot_keys * 12, *[None] * 8, *rng.choices(range(20), k=25)]
    return [(key, rng.choice("ab")) for key in keys]


@pytest.mark.parametrize("sliced_keys", [2, 1000])
@pytest.mark.parametrize("keeps_left", [False, True])
def test_join_handles_skew_on_either_or_both_sides(
    spark, as_if_large, monkeypatch, keeps_left, sliced_keys
):
    monkeypatch.setattr(joins, "_quarter_tasks", lambda _: sliced_keys)
    left_rows = generate_skewed_rows(1, [0, 1, 50])
    right_rows = generate_skewed_rows(2, [0, 2, 60]) + [(1, "c")]
    left_rows.append((2, "c"))
    expected = []
    for key, x in left_rows:
        matches = [
            y for right_key, y in right_rows if key is not None and key == right_key
        ]
        expected += [(key, x, y) for y in matches or [None] * keeps_left]

    join = joins.join_left if keeps_left else joins.join_inner
    joined = join(
        spark.createDataFrame(left_rows, "id int, x string"),
        spark.createDataFrame(right_rows, "id bigint, y string"),
        "id",
    )
    assert joined.columns == ["id", "x", "y"] and to_multiset(joined) == to_multiset(
        expected
    )


@pytest.mark.parametrize("heavy_key", ["0", "NULL"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, heavy_key):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        joins.ROWS_PER_SLICE_SETTING: "200",
    }
    df = spark.range(30_000, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {heavy_key}, id) AS id"
    )
    with scoped_settings(spark, settings):
        joined = joins.join_left(
            df, spark.range(30_000).withColumn("value", F.col("id")), "id"
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 8


@pytest.mark.parametrize("value", ["id", "id * 0", "map(0, timestamp_micros(id))"])
def test_high_fanout_key_is_spread_across_partitions(spark, value):
    df = spark.range(4000, numPartitions=1).selectExpr("0 AS key", value)
    left = df.toDF("key", "x")
    right = df.toDF("key", "y")
    joined = joins.join_inner(left, right, "key")
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000**2 and max(partition_sizes) < 4000**2 / 3


def test_high_row_count_prevents_broadcast_despite_compression(spark):
    duplicates_df = materialize(spark.range(30_000_000).select(F.lit(7).alias("id")))
    assert estimate_size_bytes(duplicates_df) < get_broadcast_threshold(
        spark
    ) and not fits_broadcast(duplicates_df)


@pytest.mark.parametrize(
    "holder", ["{}", "binary({})", "array(struct({}), NULL)", "map(1, {})"]
)
def test_long_values_prevent_broadcast_despite_compression(spark, holder):
    def materialize_values(length):
        value = holder.format(f"repeat('a', {length})")
        return materialize(
            spark.range(500, numPartitions=1).selectExpr(
                f"IF(id > 0, {value}, NULL) AS `a.b`"
            )
        )

    short_df = materialize_values(10)
    long_df = materialize_values(10_000)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert estimate_size_bytes(long_df) < get_broadcast_threshold(
            spark
        ) and not fits_broadcast(long_df)
        assert fits_broadcast(short_df) and fits_broadcast(long_df.filter("false"))


def test_join_lookup_accepts_precomputed_row_counts(spark, as_if_large):
    df = spark.createDataFrame([("a",)] * 9 + [("b",)], "city string")
    joined = joins.join_lookup(
        df, df.groupBy("city").count(), "city", row_count="count"
    )
    assert to_multiset(joined) == to_multiset([("a", 9)] * 9 + [("b", 1)])


def test_join_lookup_supports_null_safe_keys(spark, as_if_large):
    df = spark.createDataFrame([(None,)] * 9 + [("a",), ("b",)], "city string")
    totals = spark.createDataFrame([(None, 9), ("a", 1)], "city string, total int")
    joined = joins.join_lookup(df, totals, "city", null_is_value=True)
    assert to_multiset(joined) == to_multiset([(None, 9)] * 9 + [("a", 1)])


def test_join_broadcasts_only_within_threshold(spark, small_lake):
    users = load(spark, small_lake, "users")
    cities = load(spark, small_lake, "cities")
    assert "SortMergeJoin" not in get_physical_plan(
        joins.join_left(users, cities, "id")
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "SortMergeJoin" in get_physical_plan(
            joins.join_left(users, cities, "id")
        )


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_narrow_to_filters_without_shuffle(spark, limit):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered = joins.narrow_to(
            spark.range(5000), spark.range(-5, 100).selectExpr("int(id)"), "id"
        )
        assert to_multiset(filtered) == to_multiset(
            spark.range(100)
        ) and "SortMergeJoin" not in get_physical_plan(filtered)


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
@pytest.mark.parametrize("unwanted", [[], [None, 0, 0, *range(5, 500, 3)]])
def test_anti_join_is_exact_regardless_of_bitmap_saturation(
    spark, as_if_large, monkeypatch, unwanted, bitmap_words
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words)
    rows = [(value, key) for key, value in generate_skewed_rows(3, [0, 1])]
    keys = spark.createDataFrame([(key,) for key in unwanted], "id bigint")
    unmatched_df = joins.anti_join_keys(
        spark.createDataFrame(rows, "x string, id int"), keys, "id"
    )
    assert to_multiset(unmatched_df) == to_multiset(
        [(value, key) for value, key in rows if key is None or key not in unwanted]
    )


def test_anti_join_skips_shuffle_for_keys_absent_from_bitmap(spark, as_if_large):
    df = spark.range(5000, numPartitions=4).withColumn("origin", F.spark_partition_id())
    unmatched_rows = (
        joins.anti_join_keys(df, spark.range(0, 5000, 50), "id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(unmatched_rows) == 4900 and all(
        row.origin == row.task for row in unmatched_rows
    )


def test_lookup_replace_does_not_chain_replacements(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "z"), (4, None)], "id int, v string"
    )
    replaced = joins.lookup_replace(df, "v", inline_table(spark, {"a": "b", "b": "c"}))
    assert "BroadcastHashJoin" in get_physical_plan(replaced)
    assert to_multiset(replaced) == to_multiset(
        [(1, "b"), (2, "c"), (3, "z"), (4, None)]
    )
    assert to_multiset(
        joins.lookup_replace(df, "v", inline_table(spark, {}))
    ) == to_multiset(df)


def test_lookup_replace_allows_duplicates_but_rejects_conflicting_mappings(spark):
    df = spark.createDataFrame([("a",)], "v string")
    duplicate_mappings = spark.createDataFrame(
        [("a", "b")] * 2, "key string, value string"
    )
    assert to_multiset(
        joins.lookup_replace(df, "v", duplicate_mappings)
    ) == to_multiset([("b",)])
    with pytest.raises(PySparkException, match="two translations for a"):
        joins.lookup_replace(
            df, "v", duplicate_mappings.union(inline_table(spark, {"a": "c"}))
        ).collect()


def test_long_tail_join_broadcasts_hot_keys_and_returns_exact_result(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_MOST_FREQUENT_ROWS", 6)
    left_rows = [
        (key, n)
        for n, key in enumerate([1] * 30 + [2] * 20 + [3] * 9 + [4, 5, 6, None])
    ]
    right_rows = [
        (key, n) for n, key in enumerate([1] * 3 + [2] * 40 + [3, 4, 4, 5, 7, None])
    ]
    left = spark.createDataFrame(left_rows * 2, "key int, a int")
    right = spark.createDataFrame(right_rows, "key int, b int")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined = joins.join_inner_long_tail(left, right, "key")
        assert to_multiset(joined) == to_multiset(
            [
                (key, a, b)
                for key, a in left_rows * 2
                for right_key, b in right_rows
                if key and key == right_key
            ]
        )
    assert "LeftAnti" in get_physical_plan(joined)
