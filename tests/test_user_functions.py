"""Tests for the Python UDF, UDTF and UDAF operators."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyflow.operators import user_functions
from tallyflow.sources.catalog import inline_table
from tallyflow.users.custom import searchable_names
from tests.comparing import to_multiset


def test_udf_map_preserves_large_integers_and_nulls(spark):
    df = spark.createDataFrame(
        [(2**62 + 1, "a"), (None, None)], "id bigint, name string"
    )
    mapped_df = user_functions.udf_map(
        df,
        lambda number, name: [repr(number), repr(name)],
        ["id", "name"],
        "array<string>",
        "seen",
    )
    assert sorted(row["seen"] for row in mapped_df.collect()) == [
        [str(2**62 + 1), "'a'"],
        ["None", "None"],
    ]


def test_udf_filter_accepts_truthy_and_falsy_results(spark):
    filtered_df = user_functions.udf_filter(
        spark.range(4), lambda number: [None, 0, "x", 7][number], "id"
    )
    assert to_multiset(filtered_df) == to_multiset([(2,), (3,)])


def test_udtf_flat_map_handles_empty_and_multi_batch_output(spark):
    df = spark.createDataFrame([("none", 0), ("many", 25_000)], "name string, size int")
    expanded_df = user_functions.udtf_flat_map(
        df,
        lambda size: ((n,) for n in range(size)),
        "size",
        "n int",
        keep=["name", "size"],
    )
    assert to_multiset(expanded_df) == to_multiset(
        [("many", 25_000, n) for n in range(25_000)]
    )


def run_tagged_udtf(spark, tags, **options):
    def route(mapping, value):
        yield ("known" if value in mapping else "unknown"), (
            mapping.get(value),
            len(mapping),
        )

    df = spark.createDataFrame([("a",), ("z",), (None,)], "v string")
    lookup_df = inline_table(spark, {"a": "A", "b": "B"})
    schema = "label string, entries int"
    return user_functions.udtf_side_input(
        df, route, "v", lookup_df, schema, tags, **options
    )


def test_udtf_receives_full_side_input_and_rejects_undeclared_tags(spark):
    outputs = {
        tag: to_multiset(df)
        for tag, df in run_tagged_udtf(spark, ["known", "unknown", "idle"]).items()
    }
    assert outputs == {
        "known": to_multiset([("A", 2)]),
        "unknown": to_multiset([(None, 2)] * 2),
        "idle": to_multiset([]),
    }
    with pytest.raises(PySparkException, match="undeclared tag: unknown"):
        run_tagged_udtf(spark, ["known"])


def test_side_input_is_complete_without_broadcast_joins_and_enforces_size_limit(
    spark, as_if_large
):
    assert to_multiset(
        run_tagged_udtf(spark, ["known", "unknown"])["known"]
    ) == to_multiset([("A", 2)])
    with pytest.raises(ValueError, match="more than 300"):
        run_tagged_udtf(spark, ["known", "unknown"], most_bytes=300)


def test_udtf_lookup_passes_matching_value_for_each_row(spark, as_if_large):
    df = spark.createDataFrame([("a",), ("z",), (None,)], "v string")
    lookup_df = inline_table(spark, {"a": "A"})
    outputs = user_functions.udtf_lookup(
        df,
        lambda label, value: [("out", (label or value,))],
        "v",
        lookup_df,
        "v",
        "label string",
        ["out"],
    )
    assert to_multiset(outputs["out"]) == to_multiset([("A",), ("z",), (None,)])


@pytest.mark.parametrize("keys_in_memory", [2, 1000])
def test_udaf_combine_is_independent_of_flush_frequency(spark, keys_in_memory):
    df = spark.range(1, 300, numPartitions=4).select(
        F.nullif(F.col("id") % 4, F.lit(0)).alias("key"),
        (F.col("id") * 6).alias("value"),
    )
    aggregated_df = user_functions.udaf_combine(
        df, "key", "value", math.gcd, "bigint", keys_in_memory=keys_in_memory
    )
    assert dict(aggregated_df.collect()) == {None: 24, 1: 6, 2: 12, 3: 6}


def test_names_are_normalized_for_search(spark):
    expected = {
        " Żółß": "zołss",
        "ŻÓŁSS ": "zołss",
        "\xa0ﬁ\t": "fi\t",
        "": "",
        None: None,
    }
    users_df = spark.createDataFrame(
        [(None, name) for name in expected], "id bigint, firstname string"
    )
    assert to_multiset(searchable_names(users_df)) == to_multiset(
        [(None, name, normalized) for name, normalized in expected.items()]
    )
