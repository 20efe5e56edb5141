"""Tests for ranking, running sums and top-k against plain Python reference results."""

import random
from itertools import accumulate, groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.ranking import rank_all, top_k_per_group
from tallyflow.session import scoped_settings
from tests.comparing import to_multiset, get_physical_plan


@pytest.fixture(scope="module")
def groups():
    """Return (key, position, value) rows for a large dense group, a sparse group and two small groups."""
    rng = random.Random(3)
    positions = {
        "dense": range(9000),
        "sparse": sorted(
            {sign * rng.getrandbits(bits) for bits in range(1, 64) for sign in (1, -1)}
        ),
        "single": [5],
        None: [1, 2**40],
    }
    return [
        (key, position, rng.choice([None, *range(9)]))
        for key in positions
        for position in positions[key]
    ]


@pytest.fixture
def shuffled(spark, groups):
    return spark.createDataFrame(
        sorted(groups, key=hash), "key string, at bigint, value int"
    )


def group_rows_by_key(rows):
    return {key: list(group) for key, group in groupby(rows, itemgetter(0))}


def test_ranks_and_running_sums_continue_across_range_partitions(
    spark, groups, shuffled
):
    expected = [
        (*row, rank, total)
        for rows in group_rows_by_key(groups).values()
        for rank, (row, total) in enumerate(
            zip(rows, accumulate(r[2] or 0 for r in rows)), 1
        )
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = rank_all(
            shuffled, ["at"], group="key", running_sums={"total": "value"}
        )
        assert to_multiset(ranked) == to_multiset(expected)


def test_top_k_per_group_applies_limit_before_shuffle(shuffled):
    top_k_df = top_k_per_group(shuffled, "key", [F.desc("at")], 2)
    pre_shuffle_plan = get_physical_plan(top_k_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert to_multiset(
        top_k_df.filter("key = 'dense'").select("at", "rank")
    ) == to_multiset([(8999, 1), (8998, 2)])
