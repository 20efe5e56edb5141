"""Test water-filling allocation against hand-computed targets, and seeded resampling."""

import random
from collections import Counter

import pytest

from tallyflow.llm.mixing import (
    MixingBudget,
    assign_cyclic_weights,
    mix_sources,
    resample_documents,
    water_fill,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
    split_ascii_whitespace,
)

SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    ("total", "targets"),
    [
        (30, [10, 10, 10, 0, 0]),
        (120, [30, 45, 45, 0, 0]),
        (170, [30, 60, 80, 0, 0]),
        (9000, [30, 60, 3000, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_within_source_caps(spark, total, targets):
    sources = spark.createDataFrame(
        [(10, 1), (20, 1), (1000, 1), (50, 0), (0, 5)], "source_size long, weight int"
    )
    assert [
        row.target for row in water_fill(sources, total, 3).collect()
    ] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = spark.createDataFrame(
        [(0, "", source) for source in ("b", None, "B", "é", "", "b")], SCHEMA
    )
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_sampled_sizes_are_within_half_a_document_of_targets(spark, as_if_large):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["a", "a", "b", "b", "b", None]
    docs = spark.createDataFrame(
        [(n, "w " * rng.randrange(200), rng.choice(sources)) for n in range(900)],
        SCHEMA,
    )
    weights = spark.createDataFrame(
        [("hot", 1), ("a", 1), ("a", 1), (None, 3)], "source string, weight int"
    )
    rows = mix_sources(docs, weights).collect()

    sampled_sizes = Counter()
    source_sizes = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        assert (
            row.size == len(split_ascii_whitespace(row.text))
            and row.taken == row.size * row.repeats
            and row.repeats <= 3
        )
        sampled_sizes[row.source] += row.taken
        source_sizes[row.source] += row.size
    assert all(
        abs(sampled_sizes[source] - target) <= 100 for source, target in targets.items()
    )
    assert sum(targets.values()) == pytest.approx(source_sizes.total())
    assert sampled_sizes["b"] == 0 and sampled_sizes[None] == 3 * source_sizes[None]

    expected_repeats = +Counter({row.doc_id: row.repeats for row in rows})
    assert (
        Counter(
            row.doc_id
            for row in resample_documents(docs.repartition(5), weights).collect()
        )
        == expected_repeats
    )
    assert to_multiset(
        mix_sources(docs, weights, budget=MixingBudget(seed=1))
    ) != to_multiset(rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, EDGE_CASE_DOCS[:3], []])
def test_edge_case_rows_from_single_source_are_sampled_once(spark, rows):
    docs = documents(spark, rows).selectExpr("*", "string(NULL) AS source")
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, (1,)))
    expected = [
        (doc_id, len(split_ascii_whitespace(text)), len(split_ascii_whitespace(text)))
        for doc_id, text in rows
    ]
    assert to_multiset(mixed_df.select("doc_id", "size", "taken")) == to_multiset(
        expected
    )
    assert_preserves_extra_columns(mixed_df, "size")
