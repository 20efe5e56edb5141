"""Tests for connected components and PageRank against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyflow.operators.graphs import connected_components, page_rank
from tallyflow.session import scoped_settings
from tallyflow.sources.lake import load
from tallyflow.users.queries import linked_user_accounts
from tests.comparing import to_multiset


def reference_connected_components(edges):
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_with_long_chain_hub_and_cycles(spark, as_if_large):
    rng = random.Random(5)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(70)
    ] + edges[:5]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edges_df = spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
        assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_connected_components_when_edges_exceed_task_memory_limit(spark, monkeypatch):
    monkeypatch.setattr("tallyflow.operators.graphs._LINKS_IN_MEMORY", 4)
    chain = random.Random(8).sample(range(24), 24)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        edges_df = spark.createDataFrame(
            list(zip(chain, chain[1:])), "a bigint, b bigint"
        )
        assert to_multiset(connected_components(edges_df)) == to_multiset(
            [(node, 0) for node in range(1, 24)]
        )


@pytest.mark.parametrize("lake", ["medium_lake", "odd_lake", "empty_lake"])
def test_linked_accounts(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    users = [
        user for user in load(spark, data_dir, "users").collect() if user.id is not None
    ]
    ids_by_address = defaultdict(list)
    for user in users:
        for value in filter(None, [user.email, user.email2]):
            address = value.strip(" ").encode().lower()
            if re.fullmatch(b"[^@ ]+@[^@ ]+", address):
                ids_by_address[address].append(user.id)
    edges = [(user.id, user.id) for user in users] + [
        (ids[0], n) for ids in ids_by_address.values() for n in ids
    ]
    components = reference_connected_components(edges)
    sizes = Counter(components.values())
    expected = [(user_id, root, sizes[root]) for user_id, root in components.items()]
    assert to_multiset(linked_user_accounts(spark, data_dir)) == to_multiset(expected)


def test_page_rank_with_self_loop_dangling_node_and_isolated_node(spark):
    edges = [("a", "b", 3), ("a", "a", 1), ("b", "end", 1), ("b", "a", 2)]
    scores = dict.fromkeys(["a", "b", "end", "lone"], 1 / 4)
    for _ in range(3):
        contributions = Counter()
        for source, target, weight in edges:
            contributions[target] += (
                scores[source] * weight / sum(w for s, _, w in edges if s == source)
            )
        dangling_mass = scores["end"] + scores["lone"]
        scores = {
            node: 0.15 / 4 + 0.85 * (contributions[node] + dangling_mass / 4)
            for node in scores
        }
    edges_df = spark.createDataFrame(
        [*edges, ("lone", None, 9)], "source string, target string, weight int"
    )
    assert dict(page_rank(edges_df, iterations=3).collect()) == pytest.approx(scores)
