"""Test the partition-based similarity join against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm import jaccard_join
from tallyflow.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    jaccard_similarity_join,
)
from tallyflow.llm.shingles import ShingleSimilarity
from tests.comparing import to_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_random_words,
    split_ascii_whitespace,
)


def make_shingles(text, width=5):
    words = split_ascii_whitespace(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard_pairs(shingle_sets, threshold_percent):
    pairs = combinations(sorted(shingle_sets.items()), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def components(shingle_sets, threshold_percent):
    component_ids = {n: n for n in shingle_sets}
    edges = brute_force_jaccard_pairs(shingle_sets, threshold_percent)
    while any(component_ids[i] != component_ids[j] for i, j in edges):
        for i, j in edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    return component_ids


def corpus(seed):
    """Generate near-duplicates around the threshold and across size bands, an edit chain, a large cluster and a shared prefix."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 5, 8, 9, 12, 20, 36, 37, 68, 70, 132, 140, 260, 300):
        base_words = generate_random_words(rng, length)
        texts += [
            base_words + generate_random_words(rng, num_extra)
            for num_extra in (0, 0, 1, (length - 4) // 4, (length - 4) // 4 + 1)
        ]
        texts += [
            apply_random_edits(rng, base_words, rng.randrange(1 + length // 25))
            for _ in range(4)
        ]
    chain_words = generate_random_words(rng, 80)
    cluster_words = generate_random_words(rng, 120)
    shared_prefix = generate_random_words(rng, 60)
    for _ in range(25):
        texts.append(chain_words := apply_random_edits(rng, chain_words, 1))
    texts += [
        apply_random_edits(rng, cluster_words, rng.randrange(6)) for _ in range(130)
    ]
    texts += [
        shared_prefix + generate_random_words(rng, rng.randrange(25)) for _ in range(50)
    ]
    texts += [generate_random_words(rng, rng.randrange(150), 2) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 12)


@given(
    st.lists(st.text("aAb \n", max_size=30), min_size=1, max_size=5), st.integers(1, 5)
)
def test_hashed_and_exact_shingle_sets_match_reference(texts, width):
    similarity = ShingleSimilarity(width)
    shingle_sets = [make_shingles(text, width) for text in texts]
    offsets = similarity.hashed_sets([text.encode() for text in texts])[1]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, shingle_sets))
    if all(shingle_sets):
        jaccard = similarity.compare([text.encode() for text in texts])[1]
        assert jaccard.tolist() == [
            [len(a & b) / len(a | b) for b in shingle_sets] for a in shingle_sets
        ]


@pytest.mark.parametrize("fixtures", [(), ("small_blocks", "as_if_large")])
def test_connected_components_match_brute_force(spark, request, fixtures):
    for name in fixtures:
        request.getfixturevalue(name)
    rows = corpus(len(fixtures))
    shingle_sets = {n: make_shingles(text) for n, text in rows}
    expected = [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in components(shingle_sets, 80).items()
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert to_multiset(
        result_df.select("doc_id", "n_shingles", "component_id", "kept")
    ) == to_multiset(expected)


@pytest.mark.parametrize("similarity", [ShingleSimilarity(), ShingleSimilarity(2, 40)])
def test_join_finds_all_similar_pairs_of_distinct_sets(spark, small_blocks, similarity):
    rows = corpus(7)
    min_id_by_set = {
        make_shingles(text, similarity.width): n for n, text in reversed(rows) if text
    }
    edges_df, membership_df = jaccard_similarity_join(
        documents(spark, rows), similarity=similarity
    )
    expected = brute_force_jaccard_pairs(
        {n: shingles for shingles, n in min_id_by_set.items()}, similarity.percent
    )
    assert to_multiset(edges_df.drop("jaccard")) == to_multiset(list(expected))
    assert to_multiset(membership_df) == to_multiset(
        [
            (n, min_id_by_set[make_shingles(text, similarity.width)])
            for n, text in rows
            if text
        ]
    )


def test_handles_edge_cases(spark):
    rows = [*EDGE_CASE_DOCS, (7, LONG_TEXT[50_000:])]
    component_by_text = {"one two three four five six": 5, LONG_TEXT: 7}
    result_df = find_near_duplicates(documents(spark, rows))
    expected = [
        (n, len(make_shingles(text)), component_by_text.get(lower_ascii(text), n))
        for n, text in rows
    ]
    assert to_multiset(
        result_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(expected)
    assert_preserves_extra_columns(result_df)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([(2, "a"), (1, "A"), (1, "A"), (3, ""), (4, "")], [1, 3, 4]), ([], [])],
)
def test_keeps_one_row_per_component(spark, rows, kept):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and sorted(row.doc_id for row in deduped_df.collect()) == kept
    )
