"""Test chunk-based exact deduplication against a reference that groups by full text."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_random_words,
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (
                n,
                keep_id,
                len(ids),
                n == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for n in ids
        )


def collect_dedup_results(result_df):
    return to_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


@given(st.binary(max_size=600) | st.integers(0, 600).map(bytes))
def test_chunks_respect_size_bounds_and_reconstruct_text(text):
    chunks = Chunker(mean_bytes=16, ignore_case=False).chunks(text)
    assert b"".join(chunks) == text and all(0 < len(chunk) <= 128 for chunk in chunks)
    assert all(len(chunk) >= 4 for chunk in chunks[:-1])


def test_insertion_changes_only_adjacent_chunks():
    text = LONG_TEXT.encode() * 2
    before, after = (
        set(Chunker().chunks(version)) for version in (text, b"a new opening " + text)
    )
    assert len(before) > 100 and len(after - before) <= 2


@pytest.mark.parametrize("digest_bits", [63, 1])
def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large, digest_bits):
    rng = random.Random(3)
    base_words = generate_random_words(rng, 12)
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randrange(3)))
        for _ in range(40)
    ] + ["ab", "ba", "É", "é"]
    rows = [(n, rng.choice([str, str.upper])(rng.choice(texts))) for n in range(200)]
    result_df = find_exact_duplicates(
        documents(spark, rows), chunker=Chunker(16, digest_bits)
    )
    assert collect_dedup_results(result_df) == to_multiset(
        list(reference_exact_dedup(rows))
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_handles_edge_cases(spark, rows):
    result_df = find_exact_duplicates(documents(spark, rows))
    assert collect_dedup_results(result_df) == to_multiset(
        list(reference_exact_dedup(rows))
    )
    assert_preserves_extra_columns(result_df)


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    docs = documents(spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (3, "")])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df.select("doc_id")
    ) == to_multiset([(2,), (3,)])
