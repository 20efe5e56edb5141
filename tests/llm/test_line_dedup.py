"""Test the deletion-neighbourhood join against brute-force edit distance over all line pairs."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.line_dedup import (
    LineSimilarity,
    dedup_lines,
    is_within_edit_distance,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    generate_random_words,
    split_ascii_whitespace,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_token in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(rows, max_edits):
    seen = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            words = split_ascii_whitespace(line)
            matches = (
                edit_distance(words, prev_words)
                <= (max_edits if min(len(words), len(prev_words)) >= 5 else 0)
                for prev_words in seen
            )
            if not words or not any(matches):
                retained_lines.append(line)
            seen.append(words)
        yield doc_id, "\n".join(retained_lines)


@given(
    st.lists(st.sampled_from("ab"), max_size=7),
    st.lists(st.sampled_from("ab"), max_size=7),
    st.integers(0, 3),
)
def test_bounded_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removes_only_near_duplicates_of_earlier_lines(spark, as_if_large, edits):
    rng = random.Random(edits)
    base_lines = [
        generate_random_words(rng, rng.randrange(4, 14), rng.choice([3, 100]))
        for _ in range(25)
    ]

    def generate_line():
        return rng.choice([" ", " \t"]).join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
        )

    rows = [
        (n, "\n".join(rng.choice([generate_line()] * 6 + ["", " "]) for _ in range(6)))
        for n in range(60)
    ]
    deduped_df = dedup_lines(
        documents(spark, rows[::-1]), neighbourhood=LineSimilarity(edits)
    )
    assert to_multiset(deduped_df.select("doc_id", "clean_text")) == to_multiset(
        list(reference_line_dedup(rows, edits))
    )


def test_handles_edge_cases_and_edit_at_end_of_long_line(spark):
    rows = [*EDGE_CASE_DOCS, (7, f"{LONG_TEXT} more")]
    deduped_df = dedup_lines(documents(spark, rows))
    duplicates = {
        (6, "ONE two three four five six"),
        (None, "one two three four five six"),
        EDGE_CASE_DOCS[-1],
    }
    expected = [
        (n, "", "[0]") if (n, text) in duplicates else (n, text or "", "[]")
        for n, text in rows
    ]
    assert to_multiset(
        deduped_df.selectExpr("doc_id", "clean_text", "string(removed_lines)")
    ) == to_multiset(expected)
    assert_preserves_extra_columns(deduped_df)


def test_long_runs_of_repeated_words_avoid_join_explosion(spark):
    docs = documents(
        spark, [(1, "a " * 200_000), (2, "a " * 200_001), (3, "a " * 199_998)]
    )
    assert to_multiset(
        dedup_lines(docs).selectExpr("doc_id", "size(removed_lines)")
    ) == to_multiset([(1, 0), (2, 1), (3, 0)])


def test_handles_empty_input(spark):
    assert (
        dedup_lines(documents(spark, []))
        .select("clean_text", "removed_lines")
        .collect()
        == []
    )
