"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

import random
import re
from itertools import combinations

import pytest

from tallyflow.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    generate_random_words,
)


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def find_overlapping_positions(text, items):
    words = re.findall(r"\w+", text.lower())
    positions = set()
    for item in (item.split() for item in items if len(item.split()) >= 2):
        length, max_mismatches = (
            (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
        )
        for text_start in range(len(words) - length + 1):
            for item_start in range(len(item) - length + 1):
                if (
                    sum(
                        a != b
                        for a, b in zip(
                            words[text_start : text_start + length], item[item_start:]
                        )
                    )
                    <= max_mismatches
                ):
                    positions.update(range(text_start, text_start + length))
    return positions


def test_overlaps_match_brute_force(spark, as_if_large):
    rng = random.Random(5)
    items = [
        generate_random_words(rng, length, 300) for length in (5, 8, 12, 13, 14, 30, 40)
    ]
    items.append(items[-1][:20] + generate_random_words(rng, 10))
    texts = [
        ", ".join(
            generate_random_words(rng, rng.randrange(9))
            + apply_random_edits(rng, rng.choice(items), n % 5)
            + generate_random_words(rng, n % 3)
        )
        for n in range(160)
    ]
    items = [" ".join(item) for item in items]
    rows = find_contamination(
        documents(spark, list(enumerate(map(str.upper, texts)))),
        benchmark(spark, items),
    )
    rows = rows.collect()
    assert 30 < sum(row.contaminated for row in rows) < 130
    for row in rows:
        expected = find_overlapping_positions(row.text, items)
        assert {pos for span in row.overlap_spans for pos in range(*span)} == expected
        assert row.contaminated == bool(row.item_ids) == bool(
            expected
        ) and row.overlap_words == len(expected)


def test_matches_any_two_substitutions_but_not_three(spark):
    item = [f"w{n}" for n in range(13)]
    substitutions = [*combinations(range(13), 2), (0, 1, 2), (3, 6, 9)]
    rows = [
        (
            len(positions),
            " ".join("x" if n in positions else item[n] for n in range(13)),
        )
        for positions in substitutions
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [" ".join(item)])
    )
    assert to_multiset(clean_df.select("doc_id")) == to_multiset([(3,), (3,)])
    assert_preserves_extra_columns(clean_df)


def test_allowed_substitutions_scale_with_item_length(spark):
    items = [[f"i{length}w{n}" for n in range(length)] for length in range(1, 14)]
    texts = [
        padding
        + " ".join("x" if n in positions else word for n, word in enumerate(item))
        + padding
        for item in items
        for count in range(3)
        for positions in combinations(range(len(item)), count)
        for padding in ("", " y " * 7)
    ]
    items = [" ".join(item) for item in items]
    rows = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark(spark, items)
    ).collect()
    actual = [
        {pos for span in row.overlap_spans for pos in range(*span)} for row in rows
    ]
    assert sum(map(bool, actual)) == 320 and actual == [
        find_overlapping_positions(row.text, items) for row in rows
    ]


def test_ignores_items_below_min_length(spark):
    texts = ["a b c", "d e f g"]
    docs = documents(spark, list(enumerate(texts)))
    seeds = SpacedSeeds(shortest=4)
    assert to_multiset(
        drop_contaminated(docs, benchmark(spark, texts), seeds=seeds).select("text")
    ) == to_multiset([("a b c",)])


def test_fully_overlapping_long_text_yields_single_span(spark):
    result_df = find_contamination(
        documents(spark, [(1, "la " * 100_000)]), benchmark(spark, ["la " * 30])
    )
    assert result_df.first().overlap_spans == [(0, 100_000)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        SpacedSeeds(masks=("########",))


@pytest.mark.parametrize(
    ("rows", "items"),
    [(EDGE_CASE_DOCS, [None, "", "short", LONG_TEXT[-200:]] * 2), ([], [])],
)
def test_handles_edge_cases_and_contamination_at_end_of_long_text(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = [(doc_id, "[3]" if text == LONG_TEXT else "[]") for doc_id, text in rows]
    assert to_multiset(
        result_df.selectExpr("doc_id", "string(item_ids)")
    ) == to_multiset(expected)
    assert_preserves_extra_columns(result_df)
