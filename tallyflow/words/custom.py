"""Text reports that pass custom functions to the fold, UDF, UDTF and UDAF operators."""

import unicodedata
from collections.abc import Iterator

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.tokenizers import tokens_word
from tallyflow.operators.sequences import group_and_fold
from tallyflow.operators.user_functions import udaf_combine, udf_filter, udtf_flat_map
from tallyflow.words.occurrences import occurrences

# Matches two or more complete letter sequences joined by single hyphens.
_COMPOUND_PATTERN = regex.compile(r"(?<!\p{L})\p{L}++(?:-\p{L}++)++")
_MAX_EXAMPLE_LOCATIONS = 3

# An occurrence count and the first few (file_path, line_no) locations in sorted order.
OccurrenceSummary = tuple[int, list[tuple[str, int]]]


def _build_segment_stats(unbroken: Column | bool, **metrics: Column | int) -> Column:
    """Build the stats struct for a segment of consecutive lines; ``unbroken`` means all contain words.

    ``opening`` and ``closing`` are the word counts of the paragraphs at the segment's boundaries.
    """
    metric_cols = (
        F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()
    )
    return F.struct(F.lit(unbroken).alias("unbroken"), *metric_cols)


def _merge_segment_stats(earlier: Column, later: Column) -> Column:
    boundary_words = earlier["closing"] + later["opening"]
    spans_boundary = (earlier["closing"] > 0) & (later["opening"] > 0)
    return _build_segment_stats(
        words=earlier["words"] + later["words"],
        paragraphs=earlier["paragraphs"]
        + later["paragraphs"]
        - spans_boundary.cast("int"),
        longest=F.greatest(earlier["longest"], later["longest"], boundary_words),
        opening=F.when(earlier["unbroken"], boundary_words).otherwise(
            earlier["opening"]
        ),
        closing=F.when(later["unbroken"], boundary_words).otherwise(later["closing"]),
        unbroken=earlier["unbroken"] & later["unbroken"],
    )


def _add_line_to_segment(stretch: Column, words: Column) -> Column:
    line_stats = _build_segment_stats(
        words > 0,
        words=words,
        paragraphs=words > 0,
        longest=words,
        opening=words,
        closing=words,
    )
    return _merge_segment_stats(stretch, line_stats)


def compute_paragraph_stats(lines: DataFrame) -> DataFrame:
    """Compute each file's word count, paragraph count and longest paragraph length in words.

    A line with no words ends a paragraph.
    """
    file_stats = group_and_fold(
        lines,
        key="file_path",
        position="line_no",
        value=F.array_size(tokens_word("body")),
        start=_build_segment_stats(
            True, words=0, paragraphs=0, longest=0, opening=0, closing=0
        ),
        step=_add_line_to_segment,
        merge=_merge_segment_stats,
    )
    longest_paragraph = F.col("result.longest").alias("longest_paragraph")
    return file_stats.select(
        "file_path", "result.words", "result.paragraphs", longest_paragraph
    )


def is_uncomposed(text: str) -> bool:
    """Return whether ``text`` differs from its NFC-normalized form."""
    return not unicodedata.is_normalized("NFC", text)


def find_non_nfc_lines(lines: DataFrame) -> DataFrame:
    """Return lines that aren't NFC-normalized, whose words the tokenizers would split incorrectly."""
    non_ascii_lines = lines.filter(F.octet_length("body") != F.length("body"))
    return udf_filter(non_ascii_lines, is_uncomposed, "body")


def find_compounds(text: str) -> Iterator[tuple[int, str, int]]:
    """Yield the 1-based position, text and number of parts of each hyphenated compound."""
    for match in _COMPOUND_PATTERN.finditer(text):
        yield match.start() + 1, match[0], match[0].count("-") + 1


def extract_hyphenated_compounds(lines: DataFrame) -> DataFrame:
    """Return one row per occurrence of a hyphenated compound, with its file, line and position."""
    return udtf_flat_map(
        lines.filter(F.col("body").contains("-")),
        find_compounds,
        "body",
        "position int, compound string, pieces int",
        keep=["file_path", "line_no"],
    )


def _create_occurrence_summary(place: tuple[str, int]) -> OccurrenceSummary:
    return 1, [place]


def _merge_occurrence_summaries(
    first: OccurrenceSummary, second: OccurrenceSummary
) -> OccurrenceSummary:
    (count, locations), (other_count, other_locations) = first, second
    if len(locations) < _MAX_EXAMPLE_LOCATIONS or other_locations[0] < locations[-1]:
        locations = sorted({*locations, *other_locations})[:_MAX_EXAMPLE_LOCATIONS]
    return count + other_count, locations


def summarize_word_occurrences(lines: DataFrame) -> DataFrame:
    """Return each word's count and first three distinct locations, formatted as ``file_path:line_no``."""
    summaries = udaf_combine(
        occurrences(lines, "file_path", "line_no"),
        key="word",
        value=F.struct("file_path", "line_no"),
        combine=_merge_occurrence_summaries,
        result_type="count bigint, places array<struct<file_path: string, line_no: bigint>>",
        prepare=_create_occurrence_summary,
    )
    locations = F.transform(
        "result.places", lambda loc: F.concat_ws(":", loc["file_path"], loc["line_no"])
    )
    return summaries.select("word", "result.count", locations.alias("places"))
