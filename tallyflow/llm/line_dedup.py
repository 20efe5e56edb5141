"""Near-duplicate line removal across a corpus, using a deletion-neighbourhood join.

Two lines within ``k`` word edits become equal after deleting at most ``k`` words from each. Each line
emits these variants as hashed join keys, and the candidate pairs are verified by edit distance.
Two lossless filters run first: exact duplicates are reduced to their first occurrence, and lines that
share none of their ``k + 1`` segments with another line are skipped, as they cannot have a near duplicate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import (
    Carried,
    Columns,
    Expansion,
    document_key,
    flat_map_texts,
    let,
    with_ordered_index,
    apply_text_udf,
    filter_repeated_keys,
    stored_result,
    sanitize_text,
)
from tallyflow.llm.words import (
    WordSpans,
    lengths_to_offsets,
    enumerate_runs,
    mix64,
    run_sums,
    tokenize_whitespace,
)
from tallyflow.operators.joins import join_inner, join_lookup
from tallyflow.plans.workspace import materialize


def is_within_edit_distance(
    left: list[bytes], right: list[bytes], max_edits: int
) -> bool:
    """Return whether two word lists differ by at most ``max_edits`` insertions, deletions and substitutions."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    pos = next(
        (
            i
            for i, (left_word, right_word) in enumerate(zip(left, right))
            if left_word != right_word
        ),
        None,
    )
    if pos is None or max_edits == 0:
        return pos is None
    return any(
        is_within_edit_distance(left[pos + a :], right[pos + b :], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate criteria: lines of at least ``min_words`` words match within ``max_edits`` word edits.

    Shorter lines must match word for word, since one edit would make ``Yes`` a duplicate of ``No``.
    Words are split on ASCII whitespace and are case-sensitive. A line of ``n`` words has about
    ``n ** max_edits`` variants.
    """

    max_edits: int = 1
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_words:
            raise ValueError("max_edits cannot be negative and must be below min_words")

    def _parts(self, words: WordSpans, hashes: np.ndarray) -> pa.ListArray:
        """Return blocking keys for each line, such that near duplicates share at least one key.

        The edits leave one segment of the shorter line intact and shift it by a bounded amount in the longer
        line (Li et al., Pass-Join, 2011). Each line is treated as the longer one for every possible match length.
        """
        max_edits = self.max_edits
        long_enough = words.counts >= self.min_words
        starts = words.bounds[:-1][long_enough]
        counts = words.counts[long_enough]
        prefix_sums = lengths_to_offsets(hashes)
        keys = []
        for length_diff in range(max_edits + 1):
            length = counts - length_diff
            for segment in range(max_edits + 1):
                start, end = (
                    starts + length * boundary // (max_edits + 1)
                    for boundary in (segment, segment + 1)
                )
                tag = mix64((length * (max_edits + 1) + segment).view(np.uint64))
                remaining = max_edits - segment
                for shift in range(
                    max(-segment, length_diff - remaining),
                    min(segment, length_diff + remaining) + 1,
                ):
                    keys.append(
                        prefix_sums[end + shift] - prefix_sums[start + shift] + tag
                    )
        offsets = lengths_to_offsets(long_enough * len(keys)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(keys).ravel().view(np.int64)
        )

    def lines(self, texts: list[bytes]) -> Expansion:
        """Emit a row per non-blank line with its ``line_no``, two content hashes and blocking keys (``parts``)."""
        lines_per_text = [text.split(b"\n") for text in texts]
        row_indices, line_numbers = enumerate_runs(
            np.fromiter(map(len, lines_per_text), np.int64)
        )
        words = tokenize_whitespace(
            [line for lines in lines_per_text for line in lines]
        )
        hashes = words.hashes()
        positions = enumerate_runs(words.counts)[1].view(np.uint64)
        non_blank = np.flatnonzero(words.counts)
        return row_indices[non_blank], {
            "line_no": line_numbers[non_blank],
            "words_hash": run_sums(hashes, words.bounds)[non_blank],
            "order_hash": run_sums(mix64(hashes + positions), words.bounds)[non_blank],
            "parts": self._parts(words, hashes).take(non_blank),
        }

    def variants(self, lines: list[bytes]) -> Expansion:
        """Hash every ``variant`` with up to ``max_edits`` words deleted, and its deletion positions (``gaps``)."""
        words = tokenize_whitespace(lines)
        positional_hashes = words.hashes() + enumerate_runs(words.counts)[1].view(
            np.uint64
        )
        # A line hash sums the word hashes mixed with their positions, which decrease by one after each deletion.
        prefix_sums = [
            lengths_to_offsets(mix64(positional_hashes - shift))
            for shift in range(self.max_edits + 1)
        ]
        row_indices = np.arange(len(lines))
        suffix_start = words.bounds[:-1]
        hashes = np.diff(prefix_sums[0][words.bounds])
        gap_hashes = np.zeros(len(lines), np.uint64)
        batches = [(row_indices, hashes, gap_hashes)]
        for before, after in zip(prefix_sums, prefix_sums[1:]):
            parents, offsets = enumerate_runs(
                words.bounds[row_indices + 1] - suffix_start
            )
            row_indices = row_indices[parents]
            gap = suffix_start[parents] + offsets
            end = words.bounds[row_indices + 1]
            suffix_start = gap + 1
            hashes = (
                hashes[parents]
                - (before[end] - before[gap])
                + (after[end] - after[suffix_start])
            )
            gap_hashes = mix64(gap_hashes[parents]) + (
                suffix_start - words.bounds[row_indices]
            ).view(np.uint64)
            batches.append((row_indices, hashes, gap_hashes))
        row_indices, hashes, gap_hashes = map(np.concatenate, zip(*batches))
        return row_indices, {"variant": hashes, "gaps": gap_hashes}

    def holds(self, lines: list[bytes], other_lines: list[bytes]) -> list[bool]:
        """Return whether each pair of lines is within ``max_edits`` word edits."""
        return [
            is_within_edit_distance(line.split(), other.split(), self.max_edits)
            for line, other in zip(lines, other_lines)
        ]


def _find_candidate_lines(texts: DataFrame, unique_lines: DataFrame) -> DataFrame:
    """Return the ``text`` of distinct lines that share a blocking key, with a ``line`` index in corpus order."""
    blocking_keys = unique_lines.select(
        "first", F.explode(F.array_distinct("parts")).alias("part")
    )
    candidates = unique_lines.join(
        filter_repeated_keys(blocking_keys, "part"), "first", "left_semi"
    )
    candidates_by_doc = materialize(
        candidates.groupBy("document").agg(F.collect_list("line_no").alias("wanted")),
        "wanted",
    )
    line_structs = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted", lambda i: F.struct(i.alias("line_no"), lines[i].alias("text"))
        ),
    )
    candidate_docs = join_lookup(
        texts, candidates_by_doc, "document", strategy="shuffle_hash"
    )
    lines = candidate_docs.select("document", F.inline(line_structs)).distinct()
    return with_ordered_index(lines, ["document", "line_no"], "line")


def _find_near_duplicate_lines(
    lines: DataFrame, neighbourhood: LineSimilarity
) -> DataFrame:
    """Filter indexed, distinct lines to those that are near duplicates of an earlier line.

    Lines with the same variant and deletion positions differ only at those positions, so a line that
    matches one of them through that variant matches them all. Comparing against only the earliest
    limits each line to a few candidate pairs per variant, even for hot keys.
    """
    variants = flat_map_texts(
        lines.select("line", "text"),
        neighbourhood.variants,
        "variant bigint, gaps bigint",
    )
    shared_variants = materialize(filter_repeated_keys(variants, "variant"), "variants")
    # Deleting any word in a run of identical words gives the same variant, so deduplicate both join sides first.
    earliest = (
        shared_variants.groupBy("variant", "gaps")
        .agg(F.min("line").alias("earlier"))
        .drop("gaps")
        .distinct()
    )
    pairs = join_inner(
        shared_variants.drop("gaps").distinct(), earliest, "variant", compute_once=True
    )
    pairs = pairs.filter("earlier < line").select("line", "earlier")
    earlier_lines = lines.select(
        F.col("line").alias("earlier"), F.col("text").cast("binary").alias("other")
    )
    text_pairs = join_lookup(
        materialize(pairs.distinct(), "pairs"),
        earlier_lines,
        "earlier",
        strategy="merge",
    )
    text_pairs = text_pairs.join(lines.hint("merge"), "line")
    return text_pairs.filter(
        apply_text_udf(neighbourhood.holds, "boolean", F.col("text"), F.col("other"))
    )


@stored_result
def _kept_lines(texts: DataFrame, neighbourhood: LineSimilarity) -> DataFrame:
    """Return the ``kept`` line numbers for each ``document`` that contains the first occurrence of a line."""
    schema = "line_no int, words_hash bigint, order_hash bigint, parts array<bigint>"
    lines_by_hash = flat_map_texts(texts, neighbourhood.lines, schema).groupBy(
        "order_hash", "words_hash"
    )
    unique_lines = lines_by_hash.agg(
        F.min(F.struct("document", "line_no", "parts")).alias("earliest")
    )
    unique_lines = materialize(
        unique_lines.select(
            "earliest.*", F.monotonically_increasing_id().alias("first")
        ),
        "first_lines",
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(texts, unique_lines), neighbourhood
    )
    line_numbers = unique_lines.select("document", "line_no").unionByName(
        near_duplicates.select("document", F.col("line_no").alias("near_no")),
        allowMissingColumns=True,
    )
    retained = F.array_except(F.collect_list("line_no"), F.collect_set("near_no"))
    return line_numbers.groupBy("document").agg(retained.alias("kept"))


def _rebuild_texts(texts: list[bytes], kept_numbers: list[list[int] | None]) -> Columns:
    clean_texts, removed_lines = [], []
    for text, line_numbers in zip(texts, kept_numbers):
        lines, retained = text.split(b"\n"), set(line_numbers or ())
        clean_texts.append(
            b"\n".join(
                line
                for i, line in enumerate(lines)
                if i in retained or not line.strip()
            )
        )
        removed_lines.append(
            [i for i, line in enumerate(lines) if i not in retained and line.strip()]
        )
    return {"text": clean_texts, "removed_lines": removed_lines}


def dedup_lines(
    docs: DataFrame,
    *,
    neighbourhood: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every exact or near duplicate of an earlier line, even if that earlier line is also removed.

    Lines are split on line feeds and ordered by document id, then position. Adds ``clean_text`` and
    ``removed_lines`` (zero-based line numbers). Blank lines are always kept, and null text becomes
    empty. Rows with the same id and text are treated as one document and get the same result.
    """
    passthrough = Carried(
        docs,
        document=document_key(id_column, text_column),
        text=sanitize_text(text_column),
    )
    retained = _kept_lines(passthrough.rows.select("document", "text"), neighbourhood)
    result = apply_text_udf(
        _rebuild_texts,
        "text string, removed_lines array<int>",
        F.col("text"),
        F.col("kept"),
    )
    return passthrough.lookup(
        retained,
        "document",
        clean_text=result["text"],
        removed_lines=result["removed_lines"],
    )
