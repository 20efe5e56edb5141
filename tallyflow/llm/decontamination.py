"""Detect benchmark contamination in training text using spaced seeds.

A mask such as ``##-#`` hashes only the words at its ``#`` positions, so a seed can still match after a
substitution that breaks every contiguous n-gram covering it. Corpus and benchmark seeds are joined,
and the context around each hit is then verified word by word.
"""

from collections.abc import Collection
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import (
    Carried,
    Expansion,
    document_key,
    flat_map_texts,
    let,
    stored_result,
    sanitize_text,
)
from tallyflow.llm.words import mix64, tokenize_alphanumeric
from tallyflow.operators.joins import anti_join_keys, join_inner, join_lookup
from tallyflow.plans.workspace import materialize

_PADDING_HASH = 0
_SEED_SCHEMA = "seed bigint, start int, context array<bigint>, words int"
# Cap the Bloom filter of benchmark seeds at 32 MiB. Overfilling it only lets more false positives into the join.
_MAX_BLOOM_BLOCKS = 2**22
# Each shift selects one bit within a seed's 64-bit block.
_BLOOM_SHIFTS = (58, 52, 46, 40)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    num_blocks = min(2 ** (2 * seeds.count()).bit_length(), _MAX_BLOOM_BLOCKS)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    block = F.col("seed").bitwiseAND(num_blocks - 1).alias("block")
    block_bits = (
        seeds.groupBy(block).agg(F.bit_or(F.expr(bits_sql)).alias("bits")).toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[block_bits["block"].to_numpy()] = block_bits["bits"].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    blocks = bloom[seeds.view(np.int64) & (len(bloom) - 1)]
    candidates = np.flatnonzero((blocks >> (seeds >> _BLOOM_SHIFTS[0])) & 1 != 0)
    for shift in _BLOOM_SHIFTS[1:]:
        candidates = candidates[
            (blocks[candidates] >> (seeds[candidates] >> shift & 63)) & 1 != 0
        ]
    return candidates


def _find_uncovered_substitutions(
    masks: Collection[str], length: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions within ``length`` words that break every mask, or ``None`` if none exist."""
    placements = [
        {shift + offset for offset, char in enumerate(mask) if char == "#"}
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    candidates = combinations(range(length), substitutions)
    return next(
        (
            edits
            for edits in candidates
            if not any(hashed.isdisjoint(edits) for hashed in placements)
        ),
        None,
    )


def _select_periodic_mask(length: int, substitutions: int) -> str:
    """Return the mask with evenly spaced gaps that hashes the most words without missing any overlap."""
    sizes = range(1, length + 1)
    masks = {
        (("#" * run + "-") * length)[:span].rstrip("-")
        for run in sizes
        for span in sizes
    }
    ranked = sorted(masks, key=lambda mask: (-mask.count("#"), mask))
    return next(
        mask
        for mask in ranked
        if _find_uncovered_substitutions([mask], length, substitutions) is None
    )


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed matcher for overlaps of ``window`` aligned words with at most ``substitutions`` mismatches.

    Words are lowercased alphanumeric tokens. The masks are rejected unless at least one matches for every
    placement of the substitutions, so there are no false negatives. A benchmark item shorter than the
    window is compared in full, with a proportional substitution limit (rounded down) and a mask generated
    for its length. Single-word items are ignored by default; raise ``shortest`` if short items may be
    common phrases.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######-#", "####-###", "##--#--####")
    shortest: int = 2
    _masks_by_length: dict[int, tuple[str, ...]] = field(
        init=False, repr=False, compare=False, default_factory=dict
    )

    def __post_init__(self) -> None:
        if not all(
            0 < mask.count("#") and len(mask) <= self.window for mask in self.masks
        ):
            raise ValueError("every mask needs a '#' and must fit the window")
        if not 0 < self.shortest <= self.window:
            raise ValueError("the shortest item needs a word and must fit the window")
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(
                f"the masks miss substitutions at the positions {uncovered}"
            )
        self._masks_by_length[self.window] = self.masks
        for length in range(self.shortest, self.window):
            self._masks_by_length[length] = (
                _select_periodic_mask(
                    length, length * self.substitutions // self.window
                ),
            )

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of an overlap that contains it."""
        return max(
            length - len(mask)
            for length, masks in self._masks_by_length.items()
            for mask in masks
        )

    def rows(
        self,
        texts: list[bytes],
        bloom: np.ndarray | None = None,
        lengths: Collection[int] = (),
    ) -> Expansion:
        """Return one row per ``seed`` that passes the Bloom filter, with its context word hashes from ``start``.

        For documents, seeds are generated for the given overlap ``lengths``. If ``lengths`` is empty, the
        texts are treated as benchmark items and each uses the masks for its own length.
        """
        words = tokenize_alphanumeric(texts)
        num_words = words.bounds[-1]
        hashes = np.pad(words.hashes(), (0, self.window))
        multipliers = mix64(np.arange(1, self.window + 1, dtype=np.uint64)) | 1
        mask_results = []
        masks = [
            (size, mask)
            for size in lengths or self._masks_by_length
            for mask in self._masks_by_length[size]
        ]
        for length, mask in masks:
            seeds = np.zeros(num_words, np.uint64)
            for offset in (offset for offset, char in enumerate(mask) if char == "#"):
                seeds += hashes[offset : offset + num_words] * multipliers[offset]
            positions = (
                np.arange(num_words)
                if bloom is None
                else _probe_bloom_filter(seeds, bloom)
            )
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            is_valid = positions + len(mask) <= words.bounds[text_indices + 1]
            if not lengths:
                is_valid &= (
                    np.minimum(words.counts[text_indices], self.window) == length
                )
            mask_results.append(
                (
                    text_indices[is_valid],
                    positions[is_valid],
                    seeds[positions[is_valid]],
                )
            )

        text_indices, positions, seeds = map(np.concatenate, zip(*mask_results))
        context_pos = positions[:, None] + np.arange(-self.reach, self.window)
        in_bounds = (context_pos >= words.bounds[text_indices, None]) & (
            context_pos < words.bounds[text_indices + 1, None]
        )
        context = np.where(in_bounds, hashes[context_pos], _PADDING_HASH).view(np.int64)
        return text_indices, {
            "seed": seeds,
            "start": positions - self.reach - words.bounds[text_indices],
            "context": pa.FixedSizeListArray.from_arrays(
                context.ravel(), self.reach + self.window
            ),
            "words": words.counts[text_indices],
        }

    def verified_shifts(
        self, context: Column, item_context: Column, length: Column
    ) -> Column:
        """Return the start offsets of all ``length``-word overlaps between two aligned contexts."""
        max_mismatches = F.floor(length * self.substitutions / self.window)

        def mismatch_cost(word: Column, item_word: Column) -> Column:
            is_padding = (word == _PADDING_HASH) | (item_word == _PADDING_HASH)
            return F.when(is_padding, self.window).otherwise(
                (word != item_word).cast("int")
            )

        def find_matching_shifts(costs: Column) -> Column:
            return F.filter(
                F.lit(list(range(self.reach + 1))),
                lambda shift: F.aggregate(
                    F.slice(costs, shift + 1, length), F.lit(0), lambda acc, x: acc + x
                )
                <= max_mismatches,
            )

        return let(
            F.zip_with(context, item_context, mismatch_cost), find_matching_shifts
        )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous spans with a ``start`` and an exclusive ``end``."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _extract_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the benchmark seeds with their contexts, deduplicating shared passages such as templates."""
    seed_rows = flat_map_texts(
        benchmark.select("item_id", sanitize_text("text").alias("text")),
        seeds.rows,
        _SEED_SCHEMA,
    )
    length = F.least("words", F.lit(seeds.window)).alias("length")
    passages = seed_rows.groupBy("seed", F.col("context").alias("item_context"), length)
    return materialize(
        passages.agg(F.min("item_id").alias("item_id")), "benchmark_seeds"
    )


def _verify_seed_hits(
    hits: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the ``first`` and ``last`` overlapping word offsets for each distinct context with an overlap.

    Contexts are deduplicated, so a passage is verified once however many documents contain it. All
    overlaps in a context include the seed's first word, so their union is contiguous.
    """
    pairs = join_inner(
        materialize(hits.select("seed", "context").distinct(), "contexts"),
        item_seeds,
        "seed",
    )
    shifts = seeds.verified_shifts(
        F.col("context"), F.col("item_context"), F.col("length")
    )
    windows = pairs.withColumn("shift", F.explode(shifts))
    overlaps = windows.groupBy("seed", F.xxhash64("context").alias("passage")).agg(
        F.min("shift").alias("first"),
        F.max(F.col("shift") + F.col("length") - 1).alias("last"),
        F.collect_set("item_id").alias("item_ids"),
    )
    return materialize(overlaps, "verified")


@stored_result
def _overlaps(texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return contaminated documents with their overlapping word ``positions`` and matching ``item_ids``."""
    item_seeds = _extract_benchmark_seeds(benchmark, seeds)
    bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    lengths = sorted(item_seeds.agg(F.collect_set("length")).first()[0]) or [
        seeds.window
    ]
    candidates = flat_map_texts(
        texts, lambda batch: seeds.rows(batch, bloom.value, lengths), _SEED_SCHEMA
    )
    hits = materialize(candidates, "hits")
    hit_locations = hits.select(
        "document", "start", "seed", F.xxhash64("context").alias("passage")
    )
    overlaps = join_lookup(
        hit_locations, _verify_seed_hits(hits, item_seeds, seeds), ["seed", "passage"]
    )

    spans = F.collect_set(
        F.struct(
            *(
                (F.col("start") + F.col(bound)).alias(bound)
                for bound in ("first", "last")
            )
        )
    )
    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )
    return overlaps.groupBy("document").agg(
        F.sort_array(F.array_distinct(positions)).alias("positions"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag documents that overlap a benchmark with ``item_id`` and ``text`` columns.

    Adds ``contaminated``, the ``overlap_words`` count, ``overlap_spans`` as zero-based word offsets, and
    ``item_ids``. If several items share a passage, only the smallest id is reported. Null, empty and
    too-short texts on either side never match, and duplicate rows get the same result.
    """
    passthrough = Carried(
        docs,
        document=document_key(id_column, text_column),
        text=sanitize_text(text_column),
    )
    positions = F.coalesce("positions", F.array())
    return passthrough.lookup(
        _overlaps(passthrough.rows.select("document", "text"), benchmark, seeds),
        "document",
        contaminated=F.isnotnull("positions"),
        overlap_words=F.size(positions).cast("bigint"),
        overlap_spans=let(positions, _positions_to_spans),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, keeping only the input columns.

    Contamination is rare, so very little of the clean text is shuffled.
    """
    passthrough = Carried(
        docs,
        document=document_key(id_column, text_column),
        text=sanitize_text(text_column),
    )
    contaminated = _overlaps(
        passthrough.rows.select("document", "text"), benchmark, seeds
    )
    return passthrough.restore(
        anti_join_keys(passthrough.rows.drop("text"), contaminated, "document")
    )
