"""Candidates for a Jaccard join by partitioning the universe of shingles (Deng et al., 2015).

Sets fall into size bands, and each band hashes the universe into a fixed number of segments. Two sets
that link differ in at most ``reach`` shingles. Probing a segment for an equal subset rules out
partners that differ there by less than one shingle, and probing its one-deletion neighbourhood too
rules out those that differ by less than two. By the pigeonhole principle, any ``reach + 1`` such
units find every partner, so each set picks the units whose index lists are shortest.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.frames import Expansion, expand_texts
from tallyflow.llm.shingles import Similarity
from tallyflow.llm.words import bounds_of, enumerate_runs, mix, run_sums
from tallyflow.operators.joins import join_lookup, slice_count
from tallyflow.plans.workspace import materialize

# A band has this many times the segments that its largest set needs, which leaves some to choose from.
_SLACK = 1.25


class _Subsets(NamedTuple):
    """For every segment of every place, the subset's key and size; and all subsets' shingles in turn."""

    place: np.ndarray
    segment: np.ndarray
    key: np.ndarray
    size: np.ndarray
    shingles: np.ndarray


def _home_band(sizes: np.ndarray) -> np.ndarray:
    """Band ``b`` is the home of the sizes above ``2 ** (b - 1)``, up to ``2 ** b``."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


class _Places:
    """The bands that the sets of some texts are in: their own, and those of smaller sets they may link to.

    Most attributes have a value for each such place. With ``bands``, each text has just that one.
    """

    def __init__(
        self, similarity: Similarity, texts: list[bytes], bands: list[int] | None = None
    ) -> None:
        self.hashes, self.bounds = similarity.hashed_sets(texts)
        sizes = np.diff(self.bounds)
        percent = similarity.percent
        homes = _home_band(sizes)
        if bands is None:
            smallest_partner = (sizes * percent + 99) // 100
            self.origin, below = enumerate_runs(
                np.where(sizes > 0, homes - _home_band(smallest_partner) + 1, 0)
            )
            self.band = homes[self.origin] - below
        else:
            self.origin = np.arange(len(texts))
            self.band = np.array(bands, np.int64)

        self.size, self.at_home = sizes[self.origin], self.band == homes[self.origin]
        self.owner = run_sums(self.hashes, self.bounds)[self.origin] + self.band.view(
            np.uint64
        )
        self.segments = np.ceil(
            _SLACK * (2**self.band * (100 - percent) // percent + 1)
        ).astype(np.int64)
        # A set may be found by any partner that visits its home, but itself looks only for smaller ones.
        smaller_partner = np.minimum(self.size, 2**self.band)
        largest_partner = np.where(
            self.at_home, self.size * 100 // percent, smaller_partner
        )
        self.reach = (self.size + largest_partner) * (100 - percent) // (100 + percent)
        self.reach_down = (
            (self.size + smaller_partner) * (100 - percent) // (100 + percent)
        )

    def subsets(self) -> _Subsets:
        """Cut the sets into segments, which are ranges of hashes and so runs of each sorted set."""
        first = self.bounds[self.origin] - bounds_of(self.size)[:-1]
        shingles = self.hashes[np.repeat(first, self.size) + np.arange(self.size.sum())]
        slots = (
            (shingles >> 32).view(np.int64) * np.repeat(self.segments, self.size)
        ) >> 32
        slots += np.repeat(bounds_of(self.segments)[:-1], self.size)
        sizes = np.bincount(slots, minlength=self.segments.sum())
        place, segment = enumerate_runs(self.segments)
        tags = mix((self.band[place] << 40 | segment).view(np.uint64))
        return _Subsets(
            place, segment, run_sums(shingles, bounds_of(sizes)) + tags, sizes, shingles
        )


def _place_rows(similarity: Similarity, texts: list[bytes]) -> Expansion:
    places = _Places(similarity, texts)
    bounds = places.bounds.tolist()
    digests = [
        xxhash.xxh3_128_digest(places.hashes[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]
    columns = {
        name: getattr(places, name)
        for name in ("size", "band", "at_home", "owner", "reach")
    }
    return places.origin, columns | {
        "digest": [digests[origin] for origin in places.origin]
    }


def _subset_rows(similarity: Similarity, texts: list[bytes]) -> Expansion:
    places = _Places(similarity, texts)
    subsets = places.subsets()
    place = subsets.place[subsets.size > 0]
    keys = subsets.key[subsets.size > 0]
    return places.origin[place], {"key": keys, "owner": places.owner[place]}


def _entry_rows(
    similarity: Similarity, texts: list[bytes], bands: list[int]
) -> Expansion:
    """Every subset whole, and then cut: once without each of its shingles."""
    places = _Places(similarity, texts, bands)
    place, segment, keys, sizes, shingles = places.subsets()
    place, segment = (
        np.concatenate([whole, np.repeat(whole, sizes)]) for whole in (place, segment)
    )
    return place, {
        "segment": segment,
        "key": np.concatenate([keys, np.repeat(keys, sizes) - shingles]),
        "is_cut": np.arange(len(place)) >= len(keys),
        "at_home": places.at_home[place],
        "spare": (2 * places.segments - places.reach_down - 1)[place],
    }


def band_places(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """A row for each band that a text's set is in, with the set's ``size`` and 128-bit ``digest``."""
    columns = "digest binary, size bigint, band int, at_home boolean, owner bigint, reach bigint"
    return expand_texts(texts, partial(_place_rows, similarity), columns)


def unsettled_places(
    texts: DataFrame, places: DataFrame, similarity: Similarity
) -> DataFrame:
    """Of the distinct places of these texts, those where a set may have a partner.

    Most sets have more than ``reach`` subsets that no other set has. That allocation costs nothing
    and proves that they link to nothing, so their neighbourhoods need not be indexed.
    """
    subsets = expand_texts(
        texts.select("text"),
        partial(_subset_rows, similarity),
        "key bigint, owner bigint",
    )
    owners = subsets.groupBy("key").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("other")
    )
    unshared = (
        owners.filter("owner = other")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    # The count proves nothing for two sets whose short owner tags happen to be equal.
    is_sole_owner = F.count("*").over(Window.partitionBy("owner")) == 1
    settled = is_sole_owner & (F.coalesce("unshared", F.lit(0)) > F.col("reach"))
    return (
        places.join(unshared, "owner", "left")
        .withColumn("settled", settled)
        .filter("NOT settled")
    )


def _allocate(live: DataFrame) -> DataFrame:
    """The lists that each set probes: all but its ``spare`` dearest units, and none that is empty.

    A segment's first unit looks its subset up among whole subsets. The second looks it up among cut
    ones, and its own cuts among whole ones. A unit costs the other sets in those lists.
    """
    options = """inline(IF(is_cut,
        array(struct(2 AS level, false AS to_cuts, wholes AS cost)),
        array(struct(1 AS level, false AS to_cuts, wholes - int(at_home) AS cost),
              struct(2 AS level, true AS to_cuts, cuts AS cost))))"""
    probes = live.selectExpr(
        "node", "band", "segment", "spare", "key", options
    ).repartition("node", "band")

    level = F.col("level")
    segment = Window.partitionBy("node", "band", "segment")
    exact, near = (
        F.sum(F.when(level == unit, F.col("cost"))).over(segment) for unit in (1, 2)
    )
    # A neighbourhood counts only together with its exact probe, so it can never be the cheaper unit.
    priced = probes.withColumn(
        "price", F.when(level == 1, exact).otherwise(F.greatest(exact, near))
    )
    dearest_first = Window.partitionBy("node", "band").orderBy(
        F.desc("price"), F.desc("level"), "segment"
    )
    ranked = priced.filter("price > 0").withColumn(
        "unit", F.dense_rank().over(dearest_first)
    )
    return ranked.filter("unit > spare AND cost > 0").withColumnRenamed(
        "to_cuts", "is_cut"
    )


def candidate_lists(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """For sets with a ``node`` id, a ``text`` and their ``bands``: who is in which index ``list``.

    Every pair that links has a list that one of them holds and the other ``probes``.
    """
    columns = "segment int, key bigint, is_cut boolean, at_home boolean, spare int"
    placed = nodes.select("node", F.explode("bands").alias("band"), "text")
    entries = expand_texts(placed, partial(_entry_rows, similarity), columns, "band")
    is_cut = F.col("is_cut")
    at_home = F.col("at_home")
    lengths = entries.groupBy("key").agg(
        F.count("*").alias("entries"),
        F.count_if(at_home & ~is_cut).alias("wholes"),
        F.count_if(at_home & is_cut).alias("cuts"),
        F.bool_or(~is_cut).alias("any_whole"),
    )
    lengths = lengths.withColumn(
        "is_live", F.expr("entries > 1 AND any_whole AND wholes + cuts > 0")
    )
    # Frequent keys are listed even if no probe can hit them, so that the join spreads their entries too.
    listed = lengths.filter(
        F.col("is_live") | (slice_count(lengths, F.col("entries")) > 1)
    )
    joined = join_lookup(
        entries,
        materialize(listed, "lengths"),
        "key",
        row_count="entries",
        strategy="shuffle_hash",
    )
    live = materialize(joined.filter("is_live"), "entries")

    # A key has two lists: the sets that have it as a whole subset, and those that reach it by a cut.
    name = F.col("key").bitwiseXOR(is_cut.cast("bigint")).alias("list")
    holders = live.filter(at_home).select(name, "node", F.lit(False).alias("probes"))
    return materialize(
        holders.union(_allocate(live).select(name, "node", F.lit(True))), "lists"
    )
