"""Weighted source mixing using capped water-filling."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import Carried, apply_text_udf, stored_result, sanitize_text
from tallyflow.llm.words import tokenize_whitespace
from tallyflow.operators.joins import join_lookup
from tallyflow.operators.ranking import rank_all
from tallyflow.plans.workspace import materialize


@dataclass(frozen=True)
class MixingBudget:
    """Sampling budget of ``share`` times the corpus word count, capped at ``max_epochs`` epochs per source."""

    share: float = 1.0
    max_epochs: float = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the share cannot be negative, and max_epochs must be positive"
            )


def word_count(text_column: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return apply_text_udf(
        lambda texts: tokenize_whitespace(texts).counts,
        "bigint",
        sanitize_text(text_column),
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    ranked = rank_all(sources, [F.asc_nulls_last("source")])
    weight = F.lit([float(value) for value in cycle])[(F.col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` size for each source, based on its ``source_size`` and ``weight``.

    ``total`` is allocated in proportion to weight. Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed by weight until no source exceeds its cap. If all sources are capped,
    the targets sum to less than the total. Each iteration collects only three aggregates to the driver.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        capped_count, capped_size, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, weight)),
            )
            .first()
        )
        if capped_count == prev_capped_count:
            return sources.withColumn(
                "target",
                F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0),
            )
        level = (
            max(level, (total - (capped_size or 0)) / uncapped_weight)
            if uncapped_weight
            else math.inf
        )
        prev_capped_count = capped_count


@stored_result
def _source_plan(
    draws: DataFrame, weights: DataFrame, budget: MixingBudget
) -> DataFrame:
    """Compute each source's target, full epoch count (``whole``) and partial epoch cutoff (``last_draw``)."""
    draws = materialize(
        draws.groupBy("source", "draw").agg(F.sum("size").alias("size")), "draws"
    )
    weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = draws.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("draws")
    )
    sources = materialize(source_sizes.join(weights, "source", "left"), "sources")
    total = budget.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    plan = water_fill(sources, total, budget.max_epochs).withColumn(
        "whole", F.floor(epochs)
    )

    ranked = rank_all(draws, ["draw"], group="source", running_sums={"reached": "size"})
    remainder = F.col("target") - F.col("whole") * F.col("source_size")
    sampled = join_lookup(ranked, plan, "source", row_count="draws").filter(
        F.col("reached") - F.col("size") / 2 < remainder
    )
    return plan.join(
        sampled.groupBy("source").agg(F.max("draw").alias("last_draw")),
        "source",
        "left",
    )


def _with_repeat_counts(
    docs: DataFrame,
    weights: DataFrame,
    budget: MixingBudget,
    id_column: str,
    text_column: str,
    source_column: str,
) -> tuple[Carried, DataFrame]:
    passthrough = Carried(
        docs,
        source=F.struct(F.col(source_column).alias("source")),
        size=word_count(text_column),
        draw=F.xxhash64(F.lit(budget.seed), id_column, text_column),
    )
    with_plan = join_lookup(
        passthrough.rows, _source_plan(passthrough.rows, weights, budget), "source"
    )
    repeats = F.col("whole") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    return passthrough, with_plan.withColumn("repeats", repeats.cast("int"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: MixingBudget = MixingBudget(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's repeat count, given ``weights`` with ``source`` and ``weight`` columns.

    Source targets come from :func:`water_fill`. Every document is included once per full epoch of its
    source. The remaining partial epoch is sampled in a seeded order, so each source ends up within half
    a document of its target. The result does not depend on partitioning.

    Adds ``size`` in words, the source's ``source_size`` and ``target``, ``repeats``, and ``taken``
    (size times repeats). Null is treated as a regular source. Sources without a positive weight are
    excluded, and duplicate weight entries for a source are summed. Null and empty texts have size 0.
    Duplicate rows each count towards the size, but are sampled together as one document.
    """
    passthrough, with_repeats = _with_repeat_counts(
        docs, weights, budget, id_column, text_column, source_column
    )
    output_columns = {
        name: name for name in ("size", "source_size", "target", "repeats")
    }
    return passthrough.restore(
        with_repeats, **output_columns, taken=F.col("repeats") * F.col("size")
    )


def resample_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: MixingBudget = MixingBudget(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row by its repeat count from :func:`mix_sources`, keeping only the input columns."""
    passthrough, with_repeats = _with_repeat_counts(
        docs, weights, budget, id_column, text_column, source_column
    )
    return passthrough.restore(
        with_repeats.select("*", F.explode(F.array_repeat(F.lit(0), "repeats")))
    )
