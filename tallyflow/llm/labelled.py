"""Deterministic, size-limited samples of labelled texts and preference pairs for training a small model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import sanitize_text
from tallyflow.plans.workspace import materialize, transient_step


@dataclass(frozen=True)
class LabelledSample:
    """Distinct UTF-8 texts for each label, and the fraction of all valid labels that are positive."""

    negatives: list[bytes]
    positives: list[bytes]
    positive_share: float


@dataclass(frozen=True)
class Preference:
    """A pair of UTF-8 texts, and the number of times the first was preferred to the second."""

    winner: bytes
    loser: bytes
    votes: int = 1


def _sample_within_budget(
    texts: DataFrame, row_limit: int, most_bytes: int
) -> list[bytes]:
    """Collect distinct texts in hash order, skipping any that exceed the remaining byte budget."""
    sizes = (
        texts.select("content", F.octet_length("text"))
        .distinct()
        .orderBy("content")
        .limit(row_limit)
    )
    selected = []
    for content_hash, size in sizes.collect():
        if size <= most_bytes:
            selected.append((content_hash,))
            most_bytes -= size
    selected_hashes = F.broadcast(
        texts.sparkSession.createDataFrame(selected, "content bigint")
    )
    sampled = (
        texts.join(selected_hashes, "content")
        .select("content", F.col("text").cast("binary"))
        .distinct()
    )
    return [bytes(text) for _, text in sorted(sampled.collect())]


def sample_labelled(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    rows_per_label: int = 3000,
    bytes_per_label: int = 10_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LabelledSample:
    """Sample full texts for labels 0 and 1, up to ``rows_per_label`` and ``bytes_per_label`` for each.

    Ids are sampled by hash and broadcast, so the corpus is scanned once without a shuffle. Null ids,
    null labels and ids with conflicting labels are excluded. Texts are deduplicated within each label.
    """
    label_value = F.col(label_column).cast("int")
    by_id = labels.filter(F.isnotnull(id_column) & label_value.isin(0, 1)).groupBy(
        F.col(id_column).alias("id")
    )
    valid_labels = by_id.agg(
        F.min(label_value).alias("label"), F.max(label_value).alias("other")
    ).filter("label = other")
    with transient_step(docs.sparkSession):
        valid_labels = materialize(valid_labels.drop("other"), "labels")
        label_filters = [F.col("label") == label for label in (0, 1)]
        negative_ids, positive_ids = (
            valid_labels.filter(condition)
            .orderBy(F.xxhash64("id"))
            .limit(rows_per_label)
            for condition in label_filters
        )
        texts = docs.select(
            F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        sampled = texts.join(
            F.broadcast(negative_ids.union(positive_ids)), "id"
        ).withColumn("content", F.xxhash64("text"))
        sampled = materialize(sampled, "labelled")
        negatives, positives = (
            _sample_within_budget(
                sampled.filter(condition), rows_per_label, bytes_per_label
            )
            for condition in label_filters
        )
        return LabelledSample(
            negatives, positives, valid_labels.agg(F.avg("label")).first()[0] or 0.0
        )


def sample_preferences(
    docs: DataFrame,
    judgements: DataFrame,
    *,
    most_pairs: int = 3000,
    most_bytes: int = 20_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[Preference]:
    """Sample full texts for ``winner_id``/``loser_id`` judgements, up to ``most_pairs`` and ``most_bytes``.

    Pairs are sampled by a symmetric hash, so opposing votes are sampled together. Duplicate judgements
    are aggregated into a vote count. A pair is excluded if either id is null or missing from ``docs``,
    or if the ids are equal. If several texts share an id, the first in byte order is used.
    """
    pair_columns = "winner_id", "loser_id"
    sort_keys = (
        F.xxhash64(F.least(*pair_columns), F.greatest(*pair_columns)),
        *pair_columns,
    )
    votes = (
        judgements.filter("winner_id != loser_id")
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("votes"))
    )
    with transient_step(docs.sparkSession):
        pairs = materialize(votes.orderBy(*sort_keys).limit(most_pairs), "pairs")
        ids = F.broadcast(pairs.select(F.explode(F.array(*pair_columns)).alias("id")))
        texts = docs.select(
            F.col(id_column).alias("id"),
            sanitize_text(text_column).cast("binary").alias("text"),
        )
        texts = materialize(
            texts.join(ids, "id", "left_semi")
            .groupBy("id")
            .agg(F.min("text").alias("text"))
        )
        sizes = dict(texts.select("id", F.octet_length("text")).collect())
        selected = []
        for winner, loser, count in pairs.orderBy(*sort_keys).collect():
            if (
                winner in sizes
                and loser in sizes
                and sizes[winner] + sizes[loser] <= most_bytes
            ):
                selected.append((winner, loser, count))
                most_bytes -= sizes[winner] + sizes[loser]
        selected_ids = docs.sparkSession.createDataFrame(selected, pairs.schema).select(
            F.explode(F.array(*pair_columns)).alias("id")
        )
        text_by_id = {
            doc_id: bytes(text)
            for doc_id, text in texts.join(
                F.broadcast(selected_ids), "id", "left_semi"
            ).collect()
        }
    return [
        Preference(text_by_id[winner], text_by_id[loser], count)
        for winner, loser, count in selected
    ]
