"""Linear classifiers over feature sets, trained with grouped counts and scored with a join.

A model is stored as two tables, so the number of features is unbounded. Weights are fixed-point
integers (millionths), so their sums, and therefore the predictions, do not depend on row order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import sum_by_key
from tallyflow.operators.joins import join_inner_long_tail, join_lookup
from tallyflow.plans.workspace import materialize


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * 1_000_000).cast("bigint")


@dataclass(frozen=True)
class Classifier:
    """Linear model: ``weights`` has one row per ``feature`` and ``label``; ``default`` is the highest-bias label."""

    weights: DataFrame
    default: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a directory, overwriting any existing model."""
        self.weights.write.mode("overwrite").parquet(f"{path}/weights")
        self.default.write.mode("overwrite").parquet(f"{path}/default")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved model."""
        return cls(
            spark.read.parquet(f"{path}/weights"), spark.read.parquet(f"{path}/default")
        )

    def predict(self, items: DataFrame, features: DataFrame, key: str) -> DataFrame:
        """Add the predicted ``label`` to ``items``. Expects one item row per key and distinct features.

        Weights are non-negative, so only labels that receive a vote can beat the default. Only those
        labels are scored, once per distinct feature set. Ties go to the label that sorts first.
        """
        features = features.select(key, "feature")
        digest = F.struct(
            *(
                F.bit_xor(F.xxhash64(F.lit(half), "feature")).alias(half)
                for half in ("high", "low")
            )
        )
        feature_sets = materialize(
            features.groupBy(key).agg(digest.alias("feature_set")), "feature_sets"
        )
        representatives = materialize(
            feature_sets.groupBy("feature_set").agg(F.min(key).alias(key)),
            "distinct_sets",
        )

        votes = join_inner_long_tail(
            join_lookup(features, representatives.select(key), key),
            self.weights,
            "feature",
        )
        scores = votes.groupBy(key, "label").agg(
            (-F.max("bias") - F.sum("weight")).alias("cost")
        )
        best = scores.groupBy(key).agg(F.min(F.struct("cost", "label")).alias("best"))
        predictions = join_lookup(
            feature_sets,
            materialize(representatives.join(best, key).drop(key), "best"),
            "feature_set",
        )
        default = self.default.select(
            F.struct((-F.col("bias")).alias("cost"), "label")
        ).scalar()
        label = F.least("best", default)["label"].alias("label")
        return items.join(predictions, key, "left").select(*items.columns, label)


def _build_classifier(weights: DataFrame, labels: DataFrame) -> Classifier:
    default = labels.orderBy(F.desc("bias"), F.desc("size"), "label").limit(1)
    return Classifier(
        weights.select("feature", "label", "bias", "weight"),
        default.select("label", "bias"),
    )


def _count_co_occurrences(
    examples: DataFrame, features: DataFrame, key: str | None
) -> DataFrame:
    labelled = (
        join_lookup(features.select(key, "feature"), examples.select(key, "label"), key)
        if key
        else features
    )
    return materialize(labelled.groupBy("feature", "label").count(), "co_occurrences")


def train_naive_bayes(
    examples: DataFrame, features: DataFrame, key: str, smoothing: float = 30
) -> Classifier:
    """Train a naive Bayes model, suited to a few strong features. ``examples`` has one ``label`` per key.

    Each feature's label distribution is smoothed towards the class priors with ``smoothing``
    pseudo-counts, so a feature gives exactly zero weight to labels it never co-occurred with.
    """
    counts = _count_co_occurrences(examples, features, key)
    labels = materialize(
        examples.groupBy("label").agg(F.count("*").alias("size")), "labels"
    )
    labels = labels.withColumn(
        "prior", F.col("size") / labels.agg(F.sum("size")).scalar()
    )
    labels = labels.withColumn("bias", _to_fixed_point(F.ln("prior")))
    weight = _to_fixed_point(F.log1p(F.col("count") / (smoothing * F.col("prior"))))
    return _build_classifier(
        join_lookup(counts, labels, "label").withColumn("weight", weight), labels
    )


def train_balanced_votes(
    examples: DataFrame,
    features: DataFrame,
    key: str | None = None,
    smoothing: float = 3,
) -> Classifier:
    """Train a class-balanced voting model, suited to many weak features.

    Each feature splits one vote among the labels it co-occurred with. Counts are rescaled to correct
    for class imbalance, and smoothing down-weights features with few examples. Unlike in naive Bayes,
    a single rare feature cannot outweigh many others.

    Without a ``key``, ``features`` must cover only the examples and include their ``label``, which avoids a join.
    """
    counts = _count_co_occurrences(examples, features, key)
    zero_counts = examples.select("label", F.lit(0).alias("count"))
    class_sizes = sum_by_key(
        counts.drop("feature").unionByName(zero_counts), "label", "count", "size"
    )
    labels = materialize(class_sizes, "labels")
    scale = F.try_divide(labels.agg(F.avg("size")).scalar(), "size")
    labels = labels.withColumns({"scale": scale, "bias": F.lit(0).cast("bigint")})
    scaled = join_lookup(counts, labels, "label")
    scaled = scaled.withColumn(
        "evidence", _to_fixed_point(F.col("count") * F.col("scale"))
    )
    totals = sum_by_key(scaled, "feature", "evidence", "total")
    vote_share = F.col("evidence") / (
        F.col("total") + _to_fixed_point(F.lit(smoothing))
    )
    votes = join_lookup(scaled, totals, "feature")
    return _build_classifier(
        votes.withColumn("weight", _to_fixed_point(vote_share)), labels
    )
