"""Impute users' professions from their cities and email domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.emails import address_domain, normalize_address
from tallyflow.functions.text import to_lower
from tallyflow.learning.classifier import train_naive_bayes
from tallyflow.operators.cleaning import filter_non_empty
from tallyflow.operators.joins import join_lookup
from tallyflow.operators.relational import union_tagged
from tallyflow.plans.workspace import materialize


def _extract_features(users: DataFrame, cities: DataFrame) -> DataFrame:
    sources = {
        "city": cities.select("id", to_lower(F.trim("city")).alias("value")),
        "domain": users.select(
            "id", address_domain(normalize_address("email")).alias("value")
        ),
    }
    values = filter_non_empty(union_tagged(sources, "kind"), "value").filter(
        "id IS NOT NULL"
    )
    return values.select(
        "id", F.concat_ws(":", "kind", "value").alias("feature")
    ).distinct()


def _assign_labels_and_splits(users: DataFrame, holdout_modulus: int) -> DataFrame:
    """Return each id's ``label`` (null if its profession is missing or conflicting) and data split (``role``)."""
    profession = F.nullif("profession", F.lit(""))
    label = F.when(F.min(profession) == F.max(profession), F.min(profession))
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("id") % holdout_modulus == 0, "held_out")
        .otherwise("training")
    )
    user_labels = users.filter("id IS NOT NULL").groupBy("id").agg(label.alias("label"))
    return user_labels.withColumn("role", split)


def impute_professions(
    users: DataFrame, cities: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Return a ``predicted_profession`` for each id that is held out or has a missing or conflicting profession.

    Labelled ids divisible by ``holdout_modulus`` are excluded from training, so their
    predictions can be used to estimate the model's accuracy.
    """
    splits = materialize(_assign_labels_and_splits(users, holdout_modulus), "roles")
    features = materialize(_extract_features(users, cities), "features")
    model = train_naive_bayes(splits.filter("role = 'training'"), features, "id")
    to_predict = splits.filter("role != 'training'").select("id", "role")
    predictions = model.predict(
        to_predict, join_lookup(features, to_predict.select("id"), "id"), "id"
    )
    return predictions.withColumnRenamed("label", "predicted_profession")
