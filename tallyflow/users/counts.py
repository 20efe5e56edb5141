"""User counts by name, profession and city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import count_by_key, count_non_null, sum_by_key
from tallyflow.operators.cleaning import filter_non_empty
from tallyflow.operators.joins import join_inner, join_lookup, lookup_replace
from tallyflow.operators.ranking import top_k_per_group
from tallyflow.operators.relational import split_outputs
from tallyflow.plans.workspace import materialize


def name_counts(users: DataFrame) -> DataFrame:
    """Return the ``name_count`` of each first name. Null is included with a count of 0."""
    return count_non_null(users, "firstname", "firstname", "name_count")


def _join_with_pair_counts(
    users: DataFrame, cities: DataFrame, user_columns: Sequence[str]
) -> DataFrame:
    """Join users and cities on ``id``, collapsing duplicate rows into a ``pairs`` count.

    Both sides are pre-aggregated, so an id duplicated on both sides multiplies two counts instead
    of causing join fan-out.
    """
    user_counts = users.groupBy("id", *user_columns).agg(
        F.count("*").alias("user_rows")
    )
    city_counts = cities.groupBy("id", "city").agg(F.count("*").alias("city_rows"))
    pair_count = (F.col("user_rows") * F.col("city_rows")).alias("pairs")
    return join_inner(user_counts, city_counts, "id", compute_once=True).select(
        "id", *user_columns, "city", pair_count
    )


def profession_city_counts(
    users: DataFrame, cities: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count joined user-city rows by profession, city and any extra grouping keys."""
    pair_counts = _join_with_pair_counts(users, cities, [*extra_keys, "profession"])
    return pair_counts.groupBy(*extra_keys, "profession", "city").agg(
        F.sum("pairs").alias("count")
    )


def profession_counts(users: DataFrame, lookup_df: DataFrame) -> dict[str, DataFrame]:
    """Count users per profession, as an ``original`` output and a ``mapped`` one with translated labels.

    Labels are translated after counting and are not re-aggregated, so duplicate labels are possible.
    """
    return split_outputs(
        count_by_key(users, "profession"),
        {
            "original": lambda counts: counts.withColumn("label", F.col("profession")),
            "mapped": lambda counts: lookup_replace(
                counts, "profession", lookup_df, "label"
            ),
        },
    )


def profession_city_subtotals(users: DataFrame, cities: DataFrame) -> DataFrame:
    """Count joined rows and distinct users by profession and city, with subtotals and a grand total."""
    levels = F.lit(["both", "profession", "city", "total"])
    cube_counts = (
        _join_with_pair_counts(users, cities, ["profession"])
        .cube("profession", "city")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("pairs").alias("count"),
            F.count_distinct("id").alias("distinct_users"),
        )
    )
    # A cube over empty input returns no rows, but the report must always include the grand total.
    zero_total = users.sparkSession.sql(
        "SELECT 'total' AS level, 0 AS count, 0 AS distinct_users"
    )
    return (
        cube_counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "profession", "city")
        .agg(
            F.sum("count").alias("count"),
            F.sum("distinct_users").alias("distinct_users"),
        )
    )


def translated_profession_shares(
    users: DataFrame, cities: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Compute each translated profession's ``share`` per city and its ``lift`` over its overall share."""
    by_profession = profession_city_counts(users, cities)
    labelled = lookup_replace(by_profession, "profession", lookup_df, "label")
    counts = labelled.groupBy("city", "label").agg(F.sum("count").alias("count"))
    counts = materialize(counts, "label_counts")
    report = counts
    for key in ("city", "label"):
        totals = sum_by_key(counts, key, "count", f"{key}_total")
        report = join_lookup(report, totals, key, null_is_value=True)
    share = F.col("count") / F.col("city_total")
    overall_share = F.col("label_total") / counts.agg(F.sum("count")).scalar()
    return report.select(
        "city",
        "label",
        "count",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def top_names_per_city(users: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most common first names per city, ranked by distinct user count."""
    user_names = (
        filter_non_empty(users, "firstname").select("id", "firstname").distinct()
    )
    user_cities = filter_non_empty(cities, "city").select("id", "city").distinct()
    counts = join_inner(user_names, user_cities, "id", compute_once=True).groupBy(
        "city", "firstname"
    )
    counts = counts.agg(F.count("*").alias("name_count"))
    top_names = top_k_per_group(counts, "city", [F.desc("name_count"), "firstname"], k)
    return top_names.select("city", "rank", "firstname", "name_count")
