"""Email domain statistics and account linking by shared email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.emails import (
    address_domain,
    normalize_address,
    is_valid_address,
)
from tallyflow.operators.cleaning import filter_non_empty
from tallyflow.operators.graphs import connected_components
from tallyflow.operators.joins import join_lookup
from tallyflow.plans.workspace import materialize


def _extract_email_addresses(users: DataFrame) -> DataFrame:
    """Return one row per normalized, non-empty address, with its ``id`` and ``field`` (0 is primary)."""
    addresses = F.array(normalize_address("email"), normalize_address("email2"))
    return filter_non_empty(
        users.select("id", F.posexplode(addresses).alias("field", "address")), "address"
    )


def email_domain_counts(users: DataFrame) -> DataFrame:
    """Count occurrences, distinct addresses and distinct users per email domain (null if malformed)."""
    return (
        _extract_email_addresses(users)
        .groupBy(address_domain("address").alias("domain"))
        .agg(
            F.count_if(F.col("field") == 0).alias("email_count"),
            F.count_if(F.col("field") == 1).alias("email2_count"),
            F.count_distinct("address").alias("addresses"),
            F.count_distinct("id").alias("distinct_users"),
        )
    )


def linked_accounts(users: DataFrame) -> DataFrame:
    """Link ids by shared address and return each with its connected component's minimum id and size.

    Users who share an address are linked to their minimum id rather than pairwise, so a widely
    shared address adds only one edge per user.
    """
    users_with_id = users.filter("id IS NOT NULL")
    user_addresses = (
        _extract_email_addresses(users_with_id)
        .filter(is_valid_address("address"))
        .select("address", "id")
    )
    user_addresses = materialize(user_addresses, "holders")
    id_ranges = user_addresses.groupBy("address").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    shared_addresses = id_ranges.filter("least < greatest").drop("greatest")
    members = connected_components(
        join_lookup(user_addresses, shared_addresses, "address").select("id", "least")
    )

    members = members.toDF("id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    candidate_groups = users_with_id.select(
        "id", F.col("id").alias("group_id")
    ).unionByName(members)
    groups = candidate_groups.groupBy("id").agg(F.min("group_id").alias("group_id"))
    groups_with_size = join_lookup(groups, group_sizes, "group_id", "left").fillna(
        1, "group_size"
    )
    return groups_with_size.select("id", "group_id", "group_size")
