"""Queries that apply the catalog readers to data lake tables, each followed by its reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.joins import lookup_replace
from tallyflow.sources import catalog
from tallyflow.sources.lake import load, register_table
from tallyflow.users.jobs import PROFESSION_LABELS


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the users table in the catalog and read it by name."""
    return catalog.scan_table(spark, register_table(spark, data_dir, "users"))


SCAN_TABLE_SQL = "SELECT * FROM users"


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profession with its label from an inline lookup table."""
    users = load(spark, data_dir, "users").select("id", "profession")
    lookup_df = catalog.inline_table(spark, PROFESSION_LABELS)
    return lookup_replace(users, "profession", lookup_df, "label")


INLINE_TABLE_SQL = """
    SELECT id, profession, CASE profession WHEN 'police officer' THEN 'policjant'
        WHEN 'developer' THEN 'programista' ELSE profession END AS label
    FROM users"""
