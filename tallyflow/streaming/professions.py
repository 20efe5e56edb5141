"""Incremental user counts by profession and city, from user files that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.joins import join_left, narrow_to
from tallyflow.plans.workspace import materialize
from tallyflow.sinks.merge import (
    MergeSpec,
    changes_table_name,
    ensure_merged_table,
    merge_into,
)
from tallyflow.streaming.sinks import StreamRun, claim_table, stream_sink_batches
from tallyflow.users.records import parse_user_records

COUNTS = MergeSpec(
    "profession string, city string, count bigint",
    ["profession", "city"],
    {"count": "sum(count)"},
    "count != 0",
)
CURRENT_USERS = MergeSpec(
    "id int, profession string, place struct<data_time: int, file_path: string, byte_offset: bigint>",
    ["id"],
    {"profession": "max_by(profession, place)", "place": "max(place)"},
)


def _keep_latest(records: DataFrame) -> DataFrame:
    return records.groupBy("id").agg(
        F.max_by("profession", "place").alias("profession"),
        F.max("place").alias("place"),
    )


def _compute_profession_deltas(
    updates: DataFrame, current_users: DataFrame
) -> DataFrame:
    """Return ``count`` deltas: +1 for a user's new profession and -1 for the previous one, if any."""
    joined = updates.join(
        current_users.select("id", F.struct("*").alias("old")), "id", "left"
    )
    changed_users = joined.filter(
        "old IS NULL OR (place > old.place AND profession IS DISTINCT FROM old.profession)"
    )
    increment = F.struct("profession", F.lit(1).alias("count"))
    decrement = F.struct(
        "old.profession", F.when(F.col("old").isNotNull(), -1).alias("count")
    )
    return changed_users.select("id", F.inline(F.array(increment, decrement))).filter(
        "count IS NOT NULL"
    )


def start_current_profession_counts(
    user_lines: DataFrame, table: str, run: StreamRun, cities: DataFrame
) -> list[StreamingQuery]:
    """Maintain a table of user counts by profession and city, updating it as professions change.

    Each user's latest profession is stored in ``TABLE_users``, and each micro-batch applies only its
    deltas to the counts. ``cities`` must not change while the tables are in use.
    """
    spark = user_lines.sparkSession
    users_table = f"{table}_users"
    for table_name, merge_spec in ((table, COUNTS), (users_table, CURRENT_USERS)):
        ensure_merged_table(spark, table_name, merge_spec)
        claim_table(spark, changes_table_name(table_name), run)
    user_cities = materialize(
        cities.select("id", "city").filter("id IS NOT NULL").distinct(), "homes"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(_keep_latest(batch_df), "arrived")
        user_deltas = _compute_profession_deltas(
            updates, narrow_to(spark.table(users_table), updates, "id")
        )
        city_deltas = join_left(
            user_deltas, narrow_to(user_cities, updates, "id"), "id", compute_once=True
        ).drop("id")
        # Merge the counts first: the deltas depend on the state of the users table before this
        # batch. On retry, any table that has already committed the batch is skipped.
        merge_into(
            city_deltas.groupBy(*COUNTS.keys).agg(F.sum("count")),
            table,
            COUNTS,
            batch_id,
        )
        merge_into(updates, users_table, CURRENT_USERS, batch_id)
        for updated_table in (table, users_table):
            spark.catalog.refreshTable(changes_table_name(updated_table))

    records = parse_user_records(user_lines).select("id", "profession", "place")
    return [stream_sink_batches(records, upsert_batch, run)]
