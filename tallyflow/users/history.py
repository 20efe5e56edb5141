"""User history from the daily exports: latest records, profession periods and a change feed."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyflow.sinks.merge import MergeSpec, merge_into
from tallyflow.sinks.tables import sink_table_overwrite
from tallyflow.users.records import (
    USERS_V1_PREFIX,
    USER_DETAIL_FIELDS,
    USER_FIELDS,
    USER_SCHEMA,
    get_latest_records,
    parse_user_records,
)

# Compacted rows have the lowest load id, so a reprocessed day supersedes its previous load.
LATEST_USERS = MergeSpec(
    f"{USER_SCHEMA}, first_day int, last_day int",
    ["id"],
    {name: f"max_by({name}, struct(last_day, load_id))" for name in USER_DETAIL_FIELDS}
    | {"first_day": "min(first_day)", "last_day": "max(last_day)"},
)


def run_latest_upsert(lines: DataFrame, data_time: int, table: str) -> None:
    """Upsert one day's user files into a table of the latest record per user.

    An older day never overwrites a newer record, so days can be loaded out of order or reprocessed.
    """
    partition_path = f"{USERS_V1_PREFIX}data_time={data_time:08d}/"
    records = parse_user_records(
        lines.filter(F.col("file_path").startswith(partition_path))
    )
    day = F.lit(data_time)
    changes = get_latest_records(records, "id").select(
        *USER_FIELDS, day.alias("first_day"), day.alias("last_day")
    )
    merge_into(changes, table, LATEST_USERS, data_time, replace=True)


def _user_history_window() -> WindowSpec:
    """Return a per-user window ordered by day. Partition size is bounded at one row per day."""
    return Window.partitionBy("id").orderBy("data_time")


def _get_latest_daily_records(lines: DataFrame) -> DataFrame:
    return get_latest_records(parse_user_records(lines), "id", "data_time")


def profession_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's profession. The current row has a null ``valid_to``."""
    profession = F.struct("profession")
    has_changed = ~profession.eqNullSafe(F.lag(profession).over(_user_history_window()))
    period_starts = (
        _get_latest_daily_records(lines)
        .withColumn("changed", has_changed)
        .filter("changed")
    )
    return period_starts.select(
        "id",
        "profession",
        F.col("data_time").alias("valid_from"),
        F.lead("data_time").over(_user_history_window()).alias("valid_to"),
    )


def run_profession_history(lines: DataFrame, table: str) -> None:
    """Overwrite a table with each user's professions and their validity periods."""
    sink_table_overwrite(profession_history(lines), table)


def profession_headcounts(history: DataFrame) -> DataFrame:
    """Compute joiners, leavers and running headcount per profession for each day with changes."""
    boundaries = history.unpivot(
        "profession", ["valid_from", "valid_to"], "end", "data_time"
    )
    by_profession_day = boundaries.filter("data_time IS NOT NULL").groupBy(
        "profession", "data_time"
    )
    change_counts = by_profession_day.agg(
        F.count_if(F.col("end") == "valid_from").alias("joined"),
        F.count_if(F.col("end") == "valid_to").alias("left"),
    )
    cumulative_window = Window.partitionBy("profession").orderBy("data_time")
    return change_counts.withColumn(
        "headcount", F.sum(F.col("joined") - F.col("left")).over(cumulative_window)
    )


def daily_changes(lines: DataFrame) -> DataFrame:
    """Emit an ``insert`` for each user's first day and an ``update`` for each day with changed fields."""
    previous = F.lag(F.struct(*USER_DETAIL_FIELDS)).over(_user_history_window())
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.col(f"previous.{name}")), name)
        for name in USER_DETAIL_FIELDS
    ]
    has_previous = F.col("previous").isNotNull()
    changes = (
        _get_latest_daily_records(lines)
        .withColumn("previous", previous)
        .select(
            "data_time",
            "id",
            F.when(has_previous, "update").otherwise("insert").alias("change"),
            F.when(has_previous, F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
        )
    )
    return changes.filter("change = 'insert' OR changed_fields != ''")
