"""Word counts over time: daily snapshots, running totals and day-over-day comparisons."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.functions.times import utc_day
from tallyflow.operators.joins import join_lookup, narrow_to
from tallyflow.operators.ranking import top_k_per_group
from tallyflow.plans.workspace import materialize
from tallyflow.sinks.files import as_utc, replace_csv_partitions, format_run_stamp
from tallyflow.sinks.merge import MergeSpec, ensure_merged_table, merge_into
from tallyflow.sinks.tables import sink_table_overwrite
from tallyflow.sources.store import scan_file_listing
from tallyflow.sources.text import relative_file_path
from tallyflow.words.counts import count_letter_runs, count_words
from tallyflow.words.occurrences import get_lines_with_arrival_day, lower_counts

WORD_TOTALS = MergeSpec(
    "word string, count bigint, first_day date, last_day date, days bigint",
    ["word"],
    {
        "count": "sum(count)",
        "first_day": "min(first_day)",
        "last_day": "max(last_day)",
        "days": "sum(days)",
    },
)


def run_snapshots(
    lines: DataFrame, files: DataFrame, output_root: str, run_times: list[datetime]
) -> None:
    """Write a snapshot of letter-run counts for each run time, covering files that arrived before it.

    Each run writes the CSV partition ``run=yyyyMMdd-HHmmss``, and only the given runs' partitions
    are overwritten. All runs share one scan: a file is counted for the first run that includes it,
    and those counts are carried forward to later runs.
    """
    cutoffs = sorted(
        {as_utc(run_time).replace(microsecond=0) for run_time in run_times}
    )
    run_stamps = [format_run_stamp(run_time) for run_time in cutoffs]
    missed_runs = F.array_size(
        F.filter(F.lit(cutoffs), lambda cutoff: cutoff <= F.col("created_at"))
    )
    eligible = files.select("file_path", missed_runs.alias("missed")).filter(
        F.col("missed") < len(cutoffs)
    )
    eligible_lines = join_lookup(
        lines.select("file_path", "body"), eligible, "file_path"
    )
    later_runs = F.slice(F.lit(run_stamps), F.col("missed") + 1, len(run_stamps))
    increments = count_letter_runs(eligible_lines, "missed").withColumn(
        "run", F.explode(later_runs)
    )
    snapshots = increments.groupBy("run", "real_words").agg(
        F.sum("count").alias("count")
    )
    replace_csv_partitions(snapshots, output_root, "run", run_stamps)


def run_file_listing(spark: SparkSession, root: str, table: str) -> None:
    """Overwrite ``table`` with the path, size and modification time of every file under ``root``."""
    sink_table_overwrite(scan_file_listing(spark, root), table)


def run_folder_snapshots(
    spark: SparkSession, root: str, output_root: str, run_times: list[datetime]
) -> None:
    """Write snapshots for the text files under ``root``, using modification time as arrival time."""
    raw_lines = spark.read.text(storage.escape_glob(root), recursiveFileLookup=True)
    lines = raw_lines.select(
        relative_file_path(spark, root), F.col("value").alias("body")
    )
    run_snapshots(lines, scan_file_listing(spark, root), output_root, run_times)


def _merge_daily_counts(counts: DataFrame, day: date, table: str) -> bool:
    day_cols = {
        "first_day": F.lit(day),
        "last_day": F.lit(day),
        "days": F.lit(1).cast("bigint"),
    }
    updates = counts.select("word", "count").withColumns(day_cols)
    return merge_into(updates, table, WORD_TOTALS, int(f"{day:%Y%m%d}"))


def run_totals_merge(lines: DataFrame, files: DataFrame, day: date, table: str) -> bool:
    """Merge word counts from the files that arrived on one UTC day into a cumulative totals table.

    Other days are filtered out during the scan, and only this day's words are written. A day that is
    already merged is skipped, so run this after the day ends. Returns whether the day was newly merged.
    """
    new_files = materialize(
        files.filter(utc_day("created_at") == day).select("file_path"), "new_files"
    )
    new_lines = join_lookup(
        narrow_to(lines, new_files, "file_path"), new_files, "file_path"
    )
    return _merge_daily_counts(count_words(new_lines), day, table)


def run_totals_backfill(lines: DataFrame, files: DataFrame, table: str) -> list[date]:
    """Merge every day in the file listing into the totals in date order, scanning the text once.

    Each day is committed separately, so an interrupted backfill can be rerun safely. Returns the
    days in the listing.
    """
    ensure_merged_table(lines.sparkSession, table, WORD_TOTALS)
    counts = count_words(get_lines_with_arrival_day(lines, files), "day")
    counts = materialize(counts.sortWithinPartitions("day"), "daily_counts")
    days = sorted(files.agg(F.collect_set(utc_day("created_at"))).first()[0])
    for day in days:
        _merge_daily_counts(counts.filter(F.col("day") == day), day, table)
    return days


def compute_vocabulary_growth(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count files, words, distinct words, new words and cumulative vocabulary per file arrival day."""
    counts = lower_counts(get_lines_with_arrival_day(lines, files), "day")
    # Both windows stay small: each window partition has at most one row per day.
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("word"))
    word_stats = (
        counts.withColumn("is_new", is_new)
        .groupBy("day")
        .agg(
            F.sum("count").alias("words"),
            F.count("*").alias("distinct_words"),
            F.count_if("is_new").alias("new_words"),
        )
    )
    file_counts = files.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("files")
    )
    daily_stats = file_counts.join(word_stats, "day", "left").fillna(0)
    return daily_stats.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy("day"))
    )


def compute_daily_word_shifts(
    lines: DataFrame, files: DataFrame, k: int = 100
) -> DataFrame:
    """Return each day's ``k`` words with the largest day-over-day change in relative frequency."""
    counts = materialize(
        lower_counts(get_lines_with_arrival_day(lines, files), "day"), "daily_counts"
    )
    lagged_counts = counts.select(
        F.date_add("day", 1).alias("day"),
        "word",
        F.col("count").alias("previous_count"),
    )
    combined_counts = counts.unionByName(
        lagged_counts, allowMissingColumns=True
    ).fillna(0)
    totals = combined_counts.groupBy("day").agg(
        F.sum("count").alias("total"), F.sum("previous_count").alias("previous_total")
    )
    word_counts = combined_counts.groupBy("day", "word").agg(
        F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count")
    )
    # The totals have one row per day, so they are small enough to broadcast.
    with_totals = word_counts.join(
        F.broadcast(totals.filter("total > 0 AND previous_total > 0")), "day"
    )

    # Scale the shifts by their common denominator to get integers, so equal shifts tie exactly.
    current, previous = (
        F.col(name).cast("decimal(18, 0)") for name in ("count", "previous_count")
    )
    scaled_shift = current * F.col("previous_total") - previous * F.col("total")
    scored = with_totals.withColumn("distance", F.abs(scaled_shift))
    shift = F.col("count") / F.col("total") - F.col("previous_count") / F.col(
        "previous_total"
    )
    return top_k_per_group(scored, "day", [F.desc("distance"), "word"], k).select(
        "day", "rank", "word", "count", "previous_count", shift.alias("shift")
    )
