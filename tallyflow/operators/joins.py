"""Equi-joins that handle skewed join keys.

A right side within the session's broadcast threshold is broadcast, unless a key has high fan-out.
Otherwise the keys are counted first, and each key that produces many rows is salted across
tasks, with the other side's rows for that key replicated for every salt. Adaptive query execution
(AQE) alone is not enough: it sees only a task's input size, and it can split neither the right
side of a left join nor a join whose input ends in an aggregate.
"""

from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.columns import Names, as_names
from tallyflow.operators.cleaning import row_error_policy
from tallyflow.plans.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    salt,
    get_shuffle_parallelism,
)
from tallyflow.plans.workspace import materialize

JoinType = Literal["inner", "left"]

ROWS_PER_SLICE_SETTING = "spark.tallyflow.join.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 100_000

# Maximum fan-out per key for a broadcast join, which cannot rebalance work across tasks.
_MOST_BROADCAST_PARTNERS = 32
_BITMAP_WORDS = 2**20
# Limits on how much of a narrow table is broadcast for its most frequent keys.
_MOST_FREQUENT_ROWS = 250_000
_LONGEST_FREQUENT_KEY = 64
_EXACT_TIMES = {
    "timestampFormat": "y-M-d H:m:s.SSSSSSXXX",
    "timestampNTZFormat": "y-M-d H:m:s.SSSSSS",
}


def _get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(_DEFAULT_ROWS_PER_SLICE)))


def _quarter_tasks(spark: SparkSession) -> int:
    """Return the upper bound on both the salts per key and the number of skewed keys to broadcast.

    At most this many keys can each account for a quarter of an average task's load, and smaller
    keys do not cause skew.
    """
    return 4 * get_shuffle_parallelism(spark)


def salt_count(rows: DataFrame, size: Column) -> Column:
    """Return the number of salts for a key with ``size`` rows."""
    spark = rows.sparkSession
    required_salts = F.greatest(F.ceil(size / _get_rows_per_salt(spark)), F.lit(1))
    return F.least(required_salts, F.lit(_quarter_tasks(spark))).cast("int")


def _find_skewed_keys(key_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the largest keys by ``_size`` that need multiple salts, with the salt count in ``_slices``."""
    skewed_keys = key_counts.withColumn(
        "_slices", salt_count(key_counts, F.col("_size"))
    ).filter("_slices > 1")
    return (
        skewed_keys.orderBy(F.desc("_size"), *keys)
        .limit(_quarter_tasks(key_counts.sparkSession))
        .drop("_size")
    )


def _build_salt_grids(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Find skewed keys by join output size and give each a grid of left salts by right salts."""
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = (
        tagged_keys.dropna()
        .groupBy(keys)
        .agg(
            F.count_if("_is_left").cast("double").alias("_left"),
            F.count_if(~F.col("_is_left")).cast("double").alias("_right"),
        )
    )
    left_count, right_count = (
        F.greatest(side, F.lit(1.0)) for side in ("_left", "_right")
    )
    num_cells = F.col("_slices")
    # Equal left and right row counts per grid cell minimize replication.
    num_left_salts = F.least(
        F.ceil(F.sqrt(num_cells * left_count / right_count)), num_cells
    )
    return _find_skewed_keys(
        key_counts.withColumn("_size", left_count * right_count), keys
    ).select(
        *keys,
        num_left_salts.cast("int").alias("_left_slices"),
        F.ceil(num_cells / num_left_salts).cast("int").alias("_right_slices"),
        (F.least(left_count, right_count) > _MOST_BROADCAST_PARTNERS).alias(
            "_multiplies"
        ),
    )


def _assign_salts(
    rows: DataFrame,
    skewed_keys: DataFrame,
    keys: list[str],
    name: str,
    *,
    in_turn: bool = False,
) -> DataFrame:
    """Assign each row one of its key's salts. Null keys never match, so they can take any salt.

    ``in_turn`` assigns salts round-robin, which also spreads identical rows within a task. The rows
    are sorted first so that the assignment is deterministic across task retries.
    """
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    num_salts = F.when(has_null_key, _quarter_tasks(rows.sparkSession)).otherwise(
        F.coalesce("_slices", F.lit(1))
    )
    joined = rows.join(F.broadcast(skewed_keys), keys, "left")
    if in_turn:
        joined = joined.sortWithinPartitions(
            F.when(num_salts > 1, F.to_json(F.struct(*rows.columns), _EXACT_TIMES))
        )
    salt_value = (
        F.pmod(F.monotonically_increasing_id(), num_salts)
        if in_turn
        else salt(rows, num_salts)
    )
    return joined.withColumn(name, salt_value.cast("int")).drop("_slices")


def _replicate_across_salts(
    rows: DataFrame, skewed_keys: DataFrame, keys: list[str], name: str
) -> DataFrame:
    all_salts = F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1)
    joined = rows.join(F.broadcast(skewed_keys), keys, "left")
    return joined.withColumn(name, F.explode(all_salts)).drop("_slices")


def _has_low_fanout(rows: DataFrame, keys: list[str]) -> bool:
    key_counts = (
        rows.select(keys).dropna().groupBy(keys).agg(F.count("*").alias("_size"))
    )
    return key_counts.filter(F.col("_size") > _MOST_BROADCAST_PARTNERS).isEmpty()


def _repartition_fixed(rows: DataFrame, salted_keys: list[str]) -> DataFrame:
    """Repartition to a fixed count, as AQE would coalesce partitions with small input but large output.

    Constant keys are hidden from Catalyst, which would otherwise drop them from the join and reshuffle.
    """
    opaque_df = rows.select(
        *rows.drop(*salted_keys).columns, F.inline(F.array(F.struct(*salted_keys)))
    )
    return opaque_df.repartition(
        get_shuffle_parallelism(rows.sparkSession), *salted_keys
    )


def _join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: JoinType,
    compute_once: bool,
) -> DataFrame:
    if compute_once:
        right = materialize(right, "right_side")
    if fits_broadcast(right) and _has_low_fanout(right, keys):
        return left.join(F.broadcast(right), keys, how)
    if compute_once:
        left = materialize(left, "left_side")

    salt_grids = materialize(_build_salt_grids(left, right, keys), "heavy_keys")
    has_high_fanout = not salt_grids.filter("_multiplies").isEmpty()
    left_skewed_keys, right_skewed_keys = (
        salt_grids.select(*keys, F.col(side).alias("_slices")).filter("_slices > 1")
        for side in ("_left_slices", "_right_slices")
    )
    left = _assign_salts(
        left, left_skewed_keys, keys, "_left_slice", in_turn=has_high_fanout
    )
    left = _replicate_across_salts(left, right_skewed_keys, keys, "_right_slice")
    right = _assign_salts(
        right, right_skewed_keys, keys, "_right_slice", in_turn=has_high_fanout
    )
    right = _replicate_across_salts(
        right, left_skewed_keys, keys, "_left_slice"
    ).withColumn("_matched", F.lit(True))
    salted_keys = [*keys, "_left_slice", "_right_slice"]
    if has_high_fanout:
        left = _repartition_fixed(left, salted_keys)
        right = _repartition_fixed(right, salted_keys).hint("merge")
    joined = left.join(right, salted_keys, how)
    if how == "left":
        # A replicated left row always has a match, but not under every salt. Drop the unmatched replicas.
        joined = joined.join(F.broadcast(right_skewed_keys), keys, "left").filter(
            "_matched OR _slices IS NULL"
        )
    return joined.drop("_left_slice", "_right_slice", "_matched", "_slices")


def join_inner(
    left: DataFrame, right: DataFrame, on: Names, *, compute_once: bool = False
) -> DataFrame:
    """Inner join on equal keys. Null keys never match, and duplicate keys yield every matching pair.

    Skew detection scans a large input's keys an extra time. For inputs that are expensive to
    compute, such as parsed files, ``compute_once`` materializes them first.
    """
    return _join_many_to_many(left, right, as_names(on), "inner", compute_once)


def join_left(
    left: DataFrame, right: DataFrame, on: Names, *, compute_once: bool = False
) -> DataFrame:
    """Like :func:`join_inner`, but keep each unmatched left row once, with nulls for the right columns."""
    return _join_many_to_many(left, right, as_names(on), "left", compute_once)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: JoinType = "inner",
    *,
    null_is_value: bool = False,
    row_count: str | None = None,
    strategy: Literal["shuffle_hash", "merge"] | None = None,
) -> DataFrame:
    """Join a lookup table that has one row per key, such as per-key totals.

    Only ``rows`` is scanned for skewed keys. That scan is skipped if ``row_count`` names a lookup
    column holding each key's row count, in which case the lookup must include every skewed key.
    ``null_is_value`` makes the join null-safe, so null keys match each other.

    Setting ``strategy`` disables broadcasting the lookup. Use ``shuffle_hash`` for a narrow lookup that
    grows with a wide input, to avoid sorting that input, and ``merge`` when the lookup itself is wide.
    """
    keys = as_names(on)
    if how not in ("inner", "left"):
        raise ValueError(f"the join type must be 'inner' or 'left', not {how!r}")
    if null_is_value:
        key_struct = F.struct(*keys)
        keyed_lookup = lookup.withColumn("_key", key_struct).drop(*keys)
        keyed_rows = rows.withColumn("_key", key_struct)
        return join_lookup(
            keyed_rows,
            keyed_lookup,
            "_key",
            how,
            row_count=row_count,
            strategy=strategy,
        ).drop("_key")
    if not strategy and fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if row_count:
        key_counts = lookup.select(*keys, F.col(row_count).alias("_size"))
    else:
        key_counts = (
            rows.select(keys).dropna().groupBy(keys).agg(F.count("*").alias("_size"))
        )
    skewed_keys = _find_skewed_keys(key_counts, keys)
    salted_lookup = _replicate_across_salts(lookup, skewed_keys, keys, "_slice")
    if strategy:
        salted_lookup = salted_lookup.hint(strategy)
    return (
        _assign_salts(rows, skewed_keys, keys, "_slice")
        .join(salted_lookup, [*keys, "_slice"], how)
        .drop("_slice")
    )


def _select_broadcast_keys(key_counts: DataFrame, key: str, fanout: int) -> DataFrame:
    """Select the top short keys by ``_size``, as many as can be broadcast at ``fanout`` rows per key."""
    max_keys = (
        _MOST_FREQUENT_ROWS // fanout
        if get_broadcast_threshold(key_counts.sparkSession) >= 0
        else 0
    )
    eligible = key_counts.filter(
        F.octet_length(F.col(key).cast("string")) <= _LONGEST_FREQUENT_KEY
    )
    return F.broadcast(
        materialize(
            eligible.orderBy(F.desc("_size"), key).limit(max_keys).select(key),
            "frequent_keys",
        )
    )


def join_long_tail(
    rows: DataFrame, lookup: DataFrame, key: str, row_count: str
) -> DataFrame:
    """Run an inner :func:`join_lookup` against a narrow table, for long-tailed keys such as words.

    Lookup rows for the most frequent keys are broadcast, so only rows with other keys are shuffled.
    Both inputs are read more than once and should be materialized.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key)
    hot_keys = _select_broadcast_keys(
        lookup.withColumn("_size", F.col(row_count)), key, 1
    )
    tail_df = join_lookup(
        rows.join(hot_keys, key, "left_anti"), lookup, key, row_count=row_count
    )
    return rows.join(F.broadcast(lookup.join(hot_keys, key)), key).unionByName(tail_df)


def join_inner_long_tail(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a :func:`join_inner` against a narrow right side, where a few keys account for most left rows.

    The most frequent keys with low fan-out use a broadcast join. Each side is computed once.
    """
    right = materialize(right, "right_side")
    if fits_broadcast(right) and _has_low_fanout(right, [key]):
        return left.join(F.broadcast(right), key)
    left = materialize(left, "left_side")
    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    aggs = F.count_if("_is_left").alias("_size"), F.count_if(~F.col("_is_left")).alias(
        "_partners"
    )
    key_counts = (
        tagged_keys.groupBy(key)
        .agg(*aggs)
        .filter(F.col("_partners").between(1, _MOST_BROADCAST_PARTNERS))
    )
    key_counts = materialize(key_counts.filter("_size > 0"), "key_sizes")
    hot_keys = _select_broadcast_keys(
        key_counts, key, key_counts.agg(F.max("_partners")).first()[0] or 1
    )
    tail_df = join_inner(
        left.join(hot_keys, key, "left_anti"),
        right.join(hot_keys, key, "left_anti"),
        key,
    )
    return left.join(F.broadcast(right.join(hot_keys, key)), key).unionByName(tail_df)


def _prefilter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Keep possible matches (semi) or definite non-matches (anti), using a key bitmap of at most 8 MiB."""
    keys = keys_df.columns
    schema = rows.schema.toNullable()
    keys_df = keys_df.select(
        *(F.col(name).try_cast(schema[name].dataType) for name in keys)
    )
    word_index = F.pmod(F.xxhash64(*keys), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(*keys), F.lit(64))
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, how)


def narrow_to(rows: DataFrame, wanted: DataFrame, on: Names) -> DataFrame:
    """Drop rows that cannot match in a later join with ``wanted``, without shuffling ``rows``.

    If the keys of ``wanted`` are too large to broadcast, a bounded-size bitmap of their hashes is
    broadcast instead. It allows a few false positives, which the later join removes.
    """
    keys = as_names(on)
    keys_df = wanted.select(keys)
    if fits_broadcast(keys_df):
        return rows.join(F.broadcast(keys_df), keys, "left_semi")
    return _prefilter_by_bitmap(rows, keys_df, "left_semi")


def anti_join_keys(rows: DataFrame, excluded: DataFrame, on: Names) -> DataFrame:
    """Anti join without shuffling most rows. Null keys never match, and duplicates are preserved.

    ``rows`` is read twice. A bitmap of the excluded keys rules out a match for most rows, and only the
    rest are shuffled and compared. This is effective for up to tens of millions of excluded keys.
    """
    keys = as_names(on)
    keys_df = excluded.select(keys)
    flagged_keys = keys_df.distinct().withColumn("_unwanted", F.lit(True))
    candidates = materialize(
        _prefilter_by_bitmap(rows, keys_df, "left_semi"), "suspects"
    )
    joined = join_lookup(
        candidates, flagged_keys, keys, "left", strategy="shuffle_hash"
    )
    return _prefilter_by_bitmap(rows, keys_df, "left_anti").unionByName(
        joined.filter("_unwanted IS NULL").drop("_unwanted")
    )


def lookup_replace(
    rows: DataFrame, column: str, mapping_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Replace a column's values using a two-column mapping table, leaving unmapped values unchanged.

    The result overwrites the column unless ``output`` names another. Replacements are not applied
    recursively, and a key that maps to two different values fails the job.
    """
    entries = (
        mapping_df.toDF(column, "_translation")
        .groupBy(column)
        .agg(
            F.min("_translation").alias("_translation"),
            F.max("_translation").alias("_other"),
        )
    )
    message = F.concat(
        F.lit("the dictionary has two translations for "), F.col(column).cast("string")
    )
    valid_entries = row_error_policy(
        entries, F.col("_translation") != F.col("_other"), "fail", message
    )
    joined = join_lookup(rows, valid_entries.drop("_other"), column, "left")
    joined = joined.select(*rows.columns, "_translation")
    value = F.coalesce("_translation", column)
    return joined.withColumn(output or column, value).drop("_translation")
