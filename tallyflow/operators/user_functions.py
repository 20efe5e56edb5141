"""Operators that run user-defined Python functions when no built-in expression applies.

The functions take and return plain Python values, with ``None`` for null and tuples for structs.
Data is transferred in Arrow batches, which preserves 64-bit integers and nulls exactly.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyflow.functions.columns import ColumnOrName, Names, as_column, as_names
from tallyflow.operators.arrow_values import (
    ROWS_PER_BATCH,
    to_arrays,
    to_batches,
    to_tuples,
    to_values,
)
from tallyflow.operators.cleaning import row_error_policy
from tallyflow.operators.joins import join_lookup
from tallyflow.operators.relational import split_outputs
from tallyflow.operators.schemas import Schema, as_struct

# Approximate memory overhead per Python dict entry, excluding the key and value text.
_ENTRY_OVERHEAD_BYTES = 200


def _as_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def _apply_udf(func: Callable, columns: Names, result_type: DataType) -> Column:
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array([func(*values) for values in to_tuples(arrays)], arrow_type)

    return apply(*as_names(columns))


def udf_map(
    rows: DataFrame,
    func: Callable,
    columns: Names,
    result_type: DataType | str,
    output_col: str,
) -> DataFrame:
    """Add a column containing ``func(*columns)`` for each row."""
    return rows.withColumn(output_col, _apply_udf(func, columns, _as_type(result_type)))


def udf_filter(
    rows: DataFrame, predicate: Callable[..., Any], columns: Names
) -> DataFrame:
    """Keep the rows for which ``predicate(*columns)`` is true."""
    return rows.where(
        _apply_udf(
            lambda *values: bool(predicate(*values)), columns, _as_type("boolean")
        )
    )


def udtf_flat_map(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    columns: Names,
    schema: Schema,
    *,
    keep: Names = (),
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Emit one row per tuple yielded by ``func(*columns)``, prefixed with the input row's ``keep`` columns.

    Output is batched, so one row can produce any number of records. Lower ``rows_per_batch`` for large records.
    """
    input_cols = as_names(columns)
    keep_cols = as_names(keep)
    result_schema = as_struct(schema)
    output_schema = StructType(
        [rows.schema[name] for name in keep_cols] + result_schema.fields
    )
    arrow_schema = to_arrow_schema(result_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_args = enumerate(
                to_tuples(batch.column(name) for name in input_cols)
            )
            indexed_results = (
                (row_index, result)
                for row_index, values in indexed_args
                for result in func(*values)
            )
            for chunk in batched(indexed_results, rows_per_batch):
                row_indices, records = zip(*chunk)
                keep_arrays = [
                    batch.column(name).take(pa.array(row_indices)) for name in keep_cols
                ]
                yield pa.record_batch(
                    keep_arrays + to_arrays(records, arrow_schema), output_schema.names
                )

    return rows.select(*dict.fromkeys(keep_cols + input_cols)).mapInArrow(
        flat_map_batches, output_schema
    )


def _estimate_dictionary_bytes(entries_df: DataFrame) -> int:
    entry_text = F.concat_ws(
        "", *(F.col(name).cast("string") for name in entries_df.columns)
    )
    return (
        entries_df.agg(
            F.sum(F.octet_length(entry_text) + _ENTRY_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def _flat_map_by_tag(
    rows: DataFrame, func: Callable, columns: Names, schema: Schema, tags: Sequence[str]
) -> dict[str, DataFrame]:
    def flatten_tagged(*values: Any) -> Iterator[tuple]:
        return ((tag, *record) for tag, record in func(*values))

    def make_tag_filter(tag: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.where(F.col("_tag") == tag).drop("_tag")

    tagged_schema = StructType([StructField("_tag", StringType()), *as_struct(schema)])
    is_invalid = F.col("_tag").isNull() | ~F.col("_tag").isin(*tags)
    error = F.concat_ws(" ", F.lit("the function used an undeclared tag:"), "_tag")
    valid_df = row_error_policy(
        udtf_flat_map(rows, flatten_tagged, columns, tagged_schema),
        is_invalid,
        "fail",
        error,
    )
    return split_outputs(valid_df, {tag: make_tag_filter(tag) for tag in tags})


def udtf_side_input(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple[str, tuple]]],
    columns: Names,
    lookup_df: DataFrame,
    schema: Schema,
    tags: Sequence[str],
    *,
    most_bytes: int = 256 * 1024 * 1024,
) -> dict[str, DataFrame]:
    """Run ``func(mapping, *columns)``, which yields ``(tag, tuple)``, and return one DataFrame per tag.

    ``lookup_df`` has a unique key column and a value column. It is broadcast in full as ``mapping``,
    so a ``ValueError`` is raised if its estimated in-memory size exceeds ``most_bytes``.
    """
    entries_df = lookup_df.toDF("key", "value")
    if (size_bytes := _estimate_dictionary_bytes(entries_df)) > most_bytes:
        raise ValueError(
            f"the dictionary takes {size_bytes} bytes, more than {most_bytes}; see udtf_lookup"
        )
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        dict(entries_df.collect())
    )
    return _flat_map_by_tag(
        rows,
        lambda *values: func(broadcast_lookup.value, *values),
        columns,
        schema,
        tags,
    )


def udtf_lookup(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple[str, tuple]]],
    columns: Names,
    lookup_df: DataFrame,
    key: str,
    schema: Schema,
    tags: Sequence[str],
) -> dict[str, DataFrame]:
    """Like :func:`udtf_side_input`, but join a lookup table of any size so each row sees only its match.

    Calls ``func(value, *columns)``, where ``value`` is the match for the row's ``key`` column or ``None``.
    """
    joined_df = join_lookup(rows, lookup_df.toDF(key, "_value"), key, "left")
    return _flat_map_by_tag(
        joined_df, func, ["_value", *as_names(columns)], schema, tags
    )


def udaf_combine(
    rows: DataFrame,
    key: Names,
    value: ColumnOrName,
    combine: Callable[[Any, Any], Any],
    result_type: DataType | str,
    *,
    prepare: Callable[[Any], Any] | None = None,
    keys_in_memory: int = 200_000,
) -> DataFrame:
    """Reduce values by key into a ``result`` column, using an associative and commutative function.

    ``combine(a, b)`` operates on values of ``result_type``; ``prepare`` converts input values of
    another type. Each task pre-aggregates before the shuffle and flushes its partial results on
    reaching ``keys_in_memory`` keys, so a key's values are never collected in memory.
    """
    key_cols = as_names(key)
    result_field = StructField("result", _as_type(result_type))
    output_schema = StructType(
        [rows.schema[name] for name in key_cols] + [result_field]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def iter_key_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Any]]:
        for batch in batches:
            yield from zip(to_tuples(batch.columns[:-1]), to_values(batch.columns[-1]))

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for group_key, item in iter_key_values(batches):
            state = prepare(item) if prepare else item
            states[group_key] = (
                combine(states[group_key], state) if group_key in states else state
            )
            if len(states) >= keys_in_memory:
                yield from to_batches(
                    ((*k, v) for k, v in states.items()), arrow_schema
                )
                states = {}
        yield from to_batches(((*k, v) for k, v in states.items()), arrow_schema)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_key_values(batches), key=itemgetter(0))
        results = (
            (*group_key, reduce(combine, map(itemgetter(1), group)))
            for group_key, group in groups
        )
        return to_batches(results, arrow_schema)

    values_df = rows.select(*key_cols, as_column(value).alias("_value"))
    partial_df = values_df.mapInArrow(pre_aggregate, output_schema)
    return (
        partial_df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
        .mapInArrow(merge_partials, output_schema)
    )
