"""What the corpus operators share: feeding texts to NumPy, and bringing results back to their rows."""

from collections.abc import Callable, Iterator, Mapping
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyflow.llm.words import lengths_to_offsets
from tallyflow.operators.joins import join_lookup
from tallyflow.plans.sizing import content_hash
from tallyflow.plans.workspace import materialize, scratch_folder, transient_step
from tallyflow.session import default_settings

# Texts are worked on in slices of about this size, which bounds a task's arrays and keeps them in cache.
_SLICE_BYTES = 256 * 1024
# Shuffle files go when their job ends, and Arrow batches, which lie outside the heap, stay small.
_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Columns = Mapping[str, np.ndarray | pa.Array | list]
# Rows made from texts: the index of the text that each came from, and their columns.
Expansion = tuple[np.ndarray, Columns]


def sanitize_text(column: str) -> Column:
    """A text column with null as the empty text and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """A short key that tells documents apart even if ids are null or repeated. It sorts by id."""
    return F.struct(
        F.isnull(id_column).alias("anonymous"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("content"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _slices(texts: pa.Array) -> list[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy().astype(np.int64))[
        :-1
    ]
    cuts = [
        0,
        *(np.flatnonzero(np.diff(offsets // _SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in zip(cuts, cuts[1:])]


def _to_arrow_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [_to_arrow_array(values[f.name], f.type) for f in kind], fields=kind
        )
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def apply_text_udf(
    function: Callable, returns: str, text: Column, *others: Column
) -> Column:
    """Apply ``function(texts, *others)``, which takes lists and gives one value for each text.

    The texts come as UTF-8 bytes. A struct may be returned as a mapping of columns.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            function(*(column[part].to_pylist() for column in columns))
            for part in _slices(columns[0])
        )
        return pa.concat_arrays([_to_arrow_array(values, kind) for values in parts])

    return F.arrow_udf(apply, returns)(text.cast("binary"), *others)


def flat_map_texts(
    rows: DataFrame, function: Callable[..., Expansion], adds: str, *others: str
) -> DataFrame:
    """Replace the column ``text`` by the rows that ``function(texts, *others)`` makes of it."""
    added = StructType.fromDDL(adds)
    kind = to_arrow_type(added)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch["text"]):
                origins, columns = function(
                    *(batch[name][part].to_pylist() for name in ("text", *others))
                )
                origins = pa.array(origins, pa.int64())
                kept = {
                    name: batch[name][part].take(origins)
                    for name in batch.schema.names
                    if name != "text"
                }
                yield pa.record_batch(
                    kept
                    | {f.name: _to_arrow_array(columns[f.name], f.type) for f in kind}
                )

    schema = StructType([*rows.drop("text").schema, *added])
    return rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        expand, schema
    )


class Carried:
    """A caller's columns under neutral names, so that no working column can clash with them."""

    def __init__(self, rows: DataFrame, **working: Column) -> None:
        self._names = {
            f"carried_{place}": name for place, name in enumerate(rows.columns)
        }
        self.rows = rows.select("*", *working.values()).toDF(*self._names, *working)

    def restore(self, rows: DataFrame, **results: Column | str) -> DataFrame:
        """The caller's columns under their own names, followed by the results."""
        own = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in results
        ]
        added = [
            (F.col(v) if isinstance(v, str) else v).alias(name)
            for name, v in results.items()
        ]
        return rows.select(*own, *added)

    def lookup(self, table: DataFrame, on: str, **results: Column | str) -> DataFrame:
        """:meth:`restore` after a left join with a table that has one row per key and grows with the corpus."""
        return self.restore(
            join_lookup(self.rows, table, on, "left", strategy="shuffle_hash"),
            **results,
        )


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    carried = Carried(rows, result=result)
    fields = carried.rows.schema["result"].dataType.names
    return carried.restore(
        carried.rows, **{name: F.col("result")[name] for name in fields}
    )


def deduplicate_and_exclude(
    rows: DataFrame, key: Column, unwanted: DataFrame
) -> DataFrame:
    """One row for each ``document`` key that is not unwanted.

    An unwanted key takes the first place itself, so one shuffle does both jobs. Spark drops each
    task's repeats ahead of it.
    """
    carried = Carried(rows, document=key, wanted=F.lit(True))
    blockers = unwanted.select("document", F.lit(False).alias("wanted"))
    place = F.row_number().over(
        Window.partitionBy("document").orderBy("wanted", content_hash(carried.rows))
    )
    placed = carried.rows.unionByName(blockers, allowMissingColumns=True).withColumn(
        "place", place
    )
    return carried.restore(placed.where("place = 1 AND wanted"))


def filter_repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key also occurs in another row."""
    counts = rows.groupBy(key).agg(F.count("*").alias("sharers"))
    shared = materialize(counts.where("sharers > 1"), "shared_keys")
    return join_lookup(
        rows, shared, key, row_count="sharers", strategy="shuffle_hash"
    ).drop("sharers")


def with_ordered_index(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Store rows sorted by ranges, with a number that grows along the order.

    The numbers are consecutive within each ``range`` and jump between ranges.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbers = {name: F.monotonically_increasing_id(), "range": F.spark_partition_id()}
    return materialize(ranged.withColumns(numbers), "ordered")


def stored_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a function of several jobs at once, and keep only its result in the shared folder.

    Each job's shuffle files are freed when it ends, and the tables between the jobs at the end.
    """

    @wraps(steps)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = scratch_folder(spark, steps.__name__.strip("_"))
        with transient_step(spark), default_settings(spark, _LOW_RESOURCE_CONF):
            result = steps(rows, *args, **kwargs)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run
