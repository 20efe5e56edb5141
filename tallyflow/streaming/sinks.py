"""Streaming sinks with exactly-once output."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallyflow import storage
from tallyflow.operators.schemas import Schema, as_struct
from tallyflow.plans.workspace import transient_step
from tallyflow.session import default_settings
from tallyflow.sinks.tables import (
    ensure_table,
    sink_table_partition,
    get_table_location,
)

BATCH_COLUMN = "batch_id"

# State grows with the vocabulary, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval``, the job processes all available input and then stops (``availableNow``).
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a copy with a checkpoint subfolder, since each query in a job needs its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def _build_stream_writer(df: DataFrame, run: StreamRun) -> DataStreamWriter:
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    return df.writeStream.option("checkpointLocation", run.checkpoint).trigger(
        **trigger
    )


def claim_table(spark: SparkSession, table: str, run: StreamRun) -> None:
    """Raise ``ValueError`` if the checkpoint is new but the table has already been written to.

    A new checkpoint restarts batch IDs at 0, so output would be skipped, overwritten or duplicated.
    """
    if not storage.has_entries(spark, run.checkpoint) and storage.has_entries(
        spark, get_table_location(spark, table)
    ):
        raise ValueError(
            f"table {table} was not written from the checkpoint {run.checkpoint}"
        )


def stream_sink_source(
    df: DataFrame, sink_format: str, options: Mapping[str, str], run: StreamRun
) -> StreamingQuery:
    """Append a stream to a sink of the given format."""
    with default_settings(df.sparkSession, _STATE_DEFAULTS):
        return (
            _build_stream_writer(df, run).format(sink_format).options(**options).start()
        )


def stream_sink_table(df: DataFrame, table: str, run: StreamRun) -> StreamingQuery:
    """Append a stream to a dedicated Parquet table, creating the table if it does not exist."""
    spark = df.sparkSession
    ensure_table(spark, table, df.schema)
    claim_table(spark, table, run)
    # Avoid toTable: it percent-encodes the location, which breaks paths that contain spaces.
    return stream_sink_source(
        df, "parquet", {"path": get_table_location(spark, table)}, run
    )


def stream_sink_batches(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None], run: StreamRun
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID. The same batch is retried after a failure."""

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with transient_step(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    with default_settings(df.sparkSession, _STATE_DEFAULTS):
        return _build_stream_writer(df, run).foreachBatch(write_with_cleanup).start()


class BatchTable:
    """A table partitioned by ``batch_id``. A retried batch overwrites its own partition."""

    def __init__(
        self, spark: SparkSession, name: str, schema: Schema, run: StreamRun
    ) -> None:
        self._spark, self._name = spark, name
        table_schema = StructType(
            [*as_struct(schema), StructField(BATCH_COLUMN, LongType())]
        )
        ensure_table(spark, name, table_schema, [BATCH_COLUMN])
        claim_table(spark, name, run)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting its partition."""
        sink_table_partition(df, self._name, **{BATCH_COLUMN: batch_id})
        self._spark.catalog.refreshTable(self._name)

    def rows_of(self, batch_id: int) -> DataFrame:
        """Read the rows written for one batch."""
        return (
            self._spark.table(self._name)
            .filter(F.col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN)
        )


def stream_sink_transformed(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append ``transform(batch_df)`` to a :class:`BatchTable`, for operations unsupported in a streaming plan."""
    spark = df.sparkSession
    output_table = BatchTable(
        spark, table, transform(spark.createDataFrame([], df.schema)).schema, run
    )
    return stream_sink_batches(
        df,
        lambda batch_df, batch_id: output_table.write(transform(batch_df), batch_id),
        run,
    )
