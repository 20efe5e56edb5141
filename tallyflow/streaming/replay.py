"""Backfill a streaming job by replaying archived rows in arrival order."""

import json
import math
from collections.abc import Callable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow import storage
from tallyflow.events.messages import delivery_lag
from tallyflow.functions.times import MICROS_PER_SECOND
from tallyflow.plans.sizing import (
    estimate_size_bytes,
    estimate_partition_count,
    get_shuffle_parallelism,
)
from tallyflow.plans.workspace import scratch_folder
from tallyflow.session import scoped_settings
from tallyflow.streaming.sinks import StreamRun

StreamStarter = Callable[[DataFrame, StreamRun], list[StreamingQuery]]

# Timestamp of the null-payload sentinel that ends a replay by advancing the watermark past all open windows.
END_OF_INPUT = datetime(9999, 12, 1, tzinfo=timezone.utc)

_BYTES_PER_TASK = 32 * 1024 * 1024
_FIRST_CLOSING_BATCH = 2**62
# The next batch follows immediately, so skip no-data micro-batches that only advance the watermark.
_SKIP_EMPTY_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def assign_equal_width_batches(archive: DataFrame, arrival_time: Column) -> Column:
    """Assign replay batch numbers by splitting a numeric arrival time into equal-width ranges.

    Uses at least two ranges, and more for larger archives to limit the work per batch.
    """
    min_time, max_time = archive.agg(F.min(arrival_time), F.max(arrival_time)).first()
    batch_bytes = _BYTES_PER_TASK * get_shuffle_parallelism(archive.sparkSession)
    num_batches = max(2, math.ceil(estimate_size_bytes(archive) / batch_bytes))
    batch_width = ((max_time or 0) - (min_time or 0)) // num_batches + 1
    return F.floor(F.zeroifnull(arrival_time - F.lit(min_time)) / batch_width)


def compute_watermark_delay(messages: DataFrame) -> str:
    """Return a watermark delay long enough that no message is late when read in delivery order."""
    lag_range = F.max(delivery_lag()) - F.min(delivery_lag())
    range_micros, pre_epoch_count = messages.agg(
        lag_range, F.count_if(F.unix_micros("publish_time") < 0)
    ).first()
    if pre_epoch_count:
        raise ValueError(
            f"{pre_epoch_count} messages date from before 1970, which Spark always takes for late"
        )
    return f"{(range_micros or 0) // MICROS_PER_SECOND + 2} seconds"


def _stage_batches(
    archive: DataFrame, batch_key: Column, closing: DataFrame | None, staging_dir: str
) -> list[str]:
    """Write each batch to its own staging folder and return the paths in batch order."""
    spark = archive.sparkSession
    # Repartition so each batch gets one evenly sized file per task, regardless of the archive's layout.
    df = archive.repartition(estimate_partition_count(archive)).withColumn(
        "batch", batch_key.cast("bigint")
    )
    if closing is not None:
        closing_batch_keys = F.explode(
            F.lit([_FIRST_CLOSING_BATCH, _FIRST_CLOSING_BATCH + 1])
        )
        df = df.unionByName(
            closing.withColumn("batch", closing_batch_keys), allowMissingColumns=True
        )
    df.write.partitionBy("batch").parquet(staging_dir)
    partition_names = [
        name
        for name in storage.list_subfolders(spark, staging_dir)
        if name.startswith("batch=")
    ]
    partition_names.sort(key=lambda name: int(name.removeprefix("batch=")))
    batch_paths = [f"{staging_dir}/{name}" for name in partition_names]
    if closing is not None and len(batch_paths) > 2:
        # A watermark takes effect one batch later, so add the first sentinel row to the last data batch.
        first_closing_path = batch_paths.pop(-2)
        storage.rename(spark, first_closing_path, f"{batch_paths[-2]}/closing")
    return batch_paths


def _get_or_stage_batches(
    archive: DataFrame, batch_key: Column, closing: DataFrame | None, work_dir: str
) -> list[str]:
    """Reuse batches fully staged by an earlier attempt, or stage them, so a resumed replay sees the same input."""
    spark = archive.sparkSession
    manifest_path = f"{work_dir}/batches.json"
    if not storage.exists(spark, manifest_path):
        staging_dir = f"{work_dir}/waiting-{uuid4().hex[:12]}"
        storage.write_text_file(
            spark,
            f"{staging_dir}.json",
            json.dumps(_stage_batches(archive, batch_key, closing, staging_dir)),
        )
        storage.rename(spark, f"{staging_dir}.json", manifest_path)
    return json.loads(storage.read_text_file(spark, manifest_path))


def replay(
    archive: DataFrame,
    batch_key: Column,
    start_job: StreamStarter,
    *,
    closing: DataFrame | None = None,
    progress: str | None = None,
    restart: bool = False,
) -> None:
    """Replay an archive through ``start_job(stream, run)``, one micro-batch per ``batch_key`` value, in order.

    ``closing`` holds sentinel rows sent after the archive to close any open windows. With ``restart``,
    the job is stopped after each batch and resumed from its checkpoint. This is always done on object
    stores, where renames are not atomic and a running job could otherwise read a partial batch.

    With a persistent ``progress`` folder, which also stores a copy of the archive, an interrupted replay
    resumes where it left off, and rerunning a completed replay is a no-op.
    """
    spark = archive.sparkSession
    work_dir = storage.qualify(spark, progress or scratch_folder(spark, "replay"))
    batch_paths = _get_or_stage_batches(archive, batch_key, closing, work_dir)
    storage.make_folder(spark, f"{work_dir}/inbox")
    stream = spark.readStream.schema(archive.schema).parquet(
        f"{work_dir}/inbox", recursiveFileLookup=True
    )
    run = StreamRun(f"{work_dir}/checkpoint", interval="0 seconds")
    restart = restart or not storage.supports_atomic_rename(spark, work_dir)

    queries: list[StreamingQuery] = []
    try:
        for batch_index, batch_path in enumerate(batch_paths):
            if not storage.exists(spark, f"{work_dir}/inbox/{batch_index}"):
                storage.rename(spark, batch_path, f"{work_dir}/inbox/{batch_index}")
            if not queries:
                with scoped_settings(spark, _SKIP_EMPTY_BATCH_SETTINGS):
                    queries = start_job(stream, run)
            for query in queries:
                query.processAllAvailable()
            while restart and queries:
                queries.pop().stop()
        if not batch_paths:
            queries = start_job(stream, run)
    finally:
        for query in queries:
            query.stop()


def replay_messages(
    messages: DataFrame,
    start_job: StreamStarter,
    batch_key: Column | None = None,
    *,
    progress: str | None = None,
    restart: bool = False,
) -> None:
    """Replay archived messages in delivery order, then close all open windows."""
    if batch_key is None:
        batch_key = assign_equal_width_batches(messages, F.unix_seconds("delivered_at"))
    sentinel_cols = (
        F.lit(END_OF_INPUT).alias(name) for name in ("publish_time", "delivered_at")
    )
    sentinel = messages.sparkSession.range(1, numPartitions=1).select(*sentinel_cols)
    state_partition_settings = {
        "spark.sql.shuffle.partitions": str(estimate_partition_count(messages))
    }
    with scoped_settings(messages.sparkSession, state_partition_settings):
        replay(
            messages,
            batch_key,
            start_job,
            closing=sentinel,
            progress=progress,
            restart=restart,
        )
