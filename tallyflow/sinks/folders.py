"""Executor-side reads and writes of text in high-cardinality ``key=value`` partitions.

Spark's built-in writer and reader move and list partition directories sequentially on the driver.
"""

import io
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.functions.paths import PARTITION_ESCAPE_PATTERN, encode_partition_value
from tallyflow.operators.user_functions import udtf_flat_map
from tallyflow.plans.sizing import get_shuffle_parallelism
from tallyflow.plans.workspace import materialize
from tallyflow.session import default_settings
from tallyflow.sinks.files import PARTITIONED_WRITE_SETTINGS
from tallyflow.sources.store import resolve_executor_path, resolve_arrow_filesystem

_PART_FILE_NAME = "part-00000.txt"
_CHUNK_BYTES = 64 * 1024


def _partition_path(root: str, partition_col: str, label: str) -> str:
    return f"{root}/{partition_col}=" + re.sub(
        PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", label
    )


def _parts(filesystem: pyarrow.fs.FileSystem, partition_dir: str) -> list[str]:
    entries = filesystem.get_file_info(
        pyarrow.fs.FileSelector(partition_dir, allow_not_found=True)
    )
    return [
        entry.base_name
        for entry in entries
        if not entry.base_name.startswith((".", "_"))
    ]


def _concat_lines_by_value(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by("value", use_threads=False)
            .aggregate([("line", "list")])
        )
        chunks = pc.binary_join(
            groups["line_list"], pa.scalar(b"\n", batch["line"].type)
        )
        yield from pa.table({"value": groups["value"], "text": chunks}).to_batches()


def _write_in_tasks(df: DataFrame, root: str, partition_col: str) -> DataFrame:
    """Write one part file per partition, renaming it into place when complete so task retries are safe.

    Returns the unwritten rows: those without a label, and those whose partition has another writer's part files.
    """

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_filesystem(root)
        rows = (
            row
            for batch in batches
            for row in zip(batch["label"].to_pylist(), batch["text"].to_pylist())
        )
        for label, group in groupby(rows, itemgetter(0)):
            partition_dir = label and _partition_path(base_path, partition_col, label)
            if not partition_dir or set(_parts(filesystem, partition_dir)) - {
                _PART_FILE_NAME
            }:
                for _, text in group:
                    yield pa.record_batch(
                        {"label": pa.array([label], pa.string()), "text": [text]}
                    )
                continue
            filesystem.create_dir(partition_dir)
            temp_path = f"{partition_dir}/.{uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, buffer_size=_CHUNK_BYTES
            ) as stream:
                stream.writelines(text + b"\n" for _, text in group)
            filesystem.move(temp_path, f"{partition_dir}/{_PART_FILE_NAME}")

    sorted_df = df.repartition(
        get_shuffle_parallelism(df.sparkSession), "label"
    ).sortWithinPartitions("label")
    return materialize(
        sorted_df.mapInArrow(write_partitions, "label string, text binary"), "unwritten"
    )


def sink_text_folders(lines_df: DataFrame, root: str, partition_col: str) -> None:
    """Write (value, line) rows as text partitioned by value, overwriting only the partitions in the input.

    Directory names use :func:`encode_partition_value`. Rows that tasks cannot write fall back to Spark's writer.
    """
    spark = lines_df.sparkSession
    binary_df = lines_df.toDF("value", "line").withColumn(
        "line", F.coalesce("line", F.lit("")).cast("binary")
    )
    chunks_df = binary_df.mapInArrow(
        _concat_lines_by_value, "value string, text binary"
    )
    chunks_df = chunks_df.select(encode_partition_value("value").alias("label"), "text")
    storage.make_folder(spark, root)
    if executor_root := resolve_executor_path(spark, root):
        chunks_df = _write_in_tasks(chunks_df, executor_root, partition_col)
        if chunks_df.isEmpty():
            return
    fallback_df = chunks_df.select(
        F.col("label").alias(partition_col), F.col("text").cast("string").alias("_text")
    )
    writer = fallback_df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    with default_settings(spark, PARTITIONED_WRITE_SETTINGS):
        writer.mode("overwrite").partitionBy(partition_col).text(root)


def read_text_folders(
    values_df: DataFrame, executor_root: str, partition_col: str
) -> DataFrame:
    """Return each distinct value of a single-column DataFrame with every ``line`` in its partition.

    ``executor_root`` must be accessible from the executors.
    """

    def read_chunks(label: str) -> Iterator[tuple[bytes]]:
        filesystem, base_path = resolve_arrow_filesystem(executor_root)
        partition_dir = _partition_path(base_path, partition_col, label)
        for file_name in _parts(filesystem, partition_dir):
            with io.BufferedReader(
                filesystem.open_input_stream(f"{partition_dir}/{file_name}")
            ) as stream:
                while chunk := stream.read(_CHUNK_BYTES) + stream.readline():
                    yield (chunk.removesuffix(b"\n"),)

    (column,) = values_df.columns
    distinct_df = (
        values_df.dropna()
        .repartition(get_shuffle_parallelism(values_df.sparkSession), column)
        .distinct()
    )
    chunks_df = udtf_flat_map(
        distinct_df.withColumn("_label", encode_partition_value(column)),
        read_chunks,
        "_label",
        "text binary",
        keep=column,
    )
    return chunks_df.select(
        column, F.explode(F.split(F.col("text").cast("string"), "\n")).alias("line")
    )
