"""Read UTF-8 text files as lines. Large files are divided into splits and read in parallel."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.functions.paths import uri_to_path
from tallyflow.operators.user_functions import udf_map
from tallyflow.plans.sizing import get_shuffle_parallelism
from tallyflow.plans.workspace import materialize
from tallyflow.session import default_settings
from tallyflow.sources.store import first_line

Paths = str | Sequence[str]

# Spark's default file open cost is 4 MB, which limits each task to 32 small files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(128 * 1024)}


def _as_paths(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def bulk_listing_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap listing parallelism to avoid one task per path when opening thousands of paths."""
    parallelism = str(get_shuffle_parallelism(spark))
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def scan_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directory trees or glob patterns as one ``body`` row per line, including blank lines."""
    return spark.read.text(_as_paths(paths), recursiveFileLookup=True).toDF("body")


def _cumulative_byte_offset(split_id: Column, line_size: Column) -> Column:
    """Compute each line's byte offset within its split by summing the sizes of the preceding lines.

    A scan emits each split's lines contiguously and in order. A window function would shuffle all the
    text to establish that order; this running sum needs only two numbers per line and no shuffle.
    """

    @F.arrow_udf("bigint")
    def running_sum(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last_split, next_offset = None, 0
        for split_ids, line_sizes in batches:
            splits = split_ids.to_numpy()
            sizes = line_sizes.to_numpy()
            line_starts = (
                np.cumsum(sizes)
                - sizes
                + (next_offset if splits[0] == last_split else 0)
            )
            is_split_start = np.r_[False, splits[1:] != splits[:-1]]
            offsets = line_starts - np.maximum.accumulate(
                np.where(is_split_start, line_starts, 0)
            )
            last_split = splits[-1]
            next_offset = offsets[-1] + sizes[-1]
            yield pa.array(offsets)

    # The result depends on preceding rows, so Catalyst must not push filters below this UDF.
    return running_sum.asNondeterministic()(split_id, line_size)


def _scan_lines_with_splits(
    spark: SparkSession, paths: Paths, line_end: str | None = None
) -> DataFrame:
    lines = spark.read.text(
        _as_paths(paths), lineSep=line_end, recursiveFileLookup=True
    )
    return lines.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        (F.octet_length("value").cast("bigint") + 1).alias("size"),
        F.col("value").alias("body"),
    )


def _with_offset_in_split(lines: DataFrame) -> DataFrame:
    offset = _cumulative_byte_offset(F.xxhash64("uri", "split_start"), F.col("size"))
    return lines.withColumn("offset_in_split", offset)


def relative_file_path(
    spark: SparkSession, root: str | None, uri_col: str = "_metadata.file_path"
) -> Column:
    """Build a ``file_path`` column, relative to ``root`` for files under it and absolute otherwise."""
    path = uri_to_path(uri_col)
    if root is not None:
        prefix = storage.qualify(spark, root).rstrip("/") + "/"
        path = F.when(
            path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
        ).otherwise(path)
    return path.alias("file_path")


def scan_headers(
    spark: SparkSession, paths: Paths, root: str | None = None
) -> DataFrame:
    """Read each file's first line as ``file_path`` and ``body``. Paths are relative to ``root``, if given.

    Executors open the files with Arrow and stop at the first line terminator. If Arrow cannot open
    one of them, fall back to a Spark text scan.
    """
    listing = spark.read.load(_as_paths(paths), "binaryFile", recursiveFileLookup=True)
    files = listing.select(
        relative_file_path(spark, root),
        uri_to_path("_metadata.file_path").alias("path"),
    )
    raw_headers = udf_map(files, first_line, "path", "binary", "body")
    observation = Observation()
    headers = raw_headers.select("file_path", F.col("body").cast("string"))
    headers = materialize(
        headers.observe(observation, F.count_if(F.isnull("body")).alias("unopened")),
        "headers",
    )
    if not observation.get["unopened"]:
        return headers
    lines = _with_offset_in_split(
        _scan_lines_with_splits(spark, paths).filter("split_start = 0")
    ).filter("offset_in_split = 0")
    return materialize(
        lines.select(relative_file_path(spark, root, "uri"), "body"), "headers"
    )


def scan_data_lines(
    spark: SparkSession, paths: Paths, root: str | None = None
) -> DataFrame:
    """Read all lines except each file's header, in a single pass without a shuffle."""
    lines = _with_offset_in_split(_scan_lines_with_splits(spark, paths)).filter(
        "split_start > 0 OR offset_in_split > 0"
    )
    return lines.select(relative_file_path(spark, root, "uri"), "body")


def _non_initial_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute the file offset of each split's first line, excluding the first split of each file."""
    splits = lines.groupBy("file_path", "split_start").agg(F.sum("size").alias("bytes"))
    # The window has one row per split, not per line.
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = splits.withColumn("first_offset", cumulative_bytes - F.col("bytes")).drop(
        "bytes"
    )
    return materialize(offsets.filter("split_start > 0"), "splits")


def scan_text_recursive(
    spark: SparkSession, root: str, paths: Paths | None = None
) -> DataFrame:
    """Read every line in a directory tree as ``file_path``, ``byte_offset`` and ``body``.

    Output paths are relative to ``root``; pass ``paths`` to read a subset of the tree. Lines end in LF
    or CRLF, and offsets exclude any byte order mark. No task has to hold an entire large file: a line's
    offset is its offset within its split plus the total size of the file's preceding splits.
    """
    scanned_df = _with_offset_in_split(
        _scan_lines_with_splits(spark, paths or root, line_end="\n")
    )
    scanned_df = scanned_df.withColumn(
        "file_path", relative_file_path(spark, root, "uri")
    ).drop("uri")
    # Split boundaries depend on the current cluster size, so materialize to scan the files only once.
    with default_settings(spark, _SMALL_FILE_SETTINGS):
        lines = materialize(scanned_df, "lines")
    joined_df = lines.join(
        _non_initial_split_offsets(lines), ["file_path", "split_start"], "left"
    )
    offset = F.zeroifnull("first_offset") + F.col("offset_in_split")
    body = F.col("body")
    body_without_cr = F.when(
        body.endswith("\r"), F.left(body, F.length(body) - 1)
    ).otherwise(body)
    return joined_df.select(
        "file_path", offset.alias("byte_offset"), body_without_cr.alias("body")
    )
