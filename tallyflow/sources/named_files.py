"""Read the lines of a given set of files from a directory or a table."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.operators.joins import join_lookup, narrow_to
from tallyflow.operators.relational import union_all
from tallyflow.operators.user_functions import udf_map, udtf_flat_map
from tallyflow.plans.sizing import get_shuffle_parallelism
from tallyflow.plans.workspace import materialize, scratch_folder
from tallyflow.session import scoped_settings
from tallyflow.sinks.tables import sink_table_overwrite
from tallyflow.functions.columns import sql_string
from tallyflow.sources.store import (
    file_size,
    resolve_executor_path,
    read_lines_in_range,
)
from tallyflow.sources.text import relative_file_path, bulk_listing_settings

_LINE_SCHEMA = "file_path string, body string"
_SPLIT_BYTES = 8 * 1024 * 1024
# A file counts as small if this many files of its size fit in one split.
_SMALL_FILES_PER_BATCH = 16
_PATHS_PER_SCAN = 10_000
_LOOKUP_THREADS = 16
# Matches path traversal such as "..", and names that Spark's readers treat as hidden or cannot open.
_UNREADABLE_NAME = r"(?:\A|/)(?:[._/]|\z)|[:\x00]|[^/]{256}"
_COMPRESSED_NAME = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 1024 * 1024)}


def _select_distinct_paths(files: DataFrame) -> DataFrame:
    return files.select("file_path").dropna().distinct()


def _read_in_tasks(files: DataFrame, root: str) -> DataFrame:
    """Read lines on executors, using the ``bytes`` column to split large uncompressed files across tasks."""

    def read_split(path: str, start: int, end: int | None) -> Iterator[tuple[bytes]]:
        return zip(read_lines_in_range(f"{root}/{path}", start, end))

    is_splittable = ~F.col("file_path").endswith(".gz")
    start_offsets = F.sequence(
        F.lit(0),
        F.when(is_splittable, F.col("bytes") - 1).otherwise(0),
        F.lit(_SPLIT_BYTES),
    )
    splits = files.filter("bytes > 0").select(
        "file_path", F.explode(start_offsets).alias("start")
    )
    splits = splits.withColumn(
        "end", F.when(is_splittable, F.col("start") + _SPLIT_BYTES)
    )
    repartitioned_df = splits.repartition(
        get_shuffle_parallelism(files.sparkSession), "file_path", "start"
    )
    lines = udtf_flat_map(
        repartitioned_df,
        read_split,
        ["file_path", "start", "end"],
        "body binary",
        keep="file_path",
    )
    return lines.withColumn("body", F.col("body").cast("string"))


def _read_whole_files(paths: DataFrame, root: str) -> DataFrame:
    """Read each small file into a single row, in batches no larger than one split."""

    def read_file(path: str) -> Iterator[tuple[bytes]]:
        yield (b"\n".join(read_lines_in_range(f"{root}/{path}", 0, _SPLIT_BYTES)),)

    repartitioned_df = paths.repartition(
        get_shuffle_parallelism(paths.sparkSession), "file_path"
    )
    file_contents = udtf_flat_map(
        repartitioned_df,
        read_file,
        "file_path",
        "body binary",
        keep="file_path",
        rows_per_batch=_SMALL_FILES_PER_BATCH,
    )
    return file_contents.withColumn("body", F.col("body").cast("string"))


def _read_through_hadoop(paths: DataFrame, root: str) -> DataFrame:
    """Read files in batches with Spark's text reader.

    The reader needs its paths at planning time, so each batch is materialized before the next is fetched.
    """
    spark = paths.sparkSession
    is_file = storage.file_test(spark, root)
    staging_dir = scratch_folder(spark, "named_lines")
    storage.make_folder(spark, staging_dir)
    repartitioned_df = paths.repartition(paths.count() // _PATHS_PER_SCAN + 1)
    for batch in batched(
        (path for (path,) in repartitioned_df.toLocalIterator()), _PATHS_PER_SCAN
    ):
        with ThreadPoolExecutor(_LOOKUP_THREADS) as pool:
            existing_paths = list(
                compress(batch, pool.map(is_file, (f"{root}/{path}" for path in batch)))
            )
        if existing_paths:
            with bulk_listing_settings(spark):
                lines = spark.read.text(
                    [storage.escape_glob(f"{root}/{path}") for path in existing_paths]
                )
            markers = spark.createDataFrame(
                [(path, None) for path in existing_paths], _LINE_SCHEMA
            )
            markers.union(
                lines.select(relative_file_path(spark, root), "value")
            ).write.parquet(staging_dir, "append")
    return spark.read.schema(_LINE_SCHEMA).parquet(staging_dir)


def read_lines_from_folder(
    files: DataFrame, root: str, *, join_small: bool = False
) -> DataFrame:
    """Read the requested files as ``file_path`` and ``body`` rows, plus a null-body marker per existing file.

    No directories are listed. Paths that escape the root or contain a hidden component are treated as missing.
    Executors stat and read files directly; only file systems and codecs that need Hadoop use Spark's reader.

    With ``join_small``, each small uncompressed file that executors can open is instead returned as a single
    row containing all its lines. An additional ``whole`` column flags those rows.
    """
    spark = files.sparkSession
    paths = _select_distinct_paths(files).filter(
        ~F.col("file_path").rlike(_UNREADABLE_NAME)
    )
    root, executor_root = storage.qualify(spark, root).rstrip(
        "/"
    ), resolve_executor_path(spark, root)
    if executor_root is None:
        lines = _read_through_hadoop(paths, root)
        return lines.withColumn("whole", F.lit(False)) if join_small else lines
    repartitioned_df = paths.repartition(spark.sparkContext.defaultParallelism)
    sizes = udf_map(
        repartitioned_df,
        lambda path: file_size(f"{executor_root}/{path}"),
        "file_path",
        "bigint",
        "bytes",
    )
    existing_df = materialize(sizes, "named_files").filter("bytes IS NOT NULL")
    needs_hadoop = F.col("file_path").rlike(_COMPRESSED_NAME) & ~F.col(
        "file_path"
    ).endswith(".gz")
    small_file_threshold = _SPLIT_BYTES // _SMALL_FILES_PER_BATCH if join_small else 0
    is_small = F.col("bytes").between(1, small_file_threshold) & ~F.col(
        "file_path"
    ).rlike(_COMPRESSED_NAME)
    arrow_files = existing_df.filter(~needs_hadoop & ~is_small)
    hadoop_files = existing_df.filter(needs_hadoop).select("file_path")
    line_dfs = [
        _read_in_tasks(arrow_files, executor_root),
        arrow_files.select("file_path", F.lit(None).cast("string").alias("body")),
    ]
    if not hadoop_files.isEmpty():
        line_dfs.append(_read_through_hadoop(hadoop_files, root))
    lines = union_all(*line_dfs)
    if not join_small:
        return lines
    file_contents = _read_whole_files(
        existing_df.filter(is_small).select("file_path"), executor_root
    )
    return union_all(
        lines.withColumn("whole", F.lit(False)),
        file_contents.withColumn("whole", F.lit(True)),
    )


def _build_path_filter(paths: DataFrame) -> Column | None:
    """Build a ``file_path IN (...)`` predicate, or return ``None`` if there are too many paths to inline."""
    path_list = [path for (path,) in paths.take(_PATHS_PER_SCAN + 1)]
    if len(path_list) > _PATHS_PER_SCAN:
        return None
    return (
        F.expr(f"file_path IN ({', '.join(map(sql_string, path_list))})")
        if path_list
        else F.lit(False)
    )


def _materialize_file_lines(paths: DataFrame, lines: DataFrame) -> DataFrame:
    """Materialize the lines of a large set of files in a single scan.

    The prefilter allows false positives, which are identified by joining only the paths. The text is shuffled
    only if there are too many false positives to exclude with an ``IN`` predicate.
    """
    prefiltered_df = materialize(
        narrow_to(lines.dropna(subset="file_path"), paths, "file_path"), "lines"
    )
    candidate_paths = join_lookup(
        _select_distinct_paths(prefiltered_df),
        paths.withColumn("_rows", F.lit(1)),
        "file_path",
        "left",
        row_count="_rows",
    )
    is_unmatched = _build_path_filter(
        candidate_paths.filter("_rows IS NULL").select("file_path")
    )
    if is_unmatched is None:
        return materialize(join_lookup(prefiltered_df, paths, "file_path"), "lines")
    return prefiltered_df.filter(~is_unmatched)


def read_lines_from_table(
    files: DataFrame, table: str, *, stored: bool = False
) -> DataFrame:
    """Read the requested files' rows from a table of lines in a single scan.

    Small path sets use predicate pushdown; large ones use a join. With ``stored``, the result is always
    materialized so it can be reused without rescanning the table.
    """
    files.sparkSession.catalog.refreshTable(table)
    lines = files.sparkSession.table(table).select("file_path", "body")
    paths = _select_distinct_paths(files)
    path_filter = _build_path_filter(paths)
    if path_filter is None:
        return _materialize_file_lines(materialize(paths, "named_files"), lines)
    filtered_df = lines.filter(path_filter)
    return materialize(filtered_df, "lines") if stored else filtered_df


def run_lines_layout(lines: DataFrame, table: str) -> None:
    """Overwrite a table with lines sorted by file, using small row groups to enable data skipping."""
    sorted_df = lines.repartitionByRange("file_path", "line_no").sortWithinPartitions(
        "file_path", "line_no"
    )
    with scoped_settings(lines.sparkSession, _SMALL_ROW_GROUPS):
        sink_table_overwrite(sorted_df, table)
