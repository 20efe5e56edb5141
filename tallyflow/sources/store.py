"""List files, fetch file metadata and read byte ranges on executors.

Spark's readers skip empty files, read entire splits and need every path at planning time, so tasks use
Arrow file systems instead. Storage that only Hadoop can access uses a slower fallback with the same results.
"""

import errno
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.operators.relational import union_all
from tallyflow.operators.user_functions import udtf_flat_map
from tallyflow.plans.sizing import get_shuffle_parallelism
from tallyflow.plans.workspace import materialize

_ENTRY_SCHEMA = "file_path string, is_folder boolean, bytes bigint, millis bigint"
_ENTRIES_PER_BATCH = 100_000
# Compression codecs that Spark can read but Arrow cannot.
_HADOOP_CODECS = (".deflate", ".gzip", ".lz4", ".snappy", ".zstd")


def resolve_arrow_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(/.*)", path
    ).groups("")
    filesystem, base_path = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, base_path.rstrip("/") + uri_path


def first_line(path: str) -> bytes | None:
    """Return a file's first line as Spark would read it, or ``None`` if Arrow cannot open the file."""
    if path.lower().endswith(_HADOOP_CODECS):
        return None
    try:
        filesystem, location = resolve_arrow_filesystem(path)
        with filesystem.open_input_stream(location) as stream:
            chunks = [stream.read(4096)]
            while chunks[-1] and not re.search(b"[\r\n]", chunks[-1]):
                chunks.append(stream.read(4096))
    except (OSError, pa.ArrowException):
        return None
    return re.match(b"[^\r\n]*", b"".join(chunks))[0].removeprefix(
        "\N{BYTE ORDER MARK}".encode()
    )


def file_size(path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if the path is missing or is a directory."""
    filesystem, location = resolve_arrow_filesystem(path)
    try:
        file_info = filesystem.get_file_info(location)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None
    return file_info.size if file_info.is_file else None


def read_lines_in_range(path: str, start: int, end: int | None) -> Iterator[bytes]:
    """Yield the lines that start in the byte range ``[start, end)``, as Spark would read them.

    Compressed files must be read in full, with ``start=0`` and ``end=None``.
    """
    filesystem, location = resolve_arrow_filesystem(path)
    with (
        filesystem.open_input_file(location)
        if start
        else filesystem.open_input_stream(location)
    ) as stream:
        if start:
            stream.seek(start - 1)
        # Latin-1 maps each byte to one character, so lengths are byte counts and invalid UTF-8 is preserved.
        reader = io.TextIOWrapper(stream, "latin-1", newline="")
        offset = start - 1 + len(reader.readline()) if start else 0
        while (end is None or offset < end) and (
            line := reader.readline().encode("latin-1")
        ):
            if body := (
                line if offset else line.removeprefix("\N{BYTE ORDER MARK}".encode())
            ):
                yield body.rstrip(b"\r\n")
            offset += len(line)


def _arrow_reaches(folder: str) -> bool:
    try:
        filesystem, location = resolve_arrow_filesystem(folder)
        return filesystem.get_file_info(location).type == pyarrow.fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def resolve_executor_path(spark: SparkSession, folder: str) -> str | None:
    """Return a directory path that executors can open with Arrow, or ``None`` if Hadoop is required."""
    path = storage.resolve_mount_target(spark, folder).rstrip("/")
    return path if _arrow_reaches(f"{path}/") else None


def _walk_in_tasks(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    """List files breadth-first, distributing each level's directories across executors."""

    def list_entries(folder: str) -> Iterator[tuple]:
        filesystem, location = resolve_arrow_filesystem(f"{root}/{folder}")
        for entry in filesystem.get_file_info(pyarrow.fs.FileSelector(location)):
            is_dir = entry.type == pyarrow.fs.FileType.Directory
            yield folder + entry.base_name + "/" * is_dir, is_dir, entry.size, (
                entry.mtime_ns or 0
            ) // 10**6

    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
    num_dirs = 1
    while num_dirs:
        repartitioned_df = pending_dirs.repartition(
            min(num_dirs, get_shuffle_parallelism(spark))
        )
        entries = materialize(
            udtf_flat_map(repartitioned_df, list_entries, "folder", _ENTRY_SCHEMA),
            "entries",
        )
        yield entries.filter("NOT is_folder")
        pending_dirs = entries.filter("is_folder").select(
            F.col("file_path").alias("folder")
        )
        num_dirs = pending_dirs.count()


def _walk_through_hadoop(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    yield spark.createDataFrame([], _ENTRY_SCHEMA)
    for batch in batched(storage.files_under(spark, root), _ENTRIES_PER_BATCH):
        rows = [
            (path.removeprefix(f"{root}/"), False, size, mtime_ms)
            for path, size, mtime_ms in batch
        ]
        yield materialize(spark.createDataFrame(rows, _ENTRY_SCHEMA), "entries")


def scan_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively, including empty ones, as relative ``file_path``, ``bytes`` and ``created_at``.

    ``created_at`` is the file's last modification time. Hadoop's ``.NAME.crc`` checksum files are excluded.
    """
    if not storage.exists(spark, root):
        raise FileNotFoundError(root)
    root, executor_root = storage.qualify(spark, root).rstrip(
        "/"
    ), resolve_executor_path(spark, root)
    listings = (
        _walk_in_tasks(spark, executor_root)
        if executor_root
        else _walk_through_hadoop(spark, root)
    )
    files = union_all(*listings).filter(
        ~F.col("file_path").rlike(r"(\A|/)\.[^/]+\.crc\z")
    )
    return files.select(
        "file_path", "bytes", F.timestamp_millis("millis").alias("created_at")
    )
