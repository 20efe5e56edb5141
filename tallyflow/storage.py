"""Directory listing and marker file utilities for any Hadoop file system the session can access."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

# File systems that support atomic directory renames.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_mount_target(spark: SparkSession, folder: str) -> str:
    """Resolve a ``viewfs`` directory to its mount target.

    Paths that use another scheme, do not exist or span mount points are only qualified.
    """
    filesystem, hadoop_path = _resolve(spark, folder)
    path = filesystem.makeQualified(hadoop_path)
    if path.toUri().getScheme() != "viewfs" or not filesystem.exists(path):
        return path.toString()
    prefix = path.toUri().getPath().rstrip("/") + "/"
    if any(
        mount.getMountedOnPath().toString().startswith(prefix)
        for mount in filesystem.getMountPoints()
    ):
        return path.toString()
    return filesystem.resolvePath(path).toString()


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return a path's file system scheme, such as ``file`` or ``hdfs``."""
    return qualify(spark, path).partition(":")[0]


def supports_atomic_rename(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system renames directories atomically."""
    return get_scheme(spark, path) in _ATOMIC_RENAME_SCHEMES


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def file_test(spark: SparkSession, root: str) -> Callable[[str], bool]:
    """Return a reusable predicate that checks whether a path under ``root`` is a file."""
    filesystem = _resolve(spark, root)[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return lambda path: filesystem.isFile(path_class(path))


def files_under(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's path, size and modification time in milliseconds."""
    filesystem, hadoop_path = _resolve(spark, folder)
    for entry in filesystem.listStatus(hadoop_path):
        if (
            entry.isDirectory()
            or entry.isSymlink()
            and filesystem.isDirectory(entry.getPath())
        ):
            yield from files_under(spark, entry.getPath().toString())
        else:
            yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory exists and is non-empty, counting hidden files."""
    filesystem, hadoop_path = _resolve(spark, folder)
    return (
        filesystem.exists(hadoop_path) and len(filesystem.listStatus(hadoop_path)) > 0
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate subdirectories."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(folder)
    entries = filesystem.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    filesystem, target_path = _resolve(spark, target)
    _, source_path = _resolve(spark, source)
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a completion marker."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_text_file`, or return ``None`` if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedFolder:
    """A directory that this process created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._filesystem, self._location = _resolve(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)
        self.path = self._filesystem.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._filesystem.delete(self._location, True)
