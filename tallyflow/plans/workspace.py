"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk, so a job outlives the loss of any executor. Each process
works in a subfolder of its own, which :func:`release_workspace` removes.
"""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyflow.storage import OwnedFolder

_MAX_BUCKETS = 100_000

_workspaces: dict[str, OwnedFolder] = {}
_workspaces_lock = Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyflow-"))
    return sc.getCheckpointDir()


def _get_or_create_workspace(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    with _workspaces_lock:
        if shared_dir not in _workspaces:
            _workspaces[shared_dir] = OwnedFolder(
                spark, f"{shared_dir}/tallyflow_{uuid4().hex}"
            )
        return _workspaces[shared_dir].path


def _get_workspace_database(workspace: str) -> str:
    return workspace.rpartition("/")[2]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's workspace."""
    return f"{_step_folder.get() or _get_or_create_workspace(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def transient_step(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch directories allocated inside a ``with`` block when it exits.

    Streaming queries never reach :func:`release_workspace`, so each micro-batch runs as a transient step.
    """
    step_dir = OwnedFolder(spark, scratch_folder(spark, "step"))
    token = _step_folder.set(step_dir.path)
    try:
        yield
    finally:
        _step_folder.reset(token)
        step_dir.remove()


def scratch_table(spark: SparkSession, label: str) -> str:
    """Return a unique table name in a database stored in this process's workspace."""
    workspace = _get_or_create_workspace(spark)
    database = _get_workspace_database(workspace)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{folder}}",
        folder=f"{workspace}/tables",
    )
    return f"{database}.{label}_{uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    Use this for results that are reused or feed a loop. Besides truncating the lineage, it
    gives the optimizer an accurate size and enables column pruning for each consumer.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, join_keys: Sequence[str], num_buckets: int, label: str
) -> DataFrame:
    """Like :func:`materialize`, but bucket the result so repeated joins on ``join_keys`` don't shuffle it."""
    spark = rows.sparkSession
    table = scratch_table(spark, label)
    num_buckets = min(num_buckets, _MAX_BUCKETS)
    writer = rows.repartition(num_buckets, *join_keys).write.format("parquet")
    writer.bucketBy(num_buckets, *join_keys).sortBy(*join_keys).saveAsTable(table)
    return spark.table(table)


def release_workspace(spark: SparkSession) -> None:
    """Remove this process's workspace. DataFrames that read from it become unusable."""
    workspace = _workspaces.pop(get_shared_folder(spark), None)
    if workspace:
        spark.sql(
            f"DROP DATABASE IF EXISTS {_get_workspace_database(workspace.path)} CASCADE"
        )
        workspace.remove()
