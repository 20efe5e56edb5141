"""Batch and streaming writers for any Spark data source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyflow.plans.workspace import materialize
from tallyflow.streaming.sinks import StreamRun, stream_sink_source

_SAVE_MODES = {"replace": "overwrite", "append": "append"}


def sink_data_source(
    df: DataFrame,
    source: str,
    options: Mapping[str, str],
    mode: str,
    run: StreamRun | None = None,
) -> StreamingQuery | None:
    """Write in ``replace`` or ``append`` mode to the target specified by ``options``, such as a ``path``.

    The target is created if missing. In ``replace`` mode, the data is materialized before the target is modified.
    Streaming writes are append-only: they require a ``run``, resume from its checkpoint and return the query.
    """
    if mode not in _SAVE_MODES:
        raise ValueError(f"the mode must be 'replace' or 'append', not {mode!r}")
    if df.isStreaming:
        if mode != "append" or run is None:
            raise ValueError("a stream needs the mode 'append' and a checkpoint")
        return stream_sink_source(df, source, options, run)
    if mode == "replace":
        df = materialize(df, "delivery")
    df.write.format(source).options(**options).mode(_SAVE_MODES[mode]).save()
    return None


def run_delivery(
    df: DataFrame, source: str, options: Mapping[str, str], mode: str = "append"
) -> None:
    """Write a DataFrame with the given data source format and options, in ``replace`` or ``append`` mode."""
    sink_data_source(df, source, options, mode)
