"""Event-time window helpers. These also work on batch DataFrames, where no rows are late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName

WINDOW_SECONDS = 30
WINDOW = f"{WINDOW_SECONDS} seconds"
NO_DELAY = "0 seconds"


def tumbling_window(
    time_col: ColumnOrName, duration: str = WINDOW, offset: str = "0 seconds"
) -> Column:
    """Return the tumbling ``window`` [start, end) for a timestamp, aligned to the epoch plus ``offset``."""
    return F.window(time_col, duration, duration, offset)


def with_watermark(df: DataFrame, time_col: str, delay: str = NO_DELAY) -> DataFrame:
    """Set a watermark that closes each window once event time is ``delay`` past its end, dropping late rows.

    A zero delay is only safe for ordered input. Use the delivery lag quantiles to choose a delay for a topic.
    """
    return df.withWatermark(time_col, delay)


def window_count(
    df: DataFrame,
    time_col: str,
    key_col: str,
    duration: str = WINDOW,
    offset: str = "0 seconds",
) -> DataFrame:
    """Count rows per ``window`` and key, with partial aggregation in each task before the state update."""
    return df.groupBy(tumbling_window(time_col, duration, offset), key_col).count()


def window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` as the last columns."""
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return df.withColumns(bounds).drop("window")


def window_start(df: DataFrame, output_col: str = "window_start") -> DataFrame:
    """Replace the ``window`` struct with its start time as the first column."""
    return df.select(F.col("window.start").alias(output_col), "*").drop("window")
