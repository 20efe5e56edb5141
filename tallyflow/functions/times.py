"""UTC date and time expressions, computed from epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_micros(timestamp: ColumnOrName, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds`` and return epoch microseconds."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_seconds * MICROS_PER_SECOND))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor_micros(timestamp, 24 * 3600) / MICROS_PER_DAY
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(floor_micros(timestamp, 3600))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC string, e.g. ``2024-01-01 00:00:30.000000 UTC``."""
    micros = F.unix_micros(timestamp)

    def format_component(
        unit_micros: int, period_micros: int, width: int = 2
    ) -> Column:
        return F.lpad(
            F.floor(F.pmod(micros, F.lit(period_micros)) / unit_micros).cast("string"),
            width,
            "0",
        )

    time_text = F.concat_ws(
        ":",
        format_component(MICROS_PER_HOUR, MICROS_PER_DAY),
        format_component(MICROS_PER_MINUTE, MICROS_PER_HOUR),
        format_component(MICROS_PER_SECOND, MICROS_PER_MINUTE),
    )
    fraction = format_component(1, MICROS_PER_SECOND, width=6)
    date_text = utc_day(timestamp).cast("string")
    return F.concat(
        date_text, F.lit(" "), time_text, F.lit("."), fraction, F.lit(" UTC")
    )
