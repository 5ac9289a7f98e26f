"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone.

``date_trunc`` and ``date_format`` are avoided because they convert through the session time zone
and shift timestamps that fall in a daylight-saving gap. Columns are passed by name.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def floor_time(ts_col: str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since midnight of the same day."""
    seconds_of_day = f"hour({ts_col}) * 3600 + minute({ts_col}) * 60 + second({ts_col})"
    midnight = f"CAST(CAST({ts_col} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(
        f"{midnight} + INTERVAL {seconds} SECONDS * (({seconds_of_day}) DIV {seconds})"
    )


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_time(ts_col, 3600)


def month_start(ts_col: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.expr(f"trunc(CAST({ts_col} AS DATE), 'month')")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(20, 6)) AS DOUBLE) / 3600")


def format_timestamp(ts_col: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return F.expr(f"substring(CAST({ts_col} AS STRING), 1, 19)")


def format_time_of_day(ts_col: str) -> Column:
    """Format a timestamp as ``HH:MM:SS``, truncating fractional seconds."""
    return F.expr(f"substring(CAST({ts_col} AS STRING), 12, 8)")
