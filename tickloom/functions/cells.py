"""Parsers for untrusted input columns. Malformed values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date with an optional time and UTC offset. The offset is dropped, not applied.
_BAR_TIME_PATTERN = (
    r"^ *((?!0000)\d{4}-\d\d-\d\d(?:(?= *\z)|[ T]\d\d:\d\d:\d\d(?:\.\d+)?))"
    r"(?:Z|[+-]\d\d:\d\d)? *\z"
)
# The only format the news provider uses for publish timestamps.
_PUBLISH_TIME_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def parse_number(col_name: str) -> Column:
    """Parse a finite decimal with an optional sign and exponent, and no thousands separators."""
    text = F.col(col_name)
    # Unlike finite_or_null(), this casts only once: x % inf is x if finite and NaN otherwise.
    number = F.nanvl(text.try_cast("double") % math.inf, F.lit(None))
    return F.when(text.rlike(_DECIMAL_PATTERN), number)


def parse_bar_time(col_name: str) -> Column:
    """Parse a bar timestamp as wall-clock time: ``07:00:00+07:00`` becomes 07:00:00."""
    return F.regexp_extract(col_name, _BAR_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_publish_time(col_name: str) -> Column:
    """Parse a timestamp in exactly the format ``2024-01-31T07:00:00Z``."""
    return F.regexp_extract(col_name, _PUBLISH_TIME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def parse_ticker_symbol(ticker_col: str) -> Column:
    """Extract the symbol from a provider's ticker, e.g. ``BTC`` from ``BTC-USD``."""
    return F.substring_index(ticker_col, "-", 1)
