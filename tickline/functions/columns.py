"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START_OF_1970 = "1970-01-01 00:00:00"

# Layout of a date-time field in the dump and in quote-service bodies.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_csv(c: str | Column) -> Column:
    """File name without its final, lower-case '.csv' suffix."""
    return F.regexp_replace(col(c), r"\.csv$", "")


def trim_space(c: str | Column) -> Column:
    """Remove surrounding white space: spaces, tabs, carriage returns, new lines."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def ticker_key(c: str | Column) -> Column:
    """Text as typed, upper-cased by full Unicode case mapping ('ß' gives 'SS'), not trimmed."""
    return F.upper(col(c))


def pct_change(new: str | Column, base: str | Column) -> Column:
    """100 * ((new - base) / base), divided before multiplying; NULL when base is 0 or NULL."""
    return F.lit(100.0) * F.try_divide(col(new) - col(base), col(base))


def bar_return(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """Open-to-close percentage return within one bar."""
    return pct_change(close, open_)


def whole(c: str | Column) -> Column:
    """A whole-number quantity stored as a double, as bigint."""
    return col(c).cast("bigint")


def micros_since_1970(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(START_OF_1970).cast("timestamp_ntz"), col(c))


def time_bucket(c: str | Column, width_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding a timestamp."""
    return F.floor(micros_since_1970(c) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def parse_datetime(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as timestamp_ntz, NULL when the text is not such a time.

    The pattern check keeps other layouts the cast would accept from passing;
    try_cast turns impossible dates such as '0000-00-00 00:00:00' into NULL.
    """
    c = col(c)
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_double(c: str | Column) -> Column:
    """A number field, NULL when empty or unparseable."""
    return F.trim(col(c)).try_cast("double")


def parse_whole(c: str | Column) -> Column:
    """A count written as an integer or as '123.0', made whole; NULL when it is no number or out of range."""
    return parse_double(c).try_cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", col(start), col(end))
