"""Column expressions shared by many jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Day and hour arithmetic is done on epoch numbers, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
UTC8_OFFSET_MS = 8 * 3_600_000

# Token separators: every run of characters other than ASCII letters, digits and underscore.
NON_WORD = r"[^A-Za-z0-9_]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_action(c: str | Column = "action") -> Column:
    """Action name trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(col(c)))


def ms_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp, keeping millisecond precision."""
    return F.timestamp_millis(col(c))


def ts_to_ms(c: str | Column) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(col(c))


def day_of_ms(c: str | Column, offset_ms: int = 0) -> Column:
    """Calendar date of an epoch-millisecond time shifted by ``offset_ms`` (UTC+8 is 8 h)."""
    return F.date_from_unix_date(F.floor((col(c) + F.lit(offset_ms)) / F.lit(MS_PER_DAY)).cast("int"))


def utc8_day(c: str | Column) -> Column:
    """Calendar date in UTC+8 of an epoch-millisecond time (days start 16:00 UTC)."""
    return day_of_ms(c, UTC8_OFFSET_MS)


def floor_ms(c: str | Column, size_ms: int) -> Column:
    """Start, in epoch ms, of the ``size_ms`` bucket holding ``c`` (aligned to the epoch)."""
    return F.floor(col(c) / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def tokens(c: str | Column, lower: bool = True) -> Column:
    """Array of word tokens: split at runs of non ASCII word characters, empty tokens dropped."""
    text = F.lower(col(c)) if lower else col(c)
    return F.filter(F.split(text, NON_WORD), lambda t: F.length(t) > 0)


def in_range(c: Column, lo: float, hi: float) -> Column:
    """``lo <= c <= hi`` with NaN and null failing (false, never null)."""
    return F.coalesce(~F.isnan(c) & c.between(F.lit(lo), F.lit(hi)), F.lit(False))
