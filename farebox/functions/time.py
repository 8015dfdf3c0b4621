"""Time helpers that work on zone-less (wall-clock) timestamps.

Trip times are ``timestamp_ntz``.  The helpers below compute on the wall
clock directly, so results do not depend on the session time zone and no
value shifts across a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(c))


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since the epoch, rounded down, of a wall-clock time."""
    micros = epoch_micros(c)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def truncate_time(c: str | Column, unit: str) -> Column:
    """Truncate a wall-clock time to 'minute', 'hour', 'day' or 'month'.

    The result stays ``timestamp_ntz``.
    """
    col = _col(c)
    unit = unit.lower()
    day = F.to_date(col).cast("timestamp_ntz")
    if unit == "minute":
        return F.timestamp_add("MINUTE", F.hour(col) * 60 + F.minute(col), day)
    if unit == "hour":
        return F.timestamp_add("HOUR", F.hour(col), day)
    if unit == "day":
        return day
    if unit == "month":
        return F.trunc(F.to_date(col), "MM").cast("timestamp_ntz")
    if unit == "year":
        return F.trunc(F.to_date(col), "YEAR").cast("timestamp_ntz")
    raise ValueError(f"unsupported unit {unit!r}")


def format_time(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp or date as text with a datetime pattern."""
    return F.date_format(_col(c), pattern)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed between two times; negative when end is earlier.

    Both times are truncated to the minute first, so 00:00:59 to 00:01:01
    gives 1.  NULL when either time is NULL.
    """
    return F.timestamp_diff("MINUTE", truncate_time(start, "minute"),
                            truncate_time(end, "minute")).cast("long")


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds between the two times, divided by 3600."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def parse_time(text: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text to a wall-clock time; NULL when it does not fit the pattern."""
    return F.to_timestamp_ntz(_try_exact(text, pattern), F.lit(pattern))


def _try_exact(text: str | Column, pattern: str) -> Column:
    """Keep only text whose shape matches a fixed-width pattern, else NULL.

    Parsing is strict: the text must have the pattern's length and be
    parseable, so ``2022-10-02 17:30:58.25`` does not match
    ``yyyy-MM-dd HH:mm:ss``.
    """
    col = _col(text)
    ok = F.try_to_timestamp(col, F.lit(pattern)).isNotNull() & (F.length(col) == len(pattern))
    return F.when(ok, col)


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds to an instant timestamp."""
    return F.timestamp_millis(_col(c))


def wall_clock_to_instant(c: str | Column) -> Column:
    """Read a wall-clock time as a UTC instant (for watermarks and windows)."""
    return F.timestamp_micros(epoch_micros(c))


def instant_to_wall_clock(c: str | Column) -> Column:
    """Render an instant as its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _epoch_ntz())


def to_naive_utc(df):
    """Convert every instant (``timestamp``) column to its zone-less UTC
    wall-clock time (``timestamp_ntz``); other columns are unchanged."""
    from pyspark.sql.types import TimestampType

    return df.select(*[instant_to_wall_clock(f.name).alias(f.name)
                       if isinstance(f.dataType, TimestampType) else F.col(f.name)
                       for f in df.schema.fields])
