"""Clock and time-of-day expressions.

The run clock is captured once per run as a Python ``datetime`` in UTC and
passed down, so every row of a run sees the same instant.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc(now: datetime) -> datetime:
    """The clock as an aware UTC datetime; a naive value is taken to be UTC."""
    if now.tzinfo is None:
        return now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def run_clock(now: datetime | None) -> datetime:
    """The clock of a run: the given one, or the present time. Call it once per run."""
    return datetime.now(timezone.utc) if now is None else now


def wall_literal(wall: datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall time (no zone shift)."""
    naive = wall.replace(tzinfo=None) if wall.tzinfo is None else as_utc(wall).replace(tzinfo=None)
    return F.lit(naive.strftime(WALL_FORMAT)).cast("timestamp_ntz")


def utc_wall(now: datetime) -> Column:
    """The clock's UTC wall time as a ``timestamp_ntz`` literal."""
    return wall_literal(as_utc(now))


def load_timestamp(now: datetime, offset_hours: int = 3) -> Column:
    """Load stamp of a run: the clock's UTC wall time plus a fixed offset."""
    return wall_literal(as_utc(now) + timedelta(hours=offset_hours))


def minute_text(c: Column | str) -> Column:
    """24-hour ``HH:MM:00`` text: seconds and fractions dropped."""
    return F.concat(F.substring(time_text(c), 1, 6), F.lit("00"))


def time_text(c: Column | str) -> Column:
    """24-hour ``HH:MM:SS`` text, fractions dropped; the session's time zone plays no part."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 12, 8)


def utc_instant(c: Column | str) -> Column:
    """The instant whose UTC wall time is this ``timestamp_ntz`` value.

    Independent of the session time zone: the wall time is moved from UTC to
    the session zone, then read as an instant in that zone.
    """
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(c)).cast("timestamp")


def wall_floor(text: str = "1900-01-01") -> Column:
    """A text floor (such as the empty-table watermark) as a ``timestamp_ntz``."""
    return F.lit(text).cast("timestamp_ntz")
