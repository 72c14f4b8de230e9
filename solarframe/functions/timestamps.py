"""Time expressions that give the same answer under every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp(
    year: str | Column = "year",
    month: str | Column = "month",
    day: str | Column = "day",
    hour: str | Column = "hour",
    minute: str | Column = "minute",
) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` at second zero, or null when a part is missing or impossible.

    ``try_make_timestamp_ntz`` rejects impossible days (31 April, 29 February of a common year), hours
    outside 0-23 and minutes outside 0-59 without raising under ANSI mode. It accepts negative years,
    which raw files never mean, so those are guarded here; the other range checks are stated too so the
    rule reads in one place.
    """
    y, mo, d, h, mi = (_col(c) for c in (year, month, day, hour, minute))
    valid = (
        (y >= 0)
        & mo.between(1, 12)
        & d.between(1, 31)
        & h.between(0, 23)
        & mi.between(0, 59)
    )
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0)))


def epoch_seconds_of_local(ts_ntz: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time read as if it were UTC."""
    ts = _col(ts_ntz)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def utc_instant(ts_ntz: str | Column, utc_offset_hours: str | Column) -> Column:
    """The instant whose UTC wall clock is local standard time minus the offset (no daylight saving)."""
    seconds = epoch_seconds_of_local(ts_ntz) - _col(utc_offset_hours).cast("long") * 3600
    return F.timestamp_seconds(seconds)


def utc_date(instant: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / F.lit(86_400_000_000)).cast("int"))


def local_as_instant(ts_ntz: str | Column) -> Column:
    """A wall-clock time as the instant with the same UTC wall clock; event-time operators (watermarks)
    need instants, and this keeps local hours aligned with window boundaries."""
    return F.timestamp_seconds(epoch_seconds_of_local(ts_ntz))


def instant_as_local(instant: str | Column) -> Column:
    """Inverse of :func:`local_as_instant`: the UTC wall clock of an instant, without time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_seconds(_col(instant)).cast("decimal(18,6)")
    )
