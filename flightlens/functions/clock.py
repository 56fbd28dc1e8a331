"""Clock values (HHMM integers), hour keys and month windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm_to_timestamp(date: Column, hhmm: Column) -> Column:
    """The wall-clock instant of an HHMM clock value on a date.

    Hour is ``floor(hhmm / 100)`` and minute ``hhmm % 100``.  Values that give no valid
    time (hour outside 0..23 or minute outside 0..59, such as 2400) give null instead of
    failing the job.  Built as the date's midnight plus minutes, which is plain arithmetic
    on the timestamp's microseconds.
    """
    hour = F.floor(hhmm / 100)
    minute = hhmm - hour * 100
    valid = (hour >= 0) & (hour < 24) & (minute < 60)
    return F.when(valid, F.timestamp_add("MINUTE", (hour * 60 + minute).cast("int"),
                                         date.cast("timestamp_ntz")))


def local_clock(date: Column, hhmm: Column) -> Column:
    """The wall-clock instant of an HHMM clock value on a date, where 2400 is the next midnight."""
    return F.when(hhmm == 2400, F.date_add(date, 1).cast("timestamp_ntz")).otherwise(hhmm_to_timestamp(date, hhmm))


def utc_of(local: Column, zone: Column) -> Column:
    """UTC wall clock of a local one in a named zone.

    An hour that clocks skip moves forward by the gap; of an hour that they repeat, the first counts.
    """
    return F.convert_timezone(zone, F.lit("UTC"), local)


def arrival_utc(departure: Column, minutes: Column, hhmm: Column, zone: Column) -> Column:
    """UTC instant of a local arrival clock: on the day that brings it nearest to ``departure`` (UTC)
    plus the planned ``minutes``.  Null if any of these is."""
    expected = F.timestamp_add("SECOND", F.round(minutes * 60).cast("int"), departure)
    day = F.convert_timezone(F.lit("UTC"), zone, expected).cast("date")
    instants = [utc_of(local_clock(F.date_add(day, d), hhmm), zone) for d in (-1, 0, 1)]
    return F.least(*(F.struct(F.abs(at - expected), at.alias("at")) for at in instants))["at"]


def floor_hour(ts: Column) -> Column:
    """Truncate a wall-clock timestamp to its hour, built from its parts (no time zone)."""
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from one wall-clock hour to another, without any zone's clock changes."""
    return F.datediff(end, start) * 24 + F.hour(end) - F.hour(start)


def period_of(ts: Column) -> Column:
    """yyyymm of a timestamp or date."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def period_start(period: Column) -> Column:
    """First instant of month ``period`` (yyyymm) as timestamp_ntz."""
    return F.make_timestamp_ntz((period / 100).cast("int"), (period % 100).cast("int"),
                                F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_period_start(period: Column) -> Column:
    return F.timestamp_add("MONTH", F.lit(1), period_start(period))


def in_period(ts: Column, period: Column) -> Column:
    """Whether a wall-clock timestamp lies in month ``period``, first to last second."""
    return (ts >= period_start(period)) & (ts < next_period_start(period))

