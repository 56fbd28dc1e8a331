"""Observed US federal holidays, generated from their rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nth_weekday(year: int, month: int, weekday: int, n: int) -> dt.date:
    """The n-th given weekday (Monday 0) of a month; n = -1 is the last one."""
    if n > 0:
        first = dt.date(year, month, 1)
        return first + dt.timedelta(days=(weekday - first.weekday()) % 7 + 7 * (n - 1))
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    return last - dt.timedelta(days=(last.weekday() - weekday) % 7)


def _observed(day: dt.date) -> dt.date:
    """A holiday on Saturday is observed on Friday, one on Sunday on Monday."""
    if day.weekday() == 5:
        return day - dt.timedelta(days=1)
    if day.weekday() == 6:
        return day + dt.timedelta(days=1)
    return day


def federal_holidays(first_year: int = 2000, last_year: int = 2030,
                     start: dt.date = dt.date(2000, 1, 1),
                     end: dt.date = dt.date(2030, 1, 1)) -> list[dt.date]:
    """Observed federal holiday dates between ``start`` and ``end`` inclusive."""
    out: set[dt.date] = set()
    for y in range(first_year, last_year + 1):
        fixed = [dt.date(y, 1, 1), dt.date(y, 7, 4), dt.date(y, 11, 11), dt.date(y, 12, 25)]
        if y >= 2021:
            fixed.append(dt.date(y, 6, 19))
        out.update(_observed(d) for d in fixed)
        out.add(_nth_weekday(y, 1, 0, 3))    # Martin Luther King Jr. Day
        out.add(_nth_weekday(y, 2, 0, 3))    # Washington's Birthday
        out.add(_nth_weekday(y, 5, 0, -1))   # Memorial Day
        out.add(_nth_weekday(y, 9, 0, 1))    # Labor Day
        out.add(_nth_weekday(y, 10, 0, 2))   # Columbus Day
        out.add(_nth_weekday(y, 11, 3, 4))   # Thanksgiving
    return sorted(d for d in out if start <= d <= end)


def _fixed_holiday(d: Column) -> Column:
    """The date is a fixed-date federal holiday (before moving weekend days)."""
    m, day = F.month(d), F.dayofmonth(d)
    return (((m == 1) & (day == 1)) | ((m == 7) & (day == 4)) | ((m == 11) & (day == 11))
            | ((m == 12) & (day == 25)) | ((m == 6) & (day == 19) & (F.year(d) >= 2021)))


def is_holiday(date_col: Column) -> Column:
    """True when the date is an observed federal holiday, in any year.

    The same rules as :func:`federal_holidays`, as one column expression: a fixed-date
    holiday on Saturday is observed the Friday before, one on Sunday the Monday after;
    the others are the n-th (or last) given weekday of their month.
    """
    d = date_col.cast("date")
    dow = F.weekday(d)  # Monday 0 .. Sunday 6
    m, day = F.month(d), F.dayofmonth(d)
    fixed = ((_fixed_holiday(d) & (dow < 5)) | ((dow == 4) & _fixed_holiday(F.date_add(d, 1)))
             | ((dow == 0) & _fixed_holiday(F.date_sub(d, 1))))
    monday = dow == 0
    floating = ((monday & (m == 1) & day.between(15, 21))     # Martin Luther King Jr. Day
                | (monday & (m == 2) & day.between(15, 21))   # Washington's Birthday
                | (monday & (m == 5) & (day >= 25))           # Memorial Day
                | (monday & (m == 9) & (day <= 7))            # Labor Day
                | (monday & (m == 10) & day.between(8, 14))   # Columbus Day
                | ((dow == 3) & (m == 11) & day.between(22, 28)))  # Thanksgiving
    return F.coalesce(fixed | floating, F.lit(False))

