"""ISO week arithmetic as native Column expressions.

Weeks run Monday to Sunday.  The ISO week-numbering year is the calendar year of
the week's Thursday, so 2021-01-03 belongs to 2020 week 53 and 2024-12-30 to
2025 week 1.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(d: ColumnOrName) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_col(d)) + 5) % 7) + 1


def iso_year(d: ColumnOrName) -> Column:
    """ISO week-numbering year: the calendar year of the week's Thursday."""
    d = _col(d)
    return F.year(F.date_add(d, 4 - iso_weekday(d))).cast("int")


def iso_week(d: ColumnOrName) -> Column:
    """ISO week number, 1 to 53."""
    return F.weekofyear(_col(d)).cast("int")


def week_monday(d: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def iso_week_monday(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year`` (inverse of the two above)."""
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    return F.date_add(F.trunc(jan4, "week"), (_col(week) - 1) * 7)


def yyyyww(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Integer week key ``year * 100 + week``."""
    return (_col(year) * 100 + _col(week)).cast("int")


def yyyymm(d: ColumnOrName) -> Column:
    """Integer month key ``year * 100 + month`` of a date."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def iso_yyyyww_of(day: str | _dt.date) -> int:
    """``yyyyww`` of a literal date, used to turn date bounds into week bounds."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    y, w, _ = day.isocalendar()
    return y * 100 + w
