"""Calendar helpers: period bounds, month shifts, completed years, month names.

Period parameters are driver-side constants, so their bounds are computed
here in Python and enter plans as timestamp literals. A filter on the raw
``dt`` column with literal bounds is pushed down to the Parquet scan; a
filter on ``to_date(dt)`` or ``year(dt)`` would not be.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    if len(text) == 10:
        text += " 00:00:00"
    if len(text) == 16:
        text += ":00"
    return datetime.fromisoformat(text)


def shift_months(value, months: int):
    """Add months, clamping the day to the last day of the target month.

    Keeps the type (date or datetime) and the time of day.
    """
    y, m = divmod(value.month - 1 + months, 12)
    y += value.year
    m += 1
    day = min(value.day, calendar.monthrange(y, m)[1])
    return value.replace(year=y, month=m, day=day)


def shift_years(value: date, years: int) -> date:
    """Add years; 29 February moves to 28 February in other years."""
    y = value.year + years
    day = value.day
    if value.month == 2 and day == 29 and not calendar.isleap(y):
        day = 28
    return value.replace(year=y, day=day)


def ts(value) -> Column:
    """A timestamp_ntz literal (zone-free, constant-folded, pushed down)."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def dlit(value) -> Column:
    """A date literal."""
    return F.lit(as_date(value).isoformat()).cast("date")


def whole_days(col: Column, first, last) -> Column:
    """``first`` 00:00 <= col < day after ``last`` 00:00: both end days included."""
    start = as_datetime(as_date(first))
    end = as_datetime(as_date(last) + timedelta(days=1))
    return (col >= ts(start)) & (col < ts(end))


def month_bounds(month) -> tuple[datetime, datetime]:
    """Start of a month and start of the next one, from 'YYYY-MM' or a date."""
    text = str(month)
    d = date(int(text[:4]), int(text[5:7]), 1) if len(text) == 7 else as_date(month).replace(day=1)
    start = as_datetime(d)
    return start, shift_months(start, 1)


def completed_years(born: Column, at) -> Column:
    """Whole years from ``born`` to the date ``at``.

    A 29 February birthday is reached on 1 March in other years. A birth
    date after ``at`` gives minus the whole years counted the other way.
    """
    at_c = dlit(at) if not isinstance(at, Column) else at
    md_born = F.month(born) * 100 + F.dayofmonth(born)
    md_at = F.month(at_c) * 100 + F.dayofmonth(at_c)
    forward = F.year(at_c) - F.year(born) - F.when(md_at < md_born, 1).otherwise(0)
    backward = F.year(born) - F.year(at_c) - F.when(md_born < md_at, 1).otherwise(0)
    return F.when(born <= at_c, forward).otherwise(-backward).cast("bigint")


def age_band(age: Column) -> Column:
    """Age bands cut at 25, 35, 45 and 55; everything below 25 is '18-24'."""
    return (
        F.when(age < 25, "18-24")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .otherwise("55+")
    )


def month_name(col: Column) -> Column:
    """English full month name, right-padded with blanks to 9 characters."""
    return F.rpad(F.date_format(col, "MMMM"), 9, " ")


def month_start(col: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")
