"""Calendar column expressions: truncation, week starts, month ends, boundary-counting differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value) -> Column:
    """A timestamp-without-zone literal that keeps its wall-clock value whatever the time zones
    of the Python process and the session are."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


_DAY_NUMBER = {"sunday": 1, "monday": 2, "tuesday": 3, "wednesday": 4, "thursday": 5,
               "friday": 6, "saturday": 7}


def week_start(d: Column, first_day: str = "sunday") -> Column:
    """The date of the week's first day on or before `d` (weeks start on Sunday by default)."""
    offset = (F.dayofweek(d) - F.lit(_DAY_NUMBER[first_day.lower()]) + F.lit(7)) % F.lit(7)
    return F.date_sub(F.to_date(d), offset.cast("int"))


def date_trunc(part: str, x: Column, first_day: str = "sunday") -> Column:
    """`x` truncated to the start of its `part`, as a timestamp without zone."""
    if part == "week":
        return week_start(x, first_day).cast("timestamp_ntz")
    return F.date_trunc(part, x.cast("timestamp_ntz")).cast("timestamp_ntz")


def last_day(x: Column, part: str = "month") -> Column:
    """The last date of the `part` holding `x`: truncate, add one period, step back a day."""
    start = F.to_date(date_trunc(part, x))
    if part == "month":
        nxt = F.add_months(start, 1)
    elif part == "quarter":
        nxt = F.add_months(start, 3)
    elif part == "year":
        nxt = F.add_months(start, 12)
    elif part == "week":
        nxt = F.date_add(start, 7)
    else:
        raise ValueError(part)
    return F.date_sub(nxt, 1)


def datediff(part: str, a: Column, b: Column) -> Column:
    """`b - a` counted in `part` boundaries crossed (both truncated first)."""
    if part == "day":
        return F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    if part == "week":
        return (F.datediff(week_start(b), week_start(a)) / F.lit(7)).cast("long")
    ta, tb = date_trunc(part, a), date_trunc(part, b)
    if part in ("month", "quarter", "year"):
        months = (F.year(tb) - F.year(ta)) * 12 + (F.month(tb) - F.month(ta))
        return (months / F.lit({"month": 1, "quarter": 3, "year": 12}[part])).cast("long")
    unit = {"hour": 3600, "minute": 60, "second": 1}[part]
    secs = F.unix_micros(tb.cast("timestamp")) - F.unix_micros(ta.cast("timestamp"))
    return (secs / F.lit(unit * 1_000_000)).cast("long")


def dateadd(part: str, n: int, x: Column) -> Column:
    """`x` moved by `n` parts; always a timestamp without zone."""
    ts = x.cast("timestamp_ntz")
    if part in ("month", "quarter", "year"):
        months = n * {"month": 1, "quarter": 3, "year": 12}[part]
        return F.make_timestamp_ntz(
            F.year(F.add_months(F.to_date(ts), months)), F.month(F.add_months(F.to_date(ts), months)),
            F.dayofmonth(F.add_months(F.to_date(ts), months)), F.hour(ts), F.minute(ts), F.second(ts))
    seconds = n * {"week": 604800, "day": 86400, "hour": 3600, "minute": 60, "second": 1}[part]
    return ts + F.make_dt_interval(secs=F.lit(seconds))


def revision_calendar_columns(dmd: Column, fetched_at: Column) -> dict[str, Column]:
    """Date, month start, Sunday week start, month end and landing delay of an edit."""
    return {
        "modified_date": F.to_date(dmd),
        "month_start": date_trunc("month", dmd),
        "week_start": week_start(F.to_date(dmd)),
        "month_end": last_day(dmd, "month"),
        "landing_days": datediff("day", dmd, fetched_at),
    }
