"""Business-week column functions.

A business week runs Saturday to Friday. Its label is `YYYY-Www`: the ISO week-year and ISO week
of the Monday after the Saturday, so shifting any day by two days and taking its ISO week gives
the label. Zero-padded labels sort as text in time order.

All functions are Spark column expressions (no UDFs) and none depends on the session time zone:
epoch milliseconds are turned into UTC days by integer arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
EPOCH = dt.date(1970, 1, 1)


def utc_date_of_ms(ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond value (null stays null)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_add(F.lit(EPOCH), F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def business_week(day: Column | str) -> Column:
    """`YYYY-Www` label of the business week containing `day`; null for a null day."""
    day = F.col(day) if isinstance(day, str) else day
    shifted = F.date_add(day, 2)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), shifted).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(shifted).cast("string"), 2, "0"),
    )


def business_week_of_ms(ms: Column | str) -> Column:
    """Business week of the UTC day of an epoch-millisecond value."""
    return business_week(utc_date_of_ms(ms))


def week_monday(label: Column | str) -> Column:
    """Monday of the ISO week named by a `YYYY-Www` label; null for a null or malformed label."""
    label = F.col(label) if isinstance(label, str) else label
    year = F.substring(label, 1, 4).try_cast("int")
    week = F.substring(label, 7, 2).try_cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    first_monday = F.date_sub(jan4, F.weekday(jan4))
    return F.date_add(first_monday, (week - 1) * 7)


def week_start(label: Column | str) -> Column:
    """Saturday that opens the business week."""
    return F.date_sub(week_monday(label), 2)


def week_end(label: Column | str) -> Column:
    """Friday that closes the business week."""
    return F.date_add(week_monday(label), 4)


def week_calendar(label: Column | str) -> dict[str, Column]:
    """Month, quarter and year of a business week: those of its Thursday.

    The Thursday carries the ISO year of the label, so the calendar year always matches the
    label's year and every week belongs to exactly one month.
    """
    thursday = F.date_add(week_monday(label), 3)
    return {"month": F.month(thursday), "quarter": F.quarter(thursday), "year": F.year(thursday)}


def week_index(label: Column | str) -> Column:
    """Whole weeks since the business week of 1970-01-01; consecutive weeks differ by one."""
    start = week_start(label)
    return F.floor(F.datediff(start, F.lit(dt.date(1969, 12, 27))) / 7).cast("int")


def business_week_py(day: dt.date) -> str:
    """Python twin of `business_week` for configuration values."""
    year, week, _ = (day + dt.timedelta(days=2)).isocalendar()
    return f"{year}-W{week:02d}"


def week_start_py(label: str) -> dt.date:
    """Python twin of `week_start`."""
    year, week = int(label[:4]), int(label[6:8])
    return dt.date.fromisocalendar(year, week, 1) - dt.timedelta(days=2)


def weeks_between(first: str, last: str, further: int = 0) -> list[str]:
    """Labels of all business weeks from `first` to `last`, and of the `further` weeks after it."""
    start = week_start_py(first)
    count = (week_start_py(last) - start).days // 7 + 1 + further
    return [business_week_py(start + dt.timedelta(weeks=k)) for k in range(count)]


def calendar_weeks(date_dim: DataFrame, first_year: int = 2022) -> DataFrame:
    """Month, quarter and year of each business week in a day calendar, from `first_year` on."""
    return date_dim.where(F.col("year") >= first_year).select("week", "month", "quarter", "year").distinct()
