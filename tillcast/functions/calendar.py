"""Calendar column expressions: ISO parts, month flags, Monday-based week labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday = 1 .. Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def monday_week_label(d: Column) -> Column:
    """'YYYY-WW' with weeks starting on Monday; days before the year's first Monday are week 00."""
    week = F.floor((F.dayofyear(d) - 1 + 7 - F.weekday(d)) / 7).cast("int")
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))


def year_month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Calendar inputs of a day, all ints."""
    dow = iso_weekday(d)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "is_weekend": dow.isin(6, 7).cast("int"),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
    }


def holiday_flag(state_holiday: Column) -> Column:
    """1 unless the state holiday code is exactly '0'; an unreported (null) code counts as a holiday."""
    return F.when(state_holiday.eqNullSafe(F.lit("0")), 0).otherwise(1).cast("int")


def utc_day(ts: Column) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def floor_minutes(ts: Column, minutes: int) -> Column:
    """Timestamp floored to a multiple of ``minutes`` since the epoch (UTC)."""
    step = minutes * 60 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)
