"""The day calendar for reporting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import RunConfig

c = F.col


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``spark.range`` spreads the days over tasks; nothing is built on the driver.
    """
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), c("id").cast("int")).alias("date_day")
    )


def is_holiday(d: Column, years: tuple[int, int]) -> Column:
    """New Year's Day, Independence Day, Thanksgiving (fourth Thursday of
    November) and Christmas Day, in the given range of years."""
    m, day = F.month(d), F.dayofmonth(d)
    thanksgiving = (m == 11) & (F.dayofweek(d) == 5) & day.between(22, 28)
    fixed = ((m == 1) & (day == 1)) | ((m == 7) & (day == 4)) | ((m == 12) & (day == 25))
    return (fixed | thanksgiving) & F.year(d).between(years[0], years[1])


def calendar_columns(days: DataFrame, updated_at: Column, cfg: RunConfig) -> DataFrame:
    d = c("date_day")
    week = F.weekofyear(d)
    return days.select(
        d,
        d.alias("date_id"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        week.alias("week_of_year"),
        F.format_string("%d-W%02d", F.year(d), week).alias("year_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week_num"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        is_holiday(d, cfg.holiday_years).alias("is_holiday"),
        F.year(d).alias("fiscal_year"),
        F.quarter(d).alias("fiscal_quarter"),
        F.month(d).alias("fiscal_month"),
        updated_at.alias("updated_at"),
    )


def calendar(spark: SparkSession, cfg: RunConfig, years_ahead: int = 2) -> DataFrame:
    """Calendar from ``cfg.calendar_start`` to ``as_of``'s date plus ``years_ahead`` years."""
    from ledgerline.functions.dates import ntz

    today = cfg.today
    try:
        end = today.replace(year=today.year + years_ahead)
    except ValueError:  # 29 February
        end = today.replace(year=today.year + years_ahead, day=28)
    return calendar_columns(date_spine(spark, cfg.calendar_start, end), ntz(cfg.as_of), cfg)
