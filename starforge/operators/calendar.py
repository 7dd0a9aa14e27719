"""Build the date dimension and gap-free daily series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_series, sunday_week_of_year, week_ending_on

DATE_COLUMN = "calendar_date"


def date_range_subquery(df: DataFrame, date_col: str) -> Column:
    """Return a scalar subquery for the array of all dates from the minimum to the maximum of `date_col`."""
    return df.agg(_date_range_agg(date_col)).scalar()


def expand_by_date(df: DataFrame, dates: Column) -> DataFrame:
    """Repeat each row of `df` for every `calendar_date` in the `dates` array."""
    return df.withColumn(DATE_COLUMN, F.explode(dates))


def calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Build a date dimension with one row per day in the range of `date_col`; empty if it has no dates.

    `week` uses weeks starting on Sunday, while `week_ending_on` uses weeks starting on Monday.
    """
    date_parts = {
        "year": F.year(DATE_COLUMN),
        "month": F.month(DATE_COLUMN),
        "day": F.dayofmonth(DATE_COLUMN),
        "day_of_week": F.dayofweek(DATE_COLUMN),
        "quarter": F.quarter(DATE_COLUMN),
        "week": sunday_week_of_year(DATE_COLUMN),
        "day_of_year": F.dayofyear(DATE_COLUMN),
    }
    dates_df = df.agg(_date_range_agg(date_col).alias("days")).select(
        F.explode("days").alias(DATE_COLUMN)
    )
    return dates_df.select(
        DATE_COLUMN,
        *(part.cast("bigint").alias(name) for name, part in date_parts.items()),
        *(
            F.trunc(DATE_COLUMN, unit).alias(f"first_day_of_{unit}")
            for unit in ("month", "quarter", "year")
        ),
        week_ending_on(DATE_COLUMN).alias("week_ending_on"),
    )


def _date_range_agg(date_col: str) -> Column:
    return date_series(F.to_date(F.min(date_col)), F.to_date(F.max(date_col)))
