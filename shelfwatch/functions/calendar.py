"""Calendar parts as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def week_of_year_monday(d) -> "F.Column":
    """Week number with weeks starting on Monday; days before the first Monday are week 0."""
    d = F.col(d) if isinstance(d, str) else d
    return F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")


def calendar_columns(df: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    return df.select(
        d.alias("date_key"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        # dayofweek: 1 = Sunday ... 7 = Saturday; stored as 0 = Sunday ... 6 = Saturday.
        (F.dayofweek(d) - 1).alias("day_of_week"),
        week_of_year_monday(d).alias("week_of_year"),
        # weekday: 0 = Monday ... 6 = Sunday.
        F.when(F.weekday(d) >= 5, 1).otherwise(0).alias("is_weekend"),
    )
