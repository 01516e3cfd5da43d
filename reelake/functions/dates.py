"""Calendar attributes of a day, as stored in the time dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymmdd_key(d: Column) -> Column:
    """Numeric yyyyMMdd key of a date; zero-padded, so no two days share a key."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Derived calendar columns of date column `d`, in time dimension order.

    Day of week runs 1 = Sunday to 7 = Saturday; names are English.
    """
    m = F.month(d)
    return {
        "month": m.cast("int"),
        "year": F.year(d).cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": F.dayofweek(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_abbr": F.date_format(d, "EEE"),
        "day_name": F.date_format(d, "EEEE"),
        "month_abbr": F.date_format(d, "MMM"),
        "month_name": F.date_format(d, "MMMM"),
        "half_year": (F.floor((m - 1) / 6) + 1).cast("int"),
    }
