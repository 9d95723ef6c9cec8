"""Calendar attributes of the date dimension (UTC dates, weeks starting on Sunday)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_COLUMNS = ("date_key", "full_date", "year", "quarter", "month", "month_name",
                "week_of_year", "day_of_month", "day_of_week", "day_name")


# Epoch seconds of the first and the last second that a date can show (years 1 to 9999).
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_number(ts_text: Column) -> Column:
    """Integer text as a number; NULL for other text."""
    return F.when(ts_text.rlike(r"^-?[0-9]+\z"), ts_text.try_cast("bigint"))


def datable(seconds: Column) -> Column:
    """Epoch seconds within the years 1 to 9999; NULL for others, such as stamps in microseconds."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def epoch_text_time(ts_text: Column) -> Column:
    """UTC time of epoch seconds held as integer text; NULL for other text and undatable numbers."""
    return F.timestamp_seconds(datable(epoch_number(ts_text)))


def epoch_text_date(ts_text: Column) -> Column:
    """The UTC date of :func:`epoch_text_time`."""
    return F.to_date(epoch_text_time(ts_text))


def sunday_week(d: Column) -> Column:
    """Week of the year counting Sunday-started weeks, 0 before the first Sunday (0-53)."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def date_attributes(d: Column) -> list[Column]:
    """The ten date-dimension columns of date ``d``."""
    return [
        F.date_format(d, "yyyyMMdd").cast("bigint").alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        sunday_week(d).alias("week_of_year"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    ]
