"""Retail calendar helpers for week end dates and week numbers. Weeks end on Saturday."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    date_sub,
    dayofyear,
    floor,
    next_day,
    split,
    substring,
    when,
)


def week_ending(day: Column | str) -> Column:
    """Return the Saturday on or after a date."""
    return next_day(date_sub(day, 1), "Sat")


def brief_week(week_end: Column | str) -> Column:
    """Return the number of complete seven-day periods from the start of the year through `week_end`."""
    return floor(dayofyear(week_end) / 7).cast("int")


def report_week(week_end: Column | str, ytd_label: Column | str) -> Column:
    """Return the report's week number, adding one if the reporting year starts in December.

    The start month is read from the year-to-date label, e.g. `YTD 2020 (Dec 29 2019 - Aug 1 2020)`.
    """
    starts_in_december = array_contains(split(substring(ytd_label, 1, 13), " "), "(Dec")
    return brief_week(week_end) + when(starts_in_december, 1).otherwise(0)
