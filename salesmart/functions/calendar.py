"""Calendar and clock attributes of sale dates and times, and the feed's
wire format for them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(date: Column) -> dict[str, Column]:
    """Year, quarter, month and day of month."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
    }


def weekday_name(date: Column) -> Column:
    """Full English weekday name, right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(date, "EEEE"), 9, " ")


def time_parts(time: Column) -> dict[str, Column]:
    """Hour, minute and second of an ``HH:mm:ss`` text."""
    parts = F.split(time, ":")
    return {
        "hour": parts.getItem(0).cast("int"),
        "minute": parts.getItem(1).cast("int"),
        "second": parts.getItem(2).cast("int"),
    }


def format_date(date: Column) -> Column:
    """Unpadded month/day/year, as the feed sends it."""
    return F.date_format(date, "M/d/yyyy")


def format_time(time: Column) -> Column:
    """Unpadded hour, then two-digit minutes; seconds dropped."""
    parts = F.split(time, ":")
    return F.format_string("%d:%s", parts.getItem(0).cast("int"), parts.getItem(1))
