"""Calendar keys used to group trades: closing month, entry weekday, years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(col: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp; NULL stays NULL."""
    return F.date_format(col, "yyyy-MM")


def weekday_num(col: Column) -> Column:
    """Weekday number, Sunday 0 to Saturday 6."""
    return (F.dayofweek(col) - 1).cast("int")


def weekday_name(col: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(col, "EEEE")


def year_key(col: Column) -> Column:
    """Calendar year as an int."""
    return F.year(col).cast("int")
