"""Lenient typing of sheet cells as native column expressions.

Every conversion returns NULL for text that does not type, so one bad cell never fails a load.
They work with ANSI mode on or off, because they only use ``try_cast`` and range checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.schema import MAX_DATE_SERIAL, MIN_DATE_SERIAL, OPEN_SENTINEL_SQL

# Wide enough for every int (10 integer digits) while keeping 28 fractional digits, so that
# truncation toward zero sees the exact fraction rather than one rounded at a coarse scale.
_EXACT_NUMBER = "decimal(38,28)"



def _epoch_date() -> Column:
    return F.lit("1899-12-30").cast("date")


def _epoch_ts() -> Column:
    return F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")


_MICROS_PER_DAY = 86_400_000_000
# Microseconds from 1899-12-30 to 10000-01-01: the first instant past year 9999.
_MICROS_TO_YEAR_10000 = 2_958_466 * _MICROS_PER_DAY


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _trimmed(col: Column | str) -> Column:
    return F.trim(_as_column(col))


def to_number(col: Column | str) -> Column:
    """Cell text as an exact decimal: trimmed, exponents allowed, NULL when not a number.

    Blank cells, the most common kind, are answered without attempting a parse.
    """
    text = _trimmed(col)
    return F.when(text != F.lit(""), text.try_cast(_EXACT_NUMBER))


def to_int(col: Column | str) -> Column:
    """Integer cell: truncates toward zero; NULL when not a number or outside the int range.

    Blank cells are answered without parsing and plain integers take the direct integer
    parse; only other text (fractions, exponents, junk) goes through the exact decimal.
    """
    text = _trimmed(col)
    parsed = F.coalesce(text.try_cast("int"), text.try_cast(_EXACT_NUMBER).try_cast("int"))
    return F.when(text != F.lit(""), parsed)


def to_decimal(col: Column | str, precision: int = 8, scale: int = 4) -> Column:
    """Decimal cell rounded half away from zero; NULL when not a number or too large.

    With the default decimal(8,4), values whose rounded magnitude reaches 10000 become NULL.
    """
    text = _trimmed(col)
    return F.when(text != F.lit(""), text.try_cast(f"decimal({precision},{scale})"))


def serial_to_date(col: Column | str) -> Column:
    """Spreadsheet day serial as a date: 1899-12-30 plus the truncated serial.

    Blank or junk gives NULL; serials outside years 1 to 9999 give NULL too, so a date
    typed as ``20211108`` does not turn into an unreadable year.
    """
    days = to_int(col)
    return F.when(days.between(MIN_DATE_SERIAL, MAX_DATE_SERIAL), F.date_add(_epoch_date(), days))


def serial_to_timestamp(col: Column | str) -> Column:
    """Closing-time cell as a naive timestamp.

    Text that is NULL or sorts at or before ``'0'`` in binary order (``''``, ``'0'``, ``'-1'``,
    ``'#N/A'``) marks an open position and gives the 1970-01-01 sentinel. Other text is read as
    fractional days after 1899-12-30, rounded to the microsecond; junk or a time past year 9999
    gives NULL. The result is time-zone free.
    """
    text = _as_column(col)
    micros = F.round(to_number(text) * F.lit(_MICROS_PER_DAY), 0)
    in_range = (micros >= 0) & (micros < F.lit(_MICROS_TO_YEAR_10000))
    closed = F.when(in_range, F.timestamp_add("MICROSECOND", micros.cast("bigint"), _epoch_ts()))
    return F.when(text.isNull() | (text <= F.lit("0")), F.expr(OPEN_SENTINEL_SQL)).otherwise(closed)


def plain_timestamp(col: Column) -> Column:
    """The naive value with six fractional digits, whatever the session's time zone."""
    text = col.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
