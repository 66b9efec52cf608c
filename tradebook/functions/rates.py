"""Exact rounding of quotients, win rates and means.

Money and ratios are never rounded through doubles: a quotient of two whole numbers is rounded
half away from zero with integer arithmetic on decimals, so results do not depend on the
order in which partial sums arrive from executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"

# Scale at which each term of a mean of rates or ratios is carried before the mean is taken.
RATE_TERM_PLACES = 18
RATIO_TERM_PLACES = 12


def _whole(value: Column | int) -> Column:
    col = F.lit(value) if isinstance(value, int) else value
    return col.cast(_WHOLE)


def rounded_units(num: Column, den: Column, places: int = 0) -> Column:
    """``num / den`` in whole ``10**-places`` units, rounded half away from zero.

    Both inputs must hold whole numbers. NULL when either is NULL or ``den`` is zero.
    """
    n = (_whole(num) * _whole(10 ** places)).cast(_WHOLE)
    d = _whole(den)
    a, b = F.abs(n), F.abs(d)
    rem = a % b
    # (a - rem) is an exact multiple of b, so this division is exact.
    quotient = ((a - rem) / b).cast(_WHOLE)
    rounded = F.when(rem * _whole(2) >= b, quotient + _whole(1)).otherwise(quotient)
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return F.when(d != 0, signed.cast(_WHOLE))


def _from_units(units: Column, places: int) -> Column:
    return (units / _whole(10 ** places)).cast(f"decimal(38,{places})")


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as ``decimal(38, places)``."""
    return _from_units(rounded_units(num, den, places), places)


def is_win(profit_total: Column) -> Column:
    """A win has profit above zero; break-even counts as a loss."""
    return profit_total > 0


def win_rate(won: Column, total: Column, places: int = 1) -> Column:
    """``round(100 * won / total, places)`` as ``decimal(3 + places, places)``; NULL when total is 0."""
    return round_ratio(_whole(won) * _whole(100), total, places).cast(f"decimal({3 + places},{places})")


def mean_rounded(unit_sum: Column, count: Column, term_places: int, places: int) -> Column:
    """Mean of terms given in ``10**-term_places`` units, rounded half away from zero to ``places``.

    Returns ``decimal(38, places)``; NULL when ``count`` is zero.
    """
    den = _whole(count) * _whole(10 ** (term_places - places))
    return _from_units(rounded_units(unit_sum, den, 0), places)


# DuckDB counterparts, used by the reference SQL that checks the DataFrame plans.


def rounded_units_sql(num: str, den: str, places: int = 0) -> str:
    """SQL text of :func:`rounded_units` for DuckDB: whole ``10**-places`` units as HUGEINT."""
    a, b = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {b} = 0 THEN NULL ELSE sign({a}) * sign({b}) * "
            f"((2 * abs({a}) * {10 ** places} + abs({b})) // (2 * abs({b}))) END)")


def units_to_decimal_sql(units: str, places: int, precision: int) -> str:
    """SQL text turning whole ``10**-places`` units into ``DECIMAL(precision, places)``."""
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"CAST(CAST({units} AS DECIMAL(30,0)) * CAST('{step}' AS DECIMAL({places + 1},{places}))"
            f" AS DECIMAL({precision},{places}))")


def win_rate_sql(won: str, total: str, places: int = 1) -> str:
    """SQL text of :func:`win_rate`."""
    return units_to_decimal_sql(rounded_units_sql(f"100 * ({won})", total, places), places, 3 + places)
