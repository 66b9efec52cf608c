"""Per-trade risk and profit metrics as column expressions over the typed journal.

All arithmetic is exact decimal arithmetic; rounding is half away from zero, and a division by
zero gives NULL instead of failing the query.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.schema import OPEN_SENTINEL_SQL

# Market-cap group bounds in billions of dollars, each the lower edge of the next group.
CAP_GROUPS = (
    ("Micro Cap", Decimal("0.3")),
    ("Small Cap", Decimal("2")),
    ("Mid Cap", Decimal("10")),
    ("Large Cap", Decimal("200")),
)
MEGA_CAP = "Mega Cap"


def _whole_dollars(value: Column) -> Column:
    return F.round(value, 0).cast("bigint")


def position_open(sell_datetime: Column | None = None) -> Column:
    """True exactly when the closing time is the 1970-01-01 sentinel; never NULL."""
    ts = F.col("sell_datetime") if sell_datetime is None else sell_datetime
    return ts.eqNullSafe(F.expr(OPEN_SENTINEL_SQL))


def purchase_price_total() -> Column:
    """Position size in whole dollars: ``round(share_amount * entry_price)``."""
    return _whole_dollars(F.col("share_amount") * F.col("entry_price"))


def stop_loss_distance() -> Column:
    """``round((entry - stop) / stop, 3)``; the divisor is the stop, not the entry."""
    risk = F.col("entry_price") - F.col("initial_stop_loss")
    return F.round(F.try_divide(risk, F.col("initial_stop_loss")), 3).cast("decimal(18,3)")


def sl_dist_adr_ratio() -> Column:
    """The unrounded stop distance divided by the ADR fraction, rounded to 2 places.

    Written as one division so that no intermediate rounding happens.
    """
    risk = F.col("entry_price") - F.col("initial_stop_loss")
    den = F.col("initial_stop_loss") * F.col("adr_percent")
    return F.round(F.try_divide(risk, den), 2).cast("decimal(18,2)")


def cap_group(market_cap: Column | None = None) -> Column:
    """Five market-cap groups; a bound belongs to the upper group and NULL stays NULL."""
    cap = F.col("market_cap") if market_cap is None else market_cap
    expr = None
    for label, bound in CAP_GROUPS:
        cond = cap < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(cap >= F.lit(CAP_GROUPS[-1][1]), MEGA_CAP)


def partial_profit(leg: int) -> Column:
    """Whole-dollar profit of one sell leg from the original nullable values; 0 if any is NULL."""
    gain = (F.col(f"sell_shares_price_{leg}") - F.col("entry_price")) * F.col(f"sell_shares_amount_{leg}")
    return F.coalesce(_whole_dollars(gain), F.lit(0).cast("bigint"))


def leg_price_or_zero(leg: int) -> Column:
    """Sell price of a leg with NULL as 0, keeping the price type."""
    return F.coalesce(F.col(f"sell_shares_price_{leg}"), F.lit(Decimal("0")).cast("decimal(8,4)"))


def leg_amount_or_zero(leg: int) -> Column:
    """Sold share amount of a leg with NULL as 0, keeping the int type."""
    return F.coalesce(F.col(f"sell_shares_amount_{leg}"), F.lit(0))


def money_at_risk() -> Column:
    """Whole dollars lost if the initial stop is hit; negative when the stop is above the entry."""
    return _whole_dollars((F.col("entry_price") - F.col("initial_stop_loss")) * F.col("share_amount"))


def profit_total(p1: Column, p2: Column, p3: Column) -> Column:
    """Sum of the three already rounded leg profits; never NULL."""
    return p1 + p2 + p3


def risk_reward_ratio(profit: Column, risk: Column) -> Column:
    """``profit_total / money_at_risk`` as a double, unrounded; NULL when the risk is NULL or 0."""
    return F.try_divide(profit.cast("double"), risk.cast("double"))
