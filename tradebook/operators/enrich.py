"""The enriched journal: per-trade metrics derived from the typed journal, one row per trade.

Everything here is a projection or a filter, so it runs inside the scan's pipelined stage
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions import calendar as cal
from tradebook.functions import metrics as m
from tradebook.functions.rates import rounded_units_sql, units_to_decimal_sql
from tradebook.operators.ingest import TYPED_JOURNAL_SQL
from tradebook.schema import ENRICHED_COLUMNS, LEGS


def enrich(journal: DataFrame) -> DataFrame:
    """The 33-column enriched journal in its fixed column order."""
    legs = []
    for n in LEGS:
        legs += [m.partial_profit(n).alias(f"partial_profit_{n}")]
    first = journal.select(
        "*",
        m.position_open().alias("position_open"),
        m.purchase_price_total().alias("purchase_price_total"),
        m.stop_loss_distance().alias("stop_loss_distance"),
        m.sl_dist_adr_ratio().alias("sl_dist_adr_ratio"),
        m.cap_group().alias("cap_group"),
        m.money_at_risk().alias("money_at_risk"),
        *legs,
    )
    # Leg prices and amounts are zero-filled only after the leg profits used the originals.
    filled = {}
    for n in LEGS:
        filled[f"sell_shares_price_{n}"] = m.leg_price_or_zero(n)
        filled[f"sell_shares_amount_{n}"] = m.leg_amount_or_zero(n)
    total = m.profit_total(F.col("partial_profit_1"), F.col("partial_profit_2"), F.col("partial_profit_3"))
    second = first.withColumns(filled).withColumn("profit_total", total)
    second = second.withColumn("risk_reward_ratio",
                               m.risk_reward_ratio(F.col("profit_total"), F.col("money_at_risk")))
    return second.select(*ENRICHED_COLUMNS)


def closed(enriched: DataFrame) -> DataFrame:
    """Closed trades only; a NULL closing time counts as closed."""
    return enriched.where(~F.col("position_open"))


def open_trades(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("position_open"))


def position_size(journal: DataFrame) -> DataFrame:
    return journal.select("trade_id", m.purchase_price_total().alias("purchase_price_total"),
                          m.money_at_risk().alias("money_at_risk"))


def stop_metrics(journal: DataFrame) -> DataFrame:
    return journal.select("trade_id", m.stop_loss_distance().alias("stop_loss_distance"),
                          m.sl_dist_adr_ratio().alias("sl_dist_adr_ratio"))


def position_status(journal: DataFrame) -> DataFrame:
    return journal.select("trade_id", "sell_datetime", m.position_open().alias("position_open"))


def cap_groups(journal: DataFrame) -> DataFrame:
    return journal.select("trade_id", "market_cap", m.cap_group().alias("cap_group"))


def leg_profits(journal: DataFrame) -> DataFrame:
    cols = ["trade_id"]
    for n in LEGS:
        cols += [m.leg_price_or_zero(n).alias(f"sell_shares_price_{n}"),
                 m.leg_amount_or_zero(n).alias(f"sell_shares_amount_{n}"),
                 m.partial_profit(n).alias(f"partial_profit_{n}")]
    return journal.select(*cols)


def trade_returns(enriched: DataFrame) -> DataFrame:
    return enriched.select("trade_id", "profit_total", "money_at_risk", "risk_reward_ratio")


def with_calendar_keys(df: DataFrame) -> DataFrame:
    """Adds closing month, entry weekday number and entry weekday name."""
    return df.withColumns({
        "month_of_date": cal.month_key(F.col("sell_datetime")),
        "day_of_week_num": cal.weekday_num(F.col("entry_date")),
        "day_of_week": cal.weekday_name(F.col("entry_date")),
    })


def calendar_keys(journal: DataFrame) -> DataFrame:
    return with_calendar_keys(journal).select("trade_id", "month_of_date", "day_of_week_num", "day_of_week")


# Reference SQL (DuckDB), written from the metric definitions with exact integer rounding.

OPEN_SQL = "coalesce(sell_datetime = TIMESTAMP '1970-01-01 00:00:00', false)"
_RISK_UNITS = "CAST((entry_price - initial_stop_loss) * 10000 AS HUGEINT)"
_STOP_UNITS = "CAST(initial_stop_loss * 10000 AS HUGEINT)"
_STOP_ADR_UNITS = "(CAST(initial_stop_loss * 10000 AS HUGEINT) * CAST(adr_percent * 10000 AS HUGEINT))"
STOP_DISTANCE_SQL = units_to_decimal_sql(rounded_units_sql(_RISK_UNITS, _STOP_UNITS, 3), 3, 18)
SL_ADR_RATIO_SQL = units_to_decimal_sql(rounded_units_sql(f"{_RISK_UNITS} * 10000", _STOP_ADR_UNITS, 2), 2, 18)
PURCHASE_SQL = "CAST(round(share_amount * entry_price) AS BIGINT)"
MONEY_AT_RISK_SQL = "CAST(round((entry_price - initial_stop_loss) * share_amount) AS BIGINT)"
CAP_GROUP_SQL = """CASE WHEN market_cap < 0.3 THEN 'Micro Cap' WHEN market_cap < 2 THEN 'Small Cap'
  WHEN market_cap < 10 THEN 'Mid Cap' WHEN market_cap < 200 THEN 'Large Cap'
  WHEN market_cap >= 200 THEN 'Mega Cap' END"""


def _partial_sql(n: int) -> str:
    return f"coalesce(CAST(round((sell_shares_price_{n} - entry_price) * sell_shares_amount_{n}) AS BIGINT), 0)"


_METRICS_SQL = f"""
SELECT *, {OPEN_SQL} AS position_open, {PURCHASE_SQL} AS purchase_price_total,
  {STOP_DISTANCE_SQL} AS stop_loss_distance, {SL_ADR_RATIO_SQL} AS sl_dist_adr_ratio,
  {CAP_GROUP_SQL} AS cap_group, {MONEY_AT_RISK_SQL} AS money_at_risk,
  {_partial_sql(1)} AS partial_profit_1, {_partial_sql(2)} AS partial_profit_2, {_partial_sql(3)} AS partial_profit_3
FROM ({TYPED_JOURNAL_SQL})
"""

_FILLED = {f"sell_shares_price_{n}": f"CAST(coalesce(sell_shares_price_{n}, 0) AS DECIMAL(8,4))" for n in LEGS}
_FILLED.update({f"sell_shares_amount_{n}": f"coalesce(sell_shares_amount_{n}, 0)" for n in LEGS})
_FILLED["profit_total"] = "(partial_profit_1 + partial_profit_2 + partial_profit_3)"
_FILLED["risk_reward_ratio"] = ("CASE WHEN money_at_risk = 0 THEN NULL ELSE CAST(partial_profit_1 + partial_profit_2"
                                " + partial_profit_3 AS DOUBLE) / CAST(money_at_risk AS DOUBLE) END")

ENRICHED_JOURNAL_SQL = "SELECT " + ", ".join(
    f"{_FILLED[c]} AS {c}" if c in _FILLED else c for c in ENRICHED_COLUMNS) + f" FROM ({_METRICS_SQL})"

CLOSED_TRADES_SQL = f"SELECT * FROM ({ENRICHED_JOURNAL_SQL}) WHERE NOT position_open"

POSITION_SIZE_SQL = f"SELECT trade_id, purchase_price_total, money_at_risk FROM ({ENRICHED_JOURNAL_SQL})"
STOP_METRICS_SQL = f"SELECT trade_id, stop_loss_distance, sl_dist_adr_ratio FROM ({ENRICHED_JOURNAL_SQL})"
POSITION_STATUS_SQL = f"SELECT trade_id, sell_datetime, position_open FROM ({ENRICHED_JOURNAL_SQL})"
CAP_GROUPS_SQL = f"SELECT trade_id, market_cap, cap_group FROM ({ENRICHED_JOURNAL_SQL})"
LEG_PROFITS_SQL = "SELECT trade_id, " + ", ".join(
    f"sell_shares_price_{n}, sell_shares_amount_{n}, partial_profit_{n}" for n in LEGS
) + f" FROM ({ENRICHED_JOURNAL_SQL})"
TRADE_RETURNS_SQL = f"SELECT trade_id, profit_total, money_at_risk, risk_reward_ratio FROM ({ENRICHED_JOURNAL_SQL})"
CALENDAR_KEYS_SQL = f"""
SELECT trade_id, strftime(sell_datetime, '%Y-%m') AS month_of_date,
       CAST(dayofweek(entry_date) AS INTEGER) AS day_of_week_num, strftime(entry_date, '%A') AS day_of_week
FROM ({TYPED_JOURNAL_SQL})
"""
