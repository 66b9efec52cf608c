"""Grouped reports over the enriched journal.

Each report is one ``groupBy`` with map-side partial aggregation, so a hot group key (one
ticker or month holding a large share of all trades) costs one partial row per task rather
than a skewed shuffle. Small per-group results are attached back to trades with joins whose
small side is bounded by the calendar (months, weekdays), never by the number of trades.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions import calendar as cal
from tradebook.functions.rates import RATIO_TERM_PLACES, is_win, mean_rounded, round_ratio, rounded_units, win_rate
from tradebook.functions.rates import rounded_units_sql, units_to_decimal_sql, win_rate_sql
from tradebook.operators.enrich import ENRICHED_JOURNAL_SQL, closed, open_trades, with_calendar_keys
from tradebook.operators.ingest import TYPED_JOURNAL_SQL
from tradebook.session import shared_dir

_DateLike = _dt.date | str


def _date_lit(value: _DateLike) -> Column:
    return F.lit(str(value)).cast("date")


def _asc_nulls_last(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def _outcome_aggs() -> list[Column]:
    return [F.count("*").alias("trades_total"),
            F.count_if(is_win(F.col("profit_total"))).alias("trades_won"),
            F.sum("profit_total").cast("bigint").alias("sum_profit")]


def _rr_units() -> Column:
    """Risk-reward ratio in exact ``10**-12`` units; NULL where the ratio is NULL."""
    return rounded_units(F.col("profit_total"), F.col("money_at_risk"), RATIO_TERM_PLACES)


def _rr_aggs() -> list[Column]:
    units = _rr_units()
    return [F.sum(units).alias("_rr_sum"), F.count(units).alias("_rr_n")]


def _mean_rr(places: int = 2) -> Column:
    return mean_rounded(F.col("_rr_sum"), F.col("_rr_n"), RATIO_TERM_PLACES, places).cast("decimal(18,2)")


def monthly_return(enriched: DataFrame) -> DataFrame:
    """Dollar profit of closed trades by closing month, ordered by month (NULL last)."""
    return (closed(enriched)
            .groupBy(cal.month_key(F.col("sell_datetime")).alias("month_of_date"))
            .agg(F.sum("profit_total").cast("bigint").alias("sum_profit_per_month"))
            .orderBy(*_asc_nulls_last("month_of_date")))


def win_rate_by_weekday(enriched: DataFrame, closed_only: bool = False) -> DataFrame:
    """Wins, trades and win rate per entry weekday, ordered by weekday number (NULL last).

    By default every trade is counted, open ones included, and a weekday is reported only
    when its lowest-id trade is closed: the rule of the published weekday view, kept so that
    its numbers stay comparable over time. With ``closed_only`` only closed trades count and
    every weekday with one is reported, as the win-rate definition says.
    """
    source = closed(enriched) if closed_only else enriched
    keyed = source.withColumn("day_of_week_num", cal.weekday_num(F.col("entry_date")))
    grouped = keyed.groupBy("day_of_week_num").agg(
        F.count_if(is_win(F.col("profit_total"))).alias("trades_won"),
        F.count("*").alias("trades_total"),
        F.min_by("position_open", "trade_id").alias("_first_open"),
        F.min(cal.weekday_name(F.col("entry_date"))).alias("day_of_week"))
    if not closed_only:
        grouped = grouped.where(~F.col("_first_open"))
    return (grouped.select("trades_won", "trades_total",
                           win_rate(F.col("trades_won"), F.col("trades_total")).alias("win_rate_by_entry_day"),
                           "day_of_week_num", "day_of_week")
            .orderBy(*_asc_nulls_last("day_of_week_num")))


# Labels of the two entry-price bands, as published.
BELOW_BAND = "less than 10$"
ABOVE_BAND = "greater than 10$"


def price_band_summary(enriched: DataFrame, threshold: int = 10) -> DataFrame:
    """Trades entered below versus at or above ``threshold`` dollars, open trades included."""
    price = F.col("entry_price")
    band = F.when(price < threshold, BELOW_BAND).when(price >= threshold, ABOVE_BAND)
    return (enriched.groupBy(band.alias("stock_price_group"))
            .agg(F.count("*").alias("count_trades"),
                 F.sum("profit_total").cast("bigint").alias("sum_profits_in_dollar"),
                 *_rr_aggs())
            .select("stock_price_group", "count_trades", "sum_profits_in_dollar",
                    _mean_rr().alias("avg_risk_reward_ratio")))


def _held_on(as_of: Column) -> Column:
    return (F.col("ticker").isNotNull() & (F.col("entry_date") <= as_of)
            & (as_of <= F.col("sell_shares_date_3")))


def holdings_at(journal: DataFrame, as_of: _DateLike) -> DataFrame:
    """Number of trades held on ``as_of`` (both bounds inclusive); one row."""
    return journal.where(_held_on(_date_lit(as_of))).agg(F.count("*").alias("tickers_at_date"))


def distinct_holdings_at(journal: DataFrame, as_of: _DateLike) -> DataFrame:
    """Distinct tickers and trades held on ``as_of``; one row."""
    return (journal.where(_held_on(_date_lit(as_of)))
            .agg(F.count_distinct("ticker").alias("tickers_at_date"),
                 F.count("*").alias("trades_at_date")))


def _review_missing() -> Column:
    # Exact, case-sensitive test; a NULL flag compares as unknown and is left out.
    return F.col("trello_trade_review") != F.lit("yes")


def missing_reviews(enriched: DataFrame, start: _DateLike, end: _DateLike) -> DataFrame:
    """Closed trades entered between ``start`` and ``end`` (inclusive) lacking a 'yes' review."""
    in_range = F.col("entry_date").between(_date_lit(start), _date_lit(end))
    return closed(enriched).where(in_range & _review_missing())


def missing_reviews_by_month(enriched: DataFrame) -> DataFrame:
    """Unreviewed closed trades per entry month over the whole journal."""
    return (closed(enriched).where(_review_missing())
            .groupBy(cal.month_key(F.col("entry_date")).alias("entry_month"))
            .agg(F.count("*").alias("trades")))


def _both_keys(keyed: DataFrame) -> Column:
    """Each trade's weekday and closing-month group, as two (kind, key) entries."""
    return F.inline(F.array(
        F.struct(F.lit("weekday").alias("group_kind"), F.col("day_of_week_num").cast("string").alias("group_key")),
        F.struct(F.lit("month").alias("group_kind"), F.col("month_of_date").alias("group_key"))))


def group_totals(enriched: DataFrame) -> DataFrame:
    """Every trade with its closing month's profit and its entry weekday's win counts.

    The narrow per-trade keys are checkpointed once (a reliable checkpoint), so the journal is
    built a single time; both group tables come out of one aggregation over them. Those tables
    hold at most one row per calendar month and eight weekday rows, so they are broadcast and
    joined back null-safely without shuffling the trades.
    """
    shared_dir(enriched.sparkSession)
    keyed = (with_calendar_keys(enriched)
             .select("trade_id", "month_of_date", "day_of_week_num", "profit_total")
             .checkpoint(eager=True))
    groups = (keyed.select(_both_keys(keyed), "profit_total")
              .groupBy("group_kind", "group_key")
              .agg(F.sum("profit_total").cast("bigint").alias("profit"),
                   F.count_if(is_win(F.col("profit_total"))).alias("won"), F.count("*").alias("total")))
    months = groups.where(F.col("group_kind") == "month").select(
        F.col("group_key").alias("m_key"), F.col("profit").alias("sum_profit_per_month"))
    days = groups.where(F.col("group_kind") == "weekday").select(
        F.col("group_key").alias("d_key"), F.col("won").alias("weekday_trades_won"),
        F.col("total").alias("weekday_trades_total"))
    return (keyed
            .join(F.broadcast(months), F.col("month_of_date").eqNullSafe(F.col("m_key")), "left")
            .join(F.broadcast(days), F.col("day_of_week_num").cast("string").eqNullSafe(F.col("d_key")), "left")
            .select("trade_id", "month_of_date", "sum_profit_per_month", "day_of_week_num",
                    "weekday_trades_won", "weekday_trades_total"))


def first_trade_per_group(enriched: DataFrame) -> DataFrame:
    """Lowest-id trade of each entry weekday and each closing month, with its open flag.

    Each trade contributes one row per grouping, so both groupings come out of one scan and
    one aggregation.
    """
    keyed = with_calendar_keys(enriched)
    return (keyed.select(_both_keys(keyed), "trade_id", "position_open")
            .groupBy("group_kind", "group_key")
            .agg(F.min("trade_id").alias("trade_id"), F.min_by("position_open", "trade_id").alias("position_open"))
            .select("group_kind", "group_key", "trade_id", "position_open"))


def outcome_summary(closed_trades: DataFrame, key: Column, name: str, with_mean_rr: bool = False) -> DataFrame:
    """Trades, wins, win rate and profit of closed trades per ``key`` (NULL is one group)."""
    aggs = _outcome_aggs() + (_rr_aggs() if with_mean_rr else [])
    grouped = closed_trades.groupBy(key.alias(name)).agg(*aggs)
    cols = [name, "trades_total", "trades_won",
            win_rate(F.col("trades_won"), F.col("trades_total")).alias("win_rate"), "sum_profit"]
    if with_mean_rr:
        cols.append(_mean_rr().alias("avg_risk_reward_ratio"))
    return grouped.select(*cols)


def ticker_performance(enriched: DataFrame) -> DataFrame:
    return outcome_summary(closed(enriched), F.col("ticker"), "ticker", with_mean_rr=True)


def cap_group_performance(enriched: DataFrame) -> DataFrame:
    return outcome_summary(closed(enriched), F.col("cap_group"), "cap_group")


def setup_rating_performance(enriched: DataFrame) -> DataFrame:
    return outcome_summary(closed(enriched), F.col("setup_rating"), "setup_rating", with_mean_rr=True)


def yearly_return(enriched: DataFrame) -> DataFrame:
    return outcome_summary(closed(enriched), cal.year_key(F.col("sell_datetime")), "close_year")


def win_rate_monthly(enriched: DataFrame) -> DataFrame:
    return outcome_summary(closed(enriched), cal.month_key(F.col("sell_datetime")), "month_of_date")


def monthly_return_by_cap_group(enriched: DataFrame) -> DataFrame:
    """Closed profit and trade count per closing month and market-cap group."""
    return (closed(enriched)
            .groupBy(cal.month_key(F.col("sell_datetime")).alias("month_of_date"), "cap_group")
            .agg(F.sum("profit_total").cast("bigint").alias("sum_profit_per_month"),
                 F.count("*").alias("trades")))


def realised_profit_by_leg_month(enriched: DataFrame) -> DataFrame:
    """Leg profit by the month each sell leg was executed, open trades included.

    The three legs are unpivoted in one pass over the journal.
    """
    legs = F.array(*[F.struct(F.col(f"sell_shares_date_{n}").alias("d"),
                              F.col(f"partial_profit_{n}").alias("p")) for n in (1, 2, 3)])
    return (enriched.select(F.inline(legs))
            .where(F.col("d").isNotNull())
            .groupBy(cal.month_key(F.col("d")).alias("leg_month"))
            .agg(F.sum("p").cast("bigint").alias("realised_profit"), F.count("*").alias("legs")))


# Accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def risk_reward_quantiles(enriched: DataFrame) -> DataFrame:
    """Approximate quartiles of the risk-reward ratio of closed trades per market-cap group."""
    rr = F.col("risk_reward_ratio")
    q = F.percentile_approx(rr, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (closed(enriched).where(rr.isNotNull())
            .groupBy("cap_group")
            .agg(F.count("*").alias("trades"), q.alias("q"))
            .select("cap_group", "trades", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_tickers_monthly(journal: DataFrame) -> DataFrame:
    """Exact trade count and approximate distinct tickers per entry month."""
    return (journal.groupBy(cal.month_key(F.col("entry_date")).alias("entry_month"))
            .agg(F.count("*").alias("trades"),
                 F.approx_count_distinct("ticker", DISTINCT_RSD).cast("bigint").alias("tickers_approx")))


def holding_period_summary(enriched: DataFrame) -> DataFrame:
    """Holding days of winning and losing closed trades with both dates present."""
    days = F.datediff(F.col("sell_shares_date_3"), F.col("entry_date"))
    outcome = F.when(is_win(F.col("profit_total")), "win").otherwise("loss")
    return (closed(enriched)
            .where(F.col("entry_date").isNotNull() & F.col("sell_shares_date_3").isNotNull())
            .groupBy(outcome.alias("outcome"))
            .agg(F.count("*").alias("trades"), F.sum(days).alias("_days"),
                 F.min(days).alias("min_days_held"), F.max(days).alias("max_days_held"))
            .select("outcome", "trades",
                    round_ratio(F.col("_days"), F.col("trades"), 1).cast("decimal(10,1)").alias("avg_days_held"),
                    F.col("min_days_held").cast("int"), F.col("max_days_held").cast("int")))


def open_positions(enriched: DataFrame) -> DataFrame:
    """Open trades with shares sold and still held, size, risk and profit already realised."""
    sold = sum((F.col(f"sell_shares_amount_{n}").cast("bigint") for n in (1, 2, 3)), F.lit(0).cast("bigint"))
    return (open_trades(enriched)
            .select("trade_id", "ticker", "entry_date", "share_amount",
                    sold.alias("shares_sold"),
                    (F.col("share_amount").cast("bigint") - sold).alias("shares_remaining"),
                    "purchase_price_total", "money_at_risk",
                    F.col("profit_total").alias("realised_profit")))


def open_risk_by_ticker(enriched: DataFrame) -> DataFrame:
    """Open-position exposure per ticker."""
    return (open_positions(enriched).groupBy("ticker")
            .agg(F.count("*").alias("open_trades"),
                 F.sum("purchase_price_total").cast("bigint").alias("purchase_total"),
                 F.sum("money_at_risk").cast("bigint").alias("money_at_risk")))


def losses_beyond_stop(enriched: DataFrame) -> DataFrame:
    """Closed trades that lost more than the money put at risk by the initial stop."""
    risk = F.col("money_at_risk")
    return (closed(enriched).where((risk > 0) & (F.col("profit_total") < -risk))
            .select("trade_id", "ticker", "sell_datetime", "profit_total", "money_at_risk", "risk_reward_ratio"))


# Reference SQL (DuckDB).

_E = f"({ENRICHED_JOURNAL_SQL})"
_J = f"({TYPED_JOURNAL_SQL})"
_CLOSED = f"(SELECT * FROM {_E} WHERE NOT position_open)"
_MONTH = "strftime(sell_datetime, '%Y-%m')"
_DOW = "CAST(dayofweek(entry_date) AS INTEGER)"


def _mean_rr_sql(ratio_num: str = "profit_total", ratio_den: str = "money_at_risk") -> str:
    term = rounded_units_sql(ratio_num, ratio_den, 12)
    mean = rounded_units_sql(f"sum({term})", f"count({term}) * 10000000000", 0)
    return units_to_decimal_sql(mean, 2, 18)


def _outcome_sql(key: str, name: str, with_rr: bool = False) -> str:
    rr = f", {_mean_rr_sql()} AS avg_risk_reward_ratio" if with_rr else ""
    return f"""
SELECT {key} AS {name}, count(*) AS trades_total, count(*) FILTER (WHERE profit_total > 0) AS trades_won,
       {win_rate_sql("count(*) FILTER (WHERE profit_total > 0)", "count(*)")} AS win_rate,
       CAST(sum(profit_total) AS BIGINT) AS sum_profit{rr}
FROM {_CLOSED} GROUP BY {key}
"""


MONTHLY_RETURN_SQL = f"""
SELECT {_MONTH} AS month_of_date, CAST(sum(profit_total) AS BIGINT) AS sum_profit_per_month
FROM {_CLOSED} GROUP BY ALL
"""

WIN_RATE_BY_WEEKDAY_SQL = f"""
SELECT CAST(count_if(profit_total > 0) AS BIGINT) AS trades_won, count(*) AS trades_total,
       {win_rate_sql("count_if(profit_total > 0)", "count(*)")} AS win_rate_by_entry_day,
       {_DOW} AS day_of_week_num, any_value(dayname(entry_date)) AS day_of_week
FROM {_E} GROUP BY {_DOW} HAVING NOT arg_min(position_open, trade_id)
"""

WIN_RATE_BY_WEEKDAY_CLOSED_SQL = f"""
SELECT count(*) FILTER (WHERE profit_total > 0) AS trades_won, count(*) AS trades_total,
       {win_rate_sql("count(*) FILTER (WHERE profit_total > 0)", "count(*)")} AS win_rate_by_entry_day,
       {_DOW} AS day_of_week_num, min(strftime(entry_date, '%A')) AS day_of_week
FROM {_CLOSED} GROUP BY {_DOW}
"""

DISTINCT_HOLDINGS_AT_DATE_SQL = f"""
SELECT count(DISTINCT ticker) AS tickers_at_date, count(ticker) AS trades_at_date FROM {_J}
WHERE DATE '2021-11-08' BETWEEN entry_date AND sell_shares_date_3 AND ticker IS NOT NULL
"""

MISSING_REVIEWS_BY_MONTH_SQL = f"""
SELECT strftime(entry_date, '%Y-%m') AS entry_month, count(*) AS trades
FROM {_CLOSED} WHERE trello_trade_review != 'yes' GROUP BY 1
"""

GROUP_TOTALS_SQL = f"""
SELECT trade_id, {_MONTH} AS month_of_date,
       CAST(sum(profit_total) OVER (PARTITION BY {_MONTH}) AS BIGINT) AS sum_profit_per_month,
       {_DOW} AS day_of_week_num,
       count(*) FILTER (WHERE profit_total > 0) OVER (PARTITION BY {_DOW}) AS weekday_trades_won,
       count(*) OVER (PARTITION BY {_DOW}) AS weekday_trades_total
FROM {_E}
"""

FIRST_TRADE_PER_GROUP_SQL = f"""
SELECT 'weekday' AS group_kind, CAST({_DOW} AS VARCHAR) AS group_key, trade_id, position_open
FROM {_E} QUALIFY row_number() OVER (PARTITION BY {_DOW} ORDER BY trade_id) = 1
UNION ALL
SELECT 'month', {_MONTH}, trade_id, position_open
FROM {_E} QUALIFY row_number() OVER (PARTITION BY {_MONTH} ORDER BY trade_id) = 1
"""

TICKER_PERFORMANCE_SQL = _outcome_sql("ticker", "ticker", with_rr=True)
CAP_GROUP_PERFORMANCE_SQL = _outcome_sql("cap_group", "cap_group")
SETUP_RATING_PERFORMANCE_SQL = _outcome_sql("setup_rating", "setup_rating", with_rr=True)
YEARLY_RETURN_SQL = _outcome_sql("CAST(year(sell_datetime) AS INTEGER)", "close_year")
WIN_RATE_MONTHLY_SQL = _outcome_sql(_MONTH, "month_of_date")

MONTHLY_RETURN_BY_CAP_GROUP_SQL = f"""
SELECT {_MONTH} AS month_of_date, cap_group, CAST(sum(profit_total) AS BIGINT) AS sum_profit_per_month,
       count(*) AS trades
FROM {_CLOSED} GROUP BY 1, 2
"""

REALISED_PROFIT_BY_LEG_MONTH_SQL = f"""
WITH legs AS (
  SELECT sell_shares_date_1 AS d, partial_profit_1 AS p FROM {_E}
  UNION ALL SELECT sell_shares_date_2, partial_profit_2 FROM {_E}
  UNION ALL SELECT sell_shares_date_3, partial_profit_3 FROM {_E})
SELECT strftime(d, '%Y-%m') AS leg_month, CAST(sum(p) AS BIGINT) AS realised_profit, count(*) AS legs
FROM legs WHERE d IS NOT NULL GROUP BY 1
"""

HOLDING_PERIOD_SUMMARY_SQL = f"""
SELECT CASE WHEN profit_total > 0 THEN 'win' ELSE 'loss' END AS outcome, count(*) AS trades,
       {units_to_decimal_sql(rounded_units_sql("sum(sell_shares_date_3 - entry_date)", "count(*)", 1), 1, 10)}
         AS avg_days_held,
       CAST(min(sell_shares_date_3 - entry_date) AS INTEGER) AS min_days_held,
       CAST(max(sell_shares_date_3 - entry_date) AS INTEGER) AS max_days_held
FROM {_CLOSED} WHERE entry_date IS NOT NULL AND sell_shares_date_3 IS NOT NULL GROUP BY 1
"""

OPEN_POSITIONS_SQL = f"""
SELECT trade_id, ticker, entry_date, share_amount,
       CAST(sell_shares_amount_1 + sell_shares_amount_2 + sell_shares_amount_3 AS BIGINT) AS shares_sold,
       CAST(share_amount AS BIGINT) - (sell_shares_amount_1 + sell_shares_amount_2 + sell_shares_amount_3)
         AS shares_remaining,
       purchase_price_total, money_at_risk, profit_total AS realised_profit
FROM {_E} WHERE position_open
"""

OPEN_RISK_BY_TICKER_SQL = f"""
SELECT ticker, count(*) AS open_trades, CAST(sum(purchase_price_total) AS BIGINT) AS purchase_total,
       CAST(sum(money_at_risk) AS BIGINT) AS money_at_risk
FROM ({OPEN_POSITIONS_SQL}) GROUP BY ticker
"""

LOSSES_BEYOND_STOP_SQL = f"""
SELECT trade_id, ticker, sell_datetime, profit_total, money_at_risk, risk_reward_ratio
FROM {_CLOSED} WHERE money_at_risk > 0 AND profit_total < -money_at_risk
"""
