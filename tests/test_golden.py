"""Enrichment and reports on the hand-made 15-trade journal."""

import datetime as dt
from decimal import Decimal as D

import golden
import pytest

from tradebook.operators import enrich, reports
from tradebook.schema import ENRICHED_COLUMNS


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich.enrich(golden.journal(spark)).cache()


def test_enriched_columns_and_values(enriched):
    assert enriched.columns == list(ENRICHED_COLUMNS)
    types = dict(enriched.dtypes)
    assert types["stop_loss_distance"] == "decimal(18,3)" and types["sl_dist_adr_ratio"] == "decimal(18,2)"
    assert types["profit_total"] == "bigint" and types["risk_reward_ratio"] == "double"
    got = {r.trade_id: r for r in enriched.collect()}
    for tid, (is_open, purchase, dist, ratio, cap, p1, p2, p3, risk, total, rr) in golden.ENRICHED.items():
        r = got[tid]
        assert r.position_open is is_open, tid
        assert (r.purchase_price_total, r.partial_profit_1, r.partial_profit_2, r.partial_profit_3) == (purchase, p1, p2, p3), tid
        assert r.stop_loss_distance == D(dist) and r.sl_dist_adr_ratio == D(ratio), tid
        assert r.cap_group == cap and r.money_at_risk == risk and r.profit_total == total, tid
        assert r.risk_reward_ratio == pytest.approx(rr, abs=1e-12), tid


def test_zero_filled_legs_keep_original_profit(enriched):
    r = enriched.where("trade_id = 7").first()
    # The first leg has an amount but no price: it is zero-filled for display and earns nothing.
    assert r.sell_shares_price_1 == D("0.0000") and r.sell_shares_amount_1 == 10 and r.partial_profit_1 == 0


def test_monthly_return(enriched):
    rows = reports.monthly_return(enriched).collect()
    assert [(r.month_of_date, r.sum_profit_per_month) for r in rows] == golden.MONTHLY


@pytest.mark.parametrize("closed_only", [False, True])
def test_win_rate_by_weekday(enriched, closed_only):
    rows = reports.win_rate_by_weekday(enriched, closed_only=closed_only).collect()
    expected = {k: v[1 if closed_only else 0] for k, v in golden.WEEKDAY.items()}
    expected = {k: v for k, v in expected.items() if v is not None}
    got = {r.day_of_week_num: (r.trades_won, r.trades_total, str(r.win_rate_by_entry_day)) for r in rows}
    assert got == expected
    names = {r.day_of_week_num: r.day_of_week for r in rows}
    assert names[1] == "Monday"
    assert [r.day_of_week_num for r in rows] == sorted(expected)


def test_price_bands(enriched):
    got = {r.stock_price_group: (r.count_trades, r.sum_profits_in_dollar, str(r.avg_risk_reward_ratio))
           for r in reports.price_band_summary(enriched).collect()}
    assert got == golden.PRICE_BANDS


def test_missing_reviews_and_holdings(spark, enriched):
    ids = sorted(r.trade_id for r in reports.missing_reviews(enriched, "2021-11-01", "2021-11-30").collect())
    assert ids == golden.MISSING_REVIEWS_NOV
    held = reports.holdings_at(golden.journal(spark), dt.date(2021, 11, 8)).first().tickers_at_date
    assert held == golden.HOLDINGS_2021_11_08


def test_zero_divisors_give_null(spark):
    rows = [r for r in golden.journal_rows() if r[0] == 9]
    row = list(rows[0])
    zero_stop, zero_adr, zero_risk = list(row), list(row), list(row)
    zero_stop[0], zero_stop[5] = 101, D("0.0000")
    zero_adr[0], zero_adr[6] = 102, D("0.0000")
    zero_risk[0], zero_risk[5] = 103, D("20.0000")
    df = spark.createDataFrame([tuple(zero_stop), tuple(zero_adr), tuple(zero_risk)], golden.journal(spark).schema)
    got = {r.trade_id: r for r in enrich.enrich(df).collect()}
    assert got[101].stop_loss_distance is None and got[101].sl_dist_adr_ratio is None
    assert got[102].stop_loss_distance == D("0.250") and got[102].sl_dist_adr_ratio is None
    assert got[103].money_at_risk == 0 and got[103].risk_reward_ratio is None
