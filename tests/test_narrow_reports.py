"""Reports carry only the columns they name through the choice of versions; that must not change them."""

import pytest

from tradebook import jobs

REPORTS = (
    "position_size", "stop_metrics", "position_status", "cap_groups", "monthly_return", "yearly_return", "win_rate_monthly",
    "win_rate_by_weekday", "win_rate_by_weekday_closed", "price_band_summary", "holdings_at_date", "distinct_holdings_at_date",
    "holdings_over_time", "ticker_performance", "cap_group_performance", "monthly_return_by_cap_group",
    "approx_distinct_tickers_monthly", "win_rate_cumulative", "running_win_counts", "latest_trade_per_day", "win_rate_sma",
    "equity_curve", "max_drawdown", "sector_performance", "sector_monthly_return", "unmatched_tickers",
)


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_the_one_from_the_whole_journal(spark, data_root, monkeypatch, name):
    root = f"{data_root}/sf0.001"
    narrow = getattr(jobs, name)(spark, root)
    monkeypatch.setattr(jobs, "_trades", lambda spark, root, *reads: jobs._journal(spark, root))
    whole = getattr(jobs, name)(spark, root)
    assert narrow.schema == whole.schema
    assert sorted(map(str, narrow.collect())) == sorted(map(str, whole.collect()))


def test_unread_columns_are_not_shuffled(spark, data_root):
    plan = jobs.holdings_at_date(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "ticker" in plan and "portfolio_risk" not in plan
