"""Every report compared with its DuckDB reference SQL over the odd tables (nulls, repeated
rows, repeated keys), and the core journal at sf0.01."""

import importlib

import oracle
import pytest

from tradebook import jobs

MODULES = ["ingest", "enrich", "reports", "curves", "sectors", "audit", "history"]

BATCH = [
    "sheet_scan", "bind_columns", "prune_columns", "typed_rows", "typed_journal", "row_quarantine",
    "trade_id_conflicts", "enriched_journal", "position_size", "stop_metrics", "position_status", "cap_groups",
    "leg_profits", "trade_returns", "calendar_keys", "closed_trades", "monthly_return",
    "win_rate_by_weekday", "win_rate_by_weekday_closed",
    "distinct_holdings_at_date", "group_totals", "first_trade_per_group", "missing_reviews_by_month",
    "ticker_performance", "cap_group_performance", "setup_rating_performance", "yearly_return",
    "win_rate_monthly", "monthly_return_by_cap_group", "realised_profit_by_leg_month", "holding_period_summary",
    "open_positions", "open_risk_by_ticker", "losses_beyond_stop", "win_rate_cumulative", "running_win_counts",
    "latest_trade_per_day", "win_rate_sma", "equity_curve", "max_drawdown", "win_loss_streaks",
    "holdings_over_time", "sector_dim", "sector_key_violations", "sector_performance", "unmatched_tickers",
    "sector_monthly_return", "export_audit", "late_exports", "duplicate_payloads", "trade_version_history", "journal_as_of",
    "journal_changes_since",
]


def reference_sql(name: str) -> str:
    const = name.upper() + "_SQL"
    for mod in MODULES:
        module = importlib.import_module(f"tradebook.operators.{mod}")
        if hasattr(module, const):
            return getattr(module, const)
    raise LookupError(name)


@pytest.fixture(scope="module")
def odd_con(odd):
    return oracle.connect(odd)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql_on_odd_tables(spark, odd, odd_con, name):
    oracle.assert_matches_sql(getattr(jobs, name)(spark, odd), odd_con, reference_sql(name))


@pytest.mark.parametrize("name", ["typed_journal", "enriched_journal", "win_rate_cumulative", "monthly_return"])
def test_matches_reference_sql_at_sf001(spark, sf001, name):
    oracle.assert_matches_sql(getattr(jobs, name)(spark, sf001), oracle.connect(sf001), reference_sql(name))
