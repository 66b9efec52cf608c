"""Ready-to-run jobs: each reads the landed tables stored under a folder and returns a report.

Every function takes ``(spark, root)``, where ``root`` holds ``sheet_exports.parquet``,
``journal_rows.parquet``, ``sector_listings.parquet`` and ``payload_pages.parquet``. Nothing is collected to the driver;
each returns a lazy DataFrame whose plan starts at those scans. Jobs that write tables,
exports or views put them in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators import (
    audit,
    campaigns,
    curves,
    enrich,
    exposure,
    history,
    ingest,
    outcomes,
    reconcile,
    reports,
    restore,
    sectors,
)
from tradebook.plans import refresh, upsert
from tradebook.schema import KEPT_COLUMNS, LEGS
from tradebook.session import run_dir
from tradebook.sources import csv, payload_pages, store, views
from tradebook.sources.tables import (
    read_landed,
    read_payload_pages,
    read_sector_listings,
    read_sheet_exports,
    table_path,
)
from tradebook.streaming import ingest as stream_ingest
from tradebook.streaming import reports as stream_reports

# Default dates of the review-backlog and holdings reports.
REVIEW_START = _dt.date(2021, 11, 1)
REVIEW_END = _dt.date(2021, 11, 30)
HOLDINGS_AS_OF = _dt.date(2021, 11, 8)

# Journal columns behind the figures that most reports share.
PROFIT = ("entry_price", *(f"sell_shares_{part}_{leg}" for leg in LEGS for part in ("price", "amount")))
CLOSED_PROFIT = (*PROFIT, "sell_datetime")
RISK = ("entry_price", "initial_stop_loss", "share_amount")
HELD = ("ticker", "entry_date", "sell_shares_date_3")


def _journal(spark: SparkSession, root: str) -> DataFrame:
    exports, rows = read_landed(spark, root)
    return ingest.typed_journal(exports, rows)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich(_journal(spark, root))


def _trades(spark: SparkSession, root: str, *reads: str) -> DataFrame:
    """The journal with the columns a report ``reads``; the others are NULL and never shuffled.

    By default only chart notes are left out, which can be very long.
    """
    without = tuple(name for name in KEPT_COLUMNS if name not in ("trade_id", *reads)) if reads else ("setup_chart",)
    return ingest.typed_journal(*read_landed(spark, root), without=without)


def _metrics(spark: SparkSession, root: str, *reads: str) -> DataFrame:
    return enrich.enrich(_trades(spark, root, *reads))


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    return ingest.sheet_scan(*read_landed(spark, root))


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return sectors.sector_dim(read_sector_listings(spark, table_path(root, "sector_listings")))


def _listed(spark: SparkSession, root: str) -> DataFrame:
    """The sectors of accepted tickers, without surrogate ids."""
    return sectors.accepted_listings(read_sector_listings(spark, table_path(root, "sector_listings")))


def _parsed_pages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All payload pages, parsed once and stored; those that cannot be read are quarantined beside them."""
    base = run_dir(spark, name)
    payload_pages.parsed_pages(read_payload_pages(spark, table_path(root, "payload_pages"))).write.parquet(f"{base}/pages")
    parsed = spark.read.parquet(f"{base}/pages")
    payload_pages.unreadable_pages(parsed).write.parquet(f"{base}/quarantine")
    return parsed


# Ingestion


def sheet_scan(spark: SparkSession, root: str) -> DataFrame:
    return _scanned(spark, root)


def bind_columns(spark: SparkSession, root: str) -> DataFrame:
    return ingest.bind_columns(_scanned(spark, root))


def prune_columns(spark: SparkSession, root: str) -> DataFrame:
    return ingest.prune_columns(ingest.bind_columns(_scanned(spark, root)))


def typed_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.typed_rows(_scanned(spark, root))


def typed_journal(spark: SparkSession, root: str) -> DataFrame:
    return _journal(spark, root)


def row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest.row_quarantine(ingest.data_rows(*read_landed(spark, root), distinct=False))


def trade_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.trade_id_conflicts(_scanned(spark, root))


def cell_profile(spark: SparkSession, root: str) -> DataFrame:
    return ingest.cell_profile(_scanned(spark, root))


def payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """The sheet rows of the kept payload files."""
    exports, _ = read_landed(spark, root)
    return payload_pages.page_sheet_rows(_parsed_pages(spark, root, "payload_scan"), exports)


# Per-trade metrics


def enriched_journal(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def position_size(spark: SparkSession, root: str) -> DataFrame:
    return enrich.position_size(_trades(spark, root, *RISK))


def stop_metrics(spark: SparkSession, root: str) -> DataFrame:
    return enrich.stop_metrics(_trades(spark, root, *RISK, "adr_percent"))


def position_status(spark: SparkSession, root: str) -> DataFrame:
    return enrich.position_status(_trades(spark, root, "sell_datetime"))


def cap_groups(spark: SparkSession, root: str) -> DataFrame:
    return enrich.cap_groups(_trades(spark, root, "market_cap"))


def leg_profits(spark: SparkSession, root: str) -> DataFrame:
    return enrich.leg_profits(_trades(spark, root))


def trade_returns(spark: SparkSession, root: str) -> DataFrame:
    return enrich.trade_returns(_metrics(spark, root))


def calendar_keys(spark: SparkSession, root: str) -> DataFrame:
    return enrich.calendar_keys(_trades(spark, root))


def closed_trades(spark: SparkSession, root: str) -> DataFrame:
    return enrich.closed(_enriched(spark, root))


def missing_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_reviews(_enriched(spark, root), REVIEW_START, REVIEW_END)


# Reports


def monthly_return(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_return(_metrics(spark, root, *CLOSED_PROFIT))


def win_rate_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.win_rate_by_weekday(_metrics(spark, root, *CLOSED_PROFIT, "entry_date"))


def win_rate_by_weekday_closed(spark: SparkSession, root: str) -> DataFrame:
    return reports.win_rate_by_weekday(_metrics(spark, root, *CLOSED_PROFIT, "entry_date"), closed_only=True)


def price_band_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_band_summary(_metrics(spark, root, *PROFIT, *RISK))


def holdings_at_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.holdings_at(_trades(spark, root, *HELD), HOLDINGS_AS_OF)


def distinct_holdings_at_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_holdings_at(_trades(spark, root, *HELD), HOLDINGS_AS_OF)


def group_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.group_totals(_metrics(spark, root))


def first_trade_per_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_trade_per_group(_metrics(spark, root))


def missing_reviews_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_reviews_by_month(_metrics(spark, root))


def ticker_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.ticker_performance(_metrics(spark, root, *CLOSED_PROFIT, *RISK, "ticker"))


def cap_group_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.cap_group_performance(_metrics(spark, root, *CLOSED_PROFIT, "market_cap"))


def setup_rating_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.setup_rating_performance(_metrics(spark, root))


def yearly_return(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_return(_metrics(spark, root, *CLOSED_PROFIT))


def win_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.win_rate_monthly(_metrics(spark, root, *CLOSED_PROFIT))


def monthly_return_by_cap_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_return_by_cap_group(_metrics(spark, root, *CLOSED_PROFIT, "market_cap"))


def realised_profit_by_leg_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.realised_profit_by_leg_month(_metrics(spark, root))


def risk_reward_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_reward_quantiles(_metrics(spark, root))


def approx_distinct_tickers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_tickers_monthly(_trades(spark, root, "ticker", "entry_date"))


def holding_period_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.holding_period_summary(_metrics(spark, root))


def open_positions(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_positions(_metrics(spark, root))


def open_risk_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_risk_by_ticker(_metrics(spark, root))


def losses_beyond_stop(spark: SparkSession, root: str) -> DataFrame:
    return reports.losses_beyond_stop(_metrics(spark, root))


# Curves


def win_rate_cumulative(spark: SparkSession, root: str) -> DataFrame:
    return curves.win_rate_cumulative(_metrics(spark, root, *CLOSED_PROFIT, "sell_shares_date_3"))


def running_win_counts(spark: SparkSession, root: str) -> DataFrame:
    return curves.running_win_counts(_metrics(spark, root, *CLOSED_PROFIT, "sell_shares_date_3"))


def latest_trade_per_day(spark: SparkSession, root: str) -> DataFrame:
    return curves.latest_trade_per_day(_metrics(spark, root, *CLOSED_PROFIT, "sell_shares_date_3"))


def win_rate_sma(spark: SparkSession, root: str) -> DataFrame:
    return curves.win_rate_sma(_metrics(spark, root, *CLOSED_PROFIT, "sell_shares_date_3"))


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return curves.equity_curve(_metrics(spark, root, *CLOSED_PROFIT, "sell_shares_date_3"))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return curves.max_drawdown(_metrics(spark, root, *CLOSED_PROFIT, "sell_shares_date_3"))


def win_loss_streaks(spark: SparkSession, root: str) -> DataFrame:
    return curves.win_loss_streaks(_metrics(spark, root))


def holdings_over_time(spark: SparkSession, root: str) -> DataFrame:
    return curves.holdings_over_time(_trades(spark, root, *HELD))


def ticker_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.ticker_campaigns(_metrics(spark, root))


# Sectors


def sector_dim(spark: SparkSession, root: str) -> DataFrame:
    """Builds the validated dimension and stores it (created only if absent)."""
    return sectors.save_dim(_dim(spark, root), f"{run_dir(spark, 'sector_dim')}/stock_sectors")


def sector_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return sectors.sector_key_violations(read_sector_listings(spark, table_path(root, "sector_listings")))


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    return sectors.sector_performance(_metrics(spark, root, *CLOSED_PROFIT, "ticker"), _listed(spark, root))


def sector_monthly_return(spark: SparkSession, root: str) -> DataFrame:
    return sectors.sector_monthly_return(_metrics(spark, root, *CLOSED_PROFIT, "ticker"), _listed(spark, root))


def unmatched_tickers(spark: SparkSession, root: str) -> DataFrame:
    return sectors.unmatched_tickers(_trades(spark, root, "ticker"), _listed(spark, root))


# Audits and history


def export_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.export_audit(*read_landed(spark, root))


def late_exports(spark: SparkSession, root: str) -> DataFrame:
    exports, _ = read_landed(spark, root)
    return audit.late_exports(exports)


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_payloads(*read_landed(spark, root))


def trade_version_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.trade_version_history(ingest.typed_rows(_scanned(spark, root)))


def journal_as_of(spark: SparkSession, root: str) -> DataFrame:
    return history.journal_as_of(*read_landed(spark, root))


def journal_changes_since(spark: SparkSession, root: str) -> DataFrame:
    return history.journal_changes_since(*read_landed(spark, root))


def trade_change_log(spark: SparkSession, root: str) -> DataFrame:
    return history.trade_change_log(ingest.typed_rows(_scanned(spark, root)))


def payload_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How the kept payload file of each export compares with its unpacked rows."""
    return reconcile.payload_reconciliation(_parsed_pages(spark, root, "payload_reconciliation"), *read_landed(spark, root))


def monthly_return_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a month's reported profit."""
    return history.monthly_return_revisions(*read_landed(spark, root))


def portfolio_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Capital in positions on every day."""
    return exposure.portfolio_exposure(_trades(spark, root))


def ticker_repairs(spark: SparkSession, root: str) -> DataFrame:
    """The listed ticker that each unlisted journal ticker may have meant."""
    return sectors.ticker_repairs(_trades(spark, root), read_sector_listings(spark, table_path(root, "sector_listings")))


def outcome_factors(spark: SparkSession, root: str) -> DataFrame:
    """How facts known at entry go along with results."""
    return outcomes.outcome_factors(_metrics(spark, root))


def optimal_risk_fraction(spark: SparkSession, root: str) -> DataFrame:
    """The share of capital to risk for each setup rating."""
    return outcomes.optimal_risk_fraction(_metrics(spark, root))


def drawdown_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Losing stretches to expect over the next 250 trades."""
    return outcomes.drawdown_forecast(_metrics(spark, root))


def lost_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades that every report misses for want of a usable id."""
    return restore.lost_trades(ingest.data_rows(*read_landed(spark, root), distinct=False))


def sheet_restore(spark: SparkSession, root: str) -> DataFrame:
    """Writes the restored sheet as JSON payload pages and reads them back."""
    pages = f"{run_dir(spark, 'sheet_restore')}/pages"
    restore.payload_pages(restore.restored_sheet(*read_landed(spark, root)), "restored.json").write.parquet(pages)
    parsed = payload_pages.parsed_pages(read_payload_pages(spark, pages), distinct=False)
    return (parsed.select("first_row", F.posexplode("rows").alias("place", "cells"))
            .select((F.col("first_row") + F.col("place")).alias("row_index"), "cells"))


# Stored table, exports and views


def _refreshed(spark: SparkSession, root: str, name: str) -> refresh.RefreshResult:
    base = run_dir(spark, name)
    exports, rows = read_landed(spark, root)
    return refresh.full_refresh(spark, exports, rows, f"{base}/journal", f"{base}/exports")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the stored journal, its exports and views; returns the stored table."""
    return _refreshed(spark, root, "full_refresh").journal


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored journal table read back by name, every column."""
    result = _refreshed(spark, root, "table_scan")
    return store.read_journal(spark, result.table_dir)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The journal written as a semicolon export and read back as text."""
    path = csv.write_csv(_journal(spark, root), f"{run_dir(spark, 'csv_export')}/journal")
    return csv.read_csv_text(spark, path, list(KEPT_COLUMNS))


_CURVE_COLUMNS = ("trade_id", "sell_shares_date_3", "sell_datetime", "trades_won", "trades_total",
                  "win_rate_10_sma", "win_rate_cumulative", "row_num_in_window")


def sorted_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the enriched journal, monthly return and curve exports sorted by their first
    column; returns the curve read back in part-file order with its position."""
    base = run_dir(spark, "sorted_export")
    _journal(spark, root).write.parquet(f"{base}/stored")
    enriched = enrich.enrich(spark.read.parquet(f"{base}/stored"))
    csv.export_sorted(enriched, f"{base}/enriched_journal")
    csv.export_sorted(reports.monthly_return(enriched), f"{base}/monthly_return")
    curve = curves.win_rate_cumulative(enriched)
    types = {f.name: f.dataType for f in curve.schema.fields}
    path = csv.export_sorted(curve, f"{base}/win_rate_cumulative")
    back = csv.read_in_file_order(spark, path, list(_CURVE_COLUMNS))
    return back.select("row_pos", *[F.col(c).cast(types[c]).alias(c) for c in _CURVE_COLUMNS])


def view_query(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes, publishes the five views and queries the monthly report view."""
    _refreshed(spark, root, "view_query")
    return spark.sql(f"SELECT * FROM {views.MONTHLY_VIEW}")


def view_drop(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the views, drops the enriched journal view and queries the curve view."""
    _refreshed(spark, root, "view_drop")
    views.drop_view(spark, views.ENRICHED_VIEW)
    return spark.sql(f"SELECT * FROM {views.CURVE_VIEW}")


# Sheet rows that a micro-batch of a ready-made load merges, on average, and the batches a load takes if it can.
BATCH_ROWS = 20_000_000
BATCHES = 4


def _per_batch(parts: int, rows: int) -> int:
    """How many of the ``parts`` that hold ``rows`` go into one batch. A small load is cut too, so that
    later batches merge into stored trades."""
    return max(1, min(parts * BATCH_ROWS // max(1, rows), -(-parts // BATCHES)))


def journal_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges every landed export into a stored journal in landing-order batches that double in size."""
    base = run_dir(spark, "journal_upsert")
    exports, rows = read_landed(spark, root)
    first = -(-exports.count() // ((1 << BATCHES) - 1))
    result = upsert.journal_upsert(spark, exports, rows, f"{base}/journal", max(1, first), f"{base}/staging", growing=True)
    return result.journal


def _stream(spark: SparkSession, root: str, base: str, hooks=None) -> DataFrame:
    # A file stream needs a pattern or a folder; this pattern finds the table stored as either.
    landed = read_landed(spark, root)[1]
    rows = stream_ingest.read_rows_stream(spark, table_path(root, "journal_rows")[:-1] + "[t]",
                                          max_files_per_trigger=_per_batch(len(landed.inputFiles()), landed.count()))
    buckets = store.buckets_for(landed)
    return stream_ingest.ingest_available(
        rows, lambda: read_sheet_exports(spark, table_path(root, "sheet_exports")), f"{base}/journal",
        f"{base}/checkpoint", hooks, buckets)


def streaming_journal_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed rows into the stored journal; returns the journal after the stream."""
    return _stream(spark, root, run_dir(spark, "streaming_journal_ingest"))


def streaming_monthly_return(spark: SparkSession, root: str) -> DataFrame:
    """The monthly closed-profit table maintained from the stream."""
    base = run_dir(spark, "streaming_monthly_return")
    report = stream_reports.MonthlyReturnMaintainer(f"{base}/report")
    _stream(spark, root, base, [report])
    return report.result(spark)


def streaming_win_rate_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """The win-rate curve maintained from the stream."""
    base = run_dir(spark, "streaming_win_rate_cumulative")
    report = stream_reports.WinRateCurveMaintainer(f"{base}/report")
    _stream(spark, root, base, [report])
    return report.result(spark)
