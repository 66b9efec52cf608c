"""Landed JSON payloads, and the shape of the physical plans."""

import datetime as dt
import json
import os


from tradebook import jobs
from tradebook.operators import enrich, ingest
from tradebook.schema import SHEET_EXPORTS_SCHEMA
from tradebook.sources import sheets


def _write(path, payload):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        json.dump(payload, f)


def test_payload_files_become_sheet_rows(spark, tmp_path):
    # made-up exports of a two-trade sheet for the test
    header = ["Trade #", "Month", "Ticker"]
    first = {"range": "'Trade Log'!B1:AJ3", "majorDimension": "ROWS",
             "values": [header, ["1", "", "AAA", 10, "", 44501, 12.5], ["2", None, "BBB"]]}
    second = {"range": "'Trade Log'!B1:AJ2", "majorDimension": "ROWS", "values": [header, ["1", "", "AAA", 20]]}
    root = tmp_path / "landing"
    _write(str(root / "2021/11/01/export-0001.json"), first)
    _write(str(root / "2021/11/02/export-0002.json"), second)
    _write(str(root / "2021/11/03/unlisted.json"), second)
    exports = spark.createDataFrame([
        (1, "k", "r", "ROWS", dt.datetime(2021, 11, 1), dt.datetime(2021, 11, 1, 1), "landing/trade-log/2021/11/01/export-0001.json"),
        (2, "k", "r", "ROWS", dt.datetime(2021, 11, 2), dt.datetime(2021, 11, 2, 1), "landing/trade-log/2021/11/02/export-0002.json"),
    ], SHEET_EXPORTS_SCHEMA)
    rows = sheets.payload_rows(sheets.read_sheet_payloads(spark, str(root)), exports)
    got = {(r.export_id, r.row_index): r.cells for r in rows.collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]
    assert got[(1, 1)] == ["1", "", "AAA", "10", "", "44501", "12.5"]
    assert got[(1, 2)] == ["2", None, "BBB"]
    journal = {r.trade_id: r for r in ingest.typed_journal(exports, rows).collect()}
    assert journal[1].share_amount == 20 and journal[2].ticker == "BBB"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark, sf001):
    for name in ("enriched_journal", "monthly_return", "win_rate_cumulative", "sector_performance"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_enrichment_adds_no_shuffle(spark, sf001):
    journal = jobs.typed_journal(spark, sf001)
    before = _plan(journal).count("Exchange hashpartitioning")
    after = _plan(enrich.enrich(journal)).count("Exchange hashpartitioning")
    assert after == before


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.sector_key_violations(spark, sf001))
    assert "exchange" not in plan.split("ReadSchema:")[1].split("\n")[0]
    exports_scan = [line for line in _plan(jobs.typed_journal(spark, sf001)).splitlines()
                    if "sheet_exports" in line][0]
    assert "landed_at" not in exports_scan and "file_name" not in exports_scan


def test_curve_windows_run_over_daily_rows(spark, sf001):
    plan = _plan(jobs.win_rate_cumulative(spark, sf001))
    window_input = plan.split("Window")[-1]
    assert "HashAggregate" in window_input or "SortAggregate" in window_input or "ObjectHashAggregate" in window_input


def test_distinct_rows_use_one_shuffle_on_the_row_key(spark, sf001):
    plan = _plan(jobs.sheet_scan(spark, sf001))
    assert "hashpartitioning(export_id" in plan


def test_header_filter_reaches_the_scan(spark, sf001):
    scan = [line for line in _plan(jobs.typed_journal(spark, sf001)).splitlines() if "journal_rows" in line][0]
    assert "GreaterThanOrEqual(row_index,1)" in scan
    exports_scan = [line for line in _plan(jobs.journal_as_of(spark, sf001)).splitlines() if "sheet_exports" in line][0]
    assert "LessThanOrEqual(exported_at" in exports_scan
