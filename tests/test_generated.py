"""Reports over generated landed tables full of awkward cells, compared with reference SQL."""

import datetime as dt
import random

import oracle
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tradebook import jobs
from tradebook.schema import RAW_COLUMNS

# All values below are made up for the test.
JUNK = ["", "", "", None, "n/a", "#N/A", "#REF!", " ", "abc", "1,5", "--1", "tbd"]


def _number(rnd: random.Random) -> str | None:
    kind = rnd.random()
    if kind < 0.15:
        return rnd.choice(JUNK)
    if kind < 0.25:
        return rnd.choice(["1e3", "1.5E-2", "-2.5e1", "+7", ".5", "5.", " 12 ", "9999.99995", "10000",
                           "0.00005", "-0.00005", "38.360000000003", "2147483648", "-0", "00012",
                           "123456789012", "1.00005", "-1.00005", "2.5", "-2.5"])
    whole = rnd.randint(-50, 400) if rnd.random() < 0.1 else rnd.randint(0, 400)
    places = rnd.choice([0, 0, 1, 2, 4, 6, 12])
    frac = "".join(rnd.choice("0123456789") for _ in range(places))
    return f"{whole}.{frac}" if places else str(whole)


def _serial(rnd: random.Random, base: int) -> str | None:
    kind = rnd.random()
    if kind < 0.15:
        return rnd.choice(JUNK)
    if kind < 0.2:
        return rnd.choice(["20190412", "-5", "0", "2958465", "2958466", "-693593", "-693594", "44000.9"])
    return str(base + rnd.randint(0, 40))


def _closing(rnd: random.Random, base: int) -> str | None:
    kind = rnd.random()
    if kind < 0.3:
        return rnd.choice(["", "0", "-1", "#N/A", None, "0.0", "tbd", " 44000.5", "44000.5 ", "1e4", "99999999", "00"])
    return f"{base + rnd.randint(0, 60)}.{rnd.randint(0, 10**12):012d}"


def _row(rnd: random.Random, trade_id: str | None) -> list:
    base = rnd.randint(42000, 45000)
    cells = [None] * len(RAW_COLUMNS)
    for i, name in enumerate(RAW_COLUMNS):
        if name == "trade_id":
            cells[i] = trade_id
        elif name in ("ticker", "setup_rating", "setup_chart"):
            cells[i] = rnd.choice(["AAA", "aaa", "AAA ", "", None, "BBB", "★★★", "café"])
        elif name == "trello_trade_review":
            cells[i] = rnd.choice(["yes", "no", "", "Yes", "YES ", "no ", None])
        elif "date" in name:
            cells[i] = _serial(rnd, base)
        elif name == "sell_datetime":
            cells[i] = _closing(rnd, base)
        elif name.startswith("_"):
            cells[i] = rnd.choice(["7.7%", "", "Mid", None])
        else:
            cells[i] = _number(rnd)
    cut = rnd.random()
    if cut < 0.2:
        cells = cells[: rnd.randint(0, len(cells))]
    elif cut < 0.25:
        cells = cells + ["extra"]
    return cells


@pytest.fixture(scope="module")
def generated(tmp_path_factory):
    rnd = random.Random(20210611)
    root = tmp_path_factory.mktemp("generated")
    start = dt.datetime(2021, 1, 1)
    exports, rows = [], []
    for e in range(1, 41):
        at = start + dt.timedelta(days=rnd.randint(0, 30), hours=rnd.choice([0, 0, 5]))  # tied times
        exports.append((e, "key", "range", "ROWS", at, at + dt.timedelta(days=rnd.choice([0, 0, 3, 40])), f"f{e}"))
        rows.append((e, 0, list(RAW_COLUMNS)))
        for r in range(1, rnd.randint(5, 60)):
            tid = rnd.choice([str(rnd.randint(1, 150))] * 8 + [f"{rnd.randint(1, 150)}.0", "", "#REF!", None, " 9", "1e2"])
            rows.append((e, r, _row(rnd, tid)))
            if rnd.random() < 0.03:
                rows.append(rows[-1])  # a landing retry
    rows.append((41, 1, ["1", "x"]))  # a row of an unlisted export
    ex_schema = pa.schema([("export_id", pa.int64()), ("spreadsheet_key", pa.string()), ("sheet_range", pa.string()),
                           ("major_dimension", pa.string()), ("exported_at", pa.timestamp("us")),
                           ("landed_at", pa.timestamp("us")), ("file_name", pa.string())])
    pq.write_table(pa.Table.from_pylist([dict(zip(ex_schema.names, e)) for e in exports], ex_schema),
                   str(root / "sheet_exports.parquet"))
    row_schema = pa.schema([("export_id", pa.int64()), ("row_index", pa.int32()), ("cells", pa.list_(pa.string()))])
    pq.write_table(pa.Table.from_pylist([dict(zip(row_schema.names, r)) for r in rows], row_schema),
                   str(root / "journal_rows.parquet"))
    listings = pa.schema([("ticker", pa.string()), ("sector", pa.string()), ("industry", pa.string()),
                          ("exchange", pa.string()), ("updated_at", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist([
        {"ticker": "AAA", "sector": "Tech", "industry": "Soft", "exchange": "X", "updated_at": start},
        {"ticker": "BBB", "sector": None, "industry": "Soft", "exchange": "X", "updated_at": start},
        {"ticker": "aaa", "sector": "Tech", "industry": "Hard", "exchange": "X", "updated_at": start},
        {"ticker": "aaa", "sector": "Energy", "industry": "Oil", "exchange": "X", "updated_at": start},
    ], listings), str(root / "sector_listings.parquet"))
    return str(root)


NAMES = ["typed_rows", "typed_journal", "row_quarantine", "trade_id_conflicts", "enriched_journal",
         "monthly_return", "win_rate_by_weekday", "win_rate_by_weekday_closed",
         "win_rate_cumulative", "holdings_over_time", "first_trade_per_group", "ticker_performance",
         "setup_rating_performance", "realised_profit_by_leg_month", "holding_period_summary", "max_drawdown",
         "win_loss_streaks", "export_audit", "late_exports", "duplicate_payloads", "trade_version_history",
         "journal_changes_since", "sector_dim", "sector_key_violations", "sector_performance", "sector_monthly_return", "unmatched_tickers",
         "open_positions", "group_totals", "journal_as_of",
         "win_rate_sma", "equity_curve", "latest_trade_per_day", "running_win_counts", "cap_group_performance",
         "yearly_return", "losses_beyond_stop", "open_risk_by_ticker", "monthly_return_by_cap_group"]


@pytest.mark.parametrize("name", NAMES)
def test_generated_tables_match_reference_sql(spark, generated, name):
    from test_oracles import reference_sql

    oracle.assert_matches_sql(getattr(jobs, name)(spark, generated), oracle.connect(generated), reference_sql(name))
