"""Restored sheets, revisions, exposure, ticker repairs and outcomes against plain Python, on made-up
trades and on the landed tables with odd rows."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import oracle
import pytest
from pyspark.sql import functions as F

from tradebook import jobs
from tradebook.operators import enrich, ingest, outcomes, restore, sectors
from tradebook.schema import TYPED_SCHEMA
from tradebook.sources.tables import read_landed

DAY = dt.date(2021, 3, 1)
OPEN = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def trades(spark):
    """Three hundred invented trades with NULLs, open ones, ties and one heavy ticker."""
    rng = random.Random(12)
    rows = []
    for i in range(300):
        entry = DAY + dt.timedelta(days=rng.randrange(40))
        legs = [(rng.choice([None, Decimal(rng.randrange(5, 30))]), rng.choice([None, rng.randrange(0, 60)]),
                 rng.choice([None, entry + dt.timedelta(days=rng.randrange(-2, 15))])) for _ in range(3)]
        closed = rng.choice([OPEN, None, *[dt.datetime.combine(entry, dt.time(12)) + dt.timedelta(days=rng.randrange(-1, 20))] * 6])
        rows.append((i, rng.choice(["AAA"] * 5 + ["BBB", "", None, "aaa"]), rng.choice([None, 0, *range(10, 100, 7)]), rng.choice([entry] * 9 + [None]),
                     Decimal(rng.randrange(5, 30)), Decimal(rng.randrange(4, 12)), rng.choice([None, Decimal("0.05"), Decimal("0.07")]),
                     Decimal(rng.randrange(1, 9)), None, *[v for leg in legs for v in leg], "yes", rng.choice(["A", "B", "a", "", None]), None, closed))
    return spark.createDataFrame(rows, TYPED_SCHEMA).repartition(6).persist()


def dollars(value):
    return int(Decimal(value).quantize(Decimal(1), ROUND_HALF_UP))


def test_restored_sheet_gives_the_journal_again(spark, data_root):
    root = f"{data_root}/odd"
    exports, rows = read_landed(spark, root)
    sheet = jobs.sheet_restore(spark, root)
    found = [r["row_index"] for r in sheet.select("row_index").collect()]
    assert sorted(found) == list(range(len(found)))
    assert oracle.rows_of(sheet) == oracle.rows_of(restore.restored_sheet(exports, rows))
    alone = sheet.select(F.lit(1).cast("long").alias("export_id"), F.col("row_index").cast("int"), "cells")
    one = exports.limit(1).withColumn("export_id", F.lit(1).cast("long"))
    assert oracle.rows_of(ingest.typed_journal(one, alone)) == oracle.rows_of(ingest.typed_journal(exports, rows))


def test_restoring_sorts_ids_without_their_cells(spark, data_root):
    plan = restore.restored_sheet(*read_landed(spark, f"{data_root}/odd"))._jdf.queryExecution().executedPlan().toString()
    stored = [line for line in plan.splitlines() if "Scan ExistingRDD" in line]
    assert stored and not any("cells" in line for line in stored)


def test_lost_trades(spark):
    """Trade X is only in rows without an id, Y also has one, Z cannot be recognised."""
    def row(trade_id, ticker, day, price, closed="0"):
        return [trade_id, None, ticker, "10", None, day, price, *[None] * 7, "12", "10", None, day, *[None] * 16, closed]

    at = dt.datetime(2021, 1, 1)
    exports = spark.createDataFrame([(1, at + dt.timedelta(days=1)), (2, at)], "export_id long, exported_at timestamp_ntz")
    made = [(1, 1, row("#REF!", "X", "44000", "10", "44001.5")), (1, 1, row("#REF!", "X", "44000", "10", "44001.5")), (2, 5, row("", "X", "44000", "10.0")),
            (1, 2, row("", "Y", "44000", "10")), (2, 2, row("7", "Y", "44000", "10")), (1, 3, row("", "Z", "", "10")), (1, 4, row("", "x", "44000", "10")), (1, 5, [])]
    rows = spark.createDataFrame(made, "export_id long, row_index int, cells array<string>")
    found = restore.lost_trades(ingest.data_rows(exports, rows, distinct=False)).orderBy("ticker").collect()
    assert [(r.ticker, r.rows, r.export_id, r.row_index, r.position_open, r.profit_total) for r in found] == [
        ("X", 2, 1, 1, False, 20), ("x", 1, 1, 4, True, 20)]


def test_ticker_repairs(spark):
    listed = ["ABC", "ABD", "WXYZ", " qrs", "qrs", "MN", "", None, "ÄÖÜ", "WXYZ", " ", "TT"]
    listings = spark.createDataFrame([(t,) for t in listed], "ticker string")
    used = ["abc", "AB", "WXZY", "WXY", "QRS", "NM", "ZZZZ", " ", None, "ÄÖ", "TT", "XWXYZ", "ACB", "äÖÜ", "T\n"]
    journal = spark.createDataFrame([(t,) for t in [*used, "abc"]], "ticker string")
    found = {r[0]: tuple(r)[1:] for r in sectors.ticker_repairs(journal, listings).collect()}
    assert found == {
        "abc": (2, 0, 1, "ABC"), "AB": (1, 1, 2, None), "WXZY": (1, 1, 1, "WXYZ"), "WXY": (1, 1, 1, "WXYZ"), "QRS": (1, 0, 1, " qrs"),
        "NM": (1, 1, 1, "MN"), "ZZZZ": (1, None, 0, None), " ": (1, None, 0, None), "ÄÖ": (1, 1, 1, "ÄÖÜ"), "XWXYZ": (1, 1, 1, "WXYZ"),
        "ACB": (1, 1, 1, "ABC"), "äÖÜ": (1, 1, 1, "ÄÖÜ"), "T\n": (1, 1, 1, "TT")}


def ranks(values):
    ordered = sorted(values)
    return [ordered.index(v) + (ordered.count(v) + 1) / 2 for v in values]


def test_outcome_factors(trades):
    enriched = enrich.enrich(trades)
    rows = [r for r in enriched.collect() if not r.position_open and (r.money_at_risk or 0) > 0]
    found = {r.factor: r for r in outcomes.outcome_factors(enriched).collect()}
    assert set(found) == set(outcomes.FACTORS)
    for factor, row in found.items():
        pairs = [(float(r[factor]), r.risk_reward_ratio) for r in rows if r[factor] is not None]
        assert row.trades == len(pairs)
        if len({x for x, _ in pairs}) > 1:
            x, y = map(ranks, zip(*pairs))
            assert row.rank_correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
        else:
            assert row.rank_correlation is None


def test_optimal_risk_fraction(trades):
    enriched = enrich.enrich(trades)
    ratios = {}
    for r in enriched.collect():
        if not r.position_open and (r.money_at_risk or 0) > 0:
            ratios.setdefault(r.setup_rating, []).append(r.risk_reward_ratio)
    found = {r.setup_rating: r for r in outcomes.optimal_risk_fraction(enriched).collect()}
    assert set(found) == set(ratios)
    for rating, values in ratios.items():
        best = max((sum(math.log1p(f * v) for v in values) / len(values), -f) for f in np.linspace(0, 1, 4001) if 1 + f * min(values) > 0)
        row = found[rating]
        assert row.trades == len(values) and row.risk_fraction == pytest.approx(-best[1], abs=6e-4)
        assert best[0] - 1e-12 <= row.growth_per_trade <= best[0] + 1e-5


def test_risk_fraction_at_its_ends(spark):
    rows = [("up", 0.5), ("up", 0.0), ("down", -0.5), ("down", 0.5), ("flat", 0.0), ("most", -1.0), ("most", 3.0), (None, -0.1), (None, 5.0)]
    enriched = spark.createDataFrame(rows, "setup_rating string, risk_reward_ratio double").withColumns(
        {"position_open": F.lit(False), "money_at_risk": F.lit(10)})
    found = {r.setup_rating: r.risk_fraction for r in outcomes.optimal_risk_fraction(enriched).collect()}
    assert found == {"up": 1.0, "down": 0.0, "flat": 0.0, "most": pytest.approx(1 / 3), None: 1.0}


def test_drawdown_forecast(spark):
    profits = [-30, -30, -10, 0, 0, 5, 20, 60]
    enriched = spark.createDataFrame([(p, False) for p in profits] + [(-9999, True)], "profit_total long, position_open boolean")
    found = outcomes.drawdown_forecast(enriched, trades=40).orderBy("probability").collect()
    drawn = np.random.default_rng(3).choice(profits, (200_000, 40)).cumsum(axis=1)
    falls = np.sort((np.maximum.accumulate(np.maximum(drawn, 0), axis=1) - drawn).max(axis=1))
    assert [str(r.probability) for r in found] == ["0.50", "0.75", "0.90", "0.95"]
    for r in found:
        p = float(r.probability)
        assert np.searchsorted(falls, r.max_drawdown) / len(falls) <= p + 0.012
        assert np.searchsorted(falls, r.max_drawdown, "right") / len(falls) >= p - 0.012
    assert outcomes.drawdown_forecast(enriched.where("position_open")).count() == 0
