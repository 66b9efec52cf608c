"""Campaigns and the change log against hand-worked rows and plain Python."""

import datetime as dt
from itertools import groupby

from tradebook import jobs
from tradebook.operators import campaigns
from tradebook.schema import KEPT_COLUMNS


def day(number):
    return dt.date(2021, 3, number)


def test_campaigns_by_hand(spark):
    trades = [("A", day(1), day(3), 10), ("A", day(3), day(5), -4), ("A", day(2), day(3), 1), ("A", day(6), day(6), 7),
              ("A", day(9), day(8), 99), ("A", None, day(8), 99), ("a", day(5), day(6), 2), (None, day(1), day(2), 99)]
    found = campaigns.ticker_campaigns(spark.createDataFrame(
        trades, "ticker string, entry_date date, sell_shares_date_3 date, profit_total long"))
    assert sorted(map(tuple, found.collect())) == [
        ("A", day(1), day(5), 3, 3, 7), ("A", day(6), day(6), 1, 1, 7), ("a", day(5), day(6), 1, 1, 2)]


def test_campaigns_equal_a_walk_through_the_trades(spark, sf001):
    held = sorted((r["ticker"], r["entry_date"], r["sell_shares_date_3"], r["profit_total"])
                  for r in jobs.enriched_journal(spark, sf001).collect()
                  if r["ticker"] is not None and r["entry_date"] and r["sell_shares_date_3"] and r["entry_date"] <= r["sell_shares_date_3"])
    expected = []
    for ticker, start, end, profit in held:
        if expected and expected[-1][0] == ticker and start <= expected[-1][2]:
            last = expected[-1]
            last[2:4], last[4] = [max(last[2], end), last[3] + 1], last[4] + profit
        else:
            expected.append([ticker, start, end, 1, profit])
    found = sorted(jobs.ticker_campaigns(spark, sf001).collect())
    assert [[r["ticker"], r["start_date"], r["end_date"], r["trades"], r["profit"]] for r in found] == expected


def test_changes_lead_from_the_first_version_to_the_journal(spark, odd):
    versions = sorted((r for r in jobs.typed_rows(spark, odd).collect() if r["trade_id"] is not None),
                      key=lambda r: (r["trade_id"], r["exported_at"], r["export_id"], r["row_index"]))
    expected = set()
    for trade_id, rows in groupby(versions, key=lambda r: r["trade_id"]):
        rows = list(rows)
        expected |= {(trade_id, now["export_id"], now["row_index"], name)
                     for old, now in zip(rows, rows[1:]) for name in KEPT_COLUMNS if old[name] != now[name]}
    found = jobs.trade_change_log(spark, odd).collect()
    assert {(r["trade_id"], r["export_id"], r["row_index"], r["field"]) for r in found} == expected and len(found) == len(expected) > 0
