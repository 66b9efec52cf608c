"""A hand-made journal of 15 trades in 2021 with expected report values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tradebook.schema import TYPED_SCHEMA

OPEN = dt.datetime(1970, 1, 1)
NO_LEG = (None, None, None)


def _d(month: int, day: int) -> dt.date:
    return dt.date(2021, month, day)


def _t(month: int, day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2021, month, day, hour, minute)


def _leg(price, amount, month=None, day=None):
    return (None if price is None else D(str(price)), amount, None if month is None else _d(month, day))


# id, ticker, shares, entry date, entry, stop, adr, cap, leg1, leg2, leg3, sell_datetime, review
TRADES = [
    (1, "AAA", 100, _d(10, 25), 10, 9.5, 0.05, 0.3, _leg(11, 30, 10, 26), _leg(12, 30, 10, 27), _leg(13, 40, 10, 28), _t(10, 28, 15), "yes"),
    (2, "BBB", 50, _d(10, 26), 20, 19, 0.04, 2, _leg(22, 10, 10, 29), NO_LEG, NO_LEG, OPEN, "no"),
    (3, "CCC", 10, _d(10, 26), 9.99, 9, 0.08, 0.2999, NO_LEG, NO_LEG, _leg(9, 10, 10, 29), _t(10, 29, 12), "yes"),
    (4, "DDD", 20, _d(11, 1), 50, 48, 0.03, 10, NO_LEG, NO_LEG, _leg(50, 20, 11, 2), _t(11, 2, 12), ""),
    (5, "EEE", 3, _d(11, 3), 100, 95, 0.025, 200, _leg(100.5, 1, 11, 4), _leg(100.5, 1, 11, 5), _leg(100.5, 1, 11, 8), _t(11, 8, 10), "no"),
    (6, "AAA", 5, _d(11, 4), 8, 7.5, 0.06, 199.9999, NO_LEG, NO_LEG, _leg(7.5, 5, 11, 8), _t(11, 8, 15, 30), None),
    (7, "AAA", 40, _d(11, 8), 12, 11, 0.05, None, (None, 10, None), NO_LEG, _leg(13, 30, 11, 9), _t(11, 9, 12), "Yes"),
    (8, "FFF", 10, _d(11, 8), 30, 27, 0.05, 5, NO_LEG, NO_LEG, NO_LEG, OPEN, "no"),
    (9, "GGG", 10, _d(11, 10), 20, 16, 0.05, 5, NO_LEG, NO_LEG, _leg(24, 10, 11, 11), _t(11, 11, 12), "yes"),
    (10, "GGG", 10, _d(11, 11), 20, 16, 0.05, 5, NO_LEG, NO_LEG, _leg(18, 10, 11, 12), _t(11, 12, 12), "yes"),
    (11, "HHH", 10, _d(11, 12), 5, 4, 0.1, 1, NO_LEG, NO_LEG, _leg(7, 10, 11, 16), _t(11, 16, 12), "yes"),
    (12, "HHH", 10, _d(11, 17), 5, 4, 0.1, 1, NO_LEG, NO_LEG, _leg(6, 10, 11, 18), _t(11, 18, 12), "yes"),
    (13, "III", 10, _d(11, 30), 20, 16, 0.05, 5, NO_LEG, NO_LEG, _leg(16, 10, 12, 1), _t(12, 1, 12), "no"),
    (14, "III", 10, _d(12, 1), 20, 16, 0.05, 5, NO_LEG, NO_LEG, _leg(30, 10, 12, 3), _t(12, 3, 12), "no"),
    (15, "JJJ", 10, _d(11, 18), 20, 16, 0.05, 5, _leg(21, 10, 11, 19), NO_LEG, NO_LEG, _t(11, 19, 12), "yes"),
]


def _dec(x):
    return None if x is None else D(str(x)).quantize(D("0.0001"))


def journal_rows():
    rows = []
    for (tid, ticker, shares, entry_date, entry, stop, adr, cap, l1, l2, l3, sold_at, review) in TRADES:
        legs = []
        for price, amount, date in (l1, l2, l3):
            legs += [_dec(price), amount, date]
        rows.append((tid, ticker, shares, entry_date, _dec(entry), _dec(stop), _dec(adr), _dec(cap), None,
                     *legs, review, None, None, sold_at))
    return rows


def journal(spark):
    return spark.createDataFrame(journal_rows(), TYPED_SCHEMA)


# id: open, purchase, stop distance, ADR ratio, cap group, profit 1-3, at risk, total, risk-reward
ENRICHED = {
    1: (False, 1000, "0.053", "1.05", "Small Cap", 30, 60, 120, 50, 210, 4.2),
    2: (True, 1000, "0.053", "1.32", "Mid Cap", 20, 0, 0, 50, 20, 0.4),
    3: (False, 100, "0.110", "1.38", "Micro Cap", 0, 0, -10, 10, -10, -1.0),
    4: (False, 1000, "0.042", "1.39", "Large Cap", 0, 0, 0, 40, 0, 0.0),
    5: (False, 300, "0.053", "2.11", "Mega Cap", 1, 1, 1, 15, 3, 0.2),
    6: (False, 40, "0.067", "1.11", "Large Cap", 0, 0, -3, 3, -3, -1.0),
    7: (False, 480, "0.091", "1.82", None, 0, 0, 30, 40, 30, 0.75),
    8: (True, 300, "0.111", "2.22", "Mid Cap", 0, 0, 0, 30, 0, 0.0),
    9: (False, 200, "0.250", "5.00", "Mid Cap", 0, 0, 40, 40, 40, 1.0),
    10: (False, 200, "0.250", "5.00", "Mid Cap", 0, 0, -20, 40, -20, -0.5),
    11: (False, 50, "0.250", "2.50", "Small Cap", 0, 0, 20, 10, 20, 2.0),
    12: (False, 50, "0.250", "2.50", "Small Cap", 0, 0, 10, 10, 10, 1.0),
    13: (False, 200, "0.250", "5.00", "Mid Cap", 0, 0, -40, 40, -40, -1.0),
    14: (False, 200, "0.250", "5.00", "Mid Cap", 0, 0, 100, 40, 100, 2.5),
    15: (False, 200, "0.250", "5.00", "Mid Cap", 10, 0, 0, 40, 10, 0.25),
}

MONTHLY = [("2021-10", 200), ("2021-11", 90), ("2021-12", 60)]

# trade_id, sell date, won, total, sma, cumulative (output order)
CURVE = [
    (1, _d(10, 28), 1, 1, "100.0", "100.0"),
    (3, _d(10, 29), 1, 2, "75.0", "50.0"),
    (4, _d(11, 2), 1, 3, "61.1", "33.3"),
    (6, _d(11, 8), 2, 5, "55.8", "40.0"),
    (7, _d(11, 9), 3, 6, "54.7", "50.0"),
    (9, _d(11, 11), 4, 7, "55.1", "57.1"),
    (10, _d(11, 12), 4, 8, "54.4", "50.0"),
    (11, _d(11, 16), 5, 9, "54.5", "55.6"),
    (12, _d(11, 18), 6, 10, "55.1", "60.0"),
    (15, None, 8, 13, "52.0", "61.5"),
    (13, _d(12, 1), 6, 11, "55.1", "54.5"),
    (14, _d(12, 3), 7, 12, "50.9", "58.3"),
]

# weekday number: (won, total, rate) by default and with closed trades only; None = no row
WEEKDAY = {
    1: ((2, 4, "50.0"), (2, 3, "66.7")),
    2: (None, (0, 2, "0.0")),
    3: ((4, 4, "100.0"), (4, 4, "100.0")),
    4: ((1, 3, "33.3"), (1, 3, "33.3")),
    5: ((1, 1, "100.0"), (1, 1, "100.0")),
}

PRICE_BANDS = {"less than 10$": (4, 17, "0.25"), "greater than 10$": (11, 353, "0.71")}
MISSING_REVIEWS_NOV = [4, 5, 7, 13]
HOLDINGS_2021_11_08 = 3
