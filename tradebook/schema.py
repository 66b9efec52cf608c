"""Fixed layouts of the trade log: landed tables, sheet positions, typed and enriched journals.

The sheet is bound by position, never by its header row, so every name here is fixed in code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The 35 sheet columns B to AJ, by position (1-based position = index + 1).
# Names starting with "_" are placeholder positions holding spreadsheet formula output.
RAW_COLUMNS: tuple[str, ...] = (
    "trade_id", "_2", "ticker", "share_amount", "_5", "entry_date", "entry_price",
    "initial_stop_loss", "_9", "adr_percent", "_11", "market_cap", "_13", "portfolio_risk",
    "sell_shares_price_1", "sell_shares_amount_1", "_17", "sell_shares_date_1",
    "sell_shares_price_2", "sell_shares_amount_2", "_21", "sell_shares_date_2",
    "sell_shares_price_3", "sell_shares_amount_3", "_25", "sell_shares_date_3",
    "_27", "_28", "_29", "_30", "trello_trade_review", "setup_rating", "setup_chart", "_34",
    "sell_datetime",
)

PLACEHOLDER_COLUMNS: tuple[str, ...] = tuple(c for c in RAW_COLUMNS if c.startswith("_"))

# The 22 named columns kept after dropping placeholders, in sheet order.
KEPT_COLUMNS: tuple[str, ...] = tuple(c for c in RAW_COLUMNS if not c.startswith("_"))

INT_COLUMNS = ("trade_id", "share_amount", "sell_shares_amount_1", "sell_shares_amount_2",
               "sell_shares_amount_3")
DECIMAL_COLUMNS = ("entry_price", "initial_stop_loss", "adr_percent", "market_cap", "portfolio_risk",
                   "sell_shares_price_1", "sell_shares_price_2", "sell_shares_price_3")
DATE_COLUMNS = ("entry_date", "sell_shares_date_1", "sell_shares_date_2", "sell_shares_date_3")
TEXT_COLUMNS = ("ticker", "trello_trade_review", "setup_rating", "setup_chart")
TIMESTAMP_COLUMN = "sell_datetime"

PRICE_TYPE = T.DecimalType(8, 4)

# Closing time meaning "position still open".
OPEN_SENTINEL = _dt.datetime(1970, 1, 1, 0, 0, 0)
OPEN_SENTINEL_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = _dt.date(1899, 12, 30)

# Serial range that maps to years 1 to 9999.
MIN_DATE_SERIAL = -693593
MAX_DATE_SERIAL = 2958465

# The three legs of a trade.
LEGS = (1, 2, 3)


def _typed_field(name: str) -> T.StructField:
    if name in INT_COLUMNS:
        return T.StructField(name, T.IntegerType(), True)
    if name in DECIMAL_COLUMNS:
        return T.StructField(name, PRICE_TYPE, True)
    if name in DATE_COLUMNS:
        return T.StructField(name, T.DateType(), True)
    if name == TIMESTAMP_COLUMN:
        return T.StructField(name, T.TimestampNTZType(), True)
    return T.StructField(name, T.StringType(), True)


TYPED_SCHEMA = T.StructType([_typed_field(c) for c in KEPT_COLUMNS])

# Version key of a sheet row: the newest export wins, then the larger export id, then the larger row.
VERSION_KEY = ("exported_at", "export_id", "row_index")

ENRICHED_COLUMNS: tuple[str, ...] = (
    "trade_id", "ticker", "position_open", "share_amount", "purchase_price_total", "entry_date",
    "entry_price", "initial_stop_loss", "stop_loss_distance", "adr_percent", "sl_dist_adr_ratio",
    "market_cap", "cap_group", "portfolio_risk",
    "sell_shares_price_1", "sell_shares_amount_1", "sell_shares_date_1", "partial_profit_1",
    "sell_shares_price_2", "sell_shares_amount_2", "sell_shares_date_2", "partial_profit_2",
    "sell_shares_price_3", "sell_shares_amount_3", "sell_shares_date_3", "partial_profit_3",
    "money_at_risk", "risk_reward_ratio", "profit_total",
    "trello_trade_review", "setup_rating", "setup_chart", "sell_datetime",
)

# Landed tables, read with fixed schemas (no inference).
SHEET_EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType(), True),
    T.StructField("spreadsheet_key", T.StringType(), True),
    T.StructField("sheet_range", T.StringType(), True),
    T.StructField("major_dimension", T.StringType(), True),
    T.StructField("exported_at", T.TimestampNTZType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("file_name", T.StringType(), True),
])

JOURNAL_ROWS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType(), True),
    T.StructField("row_index", T.IntegerType(), True),
    T.StructField("cells", T.ArrayType(T.StringType(), True), True),
])

PAYLOAD_PAGES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("first_row", T.LongType(), True),
    T.StructField("body", T.StringType(), True),
])

SECTOR_LISTINGS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType(), True),
    T.StructField("sector", T.StringType(), True),
    T.StructField("industry", T.StringType(), True),
    T.StructField("exchange", T.StringType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
])
