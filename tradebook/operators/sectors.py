"""The validated ticker-to-sector dimension and reports joined to it.

Trades are aggregated per ticker before any join, so a ticker holding a large share of all
trades becomes one row on each side of the join and cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions.calendar import month_key
from tradebook.functions.rates import is_win, win_rate, win_rate_sql
from tradebook.operators.enrich import ENRICHED_JOURNAL_SQL, closed
from tradebook.operators.ingest import TYPED_JOURNAL_SQL
from tradebook.operators.ordering import global_positions

_LISTING = ("ticker", "sector", "industry")


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Rows identical in ticker, sector and industry, counted once."""
    return listings.select(*_LISTING).distinct()


def _with_ticker_rows(distinct: DataFrame) -> DataFrame:
    return distinct.withColumn("_rows", F.count("*").over(Window.partitionBy("ticker")))


def accepted_listings(listings: DataFrame) -> DataFrame:
    """``ticker, sector, industry`` of the tickers that the dimension accepts.

    A ticker is accepted when it is not NULL or blank, appears in exactly one distinct
    listing row, and that row has a sector and an industry.
    """
    rows = _with_ticker_rows(distinct_listings(listings))
    return rows.where(
        F.col("ticker").isNotNull() & (F.col("ticker") != F.lit("")) & (F.col("_rows") == 1)
        & F.col("sector").isNotNull() & F.col("industry").isNotNull()).select(*_LISTING)


def sector_dim(listings: DataFrame) -> DataFrame:
    """Accepted listings with a surrogate ``stock_id``: rank in binary ticker order, from 1."""
    ranked = global_positions(accepted_listings(listings), [F.col("ticker").asc()], "_pos")
    return ranked.select((F.col("_pos") + 1).cast("int").alias("stock_id"), *_LISTING)


def save_dim(dim: DataFrame, path: str) -> DataFrame:
    """Creates the dimension table at ``path`` only if it is absent; returns the stored table.

    An existing dimension is kept as it is, so surrogate ids already handed out stay valid.
    """
    dim.write.mode("ignore").parquet(path)
    return dim.sparkSession.read.parquet(path)


def key_violations(rows: DataFrame, key: str, not_null: list[str], blank_is_null: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``rows`` and key or not-null rule it breaks, with a ``reason``.

    ``null_<column>`` marks a NULL (or, for columns in ``blank_is_null``, empty) value in
    ``key`` or a ``not_null`` column; ``repeated_<key>`` marks a key value found in more than
    one row. Rows are compared exactly. The repeat count is a window over the key, so each
    key's rows meet in one task; use it on deduplicated, dimension-sized inputs.
    """
    def missing(column: str):
        col = F.col(column)
        return col.isNull() | (col == F.lit("")) if column in blank_is_null else col.isNull()

    counted = rows.withColumn("_rows", F.count("*").over(Window.partitionBy(key)))
    reasons = [F.when(missing(key), F.lit(f"null_{key}")), F.when(F.col("_rows") > 1, F.lit(f"repeated_{key}"))]
    reasons += [F.when(missing(c), F.lit(f"null_{c}")) for c in not_null]
    return (counted.select(*rows.columns, F.explode(F.array(*reasons)).alias("reason"))
            .where(F.col("reason").isNotNull()))


def sector_key_violations(listings: DataFrame) -> DataFrame:
    """One row per distinct listing row and rule it breaks."""
    return key_violations(distinct_listings(listings), "ticker", ["sector", "industry"], blank_is_null=("ticker",))


def _closed_by_ticker(enriched: DataFrame) -> DataFrame:
    return (closed(enriched).groupBy("ticker")
            .agg(F.count("*").alias("total"), F.count_if(is_win(F.col("profit_total"))).alias("won"),
                 F.sum("profit_total").alias("profit")))


def sector_performance(enriched: DataFrame, dim: DataFrame) -> DataFrame:
    """Closed-trade win rate and profit per sector; unmatched tickers fall in a NULL sector."""
    per_ticker = _closed_by_ticker(enriched).alias("t")
    sectors = dim.select("ticker", "sector").alias("s")
    joined = per_ticker.join(sectors, F.col("t.ticker") == F.col("s.ticker"), "left")
    grouped = joined.groupBy(F.col("s.sector").alias("sector")).agg(
        F.sum("t.total").cast("bigint").alias("trades_total"),
        F.sum("t.won").cast("bigint").alias("trades_won"),
        F.sum("t.profit").cast("bigint").alias("sum_profit"))
    return grouped.select("sector", "trades_total", "trades_won",
                          win_rate(F.col("trades_won"), F.col("trades_total")).alias("win_rate"), "sum_profit")


def sector_monthly_return(enriched: DataFrame, dim: DataFrame) -> DataFrame:
    """Closed-trade profit and win rate per sector and closing month.

    Trades are aggregated per (ticker, month) before the join with the dimension, so the join
    sees at most one row per ticker and month on the trade side.
    """
    per_ticker = (closed(enriched)
                  .groupBy("ticker", month_key(F.col("sell_datetime")).alias("month_of_date"))
                  .agg(F.count("*").alias("total"), F.count_if(is_win(F.col("profit_total"))).alias("won"),
                       F.sum("profit_total").alias("profit"))).alias("t")
    sectors = dim.select("ticker", "sector").alias("s")
    joined = per_ticker.join(sectors, F.col("t.ticker") == F.col("s.ticker"), "left")
    grouped = joined.groupBy(F.col("s.sector").alias("sector"), F.col("t.month_of_date").alias("month_of_date")).agg(
        F.sum("t.total").cast("bigint").alias("trades_total"),
        F.sum("t.won").cast("bigint").alias("trades_won"),
        F.sum("t.profit").cast("bigint").alias("sum_profit"))
    return grouped.select("sector", "month_of_date", "trades_total", "trades_won",
                          win_rate(F.col("trades_won"), F.col("trades_total")).alias("win_rate"), "sum_profit")


def unmatched_tickers(journal: DataFrame, dim: DataFrame) -> DataFrame:
    """Non-null journal tickers absent from the dimension, with their trade counts."""
    per_ticker = journal.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count("*").alias("trades"))
    return per_ticker.join(dim.select("ticker"), "ticker", "left_anti")


def clean_ticker(ticker: Column) -> Column:
    """A ticker without surrounding white space, ``a`` to ``z`` in upper case; NULL if nothing is left."""
    bare = F.regexp_replace(ticker, r"^[ \t\r\n\u00a0]+|[ \t\r\n\u00a0]+\z", "")
    text = F.translate(bare, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(text != "", text)


def _shortened(text: Column) -> Column:
    """A text and what is left of it without each one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(F.substring(text, 1, k - 1), F.substring(text, k + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), without))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one text becomes the other by one character more, less or other, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda k: F.concat(
        F.substring(a, 1, k - 1), F.substring(a, k + 1, 1), F.substring(a, k, 1), F.substring(a, k + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (a != b) & swapped)


def ticker_repairs(journal: DataFrame, listings: DataFrame) -> DataFrame:
    """``ticker, trades, edits, candidates, listed_ticker`` for each journal ticker that is not listed.

    Texts one edit apart have a common text among those that lack one character at most, so candidates are
    found by an equality join. A repair is proposed only when a single listed name is nearest.
    """
    trades = journal.where("ticker IS NOT NULL").groupBy("ticker").agg(F.count("*").alias("trades"))
    unlisted = (trades.join(listings.select("ticker"), "ticker", "left_anti").withColumn("clean", clean_ticker(F.col("ticker"))))
    names = (listings.select("ticker", clean_ticker(F.col("ticker")).alias("name")).where("name IS NOT NULL").groupBy("name")
             .agg(F.coalesce(F.max(F.when(F.col("ticker") == F.col("name"), F.col("ticker"))), F.min("ticker")).alias("listed")))
    wanted = unlisted.where("clean IS NOT NULL").select("clean").distinct()
    near = (wanted.select("clean", F.explode(_shortened(F.col("clean"))).alias("part"))
            .join(names.select("name", "listed", F.explode(_shortened(F.col("name"))).alias("part")), "part")
            .select("clean", "name", "listed").distinct()
            .withColumn("edits", F.when(F.col("clean") == F.col("name"), 0).when(_one_edit(F.col("clean"), F.col("name")), 1))
            .where("edits IS NOT NULL").groupBy("clean", "edits").agg(F.count("*").alias("candidates"), F.min("listed").alias("listed"))
            .groupBy("clean").agg(F.min(F.struct("edits", "candidates", "listed")).alias("best")))
    return unlisted.join(near, "clean", "left").select(
        "ticker", "trades", "best.edits", F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.listed")).alias("listed_ticker"))


# Reference SQL (DuckDB).

_DISTINCT_SQL = """
SELECT ticker, sector, industry, count(*) OVER (PARTITION BY ticker) AS n
FROM (SELECT DISTINCT ticker, sector, industry FROM sector_listings)
"""

SECTOR_DIM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS stock_id, ticker, sector, industry
FROM ({_DISTINCT_SQL})
WHERE ticker IS NOT NULL AND ticker <> '' AND n = 1 AND sector IS NOT NULL AND industry IS NOT NULL
"""

SECTOR_KEY_VIOLATIONS_SQL = f"""
SELECT ticker, sector, industry, 'null_ticker' AS reason FROM ({_DISTINCT_SQL}) WHERE ticker IS NULL OR ticker = ''
UNION ALL SELECT ticker, sector, industry, 'repeated_ticker' FROM ({_DISTINCT_SQL}) WHERE n > 1
UNION ALL SELECT ticker, sector, industry, 'null_sector' FROM ({_DISTINCT_SQL}) WHERE sector IS NULL
UNION ALL SELECT ticker, sector, industry, 'null_industry' FROM ({_DISTINCT_SQL}) WHERE industry IS NULL
"""

SECTOR_PERFORMANCE_SQL = f"""
SELECT d.sector, count(*) AS trades_total, count(*) FILTER (WHERE e.profit_total > 0) AS trades_won,
       {win_rate_sql("count(*) FILTER (WHERE e.profit_total > 0)", "count(*)")} AS win_rate,
       CAST(sum(e.profit_total) AS BIGINT) AS sum_profit
FROM ({ENRICHED_JOURNAL_SQL}) e LEFT JOIN ({SECTOR_DIM_SQL}) d ON e.ticker = d.ticker
WHERE NOT e.position_open
GROUP BY d.sector
"""

SECTOR_MONTHLY_RETURN_SQL = f"""
SELECT d.sector, strftime(e.sell_datetime, '%Y-%m') AS month_of_date, count(*) AS trades_total,
       count(*) FILTER (WHERE e.profit_total > 0) AS trades_won,
       {win_rate_sql("count(*) FILTER (WHERE e.profit_total > 0)", "count(*)")} AS win_rate,
       CAST(sum(e.profit_total) AS BIGINT) AS sum_profit
FROM ({ENRICHED_JOURNAL_SQL}) e LEFT JOIN ({SECTOR_DIM_SQL}) d ON e.ticker = d.ticker
WHERE NOT e.position_open
GROUP BY 1, 2
"""

UNMATCHED_TICKERS_SQL = f"""
SELECT j.ticker, count(*) AS trades FROM ({TYPED_JOURNAL_SQL}) j
WHERE j.ticker IS NOT NULL AND j.ticker NOT IN (SELECT ticker FROM ({SECTOR_DIM_SQL}))
GROUP BY j.ticker
"""
