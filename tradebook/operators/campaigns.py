"""Campaigns: the unbroken periods in which a ticker was held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ticker_campaigns(enriched: DataFrame) -> DataFrame:
    """One row per campaign: ``ticker, start_date, end_date, trades, most_held, profit``.

    A trade is held from its entry to its third sell date, both included. Trades are first summed
    by ticker and day, so a busy ticker costs the window one row per day, however many trades it has.
    A campaign begins on a day with entries to which no earlier trade is carried over.
    """
    held = enriched.where("ticker IS NOT NULL AND entry_date <= sell_shares_date_3")
    none = F.lit(0).cast("long")
    entered = held.select("ticker", F.col("entry_date").alias("day"), F.lit(1).alias("entered"), F.lit(0).alias("ended"),
                          F.col("sell_shares_date_3").alias("last"), "profit_total")
    ended = held.select("ticker", F.date_add("sell_shares_date_3", 1).alias("day"), F.lit(0).alias("entered"),
                        F.lit(1).alias("ended"), F.lit(None).cast("date").alias("last"), none.alias("profit_total"))
    days = entered.unionByName(ended).groupBy("ticker", "day").agg(
        F.sum("entered").alias("entered"), F.sum("ended").alias("ended"), F.max("last").alias("last"),
        F.sum("profit_total").alias("profit"))
    so_far = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = days.withColumn("held", F.sum(F.col("entered") - F.col("ended")).over(so_far))
    begins = (F.col("entered") > 0) & (F.col("held") == F.col("entered"))
    return (running.withColumn("campaign", F.sum(begins.cast("int")).over(so_far))
            .groupBy("ticker", "campaign")
            .agg(F.min("day").alias("start_date"), F.max("last").alias("end_date"), F.sum("entered").alias("trades"),
                 F.max("held").alias("most_held"), F.sum("profit").alias("profit"))
            .drop("campaign"))
