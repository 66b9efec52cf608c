"""Report tables kept current as the journal stream merges new versions.

After each micro-batch, the buckets that the merge rewrote are summed up as they were and as they
are. The old sums are taken out of the report and the new ones added; trades that did not change
cancel out, so versions are never joined and no trade is shuffled. Report tables are bounded by
the calendar, and the curve's ordered windows run over the daily table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.functions import calendar as cal
from tradebook.operators import curves, enrich
from tradebook.schema import KEPT_COLUMNS
from tradebook.sources import store
from tradebook.streaming.ingest import Change


def _enriched(versions: DataFrame) -> DataFrame:
    return enrich.enrich(versions.select(*KEPT_COLUMNS))


class _Maintainer:
    """Keeps a report table under ``report_dir``; a batch that it has committed is skipped."""

    def __init__(self, report_dir: str):
        self.report_dir = report_dir

    def __call__(self, spark: SparkSession, change: Change, batch_id: int) -> None:
        if store.committed_batches(spark, self.report_dir).where(F.col("batch_id") == batch_id).count():
            return
        stored = store.read_snapshot(spark, self.report_dir)
        store.write_table(self.updated(stored, change), self.report_dir, batch_id=batch_id)


class MonthlyReturnMaintainer(_Maintainer):
    """Keeps ``sum_profit_per_month`` per closing month current, with the number of its trades."""

    def updated(self, stored: DataFrame | None, change: Change) -> DataFrame:
        def months(versions: DataFrame, sign: int) -> DataFrame:
            return enrich.closed(_enriched(versions)).select(
                cal.month_key(F.col("sell_datetime")).alias("month_of_date"),
                (sign * F.col("profit_total")).alias("sum_profit_per_month"), F.lit(sign).cast("long").alias("trades"))

        rows = months(change.after, 1)
        if change.before is not None:
            rows = rows.unionByName(months(change.before, -1))
        if stored is not None:
            rows = rows.unionByName(stored)
        return (rows.groupBy("month_of_date").agg(F.sum("sum_profit_per_month").alias("sum_profit_per_month"), F.sum("trades").alias("trades"))
                .where("trades > 0"))

    def result(self, spark: SparkSession) -> DataFrame:
        return (store.read_snapshot(spark, self.report_dir).select("month_of_date", "sum_profit_per_month")
                .orderBy(F.col("month_of_date").asc_nulls_last()))


class WinRateCurveMaintainer(_Maintainer):
    """Keeps the daily close table current; the curve is derived from it.

    The latest trade of a day cannot be taken out of it like a count. A day that loses its latest trade is
    counted again from the journal.
    """

    def __init__(self, report_dir: str, n: int = 10):
        super().__init__(report_dir)
        self.n = n

    def updated(self, stored: DataFrame | None, change: Change) -> DataFrame:
        after = _enriched(change.after)
        rows = curves.daily_closes(after)
        if stored is None or change.before is None:
            return rows
        latest = stored.select(F.col(curves.DAY).alias("day"), F.col("_latest.trade_id").alias("trade_id"),
                               F.col("_latest.sell_datetime").alias("at"))
        still = ~F.col("position_open") & F.col(curves.DAY).eqNullSafe(F.col("day")) & F.col("sell_datetime").eqNullSafe(F.col("at"))
        stale = (after.join(F.broadcast(latest), "trade_id").where(~still)  # at most one row for each date
                 .select(F.struct("day").alias("stale")).checkpoint())
        day = F.struct(F.col(curves.DAY).alias("day"))

        def on_stale_days(table: DataFrame, how: str) -> DataFrame:
            return table.join(F.broadcast(stale), day.eqNullSafe(F.col("stale")), how)

        counts = ("won_on_day", "closed_on_day", "daily_profit")
        less = curves.daily_closes(_enriched(change.before)).withColumns(
            {name: -F.col(name) for name in counts} | {"_latest": F.lit(None).cast(stored.schema["_latest"].dataType)})
        at = F.col("_latest.sell_datetime")
        order = F.when(F.col("_latest").isNotNull(), F.struct(at.isNull(), at, F.col("_latest.trade_id")))
        summed = (on_stale_days(stored.unionByName(rows).unionByName(less), "left_anti").groupBy(curves.DAY)
                  .agg(*[F.sum(name).alias(name) for name in counts], F.max_by("_latest", order).alias("_latest"))
                  .where("closed_on_day > 0"))
        if stale.isEmpty():
            return summed
        return summed.unionByName(curves.daily_closes(on_stale_days(_enriched(change.journal), "left_semi")))

    def result(self, spark: SparkSession) -> DataFrame:
        return curves.win_rate_curve_from_daily(store.read_snapshot(spark, self.report_dir), self.n)
