"""What goes along with good results, how much to risk, and what losses to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.operators.enrich import closed
from tradebook.operators.ordering import global_totals
from tradebook.session import shared_dir

FACTORS = ("entry_price", "stop_loss_distance", "adr_percent", "sl_dist_adr_ratio", "market_cap", "portfolio_risk")
POINTS = 32  # parts into which a pass cuts the range of each rating
PASSES = 9
PROBABILITIES = ("0.50", "0.75", "0.90", "0.95")
STRETCHES = 4096


def risked(enriched: DataFrame) -> DataFrame:
    """Closed trades that risked money."""
    return closed(enriched).where("money_at_risk > 0")


def _mean_ranks(pairs: DataFrame, value: str) -> DataFrame:
    """``factor, <value>, <value>_rank``: equal values share the mean of their ranks within a factor,
    counted from the first rank of the factor."""
    counts = pairs.groupBy("factor", value).agg(F.sum("n").alias("n"))
    totals = global_totals(counts, [F.col("factor"), F.col(value)], "n", "through")
    return totals.select("factor", value, (F.col("through") - (F.col("n") - 1) / 2).alias(f"{value}_rank"))


def outcome_factors(enriched: DataFrame) -> DataFrame:
    """``factor, trades, rank_correlation``: Spearman's correlation of each of :data:`FACTORS` with the
    risk-reward ratio. It is NULL where either has fewer than two values.

    Trades that are equal in both are counted once with their number, and ranks are totals over the
    distinct values in order, which no single task has to see together.
    """
    shared_dir(enriched.sparkSession)
    values = F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).cast("double").alias("x")) for name in FACTORS])
    pairs = (risked(enriched).select(F.inline(values), F.col("risk_reward_ratio").alias("y")).where("x IS NOT NULL")
             .groupBy("factor", "x", "y").agg(F.count("*").alias("n")).checkpoint())
    ranked = pairs.join(_mean_ranks(pairs, "x"), ["factor", "x"]).join(_mean_ranks(pairs, "y"), ["factor", "y"])
    # Ranks run on from one factor to the next in both orders, so their means are the same.
    mean = ranked.groupBy("factor").agg(F.sum("n").alias("trades"), (F.sum(F.col("n") * F.col("x_rank")) / F.sum("n")).alias("mean"))
    x, y = F.col("x_rank") - F.col("mean"), F.col("y_rank") - F.col("mean")
    sums = (ranked.join(F.broadcast(mean), "factor").groupBy("factor")  # six rows at most
            .agg(F.max("trades").alias("trades"), F.sum(F.col("n") * x * y).alias("xy"), F.sum(F.col("n") * x * x).alias("xx"),
                 F.sum(F.col("n") * y * y).alias("yy")))
    known = enriched.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FACTORS))).alias("factor"))
    spread = F.sqrt("xx") * F.sqrt("yy")
    return known.join(sums, "factor", "left").select(
        "factor", F.coalesce("trades", F.lit(0)).alias("trades"),
        F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / spread))).alias("rank_correlation"))


def optimal_risk_fraction(enriched: DataFrame) -> DataFrame:
    """``setup_rating, trades, risk_fraction, growth_per_trade``: the share of the capital to risk on each trade
    for which the mean growth ``ln(1 + share * ratio)`` of the rating's trades is greatest.

    The mean growth has one peak. Each pass measures its slope at many shares at once, for all
    ratings, and narrows the range of each to the part in which the slope changes its sign.
    """
    shared_dir(enriched.sparkSession)
    ratio = F.col("risk_reward_ratio")
    results = (risked(enriched).groupBy(F.struct("setup_rating").alias("rating"), ratio.alias("ratio"))
               .agg(F.count("*").alias("n")).checkpoint())
    low, high = F.col("low"), F.col("high")
    least = F.min("ratio")
    bounds = results.groupBy("rating").agg(
        F.sum("n").alias("trades"), F.lit(0.0).alias("low"), F.when(least > -1, 1.0).otherwise(-1 / least).alias("high"),
        (F.sum(F.col("n") * F.col("ratio")) > 0).alias("gains"), (least > -1).alias("all_allowed")).checkpoint()

    def slope(share: Column) -> Column:
        return F.sum(F.col("n") * F.col("ratio") / (1 + share * F.col("ratio")))

    def at(k: int) -> Column:
        return low + (high - low) * (k / POINTS)

    both = results.join(bounds.where("gains AND all_allowed"), "rating").groupBy("rating").agg((slope(F.lit(1.0)) >= 0).alias("everything"))
    bounds = bounds.join(both, "rating", "left").checkpoint()
    for _ in range(PASSES):
        rising = [F.when(slope(at(k)) > 0, k).otherwise(0) for k in range(1, POINTS)]
        part = results.join(bounds.where("gains"), "rating").groupBy("rating").agg(F.greatest(*rising).alias("part"))
        step = (high - low) / POINTS
        bounds = (bounds.join(part, "rating", "left")
                  .withColumns({"low": low + step * F.coalesce("part", F.lit(0)), "high": low + step * (F.coalesce("part", F.lit(0)) + 1)})
                  .drop("part").checkpoint())
    share = F.when(~F.col("gains"), 0.0).when(F.col("everything"), 1.0).otherwise((low + high) / 2)
    found = bounds.select("rating", "trades", share.alias("share"))
    growth = F.sum(F.col("n") * F.log1p(F.col("share") * F.col("ratio"))) / F.max("trades")
    return (results.join(found, "rating").groupBy("rating").agg(F.max("trades").alias("trades"), F.max("share").alias("risk_fraction"),
                                                                 growth.alias("growth_per_trade"))
            .select("rating.setup_rating", "trades", "risk_fraction", "growth_per_trade"))


def drawdown_forecast(enriched: DataFrame, trades: int = 250, paths: int = 40_000, seed: int = 11) -> DataFrame:
    """``probability, max_drawdown``: how far the running profit of the next ``trades`` trades stays within of an
    earlier level, if each turns out like any of the closed ones.

    ``paths`` series are drawn, each result with replacement from all closed trades. Draws are ranks among
    all trades in order of profit and find their profit in equal stretches of ranks, so no task holds
    the whole distribution.
    """
    counts = closed(enriched).groupBy(F.col("profit_total").alias("profit")).agg(F.count("*").alias("n"))
    ranked = global_totals(counts, [F.col("profit")], "n", "through").checkpoint()
    total = ranked.agg(F.max("through")).first()[0] or 1
    width = max(1, total // STRETCHES)
    stretches = ranked.select("profit", (F.col("through") - F.col("n")).alias("first"), "through", F.explode(F.sequence(
        F.floor((F.col("through") - F.col("n")) / width), F.floor((F.col("through") - 1) / width))).alias("stretch"))
    draws = enriched.sparkSession.range(paths * trades).select(
        (F.col("id") % paths).alias("path"), F.col("id"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(total)).alias("rank"))
    drawn = (draws.withColumn("stretch", F.floor(F.col("rank") / width)).join(stretches, "stretch")
             .where("rank >= first AND rank < through").select("path", "id", "profit"))
    start = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("level", "top", "fall")])

    def step(state: Column, one: Column) -> Column:
        level = state["level"] + one["profit"]
        top = F.greatest(state["top"], level)
        return F.struct(level.alias("level"), top.alias("top"), F.greatest(state["fall"], top - level).alias("fall"))

    series = drawn.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("id", "profit"))).alias("results"))  # ``trades`` each
    falls = series.select(F.aggregate("results", start, step, lambda state: state["fall"]).alias("fall"))
    limits = falls.agg(F.array(*[F.struct(
        F.lit(p).cast("decimal(3,2)").alias("probability"),
        F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY fall)").cast("long").alias("max_drawdown")) for p in PROBABILITIES]).alias("limits"))
    return limits.select(F.inline("limits")).where("max_drawdown IS NOT NULL")
