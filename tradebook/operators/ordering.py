"""Distributed global ordering helpers.

``global_positions`` numbers rows 0..n-1 in a total order without moving every row to one
partition: rows are range-partitioned and sorted, each partition numbers its rows locally, and
a table with one count per partition (bounded by the partition count, so safe to broadcast)
turns local numbers into global ones. The locally numbered rows are checkpointed (a reliable
checkpoint in the cluster's checkpoint folder) so that the counts and the numbers come from
the same partitions even if Spark would otherwise plan or recompute the range shuffle twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its lower 33 bits


def ordered_partitions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` by ``order`` and sort each partition by it."""
    parted = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return parted.sortWithinPartitions(*order)


def global_positions(df: DataFrame, order: list[Column], name: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row in ``order``, which must be total."""
    local = (ordered_partitions(df, order, partitions)
             .withColumn("_mid", F.monotonically_increasing_id())
             .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
             .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
             .drop("_mid"))
    shared_dir(df.sparkSession)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def global_totals(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the total of ``value`` through each row in ``order``, which must be total.

    Partitions are summed up locally and moved by the total of those before them.
    """
    shared_dir(df.sparkSession)
    local = ordered_partitions(df, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (local.withColumn(name, F.sum(value).over(inside)).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_part", "_offset"))
