"""Relational database sink and source for the journal table.

The sink truncates and reloads an existing table instead of dropping it, so database views
defined on the table keep working and show the new rows. Rows are written by every task in
parallel batches. Reading back asks for naive timestamps, so the 1970-01-01 open sentinel
is compared without any time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 10_000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               num_partitions: int | None = None, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Replaces all rows of ``table`` while keeping the table itself (truncate, then insert)."""
    writer = (df.write.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("truncate", "true").option("batchsize", str(batch_size)))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Reads ``table`` with every column; optionally split into ranges of an integer column."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
