"""Comparison of the kept payload files with the rows that were unpacked from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.sources.payload_pages import page_sheet_rows

COUNTS = ("pages", "damaged_pages", "rows_matched", "rows_only_in_payload", "rows_only_in_journal")


def payload_reconciliation(parsed: DataFrame, exports: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per export: its pages, how many are damaged, and how its distinct rows compare.

    Rows are equal when position and all cells are. Both sides meet in one aggregation by content,
    so the rows of one very large export spread over all tasks.
    """
    kept = page_sheet_rows(parsed, exports).withColumn("in_payload", F.lit(True))
    unpacked = (rows.where("row_index >= 1").select("export_id", F.col("row_index").cast("long"), "cells")
                .withColumn("in_payload", F.lit(False)))
    distinct = (kept.unionByName(unpacked).groupBy("export_id", "row_index", "cells")
                .agg(F.bool_or("in_payload").alias("kept"), F.bool_or(~F.col("in_payload")).alias("unpacked")))
    compared = distinct.groupBy("export_id").agg(
        F.count_if(F.col("kept") & F.col("unpacked")).alias("rows_matched"),
        F.count_if(~F.col("unpacked")).alias("rows_only_in_payload"),
        F.count_if(~F.col("kept")).alias("rows_only_in_journal"))
    pages = parsed.groupBy("file_name").agg(F.count("*").alias("pages"),
                                            F.count_if(F.col("rows").isNull()).alias("damaged_pages"))
    return (exports.select("export_id", "file_name").join(pages, "file_name", "left").join(compared, "export_id", "left")
            .select("export_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in COUNTS]))
