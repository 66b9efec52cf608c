"""Getting lost data back: the spreadsheet from its exports, and trades whose rows have no usable id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions import metrics as m
from tradebook.functions.casts import to_int
from tradebook.operators.ingest import cell, data_rows, typed_rows
from tradebook.operators.ordering import global_positions
from tradebook.schema import LEGS, VERSION_KEY

TRADE = ("ticker", "entry_date", "entry_price")


def restored_sheet(exports: DataFrame, rows: DataFrame) -> DataFrame:
    """``row_index, cells``: the sheet as it would be exported now, from the newest row of each trade.

    Cells are as they were stored. Row 0 is the header of the newest export that has one; trades
    follow from row 1 in the order of their ids. Only the ids are sorted; cells are shuffled once.
    """
    versions = (data_rows(exports, rows, distinct=False)
                .select(to_int(cell(1)).alias("trade_id"), "cells", F.struct(*VERSION_KEY).alias("version")).where("trade_id IS NOT NULL"))
    newest = versions.groupBy("trade_id").agg(F.max_by("cells", "version").alias("cells"))
    places = global_positions(versions.select("trade_id").distinct(), [F.col("trade_id")])
    trades = newest.join(places, "trade_id").select((F.col("pos") + 1).alias("row_index"), "cells")
    header = (rows.where("row_index = 0").join(exports.select("export_id", "exported_at"), "export_id")
              .agg(F.max_by("cells", F.struct("exported_at", "export_id")).alias("cells")).where("cells IS NOT NULL")
              .select(F.lit(0).cast("long").alias("row_index"), "cells"))
    return trades.unionByName(header)


def payload_pages(sheet: DataFrame, file_name: str, page_rows: int = 1000) -> DataFrame:
    """``file_name, first_row, body``: ``sheet`` as JSON pages of ``page_rows`` rows, as an export has them."""
    page = F.floor(F.col("row_index") / page_rows)
    in_order = F.sort_array(F.collect_list(F.struct("row_index", "cells")))  # the rows of one page
    body = F.to_json(F.struct(F.lit("ROWS").alias("majorDimension"), F.transform("rows", lambda row: row["cells"]).alias("values")))
    return (sheet.withColumn("page", page).repartition("page").groupBy("page").agg(in_order.alias("rows"))
            .select(F.lit(file_name).alias("file_name"), F.col("rows")[0]["row_index"].alias("first_row"), body.alias("body")))


def lost_trades(scanned: DataFrame) -> DataFrame:
    """Trades that only stand in rows without a usable trade id, told apart by :data:`TRADE`.

    ``rows`` counts those rows, and the other columns describe the newest of them. Rows in which one of
    the three is missing cannot be recognised and are left out.
    """
    typed = typed_rows(scanned).dropna(subset=list(TRADE))
    profits = [m.partial_profit(leg) for leg in LEGS]
    details = F.struct("export_id", "row_index", m.position_open().alias("position_open"), m.profit_total(*profits).alias("profit_total"))
    lost = (typed.where("trade_id IS NULL").dropDuplicates(["export_id", "row_index"]).groupBy(*TRADE)
            .agg(F.count("*").alias("rows"), F.max_by(details, F.struct(*VERSION_KEY)).alias("newest")))
    known = typed.where("trade_id IS NOT NULL").select(*TRADE)
    return lost.join(known, list(TRADE), "left_anti").select(*TRADE, "rows", "newest.*")
