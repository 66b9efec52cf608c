"""Audits of the landed exports: per-export health, late landings, repeated payloads, and
the version history of each trade."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.casts import to_int
from tradebook.functions.metrics import position_open
from tradebook.operators.ingest import ROW_KEY, TYPED_ROWS_SQL, int_cell_sql, cell
from tradebook.operators.ordering import global_positions
from tradebook.schema import RAW_COLUMNS, VERSION_KEY
from tradebook.session import shared_dir

_WIDTH = len(RAW_COLUMNS)


def export_audit(exports: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per listed export: data rows, header, short and long rows, bad ids, retries, lag."""
    facts = rows.select(*ROW_KEY, F.size("cells").alias("size"), to_int(cell(1)).isNull().alias("bad_id"))
    per_key = facts.groupBy(*ROW_KEY).agg(F.count("*").alias("copies"), F.max("size").alias("size"),
                                          F.bool_or("bad_id").alias("bad_id"))
    data = F.col("row_index") >= 1
    size = F.col("size")
    per_export = per_key.groupBy("export_id").agg(
        F.count_if(data).alias("data_rows"),
        F.max(F.col("row_index") == 0).alias("has_header"),
        F.count_if(data & (size < _WIDTH)).alias("short_rows"),
        F.count_if(data & (size > _WIDTH)).alias("long_rows"),
        F.count_if(data & F.col("bad_id")).alias("bad_id_rows"),
        F.sum(F.col("copies") - 1).alias("retry_copies"))
    zero = F.lit(0).cast("bigint")
    lag = F.timestamp_diff("SECOND", F.col("exported_at"), F.col("landed_at"))
    return (exports.select("export_id", "exported_at", "landed_at")
            .join(per_export, "export_id", "left")
            .select("export_id", "exported_at", "landed_at",
                    F.coalesce("data_rows", zero).alias("data_rows"),
                    F.coalesce("has_header", F.lit(False)).alias("has_header"),
                    F.coalesce("short_rows", zero).alias("short_rows"),
                    F.coalesce("long_rows", zero).alias("long_rows"),
                    F.coalesce("bad_id_rows", zero).alias("bad_id_rows"),
                    F.coalesce(F.col("retry_copies").cast("bigint"), zero).alias("retry_copies"),
                    lag.cast("bigint").alias("lag_seconds")))


def _smaller_before(v: np.ndarray) -> np.ndarray:
    """For each position k of distinct integers ``v``, how many earlier entries are smaller.

    Bottom-up merge counting: at each level, every element of a right half counts the smaller
    elements of its left half with one vectorised binary search over all blocks at once.
    """
    m = len(v)
    counts = np.zeros(m, dtype=np.int64)
    pos = np.arange(m, dtype=np.int64)
    seg = v.astype(np.int64)
    width = 1
    while width < m:
        block = pos // (2 * width)
        right = (pos % (2 * width)) >= width
        keys = block[~right] * m + seg[~right]
        q_block = block[right]
        counts[pos[right]] += np.searchsorted(keys, q_block * m + v[right]) - np.searchsorted(keys, q_block * m)
        seg = np.sort(block * m + seg) - block * m
        width *= 2
    return counts


def _later_and_lower(group: pd.DataFrame) -> pd.DataFrame:
    """For each point, how many points of the group have a larger x and a smaller y.

    x and y are distinct integers: points are taken in descending x, and each counts the
    earlier points with a smaller y rank.
    """
    x = group["x"].to_numpy()
    y = group["y"].to_numpy()
    order = np.argsort(-x, kind="stable")
    y_rank = np.argsort(np.argsort(y, kind="stable"), kind="stable")
    counts = np.zeros(len(x), dtype=np.int64)
    counts[order] = _smaller_before(y_rank[order])
    return pd.DataFrame({"export_id": group["export_id"].to_numpy(), "n": counts})


def _grid_suffix_prefix(cells: pd.DataFrame) -> pd.DataFrame:
    """For each grid cell (i, g): points in cells with a larger block and a smaller bucket."""
    size = int(max(cells["bx"].max(), cells["by"].max())) + 1
    dense = np.zeros((size, size), dtype=np.int64)
    dense[cells["bx"].to_numpy(), cells["by"].to_numpy()] = cells["c"].to_numpy()
    # suffix over blocks (strictly larger), prefix over buckets (strictly smaller)
    suffix = np.cumsum(dense[::-1], axis=0)[::-1]
    suffix = np.vstack([suffix[1:], np.zeros((1, size), dtype=np.int64)])
    prefix = np.cumsum(suffix, axis=1)
    prefix = np.hstack([np.zeros((size, 1), dtype=np.int64), prefix[:, :-1]])
    bx, by = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
    return pd.DataFrame({"bx": bx.ravel(), "by": by.ravel(), "grid": prefix.ravel()})


# Block size of the dominance count: each pandas group holds at most this many exports.
MIN_BLOCK_ROWS = 100_000


def late_exports(exports: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Exports that landed after some export with a strictly later export time.

    ``overtaken_by`` counts exports F with ``F.exported_at > E.exported_at`` and
    ``F.landed_at < E.landed_at``. Ordering exports by ``(exported_at, landed_at, id)`` (x)
    and by ``(landed_at, exported_at, id)`` (y) turns this into counting points with a larger
    x and a smaller y, which is exact with ties. It is solved in blocks of positions: a coarse
    grid of block counts plus exact counts inside x-blocks, y-blocks and cells (vectorised
    merge counting in pandas), so no pair of exports is ever materialised and every group is
    bounded by the block size. The default
    block of ``n ** (2/3)`` exports keeps the coarse grid (``(n / block) ** 2`` cells) no larger
    than one block.
    """
    base = exports.select("export_id", "exported_at", "landed_at")
    a, l, i = F.col("exported_at"), F.col("landed_at"), F.col("export_id")
    ranked = global_positions(global_positions(base, [a, l, i], "x"), [l, a, i], "y")
    n = base.count()
    block = block_rows or (max(MIN_BLOCK_ROWS, math.ceil(n ** (2 / 3))) if n else MIN_BLOCK_ROWS)
    pts = ranked.select("export_id", "exported_at", "landed_at", "x", "y",
                        F.floor(F.col("x") / block).cast("long").alias("bx"),
                        F.floor(F.col("y") / block).cast("long").alias("by"))
    schema = "export_id long, n long"
    within_x = pts.groupBy("bx").applyInPandas(_later_and_lower, schema).withColumnRenamed("n", "nx")
    within_y = pts.groupBy("by").applyInPandas(_later_and_lower, schema).withColumnRenamed("n", "ny")
    within_c = pts.groupBy("bx", "by").applyInPandas(_later_and_lower, schema).withColumnRenamed("n", "nc")
    cells = pts.groupBy("bx", "by").agg(F.count("*").alias("c"))
    grid = (cells.groupBy(F.lit(0).alias("_all"))
            .applyInPandas(_grid_suffix_prefix, "bx long, by long, grid long"))
    counted = (pts.join(grid, ["bx", "by"], "left")
               .join(within_x, "export_id").join(within_y, "export_id").join(within_c, "export_id")
               .select("export_id", "exported_at", "landed_at",
                       (F.coalesce("grid", F.lit(0)) + F.col("nx") + F.col("ny") - F.col("nc"))
                       .cast("bigint").alias("overtaken_by")))
    return counted.where(F.col("overtaken_by") > 0)


def _row_fingerprint(seed: str):
    marked = F.transform(F.col("cells"), lambda x: F.struct(x.isNull().alias("n"), x.alias("v")))
    return F.xxhash64(F.lit(seed), F.col("row_index"), marked).cast("decimal(38,0)")


def duplicate_payloads(exports: DataFrame, rows: DataFrame) -> DataFrame:
    """Exports whose payload repeats an export with a smaller id.

    Exports are grouped by export time, row count and two order-free 64-bit row-hash sums in
    one pass over the rows. Only the rows of exports in a group with more than one member are
    then read again and checkpointed, and every candidate is verified row by row against the
    smallest id of its group, so a hash collision can never report a false copy.
    """
    listed = exports.select("export_id", "exported_at")
    distinct = rows.dropDuplicates(list(ROW_KEY))
    prints = (distinct.groupBy("export_id")
              .agg(F.count("*").alias("rows"), F.sum(_row_fingerprint("a")).alias("h1"),
                   F.sum(_row_fingerprint("b")).alias("h2"))
              .join(listed, "export_id"))
    groups = prints.groupBy("exported_at", "rows", "h1", "h2").agg(
        F.min("export_id").alias("duplicate_of"), F.count("*").alias("members"))
    candidates = (prints.join(groups.where(F.col("members") > 1), ["exported_at", "rows", "h1", "h2"])
                  .where(F.col("export_id") > F.col("duplicate_of"))
                  .select("export_id", "duplicate_of", "exported_at", "rows"))
    involved = (candidates.select("export_id")
                .unionByName(candidates.select(F.col("duplicate_of").alias("export_id"))).distinct())
    shared_dir(rows.sparkSession)
    subset = distinct.join(involved, "export_id", "left_semi").checkpoint(eager=True)
    mine = subset.join(candidates.select("export_id", "duplicate_of"), "export_id").alias("m")
    theirs = subset.select(F.col("export_id").alias("duplicate_of"), "row_index", "cells").alias("t")
    matched = (mine.join(theirs, (F.col("m.duplicate_of") == F.col("t.duplicate_of"))
                         & (F.col("m.row_index") == F.col("t.row_index"))
                         & F.col("m.cells").eqNullSafe(F.col("t.cells")))
               .groupBy(F.col("m.export_id").alias("export_id")).agg(F.count("*").alias("matched")))
    return (candidates.join(matched, "export_id")
            .where(F.col("matched") == F.col("rows"))
            .select("export_id", "duplicate_of", "exported_at", F.col("rows").cast("bigint").alias("rows")))


def trade_version_history(typed: DataFrame) -> DataFrame:
    """Per trade id: rows, exports, first and last export time, and whether it was seen open
    in an earlier export than the closed version that won."""
    keyed = typed.where(F.col("trade_id").isNotNull())
    version = F.struct(*[F.col(c) for c in VERSION_KEY])
    opened = position_open(F.col("sell_datetime"))
    per_export = keyed.groupBy("trade_id", "export_id").agg(
        F.count("*").alias("rows"), F.first("exported_at").alias("exported_at"),
        F.max_by(F.struct(F.col("exported_at"), opened.alias("open")), version).alias("w"),
        F.min(F.when(opened, F.col("exported_at"))).alias("first_open_at"),
        F.max(version).alias("v"))
    per_trade = per_export.groupBy("trade_id").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("*").alias("exports"),
        F.min("exported_at").alias("first_exported_at"), F.max("exported_at").alias("last_exported_at"),
        F.max_by("w", "v").alias("winner"), F.min("first_open_at").alias("first_open_at"))
    seen = (~F.col("winner.open")) & F.coalesce(F.col("first_open_at") < F.col("winner.exported_at"), F.lit(False))
    return per_trade.select("trade_id", "rows", "exports", "first_exported_at", "last_exported_at",
                            seen.alias("seen_open_then_closed"))


# Reference SQL (DuckDB), written as direct pairwise and per-key definitions.

EXPORT_AUDIT_SQL = f"""
WITH k AS (SELECT export_id, row_index, count(*) AS copies, any_value(cells) AS cells
           FROM journal_rows GROUP BY export_id, row_index),
a AS (SELECT export_id,
             count(*) FILTER (WHERE row_index >= 1) AS data_rows,
             bool_or(row_index = 0) AS has_header,
             count(*) FILTER (WHERE row_index >= 1 AND len(cells) < 35) AS short_rows,
             count(*) FILTER (WHERE row_index >= 1 AND len(cells) > 35) AS long_rows,
             count(*) FILTER (WHERE row_index >= 1 AND {int_cell_sql('cells[1]')} IS NULL) AS bad_id_rows,
             CAST(sum(copies - 1) AS BIGINT) AS retry_copies
      FROM k GROUP BY export_id)
SELECT e.export_id, e.exported_at, e.landed_at, coalesce(a.data_rows, 0) AS data_rows,
       coalesce(a.has_header, false) AS has_header, coalesce(a.short_rows, 0) AS short_rows,
       coalesce(a.long_rows, 0) AS long_rows, coalesce(a.bad_id_rows, 0) AS bad_id_rows,
       coalesce(a.retry_copies, 0) AS retry_copies,
       CAST(date_diff('second', e.exported_at, e.landed_at) AS BIGINT) AS lag_seconds
FROM sheet_exports e LEFT JOIN a ON e.export_id = a.export_id
"""

LATE_EXPORTS_SQL = """
SELECT e.export_id, e.exported_at, e.landed_at, count(*) AS overtaken_by
FROM sheet_exports e JOIN sheet_exports f ON f.exported_at > e.exported_at AND f.landed_at < e.landed_at
GROUP BY e.export_id, e.exported_at, e.landed_at
"""

DUPLICATE_PAYLOADS_SQL = """
WITH s AS (SELECT DISTINCT r.export_id, e.exported_at, r.row_index, r.cells
           FROM journal_rows r JOIN sheet_exports e ON r.export_id = e.export_id),
n AS (SELECT export_id, exported_at, count(*) AS rows FROM s GROUP BY export_id, exported_at),
pairs AS (
  SELECT a.export_id, b.export_id AS other, a.exported_at, a.rows
  FROM n a JOIN n b ON a.exported_at = b.exported_at AND a.rows = b.rows AND b.export_id < a.export_id
  WHERE (SELECT count(*) FROM s x JOIN s y ON x.row_index = y.row_index AND x.cells IS NOT DISTINCT FROM y.cells
         WHERE x.export_id = a.export_id AND y.export_id = b.export_id) = a.rows)
SELECT export_id, min(other) AS duplicate_of, exported_at, CAST(rows AS BIGINT) AS rows
FROM pairs GROUP BY export_id, exported_at, rows
"""

TRADE_VERSION_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_ROWS_SQL}) WHERE trade_id IS NOT NULL),
w AS (SELECT trade_id, exported_at AS w_at, coalesce(sell_datetime = TIMESTAMP '1970-01-01 00:00:00', false) AS w_open
      FROM t QUALIFY row_number() OVER (PARTITION BY trade_id
                                        ORDER BY exported_at DESC, export_id DESC, row_index DESC) = 1)
SELECT t.trade_id, count(*) AS rows, count(DISTINCT t.export_id) AS exports,
       min(t.exported_at) AS first_exported_at, max(t.exported_at) AS last_exported_at,
       (NOT any_value(w.w_open)) AND coalesce(bool_or(t.sell_datetime = TIMESTAMP '1970-01-01 00:00:00'
                                                    AND t.exported_at < w.w_at), false) AS seen_open_then_closed
FROM t JOIN w ON t.trade_id = w.trade_id
GROUP BY t.trade_id
"""
