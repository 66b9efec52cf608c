"""From landed sheet rows to the typed trade journal.

The flow is ``sheet_scan -> bind_columns -> prune_columns -> typed_rows -> typed_journal``.
Every step is a narrow projection except two: removing landing retries (a shuffle on the
row key) and choosing the newest version of each trade (a partial-then-final aggregation on
``trade_id``, so no single task ever holds every version of a busy trade).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions.casts import serial_to_date, serial_to_timestamp, to_decimal, to_int
from tradebook.schema import (
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    INT_COLUMNS,
    KEPT_COLUMNS,
    PLACEHOLDER_COLUMNS,
    RAW_COLUMNS,
    TIMESTAMP_COLUMN,
    TYPED_SCHEMA,
    VERSION_KEY,
)

ROW_KEY = ("export_id", "row_index")

# Kept columns that are converted from text (the rest pass through as text).
TYPED_COLUMNS = frozenset(INT_COLUMNS + DECIMAL_COLUMNS + DATE_COLUMNS + (TIMESTAMP_COLUMN,))


def data_rows(exports: DataFrame, rows: DataFrame, distinct: bool = True) -> DataFrame:
    """Sheet rows (``row_index >= 1``) of listed exports with ``exported_at`` attached.

    Header rows are dropped unread. With ``distinct``, identical landing retries of one
    ``(export_id, row_index)`` collapse to one row; callers that pick one row per key anyway
    can skip that shuffle.
    """
    listed = exports.select("export_id", "exported_at")
    body = rows.where(F.col("row_index") >= 1).join(listed, "export_id", "inner")
    if distinct:
        # An exchange of its own leaves the join free to split an export with very many rows.
        body = body.repartition(*ROW_KEY).dropDuplicates(list(ROW_KEY))
    return body.select("export_id", "row_index", "exported_at", "cells")


def sheet_scan(exports: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per distinct data row: ``export_id, row_index, exported_at, cells`` unchanged."""
    return data_rows(exports, rows, distinct=True)


def cell(position: int) -> Column:
    """Cell at 1-based ``position`` of ``cells``; NULL past the end of a short row."""
    return F.get(F.col("cells"), position - 1)


def bound_cells() -> list[Column]:
    """The 35 sheet positions as named text columns."""
    return [cell(i + 1).alias(name) for i, name in enumerate(RAW_COLUMNS)]


def bind_columns(scanned: DataFrame) -> DataFrame:
    """Bind cells by position to the 35 raw journal columns, all text, values untouched."""
    return scanned.select("export_id", "row_index", *bound_cells())


def prune_columns(bound: DataFrame) -> DataFrame:
    """Drop the 13 placeholder positions, keeping the 22 named columns in sheet order."""
    return bound.drop(*PLACEHOLDER_COLUMNS)


def typed_value(name: str, text: Column) -> Column:
    """Typed value of journal column ``name`` from its cell text."""
    if name in INT_COLUMNS:
        return to_int(text)
    if name in DECIMAL_COLUMNS:
        return to_decimal(text)
    if name in DATE_COLUMNS:
        return serial_to_date(text)
    if name == TIMESTAMP_COLUMN:
        return serial_to_timestamp(text)
    return text


def typed_columns(source: callable = F.col) -> list[Column]:
    """The 22 typed journal columns, reading each cell through ``source(name)``."""
    return [typed_value(name, source(name)).alias(name) for name in KEPT_COLUMNS]


def typed_rows(scanned: DataFrame) -> DataFrame:
    """Type the 22 kept cells of every data row, before choosing between versions."""
    positions = {name: i + 1 for i, name in enumerate(RAW_COLUMNS)}
    texts = scanned.select("export_id", "row_index", "exported_at",
                           *[cell(positions[name]).alias(name) for name in KEPT_COLUMNS])
    return texts.select("export_id", "row_index", "exported_at", *typed_columns())


def newest_versions(typed: DataFrame, key: str = "trade_id", keep_version: bool = False) -> DataFrame:
    """One row per non-null ``key``: the version with the greatest ``VERSION_KEY``.

    Landing order plays no part, so a late-landing older export never replaces a newer one.
    The aggregation combines map-side, so a trade with many versions costs one row per task.
    With ``keep_version`` the winning key is kept as a ``_version`` struct, so that stored
    journals can be merged with later batches by the same rule.
    """
    payload = F.struct(*[F.col(c) for c in KEPT_COLUMNS])
    if "_version" in typed.columns:
        version = F.col("_version")
    else:
        version = F.struct(*[F.col(c) for c in VERSION_KEY])
    winners = (typed.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.max_by(payload, version).alias("v"), F.max(version).alias("_version")))
    cols = [F.col(c) if c == key else F.col("v")[c].alias(c) for c in KEPT_COLUMNS]
    return winners.select(*cols, "_version") if keep_version else winners.select(*cols)


def current_trades(body: DataFrame, keep_version: bool = False, without: tuple[str, ...] = ()) -> DataFrame:
    """The newest version of each trade among data rows, typed.

    Only the trade id is typed before the choice; the other cells travel as text and are typed
    afterwards, on winning rows alone and spread over all tasks. Columns named in ``without`` are
    not carried along and come out as NULL.
    """
    cells = F.struct(*[cell(i + 1).alias(name) for i, name in enumerate(RAW_COLUMNS)
                       if name in KEPT_COLUMNS and name not in without])
    winners = (body.select(to_int(cell(1)).alias("_id"), cells.alias("_cells"), F.struct(*VERSION_KEY).alias("_version"))
               .where(F.col("_id").isNotNull()).groupBy("_id")
               .agg(F.max_by("_cells", "_version").alias("_cells"), F.max("_version").alias("_version")))
    typed = [F.col("_id").alias(name) if name == "trade_id"
             else F.lit(None).cast(TYPED_SCHEMA[name].dataType).alias(name) if name in without
             else typed_value(name, F.col("_cells")[name]).alias(name) for name in KEPT_COLUMNS]
    return winners.select(*typed, *(["_version"] if keep_version else []))


def typed_journal(exports: DataFrame, rows: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """The current trade journal: the newest typed version of each trade id (22 columns)."""
    return current_trades(data_rows(exports, rows, distinct=False), without=without)


def row_quarantine(scanned: DataFrame) -> DataFrame:
    """Data rows whose trade id cell does not type to an integer, with the reason.

    Landing retries may still be among ``scanned``; only the few bad rows are compared.

    ``empty_row`` when every cell is NULL or blank (a blank sheet row), else ``bad_trade_id``.
    """
    empty = F.forall(F.col("cells"), lambda x: x.isNull() | (x == F.lit("")))
    return (scanned.where(to_int(cell(1)).isNull()).dropDuplicates(list(ROW_KEY))
            .select("export_id", "row_index", "exported_at",
                    cell(1).alias("trade_id_text"),
                    F.when(empty, "empty_row").otherwise("bad_trade_id").alias("reason")))


def trade_id_conflicts(scanned: DataFrame) -> DataFrame:
    """Trade ids whose rows carry more than one distinct content (the 35 bound texts)."""
    content = F.struct(*bound_cells()).alias("content")
    per_content = (scanned.select(to_int(cell(1)).alias("trade_id"), content,
                                  "export_id", "row_index", "exported_at")
                   .where(F.col("trade_id").isNotNull())
                   .groupBy("trade_id", "content")
                   .agg(F.count("*").alias("rows"),
                        F.min("exported_at").alias("first_exported_at"),
                        F.max("exported_at").alias("last_exported_at")))
    return (per_content.groupBy("trade_id")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count("*").cast("bigint").alias("versions"),
                 F.min("first_exported_at").alias("first_exported_at"),
                 F.max("last_exported_at").alias("last_exported_at"))
            .where(F.col("versions") >= 2))


def cell_profile(scanned: DataFrame) -> DataFrame:
    """Per sheet position: rows, absent cells, blank cells and cells that fail to type.

    One pass computes all 35 positions' counters as a single aggregate row, which is then
    unpivoted, so the data is scanned once whatever the number of positions.
    """
    aggs = [F.count("*").alias("rows")]
    for i, name in enumerate(RAW_COLUMNS):
        text = cell(i + 1)
        aggs.append(F.count_if(text.isNull()).alias(f"a{i}"))
        aggs.append(F.count_if(text == F.lit("")).alias(f"b{i}"))
        if name in TYPED_COLUMNS:
            bad = text.isNotNull() & (text != F.lit("")) & typed_value(name, text).isNull()
            aggs.append(F.count_if(bad).alias(f"u{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"u{i}"))
    totals = scanned.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("cell_position"), F.lit(name).alias("column_name"),
                 F.col(f"a{i}").alias("absent"), F.col(f"b{i}").alias("blank"),
                 F.col(f"u{i}").alias("untyped"))
        for i, name in enumerate(RAW_COLUMNS)])
    return (totals.select("rows", F.inline(entries))
            .select("cell_position", "column_name", F.col("rows").cast("bigint").alias("rows"),
                    F.col("absent").cast("bigint").alias("absent"),
                    F.col("blank").cast("bigint").alias("blank"),
                    F.col("untyped").cast("bigint").alias("untyped")))


# Reference SQL (DuckDB) over the landed tables registered as views under their names.


def _cell_sql(position: int) -> str:
    return f"cells[{position}]"


def int_cell_sql(text: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({text}) AS DECIMAL(38,28))) AS INTEGER)"


def _typed_sql(name: str, text: str) -> str:
    if name in INT_COLUMNS:
        return int_cell_sql(text)
    if name in DECIMAL_COLUMNS:
        return f"TRY_CAST(trim({text}) AS DECIMAL(8,4))"
    if name in DATE_COLUMNS:
        days = int_cell_sql(text)
        return f"(CASE WHEN {days} BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + {days} END)"
    if name == TIMESTAMP_COLUMN:
        micros = (f"round(CAST(TRY_CAST(trim({text}) AS DECIMAL(38,28)) AS DECIMAL(25,15))"
                  f" * CAST(86400000000 AS DECIMAL(12,0)))")
        closed = (f"(CASE WHEN {micros} >= 0 AND {micros} < 255611462400000000 "
                  f"THEN make_timestamp(CAST({micros} AS BIGINT) - 2209161600000000) END)")
        return (f"(CASE WHEN {text} IS NULL OR {text} <= '0' THEN TIMESTAMP '1970-01-01 00:00:00' "
                f"ELSE {closed} END)")
    return text


SHEET_SCAN_SQL = """
SELECT DISTINCT r.export_id, r.row_index, e.exported_at, r.cells
FROM journal_rows r JOIN sheet_exports e ON r.export_id = e.export_id
WHERE r.row_index >= 1
"""

BIND_COLUMNS_SQL = "SELECT export_id, row_index, " + ", ".join(
    f'{_cell_sql(i + 1)} AS "{name}"' for i, name in enumerate(RAW_COLUMNS)) + f" FROM ({SHEET_SCAN_SQL})"

PRUNE_COLUMNS_SQL = "SELECT export_id, row_index, " + ", ".join(
    f'"{name}"' for name in KEPT_COLUMNS) + f" FROM ({BIND_COLUMNS_SQL})"

_POSITIONS = {name: i + 1 for i, name in enumerate(RAW_COLUMNS)}

TYPED_ROWS_SQL = "SELECT export_id, row_index, exported_at, " + ", ".join(
    f"{_typed_sql(name, _cell_sql(_POSITIONS[name]))} AS {name}" for name in KEPT_COLUMNS
) + f" FROM ({SHEET_SCAN_SQL})"

TYPED_JOURNAL_SQL = "SELECT " + ", ".join(KEPT_COLUMNS) + f""" FROM ({TYPED_ROWS_SQL})
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY exported_at DESC, export_id DESC, row_index DESC) = 1
"""

ROW_QUARANTINE_SQL = f"""
SELECT export_id, row_index, exported_at, cells[1] AS trade_id_text,
       CASE WHEN len(list_filter(cells, lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'empty_row'
            ELSE 'bad_trade_id' END AS reason
FROM ({SHEET_SCAN_SQL})
WHERE {int_cell_sql('cells[1]')} IS NULL
"""

TRADE_ID_CONFLICTS_SQL = f"""
WITH b AS (SELECT {int_cell_sql('trade_id')} AS tid, * FROM ({BIND_COLUMNS_SQL}) x
           JOIN (SELECT export_id AS e2, row_index AS r2, exported_at FROM ({SHEET_SCAN_SQL})) s
             ON x.export_id = s.e2 AND x.row_index = s.r2)
SELECT tid AS trade_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT [{", ".join(f'"{n}"' for n in RAW_COLUMNS)}]) AS BIGINT) AS versions,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM b WHERE tid IS NOT NULL
GROUP BY tid
HAVING count(DISTINCT [{", ".join(f'"{n}"' for n in RAW_COLUMNS)}]) >= 2
"""
