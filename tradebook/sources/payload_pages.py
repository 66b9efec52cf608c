"""Kept payload pages: JSON text of up to some thousand sheet rows each, as sheet rows again.

A page is one JSON object ``{"values": [[cells], ...]}``. Python's strict parser reads it inside the
tasks, because Spark's own JSON functions accept text after the object and rewrite some numbers,
while cells must keep the exact text of the page.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ("file_name", "first_row")
_ROWS = pa.list_(pa.list_(pa.string()))
TASK_BYTES = 16 << 20  # of page text, on average
PARSED_BYTES = 1 << 20  # of page text whose rows a task holds at once; a longer page stands alone


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text(cell: object) -> str | None:
    """The text of a parsed cell. Half a surrogate pair, which no UTF-8 text can hold, becomes ``?``."""
    if cell is None:
        return None
    text = cell if isinstance(cell, str) else json.dumps(cell)
    return text if text.isascii() else text.encode(errors="replace").decode()


def page_rows(body: str | None) -> list[list[str | None]] | None:
    """The rows of a page, none for a page without ``values``, or None if the page cannot be read."""
    try:
        page = json.loads(body or "", parse_int=str, parse_float=str, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    rows = page.get("values", []) if isinstance(page, dict) else None
    if not isinstance(rows, list) or not all(isinstance(row, list) for row in rows):
        return None
    return [[_text(cell) for cell in row] for row in rows]


def runs_of_pages(bodies: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of pages with about ``PARSED_BYTES`` of text each."""
    before = np.cumsum(pc.fill_null(pc.binary_length(bodies), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(before // PARSED_BYTES)) + 1).tolist(), len(bodies)]
    return ((start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def parsed_pages(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """``file_name, first_row, rows`` for each distinct page; ``rows`` is NULL if it cannot be read.

    Pages are dealt to as many tasks as their text needs, so that a task takes no more memory for more
    pages. Callers whose pages have no copies can skip that shuffle with ``distinct=False``.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in runs_of_pages(batch.column("body")):
                part = batch.slice(start, length)
                rows = pa.array([page_rows(body.as_py()) for body in part.column("body")], _ROWS)
                yield pa.record_batch([part.column("file_name"), part.column("first_row"), rows], [*PAGE_KEY, "rows"])

    bodies = pages.select(*PAGE_KEY, "body")
    if distinct:
        size = bodies.agg(F.sum(F.octet_length("body"))).first()[0] or 0
        bodies = bodies.repartition(-(-size // TASK_BYTES) or 1, *PAGE_KEY).dropDuplicates(list(PAGE_KEY))
    return bodies.mapInArrow(parsed, "file_name string, first_row long, rows array<array<string>>")


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """``file_name, first_row`` of the pages that cannot be read."""
    return parsed.where(F.col("rows").isNull()).select(*PAGE_KEY)


def page_sheet_rows(parsed: DataFrame, exports: DataFrame) -> DataFrame:
    """``export_id, row_index, cells`` for each row of the pages of listed exports, without headers.

    A file that several exports name gives its rows to each of them.
    """
    return (parsed.join(exports.select("export_id", "file_name"), "file_name")
            .select("export_id", "first_row", F.posexplode("rows").alias("place", "cells"))
            .select("export_id", (F.col("first_row") + F.col("place")).alias("row_index"), "cells")
            .where("row_index >= 1"))
