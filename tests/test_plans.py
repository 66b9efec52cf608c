"""Full refresh, resumable batched upserts and streaming ingestion against the batch journal."""

import datetime
import glob
import os
import shutil

import golden
import oracle
import pytest
from pyspark.sql import functions as F

from tradebook import jobs
from tradebook.operators import enrich
from tradebook.schema import JOURNAL_ROWS_SCHEMA, SHEET_EXPORTS_SCHEMA
from tradebook.sources.tables import read_landed
from tradebook.streaming import ingest as stream_ingest


def _land(spark, rows, folder, groups, tmp, first=0):
    """Writes rows into ``folder`` as one flat Parquet file per export group."""
    os.makedirs(folder, exist_ok=True)
    for i, ids in enumerate(groups, start=first):
        part = os.path.join(tmp, f"stage-{i}")
        rows.where(F.col("export_id").isin(ids)).coalesce(1).write.parquet(part)
        for f in glob.glob(os.path.join(part, "part-*.parquet")):
            shutil.move(f, os.path.join(folder, f"rows-{i:03d}.parquet"))


def _journal_rows(spark, trades):
    """Made-up sheet rows: (export, row, trade id) with a ticker and nothing else; row 0 is a header."""
    cells = [(e, r, ["id"] if r == 0 else [str(t), None, "ABC"]) for e, r, t in trades]
    return spark.createDataFrame(cells, JOURNAL_ROWS_SCHEMA)


def _exports(spark, ids):
    at = datetime.datetime(2021, 1, 1)
    made = [(i, "key", "A1", "ROWS", at + datetime.timedelta(days=i), at, f"f{i}") for i in ids]
    return spark.createDataFrame(made, SHEET_EXPORTS_SCHEMA)


def test_rows_wait_for_their_export(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / name) for name in ("rows", "journal", "ckpt"))
    listed = [_exports(spark, [1])]

    def ingest_now():
        stream = stream_ingest.read_rows_stream(spark, landing)
        return {r.trade_id for r in stream_ingest.ingest_available(stream, lambda: listed[0], table, ckpt).collect()}

    _journal_rows(spark, [(1, 0, None)]).write.parquet(landing)  # a header alone
    assert ingest_now() == set()
    _journal_rows(spark, [(1, 1, 10), (2, 1, 20)]).write.mode("append").parquet(landing)
    assert ingest_now() == {10}
    listed[0] = _exports(spark, [1, 2])
    assert ingest_now() == {10, 20}
    _journal_rows(spark, [(2, 2, 30)]).write.mode("append").parquet(landing)
    assert ingest_now() == {10, 20, 30}


def test_streaming_job_reads_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    for table in (*read_landed(spark, f"{data_root}/sf0.001"),):
        name = "journal_rows" if "cells" in table.columns else "sheet_exports"
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = oracle.rows_of(jobs.typed_journal(spark, str(tmp_path)))
    assert oracle.rows_of(jobs.streaming_journal_ingest(spark, str(tmp_path))) == expected


def _planned(table):
    return table._jdf.queryExecution().executedPlan().toString()
