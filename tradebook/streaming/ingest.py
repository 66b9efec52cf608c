"""Structured Streaming ingestion of sheet rows into the stored journal.

Landed rows are read as a file stream; each micro-batch is typed, reduced to its newest
version per trade, and merged into the stored journal by the journal rule, so repeated
deliveries change nothing and a late row of an older export never replaces a newer version.
The stream's checkpoint records progress, and every committed journal snapshot records its
batch id: a batch replayed after a restart is recognised and skipped.

A row may land before its export is listed. It waits in a folder that the commit names, and is
merged with the first batch after the export appears.

Optional report maintainers run after each merge with the part of the journal that it rewrote.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradebook.plans.upsert import merge_batch
from tradebook.schema import JOURNAL_ROWS_SCHEMA
from tradebook.sources import store

Exports = DataFrame | Callable[[], DataFrame]


@dataclasses.dataclass
class Change:
    """The buckets of the journal that a commit rewrote, before (None: there was no journal) and after it,
    and the whole journal since."""

    before: DataFrame | None
    after: DataFrame
    journal: DataFrame


ReportHook = Callable[[SparkSession, Change, int], None]


def _listed(exports: Exports) -> DataFrame:
    return exports() if callable(exports) else exports


def read_rows_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Sheet rows landed as Parquet files under ``folder`` (optionally only names matching
    ``file_glob``), as a stream with the fixed row schema."""
    reader = spark.readStream.schema(JOURNAL_ROWS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def committed_change(spark: SparkSession, table_dir: str, batch_id: int) -> Change | None:
    """What the commit of ``batch_id`` changed; None when not committed."""
    log = store.commits(spark, table_dir)
    mine = log.where(F.col("batch_id") == batch_id).collect()
    if not mine:
        return None
    prior = log.where(F.col("seq") == mine[0]["seq"] - 1).collect()
    old, new = prior[0] if prior else None, mine[0]
    return Change(store.snapshot_of(spark, old, other_than=new), store.snapshot_of(spark, new, other_than=old),
                  store.snapshot_of(spark, new))


def _merge_listed(exports: DataFrame, rows: DataFrame | None, table_dir: str, batch_id: int | None,
                  bucket_count: int) -> None:
    """Merges new rows and those that waited; rows of exports not listed yet wait on."""
    spark = exports.sparkSession
    last = store.latest_commit(spark, table_dir)
    if last is not None and last["waiting"]:
        waited = spark.read.schema(JOURNAL_ROWS_SCHEMA).parquet(last["waiting"])
        rows = waited if rows is None else rows.unionByName(waited)
    if rows is None:
        return
    path = f"{table_dir.rstrip('/')}/_waiting/{uuid.uuid4().hex}"
    rows.join(exports.select("export_id"), "export_id", "left_anti").write.parquet(path)
    merge_batch(spark, exports, rows, table_dir, batch_id=batch_id, bucket_count=bucket_count, waiting=path)


def start_journal_stream(rows_stream: DataFrame, exports: Exports, table_dir: str, checkpoint_dir: str,
                         hooks: list[ReportHook] | None = None, available_now: bool = True,
                         processing_time: str | None = None,
                         bucket_count: int = store.DEFAULT_BUCKETS) -> StreamingQuery:
    """Starts the stream that upserts the journal under ``table_dir`` once per micro-batch.

    ``exports`` may be a function that reads the listed exports anew for every micro-batch.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        change = committed_change(spark, table_dir, batch_id)
        if change is None:
            _merge_listed(_listed(exports), batch, table_dir, batch_id, bucket_count)
            change = committed_change(spark, table_dir, batch_id)
        # Each report skips batches it already committed, so a replay after a stop
        # completes whatever the interrupted batch left undone.
        for hook in hooks or []:
            hook(spark, change, batch_id)

    writer = rows_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_available(rows_stream: DataFrame, exports: Exports, table_dir: str, checkpoint_dir: str,
                     hooks: list[ReportHook] | None = None, bucket_count: int = store.DEFAULT_BUCKETS) -> DataFrame:
    """Processes every row available now, then returns the stored journal.

    Rows that waited for an export listed since then are merged at the end, as a batch numbered
    below zero, also when no new row has landed.
    """
    spark = rows_stream.sparkSession
    start_journal_stream(rows_stream, exports, table_dir, checkpoint_dir, hooks,
                         bucket_count=bucket_count).awaitTermination()
    last, listed = store.latest_commit(spark, table_dir), _listed(exports)
    if last is not None and last["waiting"]:
        waiting = spark.read.schema(JOURNAL_ROWS_SCHEMA).parquet(last["waiting"])
        if not waiting.join(listed, "export_id", "left_semi").isEmpty():
            batch_id = -2 - last["seq"]
            _merge_listed(listed, None, table_dir, batch_id, bucket_count)
            for hook in hooks or []:
                hook(spark, committed_change(spark, table_dir, batch_id), batch_id)
    return store.read_journal(spark, table_dir)
