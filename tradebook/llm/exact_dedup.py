"""Exact duplicates: documents whose texts are equal once white space is removed.

Copies are combined in three stages, each comparing the full content: map tasks combine their
own copies, copies of one digest are merged (the digests of large groups spread over salts), and
the winners of the salts are combined. Content is shuffled once; after the merge only the few
salted groups still carry it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.text import SPACE, helper_name, whole_text
from tradebook.session import shared_dir

SALTS = 64


def content(text: Column) -> Column:
    """The text without white space."""
    return F.regexp_replace(text, f"{SPACE}+", "")


def _identified(docs: DataFrame) -> list[Column]:
    text = whole_text(docs["text"])
    return [docs["doc_id"].alias("doc_id"), F.length(text).alias("length"),
            F.sha2(content(text).cast("binary"), 256).alias("text_sha256")]


def _large_groups(rows: DataFrame, parts: int) -> DataFrame:
    """Digests that hold more rows than an even share of one of ``parts`` tasks: fewer than
    ``parts`` of them, whatever the input."""
    share = max(1, rows.count() // parts)
    return rows.groupBy("text_sha256").count().where(F.col("count") > share).select("text_sha256")


def copy_groups(docs: DataFrame, large: DataFrame) -> DataFrame:
    """Groups of two or more equal texts: ``text_sha256``, ``group_size`` and ``best``, the
    negated length and the id of the row that stays."""
    text = whole_text(docs["text"])
    rows = docs.select(*_identified(docs), content(text).alias("content"))
    spread = (rows.join(F.broadcast(large.withColumn("is_large", F.lit(True))), "text_sha256", "left")
              .withColumn("salt", F.when(F.col("is_large"), 1 + F.spark_partition_id() % SALTS).otherwise(0)))
    best = F.struct((-F.col("length")).alias("length"), F.col("doc_id"))
    merged = (spread.groupBy("text_sha256", "salt", "content")
              .agg(F.count("*").alias("group_size"), F.min(best).alias("best")))
    # A group without a salt is complete and told from others by its best row.
    return (merged.groupBy("text_sha256",
                           F.when(F.col("salt") > 0, F.col("content")).alias("content"),
                           F.when(F.col("salt") == 0, F.col("best")).alias("complete"))
            .agg(F.sum("group_size").alias("group_size"), F.min("best").alias("best"))
            .where(F.col("group_size") > 1)
            .select("text_sha256", "group_size", "best"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256, length``.

    Of equal texts the longest original stays, then the one with the smallest ``doc_id``. NULL
    and blank texts are all equal to the empty text. Of rows that repeat both the id and the text,
    one is kept. A NULL ``doc_id`` sorts first. Other columns of ``docs`` are not read.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(*_identified(docs)).checkpoint()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = copy_groups(docs, _large_groups(rows, parts))
    again = Window.partitionBy("text_sha256", "doc_id", "length").orderBy(F.lit(0))
    best = F.struct((-F.col("length")).alias("length"), F.col("doc_id"))
    alone = F.col("group_size").isNull()
    return (rows.withColumn("repeat", F.row_number().over(again))
            .join(groups, "text_sha256", "left")
            .select("doc_id",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (alone | (best.eqNullSafe(F.col("best")) & (F.col("repeat") == 1))).alias("kept"),
                    "text_sha256", "length"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns as they are."""
    judged = (exact_duplicates(docs).groupBy("doc_id", "length", "text_sha256")
              .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows")).checkpoint())
    own, name = _identified(docs), helper_name(docs)
    names = [f"{name}{k}" for k in range(len(own))]
    dropped = judged.where("NOT kept").select("doc_id", "length", "text_sha256").toDF(*names)
    same = [column.eqNullSafe(F.col(other)) for column, other in zip(own, names)]
    rest = docs.join(dropped, reduce(and_, same), "left_anti")
    if judged.where("kept AND rows > 1").isEmpty():
        return rest
    return rest.withColumn(name, own[-1]).dropDuplicates(["doc_id", name]).drop(name)
