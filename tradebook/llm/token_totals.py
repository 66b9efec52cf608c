"""Token totals by source, language and tokenizer version, kept up to date from changes.

A change adds a document (sign 1) or takes one away (sign -1); a revised document is both, with its
old and its new text. Batches of changes are summed and stored, and the totals are the sum of all
stored batches, so no batch reads what earlier ones counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm.tokens import token_count

KEYS = ("source", "lang", "tokenizer")
DELTA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def batch_totals(changes: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """Signed sums of ``changes`` (``text, source, lang, sign``) for each tokenizer version, given
    as name and file. NULL texts count as documents without tokens."""
    counts = F.array(*[F.struct(F.lit(name).alias("tokenizer"), token_count(changes["text"], path).alias("tokens"))
                       for name, path in tokenizers.items()])
    return (changes.select("source", "lang", F.col("sign").cast("long"), F.inline(counts))
            .groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")))


def commit_batch(changes: DataFrame, batch: str, folder: str, tokenizers: Mapping[str, str]) -> None:
    """Adds a batch of changes to the totals under ``folder``.

    The sums are written first, then a commit record names them. A batch that was stopped has no
    record and doesn't count; one that is committed again counts once.
    """
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    if not _commits(spark, folder).where(F.col("batch") == batch).isEmpty():
        return
    (batch_totals(changes, tokenizers).withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
     .write.mode("append").parquet(f"{folder}/sums"))
    record = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    record.coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def create_totals(spark: SparkSession, folder: str) -> None:
    """Starts empty totals in a new ``folder``."""
    spark.createDataFrame([], DELTA).write.parquet(f"{folder}/sums")
    spark.createDataFrame([], "batch string, attempt string").write.parquet(f"{folder}/commits")


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("batch string, attempt string").parquet(f"{folder}/commits")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; groups that have
    lost all their documents are left out."""
    valid = _commits(spark, folder).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (spark.read.schema(DELTA).parquet(f"{folder}/sums").join(valid, ["batch", "attempt"])
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 OR tokens <> 0"))
