"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. Its result is written as Parquet in
a new folder under the session's shared folder and read again, so a lost executor never costs more
than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from tradebook.llm.jobs import SOURCE_MIX
from tradebook.llm.text import read_table
from tradebook.llm.tokens import tokenizer_file
from tradebook.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source mix, repeated for each epoch."""
    return mixing.mix_sources(docs, SOURCE_MIX, tokenizer_file())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in the training sequences."""
    return packing.packed_sequences(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table under ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
