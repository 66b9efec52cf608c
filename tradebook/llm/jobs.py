"""Ready-to-run corpus jobs: each reads tables stored under a folder and returns a DataFrame.

``documents`` has ``doc_id, text, lang, source``, ``labels`` has ``doc_id, quality, toxic``,
``embeddings`` has ``vec_id, embedding`` and ``pages`` has ``page_id, url, html``. Each job reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.llm import (exact_dedup, filter_audit, mixing, near_dedup, packing, phrases, quality, sharding, toxicity,
                           urls, warc)
from tradebook.llm import near_vectors as vectors
from tradebook.llm.text import read_table
from tradebook.llm.tokens import tokenizer_file
from tradebook.session import run_dir

# Curated sources get a fixed share of the tokens, and English about half of each domain.
SOURCE_MIX = mixing.Mix(
    domains={"curated": tuple(f"src{k}" for k in range(10, 20))},
    weights={"curated": 0.4, "other": 0.6, "en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each text, and the size of its group of copies."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.packed_sequences(read_table(spark, root, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that a mixture of all sources takes, once for each epoch."""
    return mixing.mixed_documents(read_table(spark, root, "documents"), SOURCE_MIX, tokenizer_file())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document on 24 equal shards, and its place with one more."""
    return sharding.sharded_documents(read_table(spark, root, "documents"), sharding.even_tree())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from the archives that this run writes."""
    return warc.read_archives(warc.write_archives(read_table(spark, root, "pages"), run_dir(spark, "archives")))


def judged_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.judged_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the url of every page; addresses that only mirror others are on the block list."""
    pages = read_table(spark, root, "pages")
    return urls.judged_urls(pages, urls.mirrored_urls(pages))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order, by language."""
    return filter_audit.filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
