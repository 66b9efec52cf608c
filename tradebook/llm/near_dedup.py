"""Near duplicates: documents that share at least 80 % of their four-word shingles.

Each distinct shingle set gets a signature of ``SYMBOLS`` min-hash values cut to 16 bits. Two sets
of similarity 0.8 differ in more than ``DISTANCE`` symbols once in several thousand cases. All
pairs up to that distance are found by a multi-index Hamming join: the signature is split into
``CHUNKS`` chunks, so by the pigeonhole principle such a pair has a chunk with at most one error,
and leaving out each symbol of a chunk in turn yields a key that both share. Rows meet under these
keys in blocks of bounded size. What they link forms clusters.

Texts that share a long passage, such as a template, also end up in one cluster. So the rows of a cluster are first
compared by sketches, which tell half alike from alike, and only what these still connect is compared
by the full shingle sets. Tasks emit the links that connect documents, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.graph import connected_components, connecting_links
from tradebook.llm.text import WordCodes, encoded, helper_name, window_codes
from tradebook.session import shared_dir

SHINGLE_WORDS = 4
PERCENT_SHARED = 80
SYMBOLS = 40
CHUNKS = 9
DISTANCE = 2 * CHUNKS - 1  # the most errors that leave one of the chunks with at most one
BLOCK = 512
SKETCH = 256  # shingles of a sketch, one byte each
DEVIATIONS = 5  # how far below its expected value the likeness of two sketches may lie

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, SYMBOLS, np.int64).astype(np.uint64) | np.uint64(1)
_PIECE = 4096  # shingles hashed at once, to bound memory on very long texts


def shingles(text: bytes, codes: WordCodes) -> np.ndarray:
    """Sorted codes of the distinct four-word shingles, of all words at once if there are fewer."""
    words = codes.of(text.lower().split())
    return np.unique(window_codes(words, min(SHINGLE_WORDS, max(1, len(words)))))


def signature(codes: np.ndarray) -> np.ndarray:
    """``SYMBOLS`` min-hash values of a set, 16 bits each."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(codes), _PIECE):
        piece = codes[start:start + _PIECE]
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, piece).min(axis=1), out=least)
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def sketch(codes: np.ndarray) -> bytes:
    """The size of a set and its smallest code in each of ``SKETCH`` equal ranges, cut to a byte (0: none)."""
    places = (codes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    found = np.zeros(SKETCH, np.uint8)
    found[places[first]] = codes[first] % np.uint64(255) + np.uint64(1)
    return len(codes).to_bytes(8, "little") + found.tobytes()


def near_sketches(sketches: pd.Series) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Compares sketches: alike unless the sets are surely less similar than ``PERCENT_SHARED``.

    The ranges in use hold a random sample, without repetition, of the codes of both sets.
    """
    rows = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, 8 + SKETCH)
    sizes, codes = rows[:, :8].copy().view("<i8")[:, 0], rows[:, 8:]
    share = PERCENT_SHARED / 100

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = codes[a], codes[b]
        used = ((x | y) > 0).sum(axis=1)
        same = ((x == y) & (x > 0)).sum(axis=1)
        union = (sizes[a] + sizes[b]) / (1 + share)  # at most, if they are similar enough
        spread = np.sqrt(share * (1 - share) * used * np.clip(1 - used / union, 0, 1))
        return same >= share * used - DEVIATIONS * spread - 1

    return similar


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature (a row): every chunk without each of its symbols in turn."""
    keys = []
    for chunk in np.array_split(np.arange(SYMBOLS), CHUNKS):
        for left_out in chunk:
            key = np.full(len(signatures), left_out + 1, np.uint64)
            for symbol in chunk[chunk != left_out]:
                key = (key ^ signatures[:, symbol]) * np.uint64(0xC2B2AE3D27D4EB4F)
                key ^= key >> np.uint64(29)
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, signature, sketch`` for every row; the last three are NULL without words."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            sizes, digests, signatures, sketches = [], [], [], []
            for text in encoded(batch.column("text")):
                found = shingles(text, codes)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=20).digest() if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
                sketches.append(sketch(found) if len(found) else None)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(signatures, pa.binary()), pa.array(sketches, pa.binary())],
                                  ["doc_id", "n_shingles", "digest", "signature", "sketch"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(described, "doc_id long, n_shingles long, digest binary, signature binary, sketch binary"))


def near_signatures(signatures: pd.Series) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Compares signatures: alike up to ``DISTANCE`` symbols apart."""
    symbols = np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, SYMBOLS)
    return lambda a, b: (symbols[a] != symbols[b]).sum(axis=1) <= DISTANCE


def near_texts(codes: WordCodes, texts: pd.Series) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Compares the full shingle sets of texts."""
    sets = [shingles(text.encode(), codes) for text in texts]
    sizes = np.array([len(found) for found in sets])

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(sizes[a], sizes[b]) >= PERCENT_SHARED * np.maximum(sizes[a], sizes[b])
        for k in np.flatnonzero(near):
            x, y = sets[a[k]], sets[b[k]]
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            near[k] = 100 * shared >= PERCENT_SHARED * (len(both) - shared)
        return near

    return similar


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all sets (``id, signature``) up to ``DISTANCE`` symbols apart."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start:start + 2000]
                keys = chunk_keys(np.frombuffer(b"".join(part["signature"]), np.uint16).reshape(-1, SYMBOLS))
                yield pd.DataFrame({"group": keys.ravel(), "id": np.repeat(part["id"].to_numpy(), keys.shape[1])})

    return connecting_links(sets.mapInPandas(keyed, "group long, id long"),
                            sets.withColumnRenamed("signature", "content"), near_signatures, BLOCK)


def text_clusters(sets: DataFrame) -> DataFrame:
    """``node, component`` of the sets (``id, signature, sketch``) that signatures and sketches connect."""
    clusters = connected_components(candidate_links(sets.select("id", "signature")))
    return connected_components(connecting_links(
        clusters.select(F.col("component").alias("group"), F.col("node").alias("id")),
        sets.select("id", F.col("sketch").alias("content")), near_sketches, BLOCK))


def confirmed_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the documents of a cluster whose full sets are similar enough."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").alias("content"))
    return connecting_links(clusters.select(F.col("component").alias("group"), F.col("node").alias("id")),
                            texts.where("content IS NOT NULL"), partial(near_texts, WordCodes()), BLOCK)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    A component is named by its smallest ``doc_id``, the one document of it that is kept. A text
    without words, a NULL text and a row without an id are linked with nothing and kept. Rows that
    repeat an id are one document: what any of its texts is linked with, all are. Other columns are
    not read.
    """
    shared_dir(docs.sparkSession)
    sets = shingle_sets(docs).checkpoint()
    distinct = (sets.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
                .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"),
                     F.min("signature").alias("signature"), F.min("sketch").alias("sketch")).checkpoint())
    components = connected_components(confirmed_links(docs, text_clusters(distinct.select("id", "signature", "sketch"))))
    linked = (distinct.join(components, distinct["id"] == components["node"], "left")
              .where("copies > 1 OR component IS NOT NULL")
              .select("digest", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sets.drop("signature", "sketch").join(linked, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document for each component, all columns as they are. Rows that repeat an id
    stay or go together."""
    name = helper_name(docs)
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col(name), "left_anti")
