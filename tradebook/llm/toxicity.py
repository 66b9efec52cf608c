"""Toxic text found by non-negative positive-unlabelled learning.

Confirmed toxic documents are the positives; every other document counts as unlabelled, since a
text nobody has confirmed may still be toxic. The classifier, a logistic model over the words
that a text contains, minimises the risk estimate that corrects the unlabelled part by the class
prior and never lets it fall below zero (Kiryo et al., 2017). It is trained in numpy on bounded
samples and scores every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.llm.text import REMEMBERED_WORDS, encoded, whole_text
from tradebook.session import shared_dir

FEATURES = 1 << 18
MAX_POSITIVES = 6_000
MAX_UNLABELLED = 12_000
STEPS = 500
LEARNING_RATE = 0.05
PENALTY = 2e-5
TELLING_ERRORS = 4
TOXIC_SCORE = 0.7
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.weights[features].sum() + self.bias))))


class _Slots(dict):
    """Features of each lower-case word: the word and its first four and five letters, so that
    endings never seen in training still count."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        parts = {word, f"{word[:4]}-", f"{word[:5]}-"}
        slots = tuple(xxhash.xxh3_64_intdigest(part) % FEATURES for part in parts)
        if len(self) < REMEMBERED_WORDS:
            self[word] = slots
        return slots


def word_features(text: str, slots: _Slots) -> np.ndarray:
    """Features of the distinct words of ``text``, letters only, in lower case."""
    found = set().union(*map(slots.__getitem__, set(_LETTERS.findall(text.lower()))))
    return np.fromiter(found, np.int32, len(found))


def _bounded(ids: DataFrame, most: int, seed: int) -> DataFrame:
    """At most ``most`` of the ids, drawn by hash, so the same ones however the rows are stored."""
    share = min(1.0, most / max(1, ids.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return ids.where(draw < 2 * share).orderBy(draw, "doc_id").limit(most)


def telling_features(sample: DataFrame) -> np.ndarray:
    """Marks the features that positive and unlabelled texts (``positive, features``) contain at clearly
    different rates; only these get a weight."""
    texts = dict(map(tuple, sample.groupBy("positive").count().collect()))
    counts = (sample.select("positive", F.explode("features").alias("feature"))
              .groupBy("positive", "feature").count().toPandas())  # at most two rows for each feature
    n, m = max(1, texts.get(True, 0)), max(1, texts.get(False, 0))
    found, usual = (np.bincount(rows["feature"], rows["count"], FEATURES)
                    for rows in (counts[counts["positive"]], counts[~counts["positive"]]))
    rate = (found + usual) / (n + m)
    error = np.sqrt(np.maximum(rate * (1 - rate), 1e-12) * (1 / n + 1 / m))
    return np.abs(found / n - usual / m) > TELLING_ERRORS * error


def train(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Minimises the non-negative risk by full-batch Adam.

    The risk is ``prior * E_p[l(g, 1)] + max(0, E_u[l(g, 0)] - prior * E_p[l(g, 0)])`` with the
    logistic loss. While the second part is negative, steps go against it alone.
    """
    rows = positives + unlabelled
    flat = np.concatenate([np.empty(0, np.int32), *rows])
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used, flat = np.unique(flat, return_inverse=True)
    p = np.arange(len(rows)) < len(positives)
    weights, bias = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    share_p, share_u = prior / max(1, len(positives)), 1 / max(1, len(unlabelled))
    for step in range(1, STEPS + 1):
        logits = np.bincount(owner, weights[flat], len(rows)) + bias
        chance = 1 / (1 + np.exp(-logits))
        loss_as_clean = np.logaddexp(0, logits)
        negative_risk = share_u * loss_as_clean[~p].sum() - share_p * loss_as_clean[p].sum()
        as_clean = np.where(p, -share_p, share_u) * chance
        slope = as_clean + np.where(p, share_p * (chance - 1), 0) if negative_risk >= 0 else -as_clean
        gradient = np.append(np.bincount(flat, slope[owner], len(used)) + PENALTY * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        move = LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    full = np.zeros(FEATURES, np.float32)
    full[used] = weights
    return ToxicityModel(full, bias)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The third of the ids whose labels are never learnt from."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the model to ``labels.toxic`` outside the held-out ids.

    At most ``MAX_POSITIVES`` confirmed toxic and ``MAX_UNLABELLED`` other documents are read for
    it, and only their telling features reach the driver. The class prior is the share of toxic rows
    among all labels learnt from. Without any toxic label every text scores 0.
    """
    shared_dir(docs.sparkSession)
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.count("*").alias("rows"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    if not counts["toxic"]:
        return ToxicityModel(np.zeros(FEATURES, np.float32), -50.0)
    toxic = known.where("toxic = 1").select("doc_id")
    ids = docs.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id")
    chosen = (_bounded(toxic, MAX_POSITIVES, 1).withColumn("positive", F.lit(True))
              .unionByName(_bounded(ids, MAX_UNLABELLED, 2).withColumn("positive", F.lit(False))))

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = _Slots()
        for batch in batches:
            yield pd.DataFrame({"positive": batch["positive"],
                                "features": [word_features(t, slots) for t in batch["text"]]})

    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = texts.select("positive", "text").mapInPandas(featured, "positive boolean, features array<int>").checkpoint()
    telling = telling_features(sample)

    def narrowed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(features=[row[telling[row]].tobytes() for row in batch["features"]])

    rows = sample.mapInPandas(narrowed, "positive boolean, features binary").collect()
    rows.sort(key=lambda row: (row["positive"], row["features"]))
    parts = {side: [np.frombuffer(r["features"], np.int32) for r in rows if r["positive"] == side]
             for side in (True, False)}
    prior = min(0.5, counts["toxic"] / counts["rows"])
    return train(parts[True], parts[False], prior)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic. NULL scores as the empty text."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots = _Slots()
        for batch in texts:
            yield pa.array([model.score(word_features(text.decode(), slots)) for text in encoded(batch)], pa.float64())

    return score(whole_text(text))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Only the text enters a score. Repeated rows score alike, and other columns are not read.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         toxicity(F.col("text"), fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic, all columns as they are."""
    return docs.where(toxicity(docs["text"], fit(docs, labels)) < TOXIC_SCORE)
