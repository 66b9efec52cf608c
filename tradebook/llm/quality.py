"""Quality rules: statistics of each text, judged by fixed bounds and by isolation forests.

A forest splits random samples of the statistics at random places. A document that random splits
cut off after few steps is unlike the rest. One forest knows symbols and the length of words, the
other repeated lines and words. How unlike a document may be is set from labelled rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.text import WordCodes, encoded, window_codes
from tradebook.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TREES = 200
TREE_ROWS = 64
SAMPLE_ROWS = 20_000
LIMIT_STEPS = 10_000  # limits are whole multiples of one part in so many
# Share of the labelled good documents that each forest must keep; together they keep 99.5 %.
GOOD_KEPT = {"anomaly": 0.997, "repetition": 0.998}

_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_SPACES = re.compile(rb"[\x20\x09-\x0D]")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def text_counts(text: bytes, codes: WordCodes) -> tuple[int, ...]:
    """The :data:`COUNTS` of one text."""
    words = text.split()
    _, which, times = np.unique(window_codes(codes.of(words), 3), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for place in range(3):
        repeated[place:place + len(which)] |= times[which] > 1
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.decode()) - len(_SPACES.findall(text)), len(_SYMBOLS.findall(text)),
            len(lines) - len(set(lines)), int(repeated.sum()), len(lines))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and :data:`COUNTS` of every whole text; a NULL text has none of anything."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            rows = np.array([text_counts(text, codes) for text in encoded(batch.column("text"))], np.int64)
            columns = rows.reshape(-1, len(COUNTS)).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *COUNTS])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(counted, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)))


def features(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """What each forest knows of a text: symbols for each character of a word and the mean length of
    words, and the shares of its lines and words that are repeated."""
    chars = np.maximum(rows["word_chars"], 1)
    return {"anomaly": np.column_stack([rows["n_symbols"] / chars, chars / np.maximum(rows["n_words"], 1)]),
            "repetition": np.column_stack([rows["n_dup_lines"] / np.maximum(rows["n_lines"], 1),
                                           rows["n_repeat_words"] / np.maximum(rows["n_words"], 1)])}


def _usual_path(rows: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``rows``."""
    n = np.maximum(np.asarray(rows, float), 2)
    return np.where(np.asarray(rows) < 2, 0.0, 2 * (np.log(n - 1 + (n == 2)) + 0.5772156649) - 2 * (n - 1) / n)


@dataclass
class IsolationForest:
    """Trees as arrays by node: split feature (-1 for a leaf), its place, first child, path length."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    rows: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, from 0 to 1."""
        total, every = np.zeros(len(x)), np.arange(len(x))
        for feature, place, child, path in self.trees:
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                right = x[every, feature[node]] >= place[node]
                node = np.where(inner, child[node] + right, node)
            total += path[node]
        return 2.0 ** (-total / max(1, len(self.trees)) / max(float(_usual_path(self.rows)), 1e-9))


def grow_forest(x: np.ndarray, shares: bool = False, seed: int = 5) -> IsolationForest:
    """Grows :data:`TREES` trees, each on :data:`TREE_ROWS` random rows of ``x``.

    Splits fall between the least and greatest value of a node's rows. Such a tree doesn't tell how far a
    value lies beyond all sampled ones, so splits of ``shares`` fall anywhere in the node's part of the
    range from 0 to 1: the farther from the rest, the sooner a value is cut off.
    """
    random, trees, size = np.random.default_rng(seed), [], min(TREE_ROWS, len(x))
    for _ in range(TREES if size > 1 else 0):
        nodes: list[list[float]] = [[-1, 0, 0, 0]]
        waiting = [(0, x[random.choice(len(x), size, replace=False)], 0, np.zeros(x.shape[1]), np.ones(x.shape[1]))]
        while waiting:
            node, rows, depth, low, high = waiting.pop()
            if not shares and len(rows):
                low, high = rows.min(axis=0), rows.max(axis=0)
            varied = np.flatnonzero(high > low)
            if len(rows) < 2 or not len(varied) or depth >= np.ceil(np.log2(size)):
                nodes[node][3] = depth + float(_usual_path(len(rows)))
                continue
            feature = random.choice(varied)
            place = random.uniform(low[feature], high[feature])
            right = rows[:, feature] >= place
            nodes[node][:3] = feature, place, len(nodes)
            cut = np.arange(len(low)) == feature
            waiting += [(len(nodes), rows[~right], depth + 1, low, np.where(cut, place, high)),
                        (len(nodes) + 1, rows[right], depth + 1, np.where(cut, place, low), high)]
            nodes += [[-1, 0, 0, 0], [-1, 0, 0, 0]]
        feature, place, child, path = map(np.array, zip(*nodes))
        trees.append((feature.astype(int), place, child.astype(int), path))
    return IsolationForest(trees, size)


def _sample(rows: DataFrame, most: int) -> pd.DataFrame:
    share = min(1.0, most / max(1, rows.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < 2 * share).orderBy(draw, *COUNTS).limit(most).toPandas().sort_values(list(COUNTS))


def measured(rows: pd.DataFrame, forests: dict[str, IsolationForest]) -> pd.DataFrame:
    """``rows`` with the score of each forest, from 0 to 1."""
    return rows.assign(**{name: forests[name].score(x) for name, x in features(rows).items()})


def fit(statistics: DataFrame, labels: DataFrame) -> tuple[dict[str, IsolationForest], dict[str, float]]:
    """Grows the forests on at most :data:`SAMPLE_ROWS` documents and sets the limit of each score from
    all labelled ones: the lowest that keeps :data:`GOOD_KEPT` of the good.

    Documents that the fixed bounds drop take no part. Without labels everything is within the limits.
    """
    rest = statistics.where(~base_failed())
    sampled = features(_sample(rest, SAMPLE_ROWS))
    forests = {name: grow_forest(x, shares=name == "repetition") for name, x in sampled.items()}
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long")).distinct()

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield measured(batch, forests)[list(GOOD_KEPT)]

    known = (rest.join(good, "doc_id", "left_semi").select(*COUNTS)
             .mapInPandas(scored, ", ".join(f"{name} double" for name in GOOD_KEPT)))
    steps = F.explode(F.create_map(*[part for name in GOOD_KEPT
                                     for part in (F.lit(name), F.ceil(F.col(name) * LIMIT_STEPS))]))
    counts = known.select(steps.alias("name", "step")).groupBy("name", "step").count().toPandas().sort_values("step")
    limits = dict.fromkeys(GOOD_KEPT, 1.0)
    for name, rows in counts.groupby("name"):
        enough = rows["count"].cumsum() >= GOOD_KEPT[name] * rows["count"].sum()
        limits[name] = float(rows["step"][enough].iloc[0]) / LIMIT_STEPS
    return forests, limits


def base_failed():
    """Too few words, or too many of them in repeated three-word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def judged_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, :data:`COUNTS`, ``base_failed``, the scores of :data:`GOOD_KEPT` and ``kept`` for every
    row of ``docs``."""
    shared_dir(docs.sparkSession)
    statistics = text_statistics(docs).checkpoint()
    forests, limits = fit(statistics, labels)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield measured(batch, forests)

    columns = ", ".join([f"{name} long" for name in COUNTS] + ["base_failed boolean"] + [f"{name} double" for name in GOOD_KEPT])
    rows = (statistics.withColumn("base_failed", base_failed()).select("doc_id", *COUNTS, "base_failed")
            .mapInPandas(scored, f"doc_id long, {columns}"))
    within = [F.col(name) <= limit for name, limit in limits.items()]
    return rows.withColumn("kept", reduce(and_, within, ~F.col("base_failed")))
