"""Near-duplicate embeddings: an exact join of all vectors at most an angle apart.

Some of the vectors serve as pivots. Each vector belongs to the ring of its nearest pivot that its
angle to it falls in. Angles obey the triangle inequality, so a vector can only have partners in rings
whose angles to the pivot are within reach of its own, and has all of a ring as partners if the two
angles add up to less than the reach. Rings stand in a row that is cut into units of equal size, near
pivots next to each other. A vector visits each unit that has a ring within its reach, and units are
joined independently of one another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.llm.graph import connected_components
from tradebook.session import shared_dir

COSINE = 0.95
MAX_PIVOTS = 4096
UNIT_ROWS = 8192  # of a unit, while there are few units
MANY_UNITS = 63
LARGE_UNIT_ROWS = 131_072  # of a unit otherwise; bounds the memory of a task
ROWS_AT_ONCE = 1024

_SLACK = 1e-6  # more than the rounding error of an angle
_FOUND = "id long, links long, other long"


def component_bytes(vectors: DataFrame) -> int:
    return 4 if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else 8


def encoded_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, digest, vector`` for every row: the components as little-endian bytes, NULL for a vector
    that has no direction."""
    kind = f"<f{component_bytes(vectors)}"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.column("embedding"):
                values = None if row.as_py() is None or row.values.null_count else row.values.to_numpy(zero_copy_only=False)
                good = values is not None and len(values) and np.isfinite(values).all() and values.any()
                rows.append(values.astype(kind).tobytes() if good else None)
            digests = [row and hashlib.blake2b(row, digest_size=16).digest() for row in rows]
            yield pa.record_batch([batch.column("vec_id"), pa.array(digests, pa.binary()), pa.array(rows, pa.binary())],
                                  ["vec_id", "digest", "vector"])

    found = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return found.mapInArrow(encoded, "vec_id long, digest binary, vector binary")


def directions(vectors: pd.Series, width: int, size: int) -> np.ndarray:
    """Vectors scaled to length 1; shorter ones than ``size`` end in zeros."""
    rows = np.zeros((len(vectors), size))
    for row, packed in zip(rows, vectors):
        values = np.frombuffer(packed, f"<f{width}").astype(float)
        values /= np.abs(values).max()  # squares of very large or small components stay finite
        row[:len(values)] = values / np.sqrt(values @ values)
    return rows


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


@dataclass
class Rings:
    """Pivots, and for each ring its pivot, least and greatest angle, and place in the row of all vectors."""

    pivots: np.ndarray
    reach: float
    pivot: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    start: np.ndarray | None = None
    end: np.ndarray | None = None
    units: int = 1

    def of(self, angle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ring number and angle to the pivot, for angles to all pivots. The inner rings have vectors that
        are all partners, and partners of the pivot."""
        nearest = angle.argmin(axis=1)
        own = angle[np.arange(len(angle)), nearest]
        return 3 * nearest + np.searchsorted([self.reach / 2 - _SLACK, self.reach], own), own

    def within(self, angle: np.ndarray, ring: np.ndarray) -> np.ndarray:
        """Which of the rings each row has within its reach."""
        own = angle[:, self.pivot[ring]]
        return (own <= self.high[ring] + self.reach + _SLACK) & (own >= self.low[ring] - self.reach - _SLACK)


def chosen_pivots(classes: DataFrame, width: int, size: int, reach: float) -> np.ndarray:
    """Pivots drawn from the vectors, about twice the square root of their number. Of draws that are
    close together one stays, so that a large group of near duplicates has one pivot. Neighbours in the
    result are near each other."""
    draws = min(MAX_PIVOTS, 2 + int(2 * classes.count() ** 0.5))
    drawn = classes.orderBy(F.xxhash64("id", F.lit(4)), "digest").limit(draws).select("vector").toPandas()
    rows = directions(drawn["vector"], width, size)
    near = rows @ rows.T
    open_rows, order = np.ones(len(rows), bool), []
    at = 0
    while open_rows.any():
        order.append(at)
        open_rows &= near[at] < np.cos(reach / 2)
        open_rows[at] = False
        at = int(np.where(open_rows, near[at], -2).argmax())
    return rows[order]


def _hash(ids: np.ndarray) -> np.ndarray:
    """Places from 0 to 1 for ids."""
    mixed = ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(11)) / float(1 << 53)


class Unit:
    """The vectors of one unit, sorted by ring, with the links found so far."""

    def __init__(self, rings: Rings, rows: pd.DataFrame, vectors: np.ndarray, cosine: float):
        self.rings, self.cosine, self.vectors = rings, cosine, vectors
        self.ids, self.copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        self.ring, starts = np.unique(rows["ring"].to_numpy(), return_index=True)
        self.bounds = list(zip(starts, [*starts[1:], len(rows)]))
        self.size = vectors.shape[1]
        self.links, self.labels = np.zeros(len(rows), np.int64), np.arange(len(rows))

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Gives rows ``a`` and ``b``, and all that are joined to them, the same label."""
        a, b = self.labels[a], self.labels[b]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(self.labels, np.maximum(a, b), np.minimum(a, b))
            while (self.labels[self.labels] != self.labels).any():
                self.labels = self.labels[self.labels]
            a, b = self.labels[a], self.labels[b]

    def _partners(self, partner: np.ndarray, rows: np.ndarray, found: np.ndarray) -> None:
        """Notes a new partner for each of ``rows`` and joins it to the one known before."""
        known = partner[rows] >= 0
        self._join(partner[rows][known], found[known])
        partner[rows] = found

    def meet(self, vectors: np.ndarray, copies: np.ndarray, partner: np.ndarray, visiting: bool) -> np.ndarray:
        """Number of partners of each vector in the unit. ``partner`` is one of them (-1: none) and all are
        joined to it.

        Partners of ``visiting`` vectors get the links too; the unit's own are to meet it once each."""
        found = np.zeros(len(vectors), np.int64)
        pivots = self.rings.pivot[self.ring]
        used, column = np.unique(pivots, return_inverse=True)
        own = angles(vectors, self.rings.pivots[used])[:, column]
        high, low = self.rings.high[self.ring], self.rings.low[self.ring]
        reach = self.rings.reach
        near = (own <= high + reach + _SLACK) & (own >= low - reach - _SLACK)
        whole = own + high <= reach - _SLACK
        for k in np.flatnonzero(near.any(axis=0)):
            start, end = self.bounds[k]
            sure = np.flatnonzero(whole[:, k])
            if len(sure):  # everything in the ring is a partner
                found[sure] += self.copies[start:end].sum()
                self._join(np.full(end - start, start), np.arange(start, end))
                self._partners(partner, sure, np.full(len(sure), start))
                if visiting:
                    self.links[start:end] += copies[sure].sum()
            rest = np.flatnonzero(near[:, k] & ~whole[:, k])
            for first in range(start, end if len(rest) else start, ROWS_AT_ONCE):
                part = slice(first, min(first + ROWS_AT_ONCE, end))
                alike = vectors[rest] @ self.vectors[part].T >= self.cosine
                some = np.flatnonzero(alike.any(axis=1))
                if not len(some):
                    continue
                alike, rows = alike[some], rest[some]
                found[rows] += alike @ self.copies[part]
                if visiting:
                    self.links[part] += copies[rows] @ alike
                one = first + alike.argmax(axis=1)
                self._partners(partner, rows, one)
                a, b = np.nonzero(alike & (self.labels[part][None, :] != self.labels[one][:, None]))
                self._join(one[a], first + b)
        return found

    def results(self) -> pd.DataFrame:
        return pd.DataFrame({"id": self.ids, "links": self.links, "other": self.ids[self.labels]})


def links(classes: DataFrame, width: int, size: int, cosine: float) -> DataFrame:
    """``id, links, other``: parts of the number of links of each vector of ``classes`` (``id, digest,
    copies, vector``), and links that connect all that are linked."""
    reach = float(np.arccos(cosine))
    rings = Rings(chosen_pivots(classes, width, size, reach), reach)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ring, own = rings.of(angles(directions(batch["vector"], width, size), rings.pivots))
            yield pd.DataFrame({"ring": ring, "angle": own})

    sizes = (classes.select("vector").mapInPandas(placed, "ring long, angle double").groupBy("ring")
             .agg(F.min("angle").alias("low"), F.max("angle").alias("high"), F.count("*").alias("rows"))
             .toPandas().sort_values("ring"))  # three rows for each pivot at most
    count = int(sizes["rows"].sum())
    units = max(min(-(-count // UNIT_ROWS), MANY_UNITS), -(-count // LARGE_UNIT_ROWS)) | 1
    every = 3 * len(rings.pivots)
    rings = Rings(rings.pivots, reach, np.arange(every) // 3, np.full(every, np.inf), np.full(every, -np.inf),
                  np.zeros(every), np.zeros(every), units)
    ends = sizes["rows"].cumsum().to_numpy() / max(1, count) * units
    at = sizes["ring"].to_numpy()
    rings.low[at], rings.high[at], rings.end[at] = sizes["low"], sizes["high"], ends
    rings.start[at] = np.concatenate([[0.0], ends[:-1]])
    first, last = rings.start[at].astype(int), np.ceil(ends).astype(int).clip(1, units)
    in_unit = ((np.arange(units) >= first[:, None]) & (np.arange(units) < last[:, None])).astype(np.float32)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[begin:begin + ROWS_AT_ONCE]
                angle = angles(directions(rows["vector"], width, size), rings.pivots)
                ring, _ = rings.of(angle)
                place = rings.start[ring] + _hash(rows["id"].to_numpy()) * (rings.end[ring] - rings.start[ring])
                own = place.astype(int).clip(0, units - 1)
                # Of two units one visits the other: the one up to half the circle of units behind it.
                ahead = (np.arange(units) - own[:, None]) % units
                visits = (rings.within(angle, at).astype(np.float32) @ in_unit > 0) & (ahead > 0) & (ahead <= units // 2)
                yield pd.DataFrame({"id": rows["id"], "copies": rows["copies"], "vector": rows["vector"], "ring": ring,
                                    "own": own, "visits": [np.flatnonzero(row).tolist() for row in visits]})

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, own, unit = None, [], None

        def complete() -> Unit:
            rows = pd.concat(own, ignore_index=True).sort_values("ring", kind="stable", ignore_index=True)
            unit = Unit(rings, rows, directions(rows["vector"], width, size), cosine)
            for begin in range(0, len(rows), ROWS_AT_ONCE):
                part = slice(begin, begin + ROWS_AT_ONCE)
                itself = np.arange(len(rows))[part]
                unit.links[part] += unit.meet(unit.vectors[part], unit.copies[part], itself, False) - unit.copies[part]
            return unit

        for batch in batches:
            for here, rows in batch.groupby("unit", sort=True):
                if here != number:
                    if own or unit:
                        yield (unit or complete()).results()
                    number, own, unit = here, [], None
                visiting = rows["visiting"].to_numpy()
                if not visiting.all():
                    own.append(rows[~visiting])
                rows = rows[visiting]
                for begin in range(0, len(rows), ROWS_AT_ONCE):
                    if unit is None:
                        unit, own = complete() if own else None, []
                    if unit is None:
                        break  # nothing lives in the unit
                    part = rows.iloc[begin:begin + ROWS_AT_ONCE]
                    partner = np.full(len(part), -1)
                    found = unit.meet(directions(part["vector"], width, size), part["copies"].to_numpy(), partner, True)
                    some = found > 0
                    yield pd.DataFrame({"id": part["id"][some], "links": found[some], "other": unit.ids[partner[some]]})
        if own or unit:
            yield (unit or complete()).results()

    placed_rows = classes.select("id", "copies", "vector").mapInPandas(
        dealt, "id long, copies long, vector binary, ring long, own int, visits array<int>")
    seats = F.concat(F.array(F.struct(F.col("own").alias("unit"), F.lit(False).alias("visiting"))),
                     F.transform("visits", lambda unit: F.struct(unit.alias("unit"), F.lit(True).alias("visiting"))))
    return (placed_rows.select("id", "copies", "vector", "ring", F.inline(seats))
            .repartitionById(units, F.col("unit")).sortWithinPartitions("unit", "visiting")
            .mapInPandas(joined, _FOUND))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Vectors are linked when the cosine of their angle, in double precision, is at least ``cosine``.
    ``n_links`` counts the other rows linked directly, and a component is named by its smallest id, the
    one that is kept. NULL, empty and zero vectors, those with components that are NULL or not finite, and
    rows without an id are linked with nothing and kept. Vectors of different lengths are compared
    as if the shorter ended in zeros. Rows that repeat an id are one node of the components.
    """
    shared_dir(vectors.sparkSession)
    rows = encoded_vectors(vectors).checkpoint()
    classes = (rows.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("digest")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("vector").alias("vector")).checkpoint())
    width, longest = component_bytes(vectors), classes.agg(F.max(F.octet_length("vector"))).first()[0]
    if longest is None:
        found = classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("other"))
    else:
        found = links(classes, width, longest // width, cosine).where("links > 0 OR id <> other").checkpoint()
    components = connected_components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    linked = (classes.join(counts, classes["id"] == counts["node"], "left").drop("node")
              .join(components, F.col("id") == components["node"], "left")
              .where("copies > 1 OR links > 0 OR component IS NOT NULL")
              .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    known = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return (rows.select("vec_id", "digest").join(linked, "digest", "left")
            .select("vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
                    known.alias("component_id"), F.col("vec_id").eqNullSafe(known).alias("kept")))
