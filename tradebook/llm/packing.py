"""Packing documents into few training sequences of fixed length.

Only the histogram of piece lengths matters for the plan, and it has at most ``capacity`` entries
however many documents there are. A linear program over all ways of filling a sequence says how often
each is used. Multiplicative weights solve it, with a knapsack dynamic program that finds the filling
worth most at the current prices. Its solution is rounded down, and best fit, also on the histogram,
places what is left. Spark numbers the pieces in order of length and looks up the place of each in
the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.text import encoded
from tradebook.llm.tokens import ID_BYTES, word_tokens
from tradebook.operators.ordering import global_positions
from tradebook.session import shared_dir

CAPACITY = 4096
END_ID = 1
SMALL_PART = 16  # pieces of up to this part of a sequence fill gaps and are left out of the program
CLASSES = 64
ROUNDS = 12_000
LEAST_ERROR = 0.01
PASSES = 4

# A way of filling sequences: how many sequences, and (length, copies) in each.
Filling = tuple[int, list[tuple[int, int]]]


def length_classes(counts: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Lengths in up to ``CLASSES`` groups of about as many pieces each, the small ones left out."""
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > capacity // SMALL_PART]
    if len(lengths) <= CLASSES:
        return [lengths[k:k + 1] for k in range(len(lengths))]
    before = np.cumsum(counts[lengths]) - counts[lengths]
    cuts = np.unique(np.searchsorted(before, np.arange(1, CLASSES) * counts[lengths].sum() / CLASSES))
    return [group for group in np.split(lengths, cuts) if len(group)]


def best_filling(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """Copies of each size in the filling of highest price, and that price: a knapsack, where several
    copies of a size are items of their own, from which every number of copies that fits can be made."""
    items = []
    for k, size in enumerate(sizes):
        left, copies = capacity // int(size), 1
        while left:
            copies = min(copies, left)
            items.append((k, copies, copies * int(size)))
            left, copies = left - copies, 2 * copies
    value = np.zeros(capacity + 1)
    taken = np.zeros((len(items), capacity + 1), bool)
    for row, (k, copies, size) in zip(taken, items):
        more = value[:-size] + copies * prices[k]
        np.greater(more, value[size:], out=row[size:])
        np.maximum(value[size:], more, out=value[size:])
    filling, room = np.zeros(len(sizes), np.int64), capacity
    for row, (k, copies, size) in zip(taken[::-1], items[::-1]):
        if row[room]:
            filling[k] += copies
            room -= size
    return filling, float(value[-1])


def fractional_fillings(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Solves the linear program over all fillings by multiplicative weights: the fewest sequences, in
    fractions, that hold ``demand`` pieces of each size. Returns fillings and the number of each.

    Each round takes a filling that is worth most and lowers the prices of its sizes. Prices never
    rise, so an earlier filling serves as long as it is worth nearly as much as the last one found.
    """
    many = len(sizes)
    error = max(LEAST_ERROR, (many * np.log(many + 1) / ROUNDS) ** 0.5)
    goal = np.log(many + 1) / error ** 2
    covered, highest = np.zeros(many), 0.0
    fillings, gains, used = np.empty((0, many), np.int64), np.empty((0, many)), np.empty(0)
    while covered.min() < goal:
        prices = np.exp(-error * (covered - covered.min())) / demand
        floor = np.exp(-error * covered.min())  # scale of the prices, which would vanish otherwise
        worth = fillings @ prices
        if not len(worth) or worth.max() * floor < (1 - error) * highest:
            filling, value = best_filling(sizes, prices, capacity)
            highest = value * floor
            fillings = np.vstack([fillings, filling])
            step = 1 / (filling / demand).max()
            gains, used = np.vstack([gains, filling / demand * step]), np.append(used, 0.0)
            best = len(fillings) - 1
        else:
            best = int(worth.argmax())
        covered += gains[best]
        used[best] += 1
    return fillings, used / (fillings / demand).max(axis=1) / covered.min()


def _filled(counts: np.ndarray, open_seats: np.ndarray, classes: list[np.ndarray], filling: np.ndarray,
            uses: int) -> list[Filling]:
    """Takes the pieces for ``uses`` sequences from ``counts``, class by class in turns from the longest and
    from the shortest, so that sequences come out alike.

    The shortest piece of each sequence goes to ``open_seats`` instead: best fit finds one for its place
    that makes up for the differences inside the classes.
    """
    seats = []
    for turn, k in enumerate(np.repeat(np.arange(len(filling)), filling)):
        place, runs = 0, []
        for length in classes[k][::-1 if turn % 2 else 1].tolist():
            taken = min(int(counts[length]), uses - place)
            if taken:
                counts[length] -= taken
                place += taken
                runs.append((place, length))
        seats.append(runs)
    found, steps = [], sorted({0, *(end for runs in seats for end, _ in runs)})
    for start, end in zip(steps, steps[1:]):
        lengths = sorted((next(length for last, length in runs if last > start) for runs in seats), reverse=True)
        while len(lengths) and (len(lengths) == len(seats) or sum(lengths) > len(counts) - 1):
            open_seats[lengths.pop()] += end - start
        if lengths:
            found.append((end - start, list(Counter(lengths).items())))
    return found


def configurations(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Fillings by the rounded linear program; takes what they use from ``counts``.

    Numbers of sequences are rounded down, and what that leaves is solved again while it fills at
    least as many sequences as there are classes.
    """
    found: list[Filling] = []
    open_seats = np.zeros_like(counts)
    for _ in range(PASSES):
        classes = length_classes(counts, capacity)
        if not classes:
            break
        demand = np.array([counts[lengths].sum() for lengths in classes])
        sizes = np.array([counts[lengths] @ lengths for lengths in classes]) // demand
        fillings, shares = fractional_fillings(sizes, demand, capacity)
        if shares.sum() < len(classes):
            break
        for k in np.argsort(-shares, kind="stable"):
            filling = fillings[k]
            some = filling > 0
            uses = min(int(shares[k]), int((demand[some] // filling[some]).min()))
            if uses:
                demand = demand - uses * filling
                found += _filled(counts, open_seats, classes, filling, uses)
    counts += open_seats
    return found


def best_fit(counts: np.ndarray, fillings: list[Filling], capacity: int) -> list[Filling]:
    """Places all ``counts``, longest first, each in the fullest sequence that has room for it.

    Sequences filled alike are handled together, so this takes no longer for more documents.
    """
    by_room: list[list[Filling]] = [[] for _ in range(capacity + 1)]
    has_room = np.zeros(capacity + 1, bool)

    def put(filling: Filling) -> None:
        room = capacity - sum(length * copies for length, copies in filling[1])
        by_room[room].append(filling)
        has_room[room] = True

    for filling in fillings:
        put(filling)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = length + int(np.argmax(has_room[length:]))
            if has_room[room]:
                uses, parts = by_room[room].pop()
                has_room[room] = bool(by_room[room])
            else:
                room, uses, parts = capacity, left, []
            copies = min(room // length, left)
            filled = min(uses, left // copies)
            put((filled, [*parts, (length, copies)]))
            if uses > filled and parts:
                put((uses - filled, parts))
            left -= filled * copies
    return [filling for same in by_room for filling in same]


def plan(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Where pieces go that are numbered from 0 in order of length: piece ``first + k`` goes to
    sequence ``sequence + k // copies``, at ``offset + k % copies * length``.

    ``counts[n]`` is the number of pieces of length ``n``.
    """
    next_piece = np.concatenate([[0], np.cumsum(counts)[:-1]])
    left = counts.copy()
    fillings = configurations(left, capacity)
    rows, sequence = [], 0
    for uses, parts in best_fit(left, fillings, capacity):
        offset = 0
        for length, copies in parts:
            rows.append((int(next_piece[length]), length, copies, sequence, offset))
            next_piece[length] += uses * copies
            offset += length * copies
        sequence += uses
    return pd.DataFrame(rows, columns=["first", "length", "copies", "sequence", "offset"]).sort_values("first")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: documents end with ``END_ID``, and those longer
    than ``capacity`` are cut."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, step = word_tokens(tokenizer), END_ID.to_bytes(ID_BYTES, "little"), capacity * ID_BYTES
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), encoded(batch.column("text"))):
                ids = words.ids(text) + end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    rows.append((doc_id, piece, start // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each row of ``docs``: the columns of :func:`token_pieces` with
    ``sequence_id`` and ``offset``.

    A NULL or empty text is one piece that holds the end id alone. Repeated rows are packed each.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, rows in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = rows
    places = plan(counts, capacity)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = places["first"].to_numpy()
        for batch in batches:
            place = np.searchsorted(first, batch["pos"].to_numpy(), "right") - 1
            length, copies, sequence, offset = (places[c].to_numpy()[place]
                                                for c in ("length", "copies", "sequence", "offset"))
            k = batch["pos"].to_numpy() - first[place]
            yield batch.drop(columns="pos").assign(sequence_id=sequence + k // copies,
                                                   offset=offset + k % copies * length)

    ordered = global_positions(pieces, [F.col(c) for c in ("length", "doc_id", "piece", "ids_crc32")])
    return ordered.select(*pieces.columns, "pos").mapInPandas(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
