"""Collocations: phrases whose words keep company more often than chance, found in a weighted de
Bruijn graph.

Each word of a piece of text starts an edge, the run of up to ``LONGEST`` words from there on. Equal
edges are one edge with a weight. All edges that leave a shorter phrase begin with it, so the count of
the phrase is the weight that flows out of it, and edges cut short by the end of their piece give the
occurrences from which nothing flows on. A phrase whose whole weight flows to or from one longer phrase
is a link in an unary path, and the path is compacted into the longer one.

A phrase is never more frequent than its rarest word or its rarest run of two or three words, so edges
stop at those too. Runs are counted by hashed places: a place has at least the count of each of its
runs, so no frequent run is missed, and the few rare ones that share a place with others only make some
edges longer than need be. Edges travel in packed blocks, one for each bucket and chunk of text. A bucket
has all edges that begin with the same two words, or with more of them where many edges share the two.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.graph import whole_groups
from tradebook.llm.text import encoded
from tradebook.session import shared_dir

MIN_COUNT = 100
LONGEST = 5
KEPT = 2000
NO_LANGUAGE = "und"
CHUNK_WORDS = 2_000_000  # words that a task packs at once, and edges of a bucket on average
FILTER_BITS = 1 << 26
PART_PLACES = 1 << 23  # places of runs that a task counts at once
SAMPLED = 100  # one document in so many shows which beginnings are too common for one bucket
RANK_PARTS = 64

_PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_BLOCK = "bucket long, lang string, words binary, width int, edges binary"
_RUNS = "part long, runs binary"
_PHRASE = "lang string, phrase string, words int, count long"


def piece_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with a full stop at the end of each piece."""
    return text.lower().translate(_PIECE_ENDS).replace(b".", b" . ").split()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col("text").cast("string").alias("text"))


def word_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, word, count`` of the frequent words; those that are not share a row without a word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def taken() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                found.pop(b".", None)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()),
                                       pa.array(list(found), pa.binary()).cast(pa.string()),
                                       pa.array(list(found.values()), pa.int64())], ["lang", "word", "count"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), encoded(batch.column("text"))):
                counts.setdefault(lang, Counter()).update(piece_words(text))
            if sum(map(len, counts.values())) > CHUNK_WORDS // 2:
                yield from taken()
        yield from taken()

    words = (_texts(docs).mapInArrow(counted, "lang string, word string, count long")
             .groupBy("lang", "word").agg(F.sum("count").alias("count")))
    frequent = F.when(F.col("count") >= min_count, F.col("word"))
    return words.groupBy("lang", frequent.alias("word")).agg(F.sum("count").alias("count"))


def _filter_place(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) % FILTER_BITS


def _filter(places: DataFrame) -> np.ndarray:
    """Bits that are set at each ``place``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    used = places.groupBy(F.floor(F.col("place") / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[used["at"].to_numpy(np.int64)] = used["bits"].to_numpy(np.int64)
    return bits


def word_filter(words: DataFrame) -> np.ndarray:
    """Bits that are set for every word of ``words``, and for few others. It has the same size for
    any number of words."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"place": [_filter_place(word.encode()) for word in batch["word"]]}, dtype="int64")

    return _filter(words.where("word IS NOT NULL").select("word").distinct().mapInPandas(places, "place long"))


class _WordIds(dict):
    """Numbers from 1 for the words that the filter lets through, 0 for others and for full stops."""

    def __init__(self, bits: np.ndarray):
        super().__init__({b".": 0})
        self.bits, self.words = bits, [b""]

    def __missing__(self, word: bytes) -> int:
        place = _filter_place(word)
        found = 0
        if int(self.bits[place // 64]) >> (place % 64) & 1:
            found = len(self.words)
            self.words.append(word)
        self[word] = found
        return found


def _chunks(batches: Iterator[pa.RecordBatch], bits: np.ndarray, size: int) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Language, text (word numbers, 0 between pieces and for rare words) and numbered words of each
    chunk of ``size`` words."""
    ids, rows, held = _WordIds(bits), {}, 0

    def joined() -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
        for lang, texts in rows.items():
            yield lang, np.concatenate([*texts, np.zeros(LONGEST, np.uint32)]), ids.words

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), encoded(batch.column("text"))):
            words = piece_words(text)
            words.append(b".")
            rows.setdefault(lang, []).append(np.fromiter(map(ids.__getitem__, words), np.uint32, len(words)))
            held += len(words)
            if held >= size:
                yield from joined()
                ids, rows, held = _WordIds(bits), {}, 0
    yield from joined()


def _beginnings(lang: str, edges: np.ndarray, words: list[bytes]) -> list[np.ndarray]:
    """Codes of the first 2, 3 ... words of each edge, the same in every task."""
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(edges), xxhash.xxh3_64_intdigest(lang), np.uint64)
    found = []
    for place in range(edges.shape[1]):
        mixed = (mixed ^ codes[edges[:, place]]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        found.append(mixed)
    return found[1:]


def _runs(lang: str, numbers: np.ndarray, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of two and of three words: whether one starts at each word of a text, and its code."""
    pairs, triples = _beginnings(lang, np.lib.stride_tricks.sliding_window_view(numbers, 3), words)
    two = (numbers[:-2] > 0) & (numbers[1:-1] > 0)
    return [(two, pairs), (two & (numbers[2:] > 0), triples)]


def run_filter(docs: DataFrame, bits: np.ndarray, words: int, min_count: int = MIN_COUNT, chunk: int = CHUNK_WORDS) -> np.ndarray:
    """Bits that are set for every frequent run of two or three words, and for few others.

    There is a place for every eight of all ``words`` at least, and each part of the places is counted by itself.
    """
    parts = max(FILTER_BITS // PART_PLACES, 1 << (words // (8 * PART_PLACES)).bit_length())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, names in _chunks(batches, bits, chunk):
            codes = np.concatenate([codes[there] for there, codes in _runs(lang, numbers, names)])
            places, counts = np.unique((codes % np.uint64(parts * PART_PLACES)).astype(np.int64), return_counts=True)
            cuts = np.searchsorted(places, np.arange(parts + 1) * PART_PLACES)
            for part in np.flatnonzero(np.diff(cuts)):
                here = slice(cuts[part], cuts[part + 1])
                steps = np.diff(places[here], prepend=part * PART_PLACES)
                yield pa.record_batch([pa.array([part], pa.int64()), pa.array([_pressed(np.stack([steps, counts[here]]), 4)])],
                                      ["part", "runs"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, counted = np.zeros(PART_PLACES, np.int64), 0

        def taken() -> pa.RecordBatch:
            places = (np.flatnonzero(counts >= min_count) + counted * PART_PLACES) % FILTER_BITS
            counts.fill(0)
            return pa.record_batch([pa.array(places, pa.int64())], ["place"])

        for batch in batches:
            for part, runs in zip(batch.column("part").to_pylist(), batch.column("runs")):
                if part != counted:
                    yield taken()
                    counted = part
                steps, found = _spread(runs.as_py(), 4, 2)
                counts[np.cumsum(steps, dtype=np.int64)] += found
        yield taken()

    runs = _texts(docs).mapInArrow(packed, _RUNS).repartition("part").sortWithinPartitions("part")
    return _filter(runs.mapInArrow(frequent, "place long"))


def _edges(batches: Iterator[pa.RecordBatch], bits: np.ndarray, runs: np.ndarray,
           size: int) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Language, edges (a row of word numbers each, 0 after the end) and numbered words of each chunk."""
    for lang, numbers, words in _chunks(batches, bits, size):
        two, three = (there & (runs[(codes % np.uint64(FILTER_BITS) // np.uint64(64)).astype(np.int64)]
                               >> (codes % np.uint64(64)).astype(np.int64) & 1 > 0) for there, codes in _runs(lang, numbers, words))
        starts = np.flatnonzero(two)  # single words are counted already
        if len(starts):
            found = np.stack([numbers[starts + place] for place in range(LONGEST)], axis=1)
            for place in range(2, LONGEST):
                found[(found[:, place - 1] == 0) | ~three[starts + place - 2], place] = 0
            yield lang, found, words


def common_beginnings(docs: DataFrame, bits: np.ndarray, runs: np.ndarray, buckets: int,
                      chunk: int = CHUNK_WORDS) -> list[np.ndarray]:
    """Sorted codes of the beginnings of 2, 3 ... words that more than half a bucket of edges share, by
    the documents of a sample. They decide where edges meet, not what is counted."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for lang, edges, words in _edges(batches, bits, runs, chunk):
            for length, codes in enumerate(_beginnings(lang, edges, words)[:-1]):
                values, counts = np.unique(codes.view(np.int64), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(values), length)), pa.array(values), pa.array(counts)],
                                      ["length", "code", "count"])

    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    counts = (_texts(some).mapInArrow(sampled, "length long, code long, count long")
              .groupBy("length", "code").agg(F.sum("count").alias("count")).where("count > 1").checkpoint())
    edges = counts.where("length = 0").agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("count") > max(1, edges / buckets / 2)).toPandas()  # at most 2 a bucket and length
    return [np.sort(common["code"][common["length"] == n].to_numpy(np.int64).view(np.uint64)) for n in range(LONGEST - 2)]


def _pressed(columns: np.ndarray, width: int) -> bytes:
    """Columns of small numbers one after the other, the low bytes of all before the high ones."""
    return zstandard.ZstdCompressor(level=3).compress(columns.astype(f"<u{width}").reshape(-1, 1).view(np.uint8).T.tobytes())


def _spread(pressed: bytes, width: int, columns: int) -> np.ndarray:
    """The columns that :func:`_pressed` took."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(pressed), np.uint8).reshape(width, -1)
    return planes.T.copy().view(f"<u{width}").reshape(columns, -1)


def packed_edges(docs: DataFrame, bits: np.ndarray, runs: np.ndarray, buckets: int, common: list[np.ndarray],
                 chunk: int = CHUNK_WORDS) -> DataFrame:
    """Weighted edges in blocks. Bucket ``d * buckets + b`` has edges that agree in ``d + 2`` words."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, edges, words in _edges(batches, bits, runs, chunk):
            codes = _beginnings(lang, edges, words)
            order = np.argsort(codes[-1])
            first = np.flatnonzero(np.diff(codes[-1][order], prepend=codes[-1][order[0]] ^ np.uint64(1)))
            weights = np.diff(first, append=len(order)).astype(np.uint32)
            distinct = order[first]
            depth, route = np.zeros(len(distinct), np.int64), codes[0][distinct]
            for shared, many in enumerate(common):
                if len(many):
                    here = (depth == shared) & (many[np.searchsorted(many, route).clip(max=len(many) - 1)] == route)
                    depth[here], route[here] = shared + 1, codes[shared + 1][distinct[here]]
            bucket = depth * buckets + (route % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            rows = []
            for part in np.split(order, cuts[1:]):
                used, numbers = np.unique(edges[distinct[part]], return_inverse=True)
                # Number 0 ends an edge; it is left out of the words and always there in the numbers.
                numbers = np.column_stack([numbers.reshape(-1, LONGEST) + (used[0] != 0), weights[part]])
                width = 2 if numbers.max() < 1 << 16 else 4
                named = zstandard.ZstdCompressor(level=3).compress(b" ".join(words[n] for n in used if n))
                rows.append((int(bucket[part[0]]), lang, named, width, _pressed(numbers[np.lexsort(numbers.T[::-1])].T, width)))
            kinds = (pa.int64(), pa.string(), pa.binary(), pa.int32(), pa.binary())
            for start in range(0, len(rows), 64):
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows[start:start + 64]), kinds)],
                                      [name.split()[0] for name in _BLOCK.split(", ")])

    return _texts(docs).mapInArrow(packed, _BLOCK)


def _unpacked(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Edges, weights and words of blocks, with one number for each word."""
    numbers: dict[bytes, int] = {b"": 0}
    edges, weights = [], []
    for words, pressed, width in zip(blocks["words"], blocks["edges"], blocks["width"]):
        own = zstandard.ZstdDecompressor().decompress(words).split(b" ")
        own = np.array([0, *(numbers.setdefault(word, len(numbers)) for word in own)], np.int64)
        columns = _spread(pressed, width, LONGEST + 1)
        edges.append(own[columns[:-1]])
        weights.append(columns[-1])
    return np.concatenate(edges, axis=1), np.concatenate(weights).astype(np.int64), list(numbers)


def flows(edges: np.ndarray, weights: np.ndarray, shared: int,
          min_count: int = MIN_COUNT) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Beginnings of two words and more with the weight of the edges that have them.

    Beginnings shorter than ``shared`` words are all returned, since other buckets have more of
    their edges; of the rest only the frequent ones, and only they are followed further.
    """
    alive, group = np.arange(len(weights)), edges[0]
    for length in range(2, LONGEST + 1):
        going = edges[length - 1, alive] > 0
        alive, group = alive[going], group[going]
        if not len(alive):
            return
        key = group * (int(edges.max()) + 1) + edges[length - 1, alive]
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
        total = np.zeros(len(first), np.int64)
        np.add.at(total, group, weights[alive])
        enough = total >= (min_count if length >= shared else 1)
        yield edges[:length, alive[first[enough]]].T, total[enough]
        alive, group = alive[enough[group]], group[enough[group]]


def phrase_counts(docs: DataFrame, words: DataFrame, min_count: int = MIN_COUNT, chunk: int = CHUNK_WORDS) -> DataFrame:
    """``lang, phrase, words, count`` of each phrase of two to ``LONGEST`` words that is frequent."""
    bits = word_filter(words)
    total = int(words.agg(F.sum("count")).first()[0] or 0)
    buckets = 1 + total // chunk
    runs = run_filter(docs, bits, total, min_count, chunk)
    common = common_beginnings(docs, bits, runs, buckets, chunk)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "bucket"):
            for (bucket, lang), blocks in rows.groupby(["bucket", "lang"]):
                edges, weights, names = _unpacked(blocks)
                for found, counts in flows(edges, weights, bucket // buckets + 2, min_count):
                    texts = [b" ".join(names[n] for n in row).decode() for row in found]
                    yield pd.DataFrame({"lang": pd.Series([lang] * len(texts), dtype=object), "phrase": pd.Series(texts, dtype=object),
                                        "words": found.shape[1], "count": counts})

    blocks = packed_edges(docs, bits, runs, buckets, common, chunk).repartition("bucket").sortWithinPartitions("bucket")
    return (blocks.mapInPandas(counted, _PHRASE).groupBy("lang", "phrase", "words")
            .agg(F.sum("count").alias("count")).where(F.col("count") >= min_count))


def compacted(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that only occur inside one longer phrase."""
    parts = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(parts, F.lit(1), F.col("words") - 1), " "),
                    F.array_join(F.slice(parts, F.lit(2), F.col("words") - 1), " "))
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "count").distinct())
    return phrases.join(longer, ["lang", "phrase", "count"], "left_anti")


def _whole_quotient(top: Column, bottom: Column) -> Column:
    """``floor(top / bottom)`` of positive whole decimals, exactly."""
    return ((top - top % bottom) / bottom).cast("long")


def _whole(name: str) -> Column:
    return F.col(name).cast("decimal(19,0)")


def scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``l`` and ``r`` count its two parts, ``n`` all words, and
    ``score`` is a thousand times the ratio of its count to the one expected by chance."""
    parts = F.split("phrase", " ")
    cut = (phrases.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
           .withColumn("left", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " "))
           .withColumn("right", F.array_join(F.slice(parts, F.col("k") + 1, F.col("words") - F.col("k")), " ")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    ratio = _whole_quotient((_whole("a") * _whole("n")).cast("decimal(38,0)") * F.lit(1000).cast("decimal(4,0)"),
                            (_whole("l") * _whole("r")).cast("decimal(38,0)"))
    weakest = F.min(F.struct(ratio.alias("score"), "k", "l", "r"))
    return (cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
            .groupBy("lang", "phrase", "a", "n").agg(weakest.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(docs: DataFrame, kept: int = KEPT, min_count: int = MIN_COUNT, chunk: int = CHUNK_WORDS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: of the phrases that occur ``min_count`` times, the ``kept``
    ones of each language with the highest scores, the more frequent and then the first in byte order among equal ones.

    Phrases stay within a piece of text: line breaks and ``. , ; : ! ?`` end one. A NULL language is
    ``und``; NULL, empty and repeated rows count as they are. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    words = word_counts(docs, min_count).checkpoint()
    phrases = phrase_counts(docs, words, min_count, chunk).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    single = words.where("word IS NOT NULL").select("lang", F.col("word").alias("phrase"), "count")
    rows = scored(compacted(phrases), phrases.select("lang", "phrase", "count").unionByName(single), totals)
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = (rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
             .where(F.col("rank") <= kept))  # no task orders all phrases of a language
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= kept).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
