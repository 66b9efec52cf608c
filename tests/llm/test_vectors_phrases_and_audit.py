"""Near vectors, collocations and the filter audit against brute force, on small made-up rows."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tradebook.llm import filter_audit, near_vectors, phrases

VECTORS = "vec_id long, embedding array<float>, id string, label int"


def made_vectors():
    """Random directions, tight and loose groups, copies, scaled copies and odd vectors."""
    rng = np.random.default_rng(4)
    rows = [rng.normal(size=12) for _ in range(250)]
    for center, spread, many in ((rows[0], 0.05, 120), (rows[1], 0.12, 60), (rows[2], 0.2, 60)):
        rows += [center + rng.normal(size=12) * spread * np.linalg.norm(center) / 3 for _ in range(many)]
    rows += [rows[5], rows[5], rows[5] * 3, rows[0], -rows[0]]
    rows = [row.astype(np.float32).tolist() for row in rows]
    return rows + [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1e-30] * 12, rows[7][:6]]


def brute_force(rows):
    size = max(len(row or []) for row in rows)
    good = [row is not None and None not in row and np.isfinite(row).all() and any(row) for row in rows]
    x = np.array([(row + [0.0] * (size - len(row))) if ok else [0.0] * size for row, ok in zip(rows, good)])
    x = x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
    linked = (x @ x.T >= near_vectors.COSINE) & ~np.eye(len(x), dtype=bool)
    root = np.arange(len(x))
    while True:
        lower = np.array([min([root[i], *root[linked[i]]]) for i in range(len(x))])
        if (lower == root).all():
            return linked.sum(axis=1), root
        root = lower


@pytest.mark.parametrize("unit_rows", [40, 8192])
def test_near_vectors(spark, monkeypatch, unit_rows):
    monkeypatch.setattr(near_vectors, "UNIT_ROWS", unit_rows)
    rows = made_vectors()
    links, roots = brute_force(rows)
    table = spark.createDataFrame([(i, row, "clash", 1) for i, row in enumerate(rows)] + [(None, rows[0], None, None)], VECTORS)
    found = near_vectors.near_vectors(table.repartition(5)).collect()
    assert len(found) == len(rows) + 1 and links.max() > 100
    for vec_id, n_links, component, kept in found:
        if vec_id is None:
            assert (n_links, component, kept) == (0, None, True)
        else:
            assert (n_links, component, kept) == (links[vec_id], roots[vec_id], roots[vec_id] == vec_id), vec_id


def test_few_and_repeated_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    nothing = spark.createDataFrame([(1, None, None, None), (2, [0.0], None, None)], VECTORS)
    assert sorted(map(tuple, near_vectors.near_vectors(nothing).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    same = spark.createDataFrame([(i, [1.0, 2.0], None, None) for i in (4, 4, 9)], VECTORS)
    assert sorted(map(tuple, near_vectors.near_vectors(same).collect())) == [(4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False)]
    doubles = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.95, (1 - 0.95 ** 2) ** 0.5 - 1e-12]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r["n_links"] for r in near_vectors.near_vectors(doubles).orderBy("vec_id").collect()] == [1, 1, 0]


def expected_phrases(rows, least, kept):
    """Every count taken from the texts themselves."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals["und" if lang is None else lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault("und" if lang is None else lang, Counter())[tuple(words[i:i + size])] += 1
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in often.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:kept], 1)]
    return sorted(found)


def made_texts():
    """Few words, so that many phrases repeat; a passage; one very common pair; odd rows."""
    rng = random.Random(8)
    words = ["The", "of", "état", "x-1", "B", "ß", "#", "\x1c", "río", "q" * 300]
    texts = []
    for _ in range(300):
        made = rng.choices(words, [9, 8, 7, 5, 4, 3, 2, 1, 2, 1], k=rng.randint(0, 40))
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]) for w in made))
    texts += ["once upon a time in a far land"] * 30 + ["hot pair " + rng.choice(words) + " " + rng.choice(words) for _ in range(400)]
    langs = ["en", "de", None, ""]
    return [(rng.choice(langs), text) for text in texts] + [("en", None), ("fr", "lonely words"), ("en", "The of " * 4000)]


@pytest.mark.parametrize("chunk", [700, 2_000_000])
def test_collocations(spark, monkeypatch, chunk):
    """Small chunks make many buckets, some of them for pairs that are too common for one."""
    monkeypatch.setattr(phrases, "SAMPLED", 2)
    rows = made_texts()
    docs = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in rows], "lang string, text string, count int, phrase string")
    found = sorted(map(tuple, phrases.collocations(docs.repartition(3), kept=40, min_count=6, chunk=chunk).collect()))
    assert found == expected_phrases(rows, 6, 40) and len(found) > 100


def test_collocations_of_empty_and_short_tables(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")).count() == 0


def test_rare_runs_of_frequent_words_are_not_shuffled(spark, monkeypatch):
    """Made-up texts of common words in ever new orders, and a passage that repeats: only its edges travel."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(60)], k=50)) for _ in range(40)] + ["once upon a time there was"] * 30
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string")
    packed, sent = phrases.packed_edges, []
    monkeypatch.setattr(phrases, "packed_edges", lambda *given: sent.append(packed(*given)) or sent[0])
    found = phrases.phrase_counts(docs, phrases.word_counts(docs, 20), 20).collect()
    assert {row["count"] for row in found} == {30} and len(found) == 5 + 4 + 3 + 2
    edges, weights, names = phrases._unpacked(sent[0].toPandas())
    assert weights.sum() == 5 * 30 and not any(name.startswith(b"w") and name != b"was" for name in names)


def test_scores_beyond_64_bits_are_exact(spark):
    big = 3_000_000_000_001
    phrase = spark.createDataFrame([("en", "a b", 2, big)], "lang string, phrase string, words int, count long")
    single = spark.createDataFrame([("en", "a", big + 7), ("en", "b", big + 9)], "lang string, phrase string, count long")
    totals = spark.createDataFrame([("en", 9 * big)], "lang string, n long")
    assert phrases.scored(phrase, single, totals).first()["score"] == 1000 * big * 9 * big // ((big + 7) * (big + 9))


def test_filter_interactions(spark):
    """Copies across languages, repeated rows, NULLs, long texts and labels, against a plain loop."""
    rng = random.Random(5)
    pool = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice([3, 120]))) for _ in range(6)]
    pool += [" ".join(f"w{i}" for i in range(n)) for n in (99, 100, 3000)] + ["A" * 11 + "b" * 89, "A" * 10 + "b" * 90, "é# 1", "", None, "\x0b \t"]
    docs = [(i, rng.choice(pool) if i % 3 else f"{i} " * 2, rng.choice(["en", "de", "", None])) for i in range(400)] + [(9000, "only one", "fr")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 450, 2)}
    first, expected = {}, {}
    for i, text, _ in docs:
        first.setdefault(text or "", i)
    failed = {}
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        marks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first[text] != i]
        failed[i] = {letter for letter, mark in zip("ABCDE", marks) if mark}
    for order in permutations("ABCDE"):
        for i, _, lang in docs:
            there, good, toxic = True, *(value == 1 for value in labels.get(i, (0, 0)))
            for step, letter in enumerate(order, 1):
                row = expected.setdefault((lang or "", "".join(order), step), [0] * 6)
                fails = letter in failed[i]
                for place, hit in enumerate([there and not fails, there and fails, fails and not there, failed[i] == {letter},
                                             there and fails and good, there and fails and toxic]):
                    row[place] += hit
                there = there and not fails
    removed = Counter()
    for (part, order, step), row in expected.items():
        removed[part, order[step - 1]] += row[1]
    table = spark.createDataFrame([(*row, True, "x") for row in docs], "doc_id long, text string, lang string, good boolean, part string")
    judged = spark.createDataFrame([(i, *row) for i, row in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(table, judged).collect()
    assert len(found) == len(expected) == 4 * 600
    for part, order, step, *counts, shapley in found:
        assert counts == expected[part, order, step]
        assert shapley == removed[part, order[step - 1]]
    assert filter_audit.filter_interactions(table.limit(0), judged).count() == 0


def test_filter_interactions_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (None, "same", "de"), (None, "other", "de")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' AND step = 1").orderBy("part").collect()
    assert [(r["part"], r["kept"], r["removed"]) for r in found] == [("de", 1, 1), ("en", 1, 1)]
