"""Corpus operators row by row against plain Python, on small made-up tables with odd rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradebook.llm import mixing, quality, sharding, token_totals, tokens, toxicity, urls, warc
from tradebook.llm.text import read_table
from tradebook.session import run_dir

ODD_TEXTS = [None, "", " \t\n", "one", "é\x0b#é", "\n\n", "a\na\na", "a b c " * 40, "x" * 60_000, "read more\r\n" * 300, "\x1c \x85 \u2003"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    made = ["".join(rng.choices(["a", "b", "é", "#", "&", " ", " ", "\t", "\n", "ab c ab"], k=rng.randint(0, 150))) for _ in range(300)]
    return ODD_TEXTS + made + made[:5]


def test_every_row_of_a_shard(spark, texts):
    rows = [(None if i == 3 else i // 2, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4)
    found = sharding.sharded_documents(docs, sharding.even_tree()).collect()
    expected = [(str(i), len((text or "").encode()) + 8, zlib.crc32((text or "").encode()), "key") for i, text, _ in rows]
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"], r["law"]) for r in found) == sorted(expected)
    slots, places = {}, {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
        places.setdefault(row["doc_id"], set()).add((row["shard"], row["grown_shard"]))
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    assert all(len(where) == 1 for where in places.values())


def test_mixture_takes_the_documents_that_come_first(spark, texts):
    rng = random.Random(4)
    rows = [(i, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None])) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)
    mix = mixing.Mix(domains={"first": ("a",)}, weights={"first": 0.2, "de": 3.0, "c": 0.0}, budget=0.8, epochs=3)
    words, leaves = tokens.WordTokens(tokens.tokenizer_file()), {}
    for doc_id, text, lang, source in rows:
        count = len(words.ids((text or "").encode())) // 4
        leaves.setdefault(("first" if source == "a" else "other", lang or "", source or ""), []).append((doc_id, count))
    there = {leaf: sum(count for _, count in members) for leaf, members in leaves.items()}
    budgets = mixing.leaf_budgets(there, mix, mix.budget * sum(there.values()))
    draws = {epoch: dict(map(tuple, docs.select("doc_id", mixing._draw(mix, F.lit(epoch))).collect())) for epoch in range(mix.epochs + 1)}
    expected = set()
    for leaf, members in leaves.items():
        whole = int((budgets[leaf] + 1e-3) // there[leaf]) if there[leaf] else 0
        expected |= {(doc_id, epoch) for doc_id, _ in members for epoch in range(whole)}
        left = budgets[leaf] - whole * there[leaf]
        for doc_id, count in sorted(members, key=lambda member: draws[whole][member[0]]):
            left -= count
            if left < 0 or whole == mix.epochs:
                break
            expected.add((doc_id, whole))
    found = [(r["doc_id"], r["epoch"]) for r in mixing.mixed_documents(docs, mix, tokens.tokenizer_file()).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {epoch for _, epoch in found} > {0}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated), len(lines)


def test_text_statistics(spark, texts):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r["doc_id"]: tuple(r)[1:] for r in quality.text_statistics(docs).collect()}
    assert found == {i: plain_counts(text) for i, text in enumerate(texts)}


def plain_verdict(url, listed):
    """Host, path, rule and verdict by splitting the address by hand."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(mark) for mark in "/?#" if mark in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = re.split(r"[?#]", rest[end:])[0]
    fitting = [(len(name + start), name + start, verdict) for verdict, name, start in urls.RULES
               if ("." + host).endswith("." + name) and path.startswith(start)]
    if fitting:
        return host, path, *max(fitting)[1:]
    return host, path, None, "block" if host + path in listed else "allow"


def test_every_url(spark):
    rng = random.Random(9)
    parts = (["http://", "HTTPS://", "://", "", "a://b://"], ["", "x.", "Sub.Example.", "my"],
             ["example.org", "ORG", "org", "b.com", "com", "É.de", "net"], ["", "/", "/de/", "/de", "/en/1", "/en/12", "/es/x", "/fr/", "/de/\n1"],
             ["", "?q=/de/", "#/fr/", "?a://b"])
    made = ["".join(map(rng.choice, parts)) for _ in range(1500)] + [None, "", "://", "\n://x.de/1"]
    pages = spark.createDataFrame([(i, url, "", True) for i, url in enumerate(made)], "page_id long, url string, host string, listed boolean")
    keys = {"".join(plain_verdict(url, ())[:2]) for url in made[::3]} - {""}
    listed = spark.createDataFrame([(key,) for key in sorted(keys)] * 2 + [(None,)], "key string")
    found = {r["page_id"]: tuple(r)[1:5] for r in urls.judged_urls(pages.repartition(3), listed).collect()}
    expected = {i: plain_verdict(url, keys) for i, url in enumerate(made)}
    assert found == expected
    assert {(rule is None, verdict) for *_, rule, verdict in expected.values()} == {(a, b) for a in (True, False) for b in ("allow", "block")}


def test_archives_of_repeated_pages_with_other_columns(spark):
    big = "<p>" + "y" * 1500
    rows = [(1, "u", big, 5), (1, "u", big, 5), (2, "u", big, 6), (3, "u", None, 7), (3, "u", None, 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, frame int")
    found = warc.read_archives(warc.write_archives(pages, run_dir(spark, "archive-test"))).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found if r["page_id"] < 3) == [
        (1, 1503, "revisit", 2), (1, 1503, "revisit", 2), (2, 1503, "response", None)]
    assert [(r["payload_bytes"], r["record_type"]) for r in found if r["page_id"] == 3] == [(0, "response")] * 2


def test_token_totals_after_many_batches(spark, texts):
    """Inserts, deletes and revisions of made-up documents, some batches delivered twice."""
    rng, words = random.Random(7), tokens.WordTokens(tokens.tokenizer_file())
    folder, stored, key = run_dir(spark, "totals-test"), [], lambda: (rng.choice(["a", "b", None]), rng.choice(["en", None]))
    token_totals.create_totals(spark, folder)
    for batch in range(4):
        gone = [stored.pop(rng.randrange(len(stored))) for _ in range(len(stored) // 3)]
        new = [] if batch == 2 else [(rng.choice(texts), *key()) for _ in range(60)]
        new += [(rng.choice(texts), *where) for _, *where in gone[::2]]
        stored += new
        rows = [(*doc, 1, 99, "x") for doc in new] + [(*doc, -1, 99, "x") for doc in gone]
        changes = spark.createDataFrame(rows, "text string, source string, lang string, sign int, tokens int, tokenizer string")
        for _ in range(1 + batch % 2):
            token_totals.commit_batch(changes, str(batch), folder, {"v1": tokens.tokenizer_file(), "v2": tokens.tokenizer_file()})
    token_totals.commit_batch(changes.limit(0), "without changes", folder, {"v1": tokens.tokenizer_file()})
    expected = Counter()
    for text, source, lang in stored:
        for version in ("v1", "v2"):
            expected[source, lang, version, "documents"] += 1
            expected[source, lang, version, "tokens"] += len(words.ids((text or "").encode())) // 4
    found = Counter()
    for row in token_totals.token_totals(spark, folder).collect():
        found[(*row[:3], "documents")], found[(*row[:3], "tokens")] = row["documents"], row["tokens"]
    assert found == expected


def test_labels_of_held_out_documents_change_no_score(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("documents", "labels"))
    turned = labels.withColumn("toxic", F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    first, second = (dict(map(tuple, toxicity.toxicity_scores(docs, known).select("doc_id", "score").collect())) for known in (labels, turned))
    assert first == second and len(set(first.values())) > 2


def test_pipeline_keeps_what_each_stage_should(spark, data_root):
    root = f"{data_root}/sf0.01"
    packed = corpus_pipeline.run(spark, root)
    folder = os.path.dirname(os.path.dirname(packed.inputFiles()[0]))
    steps = [read_table(spark, root, "documents")] + [spark.read.parquet(f"{folder}/{n}_{name}") for n, (name, _) in enumerate(corpus_pipeline.STAGES, 1)]
    clean, single, apart, mixed = ([r["doc_id"] for r in step.select("doc_id").collect()] for step in steps[1:5])
    assert all(step.columns == steps[0].columns for step in steps[1:5])
    labels = {r["doc_id"]: r["toxic"] for r in read_table(spark, root, "labels").collect()}
    gone = {r["doc_id"] for r in steps[0].select("doc_id").collect()} - set(clean)
    assert gone and np.mean([labels[i] for i in gone if i in labels]) > 0.8
    squeezed = F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\x0c\r", "")
    assert len(single) == steps[1].select(squeezed).distinct().count() == steps[2].select(squeezed).distinct().count()
    assert set(clean) >= set(single) >= set(apart) >= set(mixed) and len(apart) == len(set(apart)) < len(single)
    lengths = steps[4].select(tokens.token_count(F.col("text"), tokens.tokenizer_file()).alias("n")).agg(F.sum(F.col("n") + 1)).first()[0]
    assert packed.agg(F.sum("length")).first()[0] == lengths
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096
