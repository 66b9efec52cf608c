"""URL filters: host and path rules, and a block list held in a cascade of Bloom filters.

The first filter of the cascade holds the listed keys, the second those unlisted keys of the corpus
that the first lets through by mistake, the third the listed keys that the second lets through, and
so on until no mistake is left. For every key of the corpus the first filter that says no decides,
so membership is exact without a join, at a few bits for each listed key. A long list is split by
hash into several cascades.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.session import shared_dir

KEY_BITS = 12
HASHES = 6
MAX_FILTER_BYTES = 64 << 20
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIRRORED_BYTES = 1000  # shorter pages are often alike without being copies


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a NULL url and one without ``://``."""
    host = F.translate(F.regexp_extract(url, _URL, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule for the host or a parent domain whose path starts the url's, as a struct of
    ``rule`` and ``verdict``; NULL if none fits."""
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, name, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fits)


def _bits(key: Column, level: int, size: int) -> list[Column]:
    """Places of a key in the filter of a level."""
    return [F.pmod(F.xxhash64(key, F.lit(HASHES * level + n)), F.lit(size)) for n in range(HASHES)]


def bloom_filter(keys: DataFrame, level: int, size: int) -> DataFrame:
    """One row with ``words``: the filter as an array of ``size / 64`` integers."""
    spark = keys.sparkSession
    places = keys.select(F.explode(F.array(*_bits(F.col("key"), level, size))).alias("bit"))
    word = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    used = places.select(F.floor(F.col("bit") / 64).alias("place"), word.alias("word"))
    every = spark.range(size // 64).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("word"))
    words = used.unionByName(every).groupBy("place").agg(F.bit_or("word").alias("word"))
    return words.agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])
                     .alias("words"))


def _held(words: Column, key: Column, level: int, size: int) -> Column:
    """Whether a filter lets a key through."""
    return reduce(Column.__and__, [F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1
                                   for bit in _bits(key, level, size)])


def filter_cascade(keys: DataFrame) -> list[tuple[Column, int]]:
    """The filters for ``keys`` (``key, listed``), which must hold every key that will be asked for.

    A filter holds :data:`KEY_BITS` bits for each of its keys, and later ones shrink fast.
    """
    inside, outside = keys.where("listed"), keys.where("NOT listed")
    levels: list[tuple[Column, int]] = []
    while count := inside.count():
        size = 64 * -(-count * KEY_BITS // 64)
        words = bloom_filter(inside, len(levels), size).checkpoint().scalar()
        passed = outside.where(_held(words, F.col("key"), len(levels), size)).checkpoint()
        levels.append((words, size))
        inside, outside = passed, inside
    return levels


def is_listed(key: Column, levels: list[tuple[Column, int]]) -> Column:
    """Whether a key of the corpus is on the list."""
    verdict = F.lit(len(levels) % 2 == 1)
    for level in range(len(levels) - 1, -1, -1):
        words, size = levels[level]
        verdict = F.when(_held(words, key, level, size), verdict).otherwise(F.lit(level % 2 == 1))
    return verdict


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts))


def filter_cascades(keys: DataFrame) -> list[list[tuple[Column, int]]]:
    """A cascade for each part of ``keys``, so that no filter is much larger than ``MAX_FILTER_BYTES``."""
    parts = max(1, -(-keys.where("listed").count() * KEY_BITS // (8 * MAX_FILTER_BYTES)))
    return [filter_cascade(keys.where(_part(F.col("key"), parts) == part)) for part in range(parts)]


def is_on_list(key: Column, cascades: list[list[tuple[Column, int]]]) -> Column:
    """Whether a key of the corpus is on a list that may have several cascades."""
    verdict = is_listed(key, cascades[0])
    for part, levels in enumerate(cascades[1:], 1):
        verdict = F.when(_part(key, len(cascades)) == part, is_listed(key, levels)).otherwise(verdict)
    return verdict


def mirrored_urls(pages: DataFrame) -> DataFrame:
    """``key`` (host and path) of the addresses that only serve copies: each of their pages has
    ``MIRRORED_BYTES`` or more and equals one with a smaller id at another address."""
    host, path = host_and_path(pages["url"])
    rows = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), F.concat(host, path).alias("key"),
        F.when(F.octet_length("html") >= MIRRORED_BYTES, F.sha2(F.col("html").cast("binary"), 256)).alias("digest"))
    by_page = rows.groupBy("digest", "key").agg(F.min("page_id").alias("first")).checkpoint()
    origin = by_page.where("digest IS NOT NULL").groupBy("digest").agg(F.min_by("key", "first").alias("origin"), F.count("*").alias("keys"))
    copies = by_page.join(origin.where("keys > 1"), "digest", "left").select(
        "key", (F.col("origin").isNotNull() & (F.col("origin") != F.col("key"))).alias("copy"))
    return copies.groupBy("key").agg(F.bool_and("copy").alias("copies")).where("copies AND key <> ''").select("key")


def judged_urls(pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The longest rule that fits decides. Without one, a page is blocked if the ``key`` of its address, host
    and path in one text, is in the table ``blocked``.
    """
    shared_dir(pages.sparkSession)
    host, path = host_and_path(pages["url"])
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    key = F.concat("host", "path")
    listed = blocked.select("key").distinct().withColumn("listed", F.lit(True))
    keys = (rows.select(key.alias("key")).distinct().join(listed, "key", "left")
            .select("key", F.coalesce("listed", F.lit(False)).alias("listed")).checkpoint())
    cascades = filter_cascades(keys)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    otherwise = F.when(is_on_list(key, cascades), "block").otherwise("allow")
    return rows.withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", otherwise).alias("verdict"))
