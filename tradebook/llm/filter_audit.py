"""What each text filter removes, alone and after others, in every order in which they can run.

Documents that fail the same filters and have the same labels are alike, so each part of the corpus
shrinks to a few hundred weighted cells at most, however large it is. Each cell is folded through all orders of the
filters at once, and the results are added up place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.text import SPACE, whole_text

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "[#$%&*|]"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_by_text(text: Column) -> Column:
    """The letters of the filters that a text fails by itself: too few words, words repeated too
    often, too many capitals, and symbols."""
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return F.concat(
        F.when(F.size(words) < MIN_WORDS, "A").otherwise(""),
        F.when(100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words), "B").otherwise(""),
        F.when(100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.length(text), "C").otherwise(""),
        F.when(text.rlike(SYMBOLS), "D").otherwise(""))


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic, documents``: documents counted by the filters they fail.

    Equal texts are first counted by part and labels, so a text with very many copies is a few rows
    when its smallest id is looked for.
    """
    text = whole_text(docs["text"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(docs["lang"].cast("string"), F.lit("")).alias("part"),
                       F.sha2(text.cast("binary"), 256).alias("digest"), failed_by_text(text).alias("failed"))
    judged = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic")))
    marked = (rows.join(judged, "doc_id", "left")
              .withColumns({name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")}))
    alike = (marked.groupBy("digest", "failed", "part", "good", "toxic")
             .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first")))
    of_text = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    stays = (F.row_number().over(of_text) == 1).cast("long")
    split = F.array(F.struct(F.col("failed"), F.col("stays").alias("documents")),
                    F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("documents") - F.col("stays")).alias("documents")))
    return (alike.withColumn("stays", stays).select("part", "good", "toxic", F.inline(split))
            .groupBy("part", "failed", "good", "toxic").agg(F.sum("documents").alias("documents"))
            .where("documents > 0"))


def _folded(order: Column) -> Column:
    """Results of the steps of one order for a cell, as an array of structs."""

    def step(state: Column, letter: Column) -> Column:
        fails, there = F.col("failed").contains(letter), state["there"]
        weight = F.col("documents")

        def counted(condition: Column) -> Column:
            return F.when(condition, weight).otherwise(F.lit(0).cast("long"))

        result = F.struct(
            letter.alias("letter"), counted(there & ~fails).alias("kept"), counted(there & fails).alias("removed"),
            counted(~there & fails).alias("redundant"), counted(F.col("failed") == letter).alias("unique_fails"),
            counted(there & fails & F.col("good")).alias("good_lost"), counted(there & fails & F.col("toxic")).alias("toxic_lost"))
        return F.struct((there & ~fails).alias("there"), F.concat(state["steps"], F.array(result)).alias("steps"))

    none = F.from_json(F.lit("[]"), "array<struct<letter: string, " + ", ".join(f"{c}: bigint" for c in COUNTS) + ">>")
    start = F.struct(F.lit(True).alias("there"), none.alias("steps"))
    return F.aggregate(F.split(order, ""), start, step, lambda state: state["steps"])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, filter_order, step``, :data:`COUNTS` and ``shapley`` for each language, order and step.

    A NULL language is the part of the empty name, and a NULL text is an empty one. Of equal texts the
    row with the smallest id passes the last filter, a NULL id being the greatest; of rows that repeat
    an id and text one passes. Documents without a label are neither good nor toxic.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    places = F.transform(orders, lambda order: F.struct(order.alias("filter_order"), _folded(order).alias("steps")))
    folded = (cells(docs, labels).select("part", F.inline(places))
              .select("part", "filter_order", F.posexplode("steps").alias("place", "result"))
              .groupBy("part", "filter_order", (F.col("place") + 1).alias("step"), "result.letter")
              .agg(*[F.sum(f"result.{name}").alias(name) for name in COUNTS]))
    of_filter = Window.partitionBy("part", "letter")
    return folded.select("part", "filter_order", "step", *COUNTS, F.sum("removed").over(of_filter).alias("shapley"))
