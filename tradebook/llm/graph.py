"""Connected components of large graphs, and of the small ones that a task compares at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.session import shared_dir

Comparison = Callable[[pd.Series], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _with_lowest(edges: DataFrame, most: int) -> DataFrame:
    """Adds ``low``, the smallest ``b`` that shares the row's ``a``.

    Nodes with more than ``most`` edges are few, whatever the input. They are broadcast, and their
    edges are spread over all tasks.
    """
    busy = (edges.groupBy("a").agg(F.min("b").alias("busy_low"), F.count("*").alias("rows"))
            .where(F.col("rows") > most).select("a", "busy_low"))
    salt = F.when(F.col("busy_low").isNull(), F.lit(0)).otherwise(1 + F.pmod(F.xxhash64("b"), F.lit(1024)))
    dealt = edges.join(F.broadcast(busy), "a", "left").withColumn("salt", salt)
    low = F.min("b").over(Window.partitionBy("a", "salt"))
    return dealt.select("a", "b", F.coalesce("busy_low", low).alias("low"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b``, which is no ``a`` itself."""
    ends = (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.lit(None).alias("root"))))
    nodes = ends.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                     F.count_if(F.col("root").isNull()).alias("below"))
    return not nodes.where("low < high OR (low IS NOT NULL AND below > 0)").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its
    smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) take turns until every component is a star
    around its smallest node. They never gather a component in one place, and the edges never grow in number.
    """
    shared_dir(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(1, 2 * edges.count() // parts)
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_lowest(both, most).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        edges = (_with_lowest(large, most)
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
                 .select("edge.a", "edge.b").where("a > b").distinct().checkpoint())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cuts batches that are sorted by ``key`` anew, so that no group is split."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = batch[key].to_numpy()
        cut = int(np.searchsorted(values, values[-1])) if len(values) else 0
        if cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        rest = batch.iloc[cut:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def linked_rows(group: np.ndarray, known: np.ndarray,
                alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each row, the first row that links lead to, where rows of one group are linked when
    ``alike`` says so. Rows of a group stand together. ``known`` has the first row that links known
    before lead to. Rows already connected are not compared."""
    labels = known.copy()
    for shift in range(1, len(group)):
        a = np.flatnonzero(group[shift:] == group[:-shift])
        if not len(a):
            break
        a = a[labels[a] != labels[a + shift]]
        a = a[alike(a, a + shift)] if len(a) else a
        b = a + shift
        while len(a):
            np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
            while (labels[labels] != labels).any():
                labels = labels[labels]
            still = labels[a] != labels[b]
            a, b = a[still], b[still]
    return labels


def connecting_links(members: DataFrame, contents: DataFrame, comparison: Comparison, block: int) -> DataFrame:
    """Links ``a, b`` that connect all rows of a group that are alike.

    ``members`` has ``group, id`` and ``contents`` has ``id, content``. ``comparison`` takes the
    contents that a task compares and returns a function that says which rows of them are alike.

    A large group is dealt into blocks of about ``block`` rows, and its first row joins each of
    them. Most rows of a group of copies are connected to the first row by then. Only the rest meets
    the other blocks, so the work grows with the group and not with its square.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "unit"):
            places = np.arange(len(rows))
            known = pd.Series(places).groupby([rows["unit"], rows["root"]]).transform("min").to_numpy()
            labels = linked_rows(rows["unit"].to_numpy(), known, comparison(rows["content"]))
            found = rows[["group", "first", "split", "id"]].assign(root=rows["id"].to_numpy()[labels])
            yield found[(known == places) & (found["split"] | (found["root"] != found["id"]))]

    def compare(dealt: DataFrame) -> DataFrame:
        return (dealt.join(contents, "id").repartition("unit").sortWithinPartitions("unit", "id")
                .select("unit", "group", "first", "split", "id", "root", "content")
                .mapInPandas(compared, "group long, first long, split boolean, id long, root long")
                .where("id <> first"))

    def blocks(rows: str) -> Column:
        return F.greatest(F.ceil(F.col(rows) / block), F.lit(1).cast("long"))

    def own(rows: Column) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(3)), rows)

    def numbers(rows: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), rows - 1)

    sizes = members.groupBy("group").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
    places = F.when(F.col("id") == F.col("first"), numbers(blocks("size"))).otherwise(F.array(own(blocks("size"))))
    dealt = (members.join(sizes, "group").withColumn("block", F.explode(places))
             .select("group", "first", (blocks("size") > 1).alias("split"), "id", F.col("id").alias("root"),
                     F.xxhash64("group", "block").alias("unit")))
    near = compare(dealt).checkpoint()

    apart = F.col("root") != F.col("first")
    rest = (near.where("split").groupBy("group")
            .agg(F.count_if(apart).alias("apart"), F.count_if(~apart).alias("joined")).where("apart > 0"))
    among_rest = F.transform(numbers(blocks("apart")), lambda k: F.xxhash64(
        "group", F.lit("apart"), F.least(own(blocks("apart")), k), F.greatest(own(blocks("apart")), k)))
    with_joined = F.transform(numbers(blocks("joined")), lambda k: F.xxhash64(
        "group", F.lit("joined"), own(blocks("apart")), k))
    with_rest = F.transform(numbers(blocks("apart")), lambda k: F.xxhash64(
        "group", F.lit("joined"), k, own(blocks("joined"))))
    met = (near.where("split").join(rest, "group")
           .withColumn("unit", F.explode(F.when(apart, F.concat(among_rest, with_joined)).otherwise(with_rest)))
           .select("group", "first", F.lit(False).alias("split"), "id", "root", "unit"))
    return (near.where("id <> root").unionByName(compare(met))
            .select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
