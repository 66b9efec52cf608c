"""Placing documents on shards with a weighted hash tree of regions, racks and shards.

A document descends the tree. At each node the children race: each draws a time from the hash of
the document and its own name, shorter for greater weight, and the first one gets the document. A
changed weight therefore moves documents only into or out of the subtree that it belongs to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.text import whole_text
from tradebook.operators.ordering import global_positions

ROW_BYTES = 8
# region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(regions: int = 2, racks: int = 3, shards: int = 4) -> dict[str, dict[str, dict[int, float]]]:
    """A tree of equal shards, numbered from 0."""
    return {f"region{r}": {f"rack{r}.{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard in a region of its own, which is the only place that gains."""
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _weight(node: Mapping | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else node


def _winner(key: Column, children: Mapping) -> Column:
    """Name of the child that wins the race for ``key``."""
    def time(name: object) -> Column:
        draw = (F.pmod(F.xxhash64(key, F.lit(str(name))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return -F.log(draw) / _weight(children[name])

    return F.array_min(F.array(*[F.struct(time(name).alias("time"), F.lit(name).alias("name"))
                                 for name in children if _weight(children[name]) > 0]))["name"]


def _by_name(chosen: Column, found: Mapping[str, Column]) -> Column:
    return F.coalesce(*[F.when(chosen == name, column) for name, column in found.items()])


def with_place(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Adds column ``name``: the shard of each ``key``."""
    region, rack = f"_{name}_region", f"_{name}_rack"
    racks = {r: _winner(F.col(key), tree[r]) for r in tree}
    shards = {k: _winner(F.col(key), tree[r][k]) for r in tree for k in tree[r]}
    return (rows.withColumn(region, _winner(F.col(key), tree)).withColumn(rack, _by_name(F.col(region), racks))
            .withColumn(name, _by_name(F.col(rack), shards)).drop(region, rack))


def sharded_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    The id alone decides the shard (law ``key``), so rows that repeat an id stay together, and all
    rows without an id share one shard. ``slot`` numbers the rows of a shard from 0 without gaps.
    ``grown_shard`` is the place after one more shard has joined. A NULL text counts as empty.
    """
    text = whole_text(docs["text"])
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    last = max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    placed = with_place(with_place(rows, "doc_id", tree, "shard"), "doc_id", with_shard(tree, last + 1), "grown_shard")
    numbered = global_positions(placed, [F.col(c) for c in ("shard", "doc_id", "text_crc32", "size")])
    first = numbered.groupBy("shard").agg(F.min("pos").alias("first"))  # one row for each shard
    return (numbered.join(F.broadcast(first), "shard")
            .select(*rows.columns, "shard", (F.col("pos") - F.col("first")).alias("slot"), "grown_shard"))
