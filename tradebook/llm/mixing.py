"""Mixing sources to target weights within a token budget.

Sources form a tree of domains, languages and sources. The budget is handed down by weight. What a
subtree cannot fill, even by repeating its documents for the allowed number of epochs, goes to its
siblings first and only then to the siblings of its ancestors. Each leaf then takes whole epochs
and a prefix of one more, in an order drawn from the seed and the epoch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.text import helper_name
from tradebook.llm.tokens import token_count
from tradebook.session import shared_dir

LEVELS = ("domain", "lang", "source")
DRAW_BINS = 4096


@dataclass(frozen=True)
class Mix:
    """Target weights and limits of a mixture.

    ``domains`` lists the sources of each domain; other sources belong to the domain ``other``.
    ``weights`` has a weight by domain, language or source name, 1 where it names none.
    ``budget`` is in tokens, or as a share of the tokens there are if it is at most 1.
    """

    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)
    budget: float = 1.0
    epochs: int = 2
    seed: int = 17


def share_out(budget: float, weights: list[float], most: list[float]) -> list[float]:
    """Divides ``budget`` by weight; what a full part leaves over goes to the parts still open."""
    given, still = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0 and most[i] > 0}
    while still and budget > 1e-6:
        total = sum(weights[i] for i in still)
        full = {i for i in still if budget * weights[i] / total >= most[i] - given[i]}
        if not full:
            return [g + (budget * weights[i] / total if i in still else 0) for i, g in enumerate(given)]
        for i in full:
            budget -= most[i] - given[i]
            given[i] = most[i]
        still -= full
    return given


def takes_part(leaf: tuple, mix: Mix, depth: int = 0) -> bool:
    """Whether every level of a leaf from ``depth`` on has a weight."""
    return all(mix.weights.get(name, 1.0) > 0 for name in leaf[depth:])


def leaf_budgets(tokens: dict[tuple, int], mix: Mix, budget: float, depth: int = 0) -> dict[tuple, float]:
    """Tokens to take from each leaf, given the tokens it has. Keys are paths of the tree."""
    if depth == len(LEVELS):
        return {leaf: budget for leaf in tokens}
    children: dict[str, dict[tuple, int]] = {}
    for leaf, count in tokens.items():
        children.setdefault(leaf[depth], {})[leaf] = count
    names = sorted(children)
    parts = share_out(budget, [mix.weights.get(name, 1.0) for name in names],
                      [float(mix.epochs * sum(count for leaf, count in children[name].items() if takes_part(leaf, mix, depth + 1)))
                       for name in names])
    found: dict[tuple, float] = {}
    for name, part in zip(names, parts):
        found |= leaf_budgets(children[name], mix, part, depth + 1)
    return found


def _levels(mix: Mix) -> dict[str, Column]:
    domain = F.lit("other")
    for name, sources in mix.domains.items():
        domain = F.when(F.col("source").isin(*sources), F.lit(name)).otherwise(domain)
    return {"domain": domain, "lang": F.coalesce("lang", F.lit("")), "source": F.coalesce("source", F.lit(""))}


def _draw(mix: Mix, epoch: Column) -> Column:
    """Place of a document in an epoch, from 0 to 1."""
    return F.pmod(F.xxhash64(F.lit(mix.seed), epoch, F.col("doc_id")), F.lit(1 << 52)) / float(1 << 52)


def _before(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``total``: tokens of the rows of the same ``keys`` up to this one in order of ``at``."""
    order = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("total", F.sum("tokens").over(order))


def leaf_limits(counted: DataFrame, mix: Mix) -> DataFrame:
    """``domain, lang, source, whole, cut`` for each leaf of ``counted``, which has ``tokens``.

    Documents take part in epochs 0 to ``whole - 1``, and in epoch ``whole`` if their draw is below
    ``cut``. The place of the cut is found in two steps, by bins of draws and then inside one bin,
    so that no task orders a whole leaf. The tree itself is small: one row for each leaf.
    """
    spark = counted.sparkSession
    tokens = {tuple(r[:3]): r[3] or 0 for r in counted.groupBy(*LEVELS).agg(F.sum("tokens")).collect()}
    there = sum(tokens.values())
    budgets = leaf_budgets(tokens, mix, mix.budget * there if mix.budget <= 1 else mix.budget)
    whole = {leaf: int((budgets[leaf] + 1e-3) // count) if count else 0 for leaf, count in tokens.items()}
    plan = [(*leaf, whole[leaf], max(0.0, budgets[leaf] - whole[leaf] * count)) for leaf, count in tokens.items()]
    leaves = spark.createDataFrame(plan, "domain string, lang string, source string, whole int, rest double")
    drawn = (counted.join(F.broadcast(leaves), list(LEVELS)).withColumn("at", _draw(mix, F.col("whole")))
             .withColumn("bin", F.floor(F.col("at") * DRAW_BINS)))
    bins = drawn.groupBy(*LEVELS, "rest", "bin").agg(F.sum("tokens").alias("tokens")).withColumn("at", F.col("bin"))
    first_over = (_before(bins, list(LEVELS)).where("total > rest").groupBy(*LEVELS)
                  .agg(F.min_by(F.struct("bin", (F.col("total") - F.col("tokens")).alias("taken")), "bin").alias("b"))
                  .select(*LEVELS, "b.bin", "b.taken"))
    inside = _before(drawn.join(F.broadcast(first_over), [*LEVELS, "bin"]), list(LEVELS))
    cuts = inside.where("taken + total > rest").groupBy(*LEVELS).agg(F.min("at").alias("cut"))
    return leaves.join(cuts, list(LEVELS), "left").select(*LEVELS, "whole", F.coalesce("cut", F.lit(1.0)).alias("cut"))


def _counted(docs: DataFrame, mix: Mix, tokenizer: str) -> DataFrame:
    shared_dir(docs.sparkSession)
    levels = [column.alias(name) for name, column in _levels(mix).items()]
    return docs.select("doc_id", *levels, token_count(docs["text"], tokenizer).alias("tokens")).checkpoint()


def _epochs(mix: Mix, whole: Column, cut: Column) -> Column:
    """Numbers of the epochs that a document takes part in."""
    last = whole - (_draw(mix, whole) >= cut).cast("int")
    return F.filter(F.sequence(F.lit(0), F.lit(mix.epochs - 1)), lambda epoch: epoch <= last)


def mixed_documents(docs: DataFrame, mix: Mix, tokenizer: str) -> DataFrame:
    """``doc_id, domain, lang, source, tokens, epoch`` for every use of a document in the mixture.

    NULL languages and sources count as the empty name; NULL texts have no tokens. Rows that repeat
    an id are taken or left together.
    """
    counted = _counted(docs, mix, tokenizer)
    limits = leaf_limits(counted, mix)
    return (counted.join(F.broadcast(limits), list(LEVELS))
            .select("doc_id", *LEVELS, "tokens", F.explode(_epochs(mix, F.col("whole"), F.col("cut"))).alias("epoch")))


def mix_sources(docs: DataFrame, mix: Mix, tokenizer: str) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, once for each epoch, all columns as they are."""
    limits = leaf_limits(_counted(docs, mix, tokenizer), mix)
    helper = helper_name(docs)
    limits = limits.toDF(*(f"{helper}{name}" for name in limits.columns))
    same = [column == F.col(f"{helper}{name}") for name, column in _levels(mix).items()]
    epochs = _epochs(mix, F.col(f"{helper}whole"), F.col(f"{helper}cut"))
    return docs.join(F.broadcast(limits), same).withColumn(helper, F.explode(epochs)).select(*docs.columns)
