"""Mixing of sources to target weights over a tree of domains, languages and sources.

A token budget is shared out from the root of the tree to its leaves. Children
share their parent's budget by weight, but none gets more than the tokens
below it last for; what a child can't use goes to its siblings. A shortage is
thus made up within the nearest subtree that still has text, and moves up the
tree only when a whole subtree is used up.

A leaf's budget is taken from seeded epochs: whole passes over the leaf, then
the first part of one more pass in an order that depends on seed and epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.columns import id_key, per_salt, salt, salts_seen, text_of, words_of
from tillsight.session import materialize

LEVELS = ("domain", "lang", "source")
LONG_WORDS = 500
MAX_EPOCHS = 4
SEED = 17
# Long documents and English text are wanted twice as often as their siblings.
WEIGHTS = ({"long": 2.0}, {"en": 2.0}, {})
# Each pass is cut into this many ranges, so a large leaf is ordered in pieces.
RANGE_BITS = 12


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    weight = F.lit(1.0)
    for value, number in weights.items():
        weight = F.when(F.col(level) == value, F.lit(float(number))).otherwise(weight)
    return weight


def _share_out(nodes: DataFrame, parents: Sequence[str], level: str) -> DataFrame:
    """``budget`` of every node from its parent's ``parent_budget``.

    Nodes are taken from the first to run out to the last. Those that run out
    get all they have, and the others share what is left by weight.
    """
    order = Window.partitionBy(*parents or [F.lit(0)]).orderBy(
        F.col("capacity") / F.col("weight"), level
    )
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    siblings = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs_out = F.col("capacity") <= F.col("rate") * F.col("weight")
    return (
        nodes.withColumn("rate", left / F.sum("weight").over(later))
        .withColumn("shared", F.max(F.when(~runs_out, F.col("rate"))).over(siblings))
        .withColumn(
            "budget",
            F.when(runs_out, F.col("capacity")).otherwise(F.col("shared") * F.col("weight")),
        )
        .drop("rate", "shared")
    )


def leaf_budgets(
    leaves: DataFrame,
    weights: Sequence[Mapping[str, float]] = WEIGHTS,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """``leaves`` (the tree's levels and n_tokens) with the ``budget`` of each leaf.

    ``weights`` has one mapping per level from node name to weight; other
    nodes weigh one. The whole budget is by default the number of tokens
    there are.
    """
    sized = leaves.withColumn("capacity", F.col("n_tokens") * float(max_epochs))
    total = sized.agg(
        F.coalesce(F.lit(budget).cast("double"), F.sum("n_tokens").cast("double")).alias("wanted"),
        F.sum("capacity").alias("most"),
    ).select(F.least("wanted", "most").alias("parent_budget"))
    parents: list[str] = []
    above = total
    for level, of_level in zip(LEVELS, weights):
        path = [*parents, level]
        nodes = sized.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(level, of_level))
        nodes = nodes.join(above, parents) if parents else nodes.crossJoin(above)
        above = _share_out(nodes, parents, level).select(
            *path, F.col("budget").alias("parent_budget")
        )
        parents = path
    return leaves.join(above.withColumnRenamed("parent_budget", "budget"), parents)


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[Mapping[str, float]] = WEIGHTS,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, domain, lang, source, n_tokens (words)
    and ``copies``, how often the mixture holds the document.

    The domain is ``long`` or ``short`` by the number of words. Null languages
    and sources form the node ``unknown``. A document without words is never
    chosen. Rows that repeat a doc_id are counted and chosen each for itself.
    """
    n_tokens = F.size(words_of(text_of())).cast("long")
    slim = docs.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("unknown")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("unknown")).alias("source"),
        n_tokens.alias("n_tokens"),
        F.xxhash64(text_of()).alias("text_hash"),
    ).select(
        "*",
        F.when(F.col("n_tokens") >= LONG_WORDS, "long").otherwise("short").alias("domain"),
        salt(F.col("doc_id")).alias("salt"),
    )
    slim = materialize(slim, "document-sizes")
    leaves = slim.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("n_tokens"), salts_seen().alias("seen"))
    passes = F.floor(F.try_divide("budget", "leaf_tokens"))
    plan = (
        leaf_budgets(leaves, weights, budget, max_epochs)
        .withColumnRenamed("n_tokens", "leaf_tokens")
        .withColumn("passes", F.coalesce(passes, F.lit(0)))
        .withColumn("rest", F.col("budget") - F.col("passes") * F.col("leaf_tokens"))
        .select(*LEVELS, "seen", "passes", "rest")
    )
    order = F.xxhash64(F.lit(seed), "passes", "doc_id", "text_hash")
    placed = slim.join(per_salt(plan), [*LEVELS, "salt"]).withColumn("order", order)
    placed = placed.withColumn("range", F.shiftrightunsigned("order", 64 - RANGE_BITS))
    keys = [*LEVELS, "range"]
    before = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy(*keys)
        .agg(F.sum("n_tokens").alias("in_range"))
        .select(*keys, F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy(*keys).orderBy("order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = F.col("before") + F.sum("n_tokens").over(inside)
    one_more = (reached <= F.col("rest")).cast("int")
    copies = F.when(F.col("n_tokens") > 0, F.col("passes") + one_more).otherwise(0)
    return placed.join(ranges, keys).select(
        "doc_id", *LEVELS, "n_tokens", copies.cast("int").alias("copies"), "text_hash"
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in the mixture, each as often as it is chosen.

    Takes the options of ``plan_mixture``. Rows equal in doc_id and text are
    one document here.
    """
    chosen = (
        plan_mixture(docs, **options)
        .where("copies > 0")
        .groupBy(id_key().alias("id"), "text_hash")
        .agg(F.max("copies").alias("copies"))
    )
    rows = docs.select(
        F.struct("*").alias("row"), id_key().alias("id"), F.xxhash64(text_of()).alias("text_hash")
    )
    repeated = (
        rows.dropDuplicates(["id", "text_hash"])
        .join(chosen, ["id", "text_hash"])
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return repeated.select("row.*")
