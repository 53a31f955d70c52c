"""Mixing sources to target weights by a budget that is handed down a tree.

The tree has one level per grouping column, such as domain, language and source. The token budget
starts at the root and is shared among the children of each node in proportion to their weights.
A child can't take more than its subtree can supply: the tokens of its documents times the most
epochs allowed, without those of leaves that weigh 0 or lie below a node that does. What it leaves over goes to its siblings in proportion to their weights; only when
all of them are full does a node itself fall short, which its own siblings then make up for.

Every leaf then repeats whole epochs of its documents and adds the first tokens of one more: the
documents in a seeded random order, up to the leaf's budget. Where the budget ends in that order is
found from sums over equal ranges of the random key and then inside a single range, so not even a
source that holds most of the corpus is ever sorted in one task. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.frames import WORD, check_new, fresh_name, stored

#: The random key has 52 bits; its upper 12 number the ranges.
_KEY_SHIFT, _RANGE_SHIFT = 12, 40
#: With no more leaves than this, the leaves' plan goes to every executor (under 200 bytes each).
_BROADCAST_LEAVES = 100_000
#: In a path of ``weights``: any value.
ANY = "*"


def count_words(text: Column) -> Column:
    """Words of a text as its number of tokens (0 for NULL)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _weight(path: Column, depth: int, weights: Mapping[tuple, float]) -> Column:
    """The weight of a node, by the last of ``weights`` that fits its path; 1 without any."""
    found = F.lit(1.0)
    for key, weight in weights.items():
        if len(key) == depth:
            fits = F.lit(True)
            for level, value in enumerate(key):
                if value != ANY:
                    fits &= path[f"l{level}"].eqNullSafe(F.lit(value))
            found = F.when(fits, F.lit(float(weight))).otherwise(found)
    return found


def share_budget(children: DataFrame) -> DataFrame:
    """``children`` (parent, node, weight, capacity, given) with the ``budget`` of each.

    ``given`` is the parent's budget. In order of capacity per weight, children are full as long
    as what is left would give each of the others as much per weight; the rest is shared by weight.
    A child of weight 0 gets nothing.
    """
    family = Window.partitionBy("parent")
    before = family.orderBy("need", "node").rowsBetween(Window.unboundedPreceding, -1)
    need = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
    taken, weighed = F.coalesce(F.sum("capacity").over(before), F.lit(0.0)), F.coalesce(
        F.sum("weight").over(before), F.lit(0.0))
    ranked = (children.withColumn("need", need).withColumn("taken", taken)
              .withColumn("open", F.sum("weight").over(family) - weighed)
              .withColumn("full", (F.col("weight") > 0) & (F.col("taken") + F.col("need") * F.col("open") <= F.col("given"))))
    left = F.col("given") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    part = F.when(sharing > 0, left * F.col("weight") / sharing).otherwise(0.0)
    budget = F.when(F.col("full"), F.col("capacity")).otherwise(F.least(F.col("capacity"), F.greatest(part, F.lit(0.0))))
    return ranked.withColumn("budget", budget).drop("need", "taken", "open", "full")


def leaf_budgets(leaves: DataFrame, weights: Mapping[tuple, float], total: float, max_epochs: float) -> DataFrame:
    """``leaves`` (leaf struct l0, l1, ...; tokens) with the ``budget`` of each in tokens."""
    levels = len(leaves.schema["leaf"].dataType.fields)

    def path(length: int) -> Column:
        return F.struct(F.lit(0).alias("root"), *[F.col("leaf")[f"l{i}"].alias(f"l{i}") for i in range(length)])

    weighs = F.lit(True)
    for depth in range(1, levels + 1):
        weighs &= _weight(path(depth), depth, weights) > 0
    usable = F.when(weighs, F.col("tokens") * float(max_epochs)).otherwise(0.0)
    nodes = leaves.withColumns({"usable": usable, "given": F.lit(float(total))})
    for depth in range(1, levels + 1):
        nodes = nodes.withColumn("node", path(depth)).withColumn("parent", path(depth - 1))
        children = nodes.groupBy("parent", "node").agg(
            F.sum("usable").alias("capacity"), F.first("given").alias("given"))
        shared = share_budget(children.withColumn("weight", _weight(F.col("node"), depth, weights)))
        nodes = nodes.drop("given", "parent").join(
            shared.select("node", F.col("budget").alias("given")), "node").select("leaf", "tokens", "usable", "given")
    return nodes.select("leaf", "tokens", F.col("given").alias("budget"))


def plan_epochs(sizes: DataFrame, weights: Mapping[tuple, float], total: float | None = None,
                max_epochs: float = 4.0, seed: int = 0) -> DataFrame:
    """(leaf, epochs, cut): whole epochs of each leaf, and where in the next one its budget ends.

    ``sizes`` has a row (leaf, id, tokens) per document. Documents whose ``place`` is below ``cut``
    belong to the last, partial epoch. Leaves without tokens are absent.
    """
    leaves = stored(sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mixture")
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, weights, total, max_epochs)
    budgets = stored(budgets.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                     .select("leaf", "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")),
                     "mixture")
    placed = (sizes.join(small(budgets), "leaf")
              .select("leaf", "rest", "tokens", place(seed, F.col("epochs"), F.col("id")).alias("at"))
              .withColumn("range", F.shiftright("at", _RANGE_SHIFT)))
    ranges = placed.groupBy("leaf", "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    by_range = Window.partitionBy("leaf").orderBy("range")
    last = (ranges.withColumn("upto", F.sum("tokens").over(by_range)).where("upto > rest").groupBy("leaf")
            .agg(F.min("range").alias("range"), F.min(F.col("upto") - F.col("tokens")).alias("start")))
    by_place = Window.partitionBy("leaf").orderBy("at")
    cuts = (placed.join(small(stored(last, "mixture")), ["leaf", "range"])
            .withColumn("upto", F.col("start") + F.sum("tokens").over(by_place)).where("upto > rest")
            .groupBy("leaf").agg(F.min("at").alias("cut")))
    return budgets.join(cuts, "leaf", "left").select("leaf", "epochs", F.coalesce("cut", F.lit(0)).alias("cut"))


def place(seed: int, epoch: Column, key: Column) -> Column:
    """A document's random place in an epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), key), _KEY_SHIFT)


def small(leaves: DataFrame) -> DataFrame:
    """A stored table of one row per leaf, sent to every executor if it is short enough for that."""
    return F.broadcast(leaves) if leaves.count() <= _BROADCAST_LEAVES else leaves


def mix(docs: DataFrame, levels: Sequence[Column], weights: Mapping[tuple, float], id_col: str = "doc_id",
        text_col: str = "text", total: float | None = None, max_epochs: float = 4.0, seed: int = 0,
        epoch_col: str | None = None) -> DataFrame:
    """``docs`` repeated or cut so that every leaf of the tree gives its budget of words.

    ``levels`` are the grouping columns from the root down; NULL is a value like any other.
    ``weights`` maps the path of a node (a tuple of values, ``ANY`` for any) to its weight; of several
    that fit the last counts, and a node without one weighs 1. ``total`` is the budget in words, by
    default as many as the documents have. A leaf's rows come once for each whole epoch in its budget,
    and the first of them in seeded order once more, up to the row that would exceed the budget.
    Rows with equal ids share their place and come together. Leaves without any words give no rows.
    ``epoch_col`` names a new column for the number of the repeat, from 0; ``docs`` can't have it already.
    """
    check_new(epoch_col, docs)
    leaf = F.struct(*[c.cast("string").alias(f"l{i}") for i, c in enumerate(levels)])
    key = F.col(id_col).cast("string")
    sizes = stored(docs.select(leaf.alias("leaf"), key.alias("id"), count_words(F.col(text_col)).alias("tokens")),
                   "mixture")
    plan = stored(plan_epochs(sizes, weights, total, max_epochs, seed), "mixture")
    own, epochs, cut = (fresh_name(name, docs) for name in ("leaf", "epochs", "cut"))
    plan = plan.select(F.col("leaf").alias(own), F.col("epochs").alias(epochs), F.col("cut").alias(cut))
    times = F.col(epochs) + (place(seed, F.col(epochs), key) < F.col(cut)).cast("long")
    repeat = epoch_col or fresh_name("repeat", docs)
    rows = docs.withColumn(own, leaf).join(small(plan), own).where(times > 0)
    rows = rows.withColumn(repeat, F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
    return rows.select(*[F.col(c) for c in docs.columns], *([F.col(repeat)] if epoch_col else []))
