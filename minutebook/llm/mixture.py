"""Mixing the sources of a corpus to target weights, in DataFrame operations.

A tree of levels (say domain, language, source) shares a token budget: every
node passes its budget on to its children in proportion to their weights.  A
child that can't use its share, even by repeating its texts, leaves the rest
to its siblings; only what a whole subtree can't use goes to the siblings of
its parent.  Each leaf takes whole epochs and then, in the seeded order of the
next epoch, the documents that fit what is left of its budget.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.llm.storage import keep

SLOT_BITS = 52


def path_of(levels: list[str]) -> Column:
    """One string for a node: the JSON list of its names."""
    return F.to_json(F.array(*(F.col(x).cast("string") for x in levels)))


def weight_of(path: Column, weights: dict[tuple[str | None, ...], float]) -> Column:
    """A node's weight; nodes that ``weights`` doesn't name weigh 1."""
    if not weights:
        return F.lit(1.0)
    pairs = [F.lit(x) for key, value in weights.items()
             for x in (json.dumps(list(key), ensure_ascii=False, separators=(",", ":")), float(value))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), path), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str | None, ...], float],
                 total: Column) -> DataFrame:
    """``leaves`` (the columns ``levels`` and ``capacity``) with their
    ``budget``, level by level from the root."""
    tree = leaves.withColumn("parent", F.lit("")).withColumn("budget", total)
    for depth in range(1, len(levels) + 1):
        path = path_of(levels[:depth])
        nodes = (tree.withColumn("node", path).groupBy("parent", "node", "budget")
                 .agg(F.sum("capacity").alias("room"))
                 .join(leaves.select(path.alias("node"), weight_of(path, weights).alias("weight")).distinct(), "node")
                 .where("weight > 0"))
        order = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # The tokens for each unit of weight at which the children use up the budget.
        rate = F.max("rate").over(Window.partitionBy("parent"))
        shares = (nodes.withColumn("rate", (F.col("budget") - before) / weight)
                  .select("node", F.least("room", F.col("weight") * rate).alias("budget")))
        tree = (tree.drop("budget").withColumn("parent", path).join(
            shares.withColumnRenamed("node", "parent"), "parent"))
    return tree.withColumnRenamed("parent", "leaf").select("leaf", "budget")


def mix_sources(documents: DataFrame, levels: dict[str, str], weights: dict[tuple[str | None, ...], float],
                share: float = 0.5, max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """``documents`` chosen to match ``weights``, with all their columns, once
    for every epoch that takes them.

    ``levels`` names the tree's levels from the root, each with the SQL
    expression that gets it from a document; a null name is a node of its own.  ``weights``: by the
    path from the root; nodes not named weigh 1, those of weight 0 get
    nothing.  The budget is ``share`` of the corpus, in ``tokens`` (a quarter
    of a text's bytes, unless given).  A leaf repeats its documents at most
    ``max_epochs`` times.  Null and empty texts cost nothing.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    size = F.ceil(F.octet_length(F.col("text").cast("string")) / 4) if tokens is None else tokens
    leaf = F.to_json(F.array(*(F.expr(x).cast("string") for x in levels.values())))
    identity = F.xxhash64("doc_id", F.col("text").cast("string"))
    rows = keep(documents.select(*(F.expr(x).cast("string").alias(n) for n, x in zip(names, levels.values())),
                                 identity.alias("id"), F.coalesce(size, F.lit(0)).cast("double").alias("tokens")),
                "document-sizes")
    leaves = keep(rows.groupBy(*names).agg(F.sum("tokens").alias("supply")), "leaf-sizes")
    total = F.lit(float(leaves.agg(F.sum("supply")).first()[0] or 0) * share)
    budgets = leaf_budgets(leaves.select(*names, (F.col("supply") * max_epochs).alias("capacity")),
                           names, weights, total)
    leaves = leaves.select(path_of(names).alias("leaf"), "supply").join(budgets, "leaf")
    epochs = F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(1)
    leaves = keep(leaves.withColumn("epochs", epochs.cast("int"))
                  .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("supply") * F.col("epochs"))),
                  "leaf-budgets")

    def ordered(frame: DataFrame, document: Column) -> DataFrame:
        place = F.xxhash64(document, F.lit(seed), F.col("epochs"))
        return frame.withColumn("place", place).withColumn("slot", F.shiftright("place", SLOT_BITS))

    # Whole slots of the order are summed first, so only one slot of a leaf is looked at row by row.
    placed = ordered(rows.select(path_of(names).alias("leaf"), "id", "tokens").join(leaves, "leaf"), F.col("id"))
    slots = placed.groupBy("leaf", "slot", "rest").agg(F.sum("tokens").alias("slot_tokens"))
    so_far = F.sum("slot_tokens").over(Window.partitionBy("leaf").orderBy("slot"))
    last = (slots.withColumn("so_far", so_far).where("so_far > rest").groupBy("leaf")
            .agg(F.min(F.struct("slot", (F.col("so_far") - F.col("slot_tokens")).alias("before"))).alias("last"))
            .select("leaf", F.col("last.slot").alias("last_slot"), "last.before"))
    within = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    cut = (placed.join(last, "leaf").where("slot = last_slot").withColumn("taken", F.col("before") + within)
           .where("taken <= rest").groupBy("leaf").agg(F.max("place").alias("last_place")))
    plan = keep(leaves.select("leaf", "epochs", "rest").join(last, "leaf", "left").join(cut, "leaf", "left"), "leaf-cuts")

    marked = documents.select(F.struct("*").alias("row"), leaf.alias("leaf"), identity.alias("id")).join(plan, "leaf")
    # What is left of the budget after whole epochs takes the start of the next one.
    more = (F.col("slot") < F.col("last_slot")) | (
        (F.col("slot") == F.col("last_slot")) & (F.col("place") <= F.col("last_place")))
    times = F.col("epochs") + F.when(more & (F.col("rest") > 0), 1).otherwise(0)
    names = [f"c{i}" for i in range(len(documents.columns))]
    return (ordered(marked, F.col("id")).withColumn("time", F.explode(F.sequence(F.lit(0), times))).where("time > 0")
            .select(*(F.col("row").getField(c).alias(n) for c, n in zip(documents.columns, names)))
            .toDF(*documents.columns))
