"""Mixing sources to target weights by hierarchical budgets.

Documents hang on a tree, for example domain, language, source.  A token budget flows from the root
to the leaves: each node splits its budget among its children by weight, and what a child can't use
goes to its siblings first; only what the whole family can't use reaches the parent's siblings.
Each leaf then gives whole epochs of its documents and a prefix of one more, in a seeded order.

Budgets are computed on one row per node.  The prefix of a leaf is cut by the running token sum of
4096 ranges of its order, then of the documents of a single range, so no task sorts a whole leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edittally.session import Scratch

_RANGES = 12  # bits


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, float],
    share: float | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``epoch``, drawn so that the tokens of each node follow its weight.

    ``levels`` names the levels of the tree, from the top, with the column that gives a row's node
    (null is a node of its own, ``"-"``).  ``weights`` maps paths such as ``"web/en"`` to weights
    among siblings; a node that isn't listed weighs 1, and one with weight 0 gives nothing.  The
    budget is ``share`` of all tokens (words) of ``docs``; a leaf gives at most ``epochs`` epochs.
    Without ``share`` it is the largest budget for which every listed node can give its weight.

    Rows keep their columns and come once per epoch; an existing column ``epoch`` is replaced.
    Documents with the same doc_id are drawn or left together, and a document that no longer fits
    the leaf's budget ends its prefix.  Null and empty texts have no tokens.  The same seed draws
    the same documents.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    names = list(levels)
    path = [F.coalesce(c.cast("string"), F.lit("-")) for c in levels.values()]
    leaf = F.concat_ws("/", *path)
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    measured = scratch.save(
        "tokens", docs.select("doc_id", leaf.alias("leaf"), *(c.alias(n) for c, n in zip(path, names)), tokens.alias("n"))
    )
    leaves = measured.groupBy("leaf", *names).agg(F.sum("n").alias("held"))
    plan = leaf_budgets(leaves, names, weights, share, epochs)
    plan = scratch.save(
        "plan", plan.select("leaf", F.floor("given").alias("given"), "held").select("leaf", F.expr("given div held").alias("full"), F.expr("given % held").alias("rest"))
    )

    def order(full: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(full) + 1, F.col("doc_id"))

    drawn = measured.join(plan, "leaf").withColumn("order", order("full"))
    drawn = drawn.withColumn("range", F.shiftright("order", 64 - _RANGES))
    ranges = drawn.groupBy("leaf", "range", "rest").agg(F.sum("n").alias("n"))
    ranges = ranges.withColumn("end", F.sum("n").over(Window.partitionBy("leaf").orderBy("range")))
    cut = ranges.where("end > rest").groupBy("leaf").agg(F.min(F.struct("range", (F.col("rest") - F.col("end") + F.col("n")).alias("left"))).alias("c"))
    cut = cut.select("leaf", "c.*")
    last = drawn.join(cut, ["leaf", "range"]).withColumn("end", F.sum("n").over(Window.partitionBy("leaf").orderBy("order")))
    last = last.where("end <= left").groupBy("leaf").agg(F.max("order").alias("last"))
    plan = scratch.save("cuts", plan.join(cut.select("leaf", "range"), "leaf", "left").join(last, "leaf", "left"))

    rest = [docs[c] for c in docs.columns if c != "epoch"]
    rows = docs.select(F.struct(*rest).alias("row"), F.col("doc_id"), leaf.alias("leaf")).join(plan, "leaf")
    before = F.shiftright(order("full"), 64 - _RANGES) < F.col("range")
    partly = (F.col("rest") > 0) & (before | (order("full") <= F.col("last")))
    times = F.col("full") + F.when(partly, 1).otherwise(0)
    return rows.where(times > 0).select("row.*", F.explode(F.sequence(F.lit(1), times.cast("int"))).alias("epoch"))


def leaf_budgets(leaves: DataFrame, names: list[str], weights: dict[str, float], share: float | None, epochs: int) -> DataFrame:
    """``leaves`` with ``given``: how many tokens each gives.  ``held`` is what a leaf has; empty leaves go."""
    leaves = leaves.where("held > 0")
    listed = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
    for depth in range(len(names)):
        weight = F.lit(1.0)
        if listed is not None:
            weight = F.coalesce(F.element_at(listed, F.concat_ws("/", *names[: depth + 1])), weight)
        leaves = leaves.withColumn(f"weight{depth}", weight.cast("double"))
    usable = [F.when(F.col(f"weight{d}") > 0, 1.0).otherwise(0.0) for d in range(len(names))]
    most = F.col("held") * F.lit(float(epochs))
    for factor in usable:
        most = most * factor
    leaves = leaves.withColumn("most", most)
    if share is None:
        given = leaves.agg(F.least(F.sum("most"), F.lit(_largest_budget(leaves, names, weights))).alias("given"))
    else:
        given = leaves.agg(F.least(F.sum("held") * F.lit(share), F.sum("most")).alias("given"))
    for depth in range(len(names)):
        keys, above = names[: depth + 1], names[:depth]
        nodes = leaves.groupBy(*keys).agg(F.sum("most").alias("most"), F.first(f"weight{depth}").alias("weight"))
        nodes = nodes.join(given, above) if above else nodes.withColumn("given", given.scalar())
        given = _split(nodes.where("most > 0"), above, names[depth]).select(*keys, "given")
    return leaves.join(given, names)


def _largest_budget(leaves: DataFrame, names: list[str], weights: dict[str, float]) -> float:
    """The budget at which the first listed node runs out of tokens; infinite if none is listed."""
    limits, above = [float("inf")], None
    for depth in range(len(names)):
        keys, family = names[: depth + 1], names[:depth]
        nodes = leaves.groupBy(*keys).agg(F.sum("most").alias("most"), F.first(f"weight{depth}").alias("weight")).where("most > 0")
        part = F.col("weight") / F.sum("weight").over(Window.partitionBy(*family, F.lit(0)))
        nodes = nodes.withColumn("part", part)
        if above is not None:
            nodes = nodes.join(above, family).withColumn("part", F.col("part") * F.col("part_above")).drop("part_above")
        listed = nodes.where(F.concat_ws("/", *keys).isin(*weights))
        limits.append(listed.agg(F.min(F.col("most") / F.col("part"))).first()[0])
        above = nodes.select(*keys, F.col("part").alias("part_above"))
    return min(limit for limit in limits if limit is not None)


def _split(nodes: DataFrame, family: list[str], name: str) -> DataFrame:
    """Split the ``given`` budget of each family among its nodes by weight, none above its ``most``.

    Ordered by how soon they are full, the first nodes give all they have and the others share the
    rest by weight.
    """
    by_need = Window.partitionBy(*family, F.lit(0)).orderBy(F.col("most") / F.col("weight"), name)
    so_far = by_need.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("given") - F.sum("most").over(so_far) + F.col("most")) / F.sum("weight").over(onwards)
    nodes = nodes.withColumn("level", level)
    shared = F.max(F.when(F.col("level") < F.col("most") / F.col("weight"), F.col("level"))).over(Window.partitionBy(*family, F.lit(0)))
    return nodes.withColumn("given", F.least("most", F.coalesce(shared * F.col("weight"), "most")))
