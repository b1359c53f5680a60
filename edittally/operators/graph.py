"""Iterative algorithms on the user-article edit graph, as Spark joins and aggregations.

The graph links user ``u`` to article ``a`` with weight ``w`` = number of edit-log
lines by ``u`` on ``a``.  The links are laid out once by each of their ends, with numbers
for the vertices.  A step joins them with the scores of that end, where they lie, and
only moves what each task has for the other end; a hot vertex (a bot account with a large share
of all edges) gets one sum per task.  Scores are written under the session's shared checkpoint
directory after every step, and each loop keeps only its last ones there.  The driver
loop only reads one number per check (how much changed).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edittally.session import Scratch

#: Links per task of a layout.
LINKS_PER_TASK = 500_000


def edge_weights(edits: DataFrame) -> DataFrame:
    """``u, a, w``: lines per (user, article) over lines with at least two fields."""
    return (
        edits.where(F.col("n_fields") >= 2)
        .groupBy(F.col("user_id").alias("u"), F.col("article_id").alias("a"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def hits(weights: DataFrame, tol: float = 1e-10, max_iterations: int = 500) -> tuple[DataFrame, DataFrame]:
    """Hub scores of users and authority scores of articles on ``u, a, w``.

    Power iteration from all-ones hubs: ``a = W'h``, ``h = Wa``, each scaled to unit
    Euclidean norm, until the largest change of any hub score is below ``tol``.
    Returns ``(hubs(u, score), authorities(a, score))``; raises an error if the scores don't settle.
    """
    scratch = Scratch(weights.sparkSession, "hits")
    w = scratch.save("weights", weights)
    users, articles = (_numbered(scratch, w.select(end).distinct(), end) for end in ("u", "a"))
    links = scratch.save("links", w.join(users, "u").join(articles, "a").select("u_n", "a_n", "w"))
    flow = F.sum(F.col("w") * F.col("score")).alias("score")
    with _laid_out(links, "u_n", "a_n") as (by_user, by_article):
        hubs = users.select("u_n", F.lit(1.0).alias("score"))
        for i in range(max_iterations):
            auth = _unit(scratch.save("authorities", by_user.join(hubs, "u_n").groupBy("a_n").agg(flow)))
            new_hubs = _unit(scratch.save(f"hubs-{i % 2}", by_article.join(auth, "a_n").groupBy("u_n").agg(flow)))
            change = F.abs(F.col("n.score") - F.col("o.score"))
            delta = new_hubs.alias("n").join(hubs.alias("o"), "u_n").agg(F.max(change)).first()[0]
            hubs = new_hubs
            if delta is None or delta < tol:
                return users.join(hubs, "u_n").select("u", "score"), articles.join(auth, "a_n").select("a", "score")
    raise RuntimeError(f"hub scores still change by {delta} after {max_iterations} iterations")


def _unit(vec: DataFrame) -> DataFrame:
    norm = vec.select(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("n"))
    return vec.withColumn("score", F.col("score") / norm.scalar())


def _numbered(scratch: Scratch, vertices: DataFrame, end: str) -> DataFrame:
    """The distinct ``vertices`` with a number for each, as ``<end>_n``."""
    return scratch.save(end, vertices.withColumn(f"{end}_n", F.monotonically_increasing_id()))


@contextmanager
def _laid_out(links: DataFrame, *ends: str) -> Iterator[list[DataFrame]]:
    """The links once by each of their ends, kept on the executors' disks meanwhile."""
    tasks = 1 + links.count() // LINKS_PER_TASK
    layouts = [links.repartition(tasks, end).sortWithinPartitions(end).persist(StorageLevel.DISK_ONLY) for end in ends]
    try:
        yield layouts
    finally:
        for layout in layouts:
            layout.unpersist()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_iterations: int = 200
) -> DataFrame:
    """PageRank of vertices on the undirected weighted graph ``src, dst, w``.

    A walker follows an edge with probability proportional to its weight, or with
    probability ``1 - damping`` jumps to a uniformly random vertex.  The graph must be
    bipartite: no vertex is both a ``src`` and a ``dst``.  Every vertex has an edge, so
    no rank leaks.  Returns ``vertex, score`` summing to one.

    The two sides take turns: ``src`` scores follow from those of ``dst``, which then
    follow from the new ones.  That alone would shrink the error by ``damping`` squared.  As both
    ways use the same weights, each step can also go on in the direction of the last one (Chebyshev's
    iteration), which shrinks it much faster for the same cost.  The loop stops when a step
    changed the ``dst`` scores by less than ``tol`` in total.
    """
    scratch = Scratch(edges.sparkSession, "pagerank")
    edges = scratch.save("edges", edges.select("src", "dst", "w"))
    sources, targets = (
        _numbered(scratch, edges.groupBy(end).agg(F.sum("w").alias(f"{end}_out")), end) for end in ("src", "dst")
    )
    links = edges.join(sources, "src").join(targets, "dst")
    shares = [(F.col("w") / F.col(f"{end}_out")).alias(f"from_{end}") for end in ("src", "dst")]
    links = scratch.save("links", links.select("src_n", "dst_n", *shares))
    n_src, n_dst = sources.count(), targets.count()
    n = max(1, n_src + n_dst)

    # Start from weighted degrees, scaled to what the whole side has in the end.
    total = targets.agg(F.sum("dst_out")).first()[0] or 1.0
    mass = (n_dst + damping * n_src) / (n * (1 + damping))
    start = F.col("dst_out") * F.lit(mass / total)
    ranks = targets.select("dst_n", start.alias("score"), start.alias("before"))
    # The error's factors in a plain step lie between 0 and damping squared.
    top = damping**2
    stride, radius, weight = 2 / (2 - top), top / (2 - top), 1.0
    with _laid_out(links, "src_n", "dst_n") as (by_src, by_dst):

        def passed_on(links: DataFrame, scores: DataFrame, end: str, other: str) -> DataFrame:
            """The scores of the other end, from those of one end."""
            flow = F.sum(F.col(f"from_{end}") * F.col("score"))
            scores = links.join(scores.select(f"{end}_n", "score"), f"{end}_n")
            return scores.groupBy(f"{other}_n").agg((F.lit((1 - damping) / n) + F.lit(damping) * flow).alias("score"))

        for i in range(max_iterations):
            plain = passed_on(by_src, passed_on(by_dst, ranks, "dst", "src"), "src", "dst").withColumnRenamed("score", "plain")
            ahead = F.col("score") + stride * (F.col("plain") - F.col("score"))
            score = F.col("before") + weight * (ahead - F.col("before"))
            ranks = scratch.save("ranks", ranks.join(plain, "dst_n").select("dst_n", score.alias("score"), F.col("score").alias("before")))
            weight = 1 / (1 - radius**2 * (weight / 4 if i else 1 / 2))
            delta = ranks.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
            if delta is None or delta < tol:
                others = scratch.save("src-ranks", passed_on(by_dst, ranks, "dst", "src"))
                ranks = scratch.save("ranks", passed_on(by_src, others, "src", "dst"))
                named = [table.join(scores, f"{end}_n").select(F.col(end).alias("vertex"), "score") for table, scores, end in ((sources, others, "src"), (targets, ranks, "dst"))]
                return named[0].union(named[1])
    raise RuntimeError(f"ranks still change by {delta} after {max_iterations} iterations")
