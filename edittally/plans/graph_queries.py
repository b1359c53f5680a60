"""Graph queries over the edit log: who edits what, as a bipartite graph.

Vertices are users (``u:<user>``) and articles (``a:<article>``); every line with
at least two fields links its user to its article.  Each function takes
``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.operators import graph
from edittally.operators.components import connected_components
from edittally.plans.edit_log_queries import edits


def _weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.edge_weights(edits(spark, tables_dir))


def editor_article_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vertex, component``: the byte-wise smallest vertex label of each connected component."""
    w = _weights(spark, tables_dir)
    links = w.select(F.concat(F.lit("u:"), "u").alias("src"), F.concat(F.lit("a:"), "a").alias("dst"))
    return connected_components(links)


def editor_hits_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``kind, id, score``: hub scores of users and authority scores of articles (HITS)."""
    hubs, auth = graph.hits(_weights(spark, tables_dir))
    return hubs.select(F.lit("user").alias("kind"), F.col("u").alias("id"), "score").unionByName(
        auth.select(F.lit("article").alias("kind"), F.col("a").alias("id"), "score")
    )


def edit_graph_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """``kind, id, score``: PageRank of users and articles on the weighted edit graph."""
    w = _weights(spark, tables_dir)
    links = w.select(F.concat(F.lit("u:"), "u").alias("src"), F.concat(F.lit("a:"), "a").alias("dst"), "w")
    ranks = graph.pagerank(links, damping)
    return ranks.select(
        F.when(F.col("vertex").startswith("u:"), F.lit("user")).otherwise(F.lit("article")).alias("kind"),
        F.substring(F.col("vertex"), 3, 1 << 30).alias("id"),
        "score",
    )
