"""Connected components by alternating stars, in a number of rounds that grows with log(path length).

Every round rewires the links: first each vertex hands its larger neighbours to its smallest
neighbour, then each vertex hands its smaller neighbours to the smallest of them.  The components
never change, paths shrink to stars, and the loop runs until a round changes nothing.  There is
no cap on the rounds.  Each step is a grouped ``min`` (aggregated before its shuffle) and a join.
The smallest vertex of a large component gets a link from every other one, all in one task.  The joins
therefore hash the table of minima, one row per vertex, and let the links stream past it unsorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from edittally.session import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest vertex in each vertex's component.

    ``edges`` has two columns ``src, dst`` of one orderable type, undirected; strings compare by
    bytes.  Links with a null end are ignored.  A vertex with only a link to itself is its own
    component; without edges the result is empty.
    """
    scratch = Scratch(edges.sparkSession, "components")
    edges = scratch.save("edges", edges.select("src", "dst").where("src is not null and dst is not null").distinct())
    if isinstance(edges.schema["src"].dataType, IntegralType):
        return _numbered_components(scratch, edges)
    # Numbers in the order of the vertices take their place: they are smaller, and grouped without sorting.
    ordered = _vertices(edges).orderBy("vertex").select("vertex", F.monotonically_increasing_id().alias("id"))
    numbers = scratch.save("numbers", ordered)
    for end in ("src", "dst"):
        number = numbers.select(F.col("vertex").alias(end), F.col("id").alias(f"{end}_id")).hint("shuffle_hash")
        edges = edges.join(number, end)
    edges = scratch.save("edges", edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
    found = _numbered_components(scratch, edges)
    for column in ("vertex", "component"):
        name = numbers.select(F.col("id").alias(column), F.col("vertex").alias(f"{column}_name")).hint("shuffle_hash")
        found = found.join(name, column)
    return found.select(F.col("vertex_name").alias("vertex"), F.col("component_name").alias("component"))


def _vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("vertex")).union(edges.select("dst")).distinct()


def _numbered_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    links, before = _settled(scratch, edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")))
    while True:
        links, after = _settled(scratch, _small_star(_large_star(links)))
        if after == before:
            break
        before = after
    return _vertices(edges).join(links.select(F.col("hi").alias("vertex"), "lo"), "vertex", "left").select(
        "vertex", F.coalesce("lo", "vertex").alias("component")
    )


def _settled(scratch: Scratch, links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links, written, and a fingerprint of the whole set."""
    seen = Observation()
    row = F.xxhash64("hi", "lo")
    links = links.where("hi <> lo").distinct()
    links = links.observe(
        seen, F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"), F.bit_xor(F.xxhash64(row)).alias("y")
    )
    saved = scratch.save("links", links)
    state = seen.get
    return saved, (state["n"], state["x"], state["y"])


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.where("v > u").join(smallest.hint("shuffle_hash"), "u").select(F.col("v").alias("hi"), F.least("u", "m").alias("lo"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(smallest.hint("shuffle_hash"), "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(smallest)
