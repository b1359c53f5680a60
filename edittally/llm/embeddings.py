"""Near-duplicate embeddings by small-world graphs, one per shard.

Vectors with one label are dealt over shards of bounded size, each with its own graph, and every
vector queries every shard of its label.  Two shards meet once: each one's vectors search the other's
graph, so a link is lost only if both searches miss it.  Audits of a sample widen the beams until
they find what an exact comparison does.  Finds are confirmed by cosine in double precision.  Tasks
return one row per vector, not one per pair: how many it is linked with, and one link that joins it
to its group within the task; Spark unites the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edittally.llm.hnsw import Graph
from edittally.operators.components import connected_components
from edittally.session import Scratch, share_library

_SHARD = "family long, shard int, nodes array<long>, copies array<long>, vectors binary, layers array<binary>"
_FOUND = "node long, links long, root long, wanted long, found long, exact long"
#: Searches between shards are dealt over so many tasks per shard, however many pairs of shards there are.
_TASKS_PER_SHARD = 4


def near_embeddings(vectors: DataFrame, cosine: float = 0.98, shard_rows: int = 8192) -> DataFrame:
    """Groups of embeddings with equal labels that are linked by ``cosine`` or more.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``; other columns
    are ignored.  Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked with
    it directly), ``component_id`` (the smallest vec_id reachable over links, itself included),
    ``kept`` (``vec_id = component_id``) and ``recall``, one value for all rows: the share of the links
    of audited vectors that the graphs led to, or null if those have none.

    Vectors link with nothing if they or their label are null, if they are empty or all zero, or if
    a component is null or not finite; vectors of different lengths don't link either.  Identical
    vectors are searched for once and counted each.  Rows that repeat a vec_id are separate vectors.
    """
    spark = vectors.sparkSession
    share_library(spark)
    scratch = Scratch(spark, "near-embeddings")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label"))
    plain = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("label", F.when(plain, F.col("label")))
    sound = rows.where("label is not null")

    family = F.xxhash64("label", F.size("vector"))
    classes = sound.groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"))
    classes = scratch.save("classes", classes.withColumn("node", F.monotonically_increasing_id()).withColumn("family", family))
    sizes = classes.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = classes.join(sizes, "family").withColumn("shard", F.pmod(F.xxhash64("node"), "shards").cast("int"))
    n = max(1, sizes.agg(F.sum("shards")).first()[0] or 0)
    shards = dealt.select("family", "shard", "node", "copies", "vector").repartition(n, "family", "shard")
    shards = scratch.save("shards", shards.groupBy("family", "shard").applyInArrow(_build, _SHARD))

    # Every vector queries every shard: one row per pair of shards, dealt out before the search.
    other = shards.select("family", *(F.col(c).alias(f"{c}_other") for c in shards.columns if c != "family"))
    pairs = shards.select("family", "shard").join(other.select("family", "shard_other"), "family").where("shard <= shard_other")
    tasks = max(1, min(pairs.count(), _TASKS_PER_SHARD * n))
    pairs = pairs.join(other, ["family", "shard_other"]).join(shards, ["family", "shard"])
    found = scratch.save("found", pairs.repartition(tasks).mapInArrow(lambda batches: _search(batches, cosine), _FOUND))
    audit = found.agg(F.sum("found") / F.sum("wanted")).first()[0]
    found = found.where("node is not null")

    groups = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.select("label", "vector", "node", "copies")
        .join(links, "node", "left")
        .join(groups.withColumnRenamed("vertex", "node"), "node", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .select("label", "vector", "n_links", F.coalesce("component", "node").alias("component"))
    )
    members = scratch.save("members", sound.join(named, ["label", "vector"]).select("vec_id", "n_links", "component"))
    names = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = members.join(names, "component").select("vec_id", "n_links", "component_id")
    alone = rows.where("label is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    named = linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    return named.withColumn("recall", F.lit(audit).cast("double"))


def _build(shard: pa.Table) -> pa.Table:
    shard = shard.combine_chunks()
    vectors = shard["vector"].chunk(0)
    vectors = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    layers = Graph.build(_unit(vectors).astype(np.float32)).layers
    return pa.table(
        {
            "family": shard["family"][:1],
            "shard": shard["shard"][:1],
            "nodes": pa.array([shard["node"].to_numpy()]),
            "copies": pa.array([shard["copies"].to_numpy()]),
            "vectors": pa.array([vectors.tobytes()]),
            "layers": pa.array([[layer.tobytes() for layer in layers]], pa.list_(pa.binary())),
        }
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """How many vectors each one of two shards is linked with in the other, a link of each into its group, and the audit."""
    for batch in batches:
        for row in range(batch.num_rows):
            pair = {name: batch.column(name)[row] for name in batch.schema.names}
            (nodes, copies, vectors, graph), (others, other_copies, other_vectors, other_graph) = (_load(pair, end) for end in ("", "_other"))
            alone = pair["shard"] == pair["shard_other"]
            audit = np.zeros(3, np.int64)
            keys = []
            for block in graph.audited(other_vectors.astype(np.float32), cosine - 1e-5):
                keys.append(_confirmed(block.node, block.query, vectors, other_vectors, cosine))
                audit += block.wanted, block.found, block.exact
            if alone:
                keys += [key % len(others) * len(nodes) + key // len(others) for key in keys]
            else:
                for block in other_graph.audited(vectors.astype(np.float32), cosine - 1e-5):
                    keys.append(_confirmed(block.query, block.node, vectors, other_vectors, cosine))
                    audit += block.wanted, block.found, block.exact
            node, other = np.divmod(np.unique(np.concatenate(keys)), len(others))
            if alone:
                node, other = node[node != other], other[node != other]
            roots, other_roots = _groups(nodes, others, node, other)
            met, others_met = np.unique(node), np.unique(other)
            links = np.bincount(node, weights=other_copies[other], minlength=len(nodes)).astype(np.int64)[met]
            other_links = np.bincount(other, weights=copies[node], minlength=len(others)).astype(np.int64)[others_met]
            if alone:
                other_links[:] = 0  # the same links, seen from the other end
            yield _rows(node=np.append(nodes[met], others[others_met]), links=np.append(links, other_links), root=np.append(roots[met], other_roots[others_met]))
            yield _rows(wanted=audit[:1], found=audit[1:2], exact=audit[2:])


def _load(pair: dict[str, pa.Scalar], end: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, Graph]:
    nodes, copies = (pair[name + end].values.to_numpy() for name in ("nodes", "copies"))
    vectors = _unit(np.frombuffer(pair["vectors" + end].as_buffer()).reshape(len(nodes), -1))
    layers = [np.frombuffer(layer.as_buffer(), np.int32) for layer in pair["layers" + end]]
    return nodes, copies, vectors, Graph(vectors.astype(np.float32), layers)


def _confirmed(node: np.ndarray, other: np.ndarray, vectors: np.ndarray, others: np.ndarray, cosine: float) -> np.ndarray:
    """The pairs that are linked in double precision, each as one number."""
    near = [
        np.einsum("ij,ij->i", vectors[node[i : i + 65536]], others[other[i : i + 65536]]) >= cosine for i in range(0, len(node), 65536)
    ]
    real = np.concatenate([np.zeros(0, bool), *near])
    return node[real].astype(np.int64) * len(others) + other[real]


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    """Rows with these columns; the others are null."""
    size = len(next(iter(columns.values())))
    names = [column.split()[0] for column in _FOUND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[n]) if n in columns else pa.nulls(size, pa.int64()) for n in names], names)


def _groups(asking: np.ndarray, nodes: np.ndarray, query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest vector that each one reaches over these pairs."""
    roots, node_roots = asking.copy(), nodes.copy()
    while len(query):
        least = np.minimum(roots[query], node_roots[node])
        if (least == roots[query]).all() and (least == node_roots[node]).all():
            break
        np.minimum.at(roots, query, least)
        np.minimum.at(node_roots, node, least)
    return roots, node_roots
