"""Connected components and PageRank. Each iteration is materialized to truncate lineage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyflow.operators.joins import join_lookup, salt_count
from tallyflow.plans.sizing import estimate_partition_count
from tallyflow.plans.workspace import materialize, materialize_bucketed

_LINKS_IN_MEMORY = 2_000_000


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Run union-find on the batches and return an edge from each non-root node to its component's minimum."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root][is_leaf]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _LINKS_IN_MEMORY:
            yield _contract_to_stars(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield _contract_to_stars(buffer)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    joined = join_lookup(edges, _get_min_parents(edges), "node")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end").groupBy("end")
    degrees = endpoints.agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("is_child"),
    )
    return degrees.filter("is_child AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given edges as two bigint columns.

    The minimum nodes themselves are omitted. The algorithm alternates large-star and small-star
    steps (Kiveris et al., 2014). The number of steps is logarithmic in the path length, and no step
    increases the edge count. Between steps, each task contracts its own edges locally.
    """
    parent_edges = edges.select(
        F.greatest(*edges.columns).cast("bigint").alias("node"),
        F.least(*edges.columns).cast("bigint").alias("parent"),
    ).filter("node != parent")
    while True:
        contracted = parent_edges.distinct().mapInArrow(
            _contract_partition, "node bigint, parent bigint"
        )
        parent_edges = materialize(contracted, "links")
        if _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = _small_star(materialize(_large_star(parent_edges), "links"))


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with an ``id``, its total ``outgoing`` weight and its salt count (``slices``)."""
    sources = edges.select(
        "source", F.when(F.col("target").isNotNull(), F.col("weight"))
    )
    targets = edges.filter("target IS NOT NULL").select("target", F.lit(None))
    nodes = (
        sources.union(targets)
        .toDF("node", "weight")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("outgoing"),
            salt_count(edges, F.count("weight")).alias("slices"),
        )
    )
    return materialize(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")


def _bucket_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map edges to node ids, normalize weights per source (``share``), and bucket by source and salt."""
    sources = nodes.withColumnsRenamed({"node": "source", "id": "source_id"})
    targets = nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id")
    )
    indexed_edges = join_lookup(
        join_lookup(edges, targets, "target"), sources, "source"
    ).select(
        "source_id",
        F.pmod(F.hash("target_id"), "slices").alias("slice"),
        "target_id",
        (F.col("weight") / F.col("outgoing")).alias("share"),
    )
    return materialize_bucketed(
        indexed_edges, ["source_id", "slice"], estimate_partition_count(edges), "edges"
    )


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of each ``node`` over a fixed number of iterations, starting from uniform scores.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``weight``; a null target
    just declares its source as a node. Dangling nodes' scores are redistributed across all nodes.

    The edges are bucketed once, with high-degree sources salted, so an iteration neither shuffles
    nor sorts them. Only scores and partial sums are shuffled.
    """
    nodes = _index_nodes(edges)
    bucketed_edges = _bucket_edges(edges, nodes)
    zero_inflow = nodes.select("id", "slices", F.lit(0.0).alias("inflow"))
    node_count = max(nodes.count(), 1)

    state, base_score = zero_inflow, 1 / node_count
    for _ in range(iterations):
        source_scores = state.select(
            F.col("id").alias("source_id"),
            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
            (base_score + damping * F.col("inflow")).alias("score"),
        )
        contributions = bucketed_edges.join(
            source_scores.hint("shuffle_hash"), ["source_id", "slice"]
        ).select(
            F.col("target_id").alias("id"),
            (F.col("share") * F.col("score")).alias("inflow"),
        )
        inflows = (
            zero_inflow.unionByName(contributions, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.max("slices").alias("slices"), F.sum("inflow").alias("inflow"))
        )
        observation = Observation()
        state = materialize(
            inflows.observe(observation, F.sum("inflow").alias("total")), "scores"
        )
        # Scores sum to 1, so any mass not propagated along an edge is split evenly across all nodes.
        base_score = (1 - damping * (observation.get.get("total") or 0)) / node_count
    return nodes.join(state, "id").select(
        "node", (base_score + damping * F.col("inflow")).alias("score")
    )
