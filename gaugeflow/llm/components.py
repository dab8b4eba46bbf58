"""Distributed connected components for graphs too large for a single machine.

Alternating large-star and small-star steps rewrite the edges until every node points to the
smallest node in its component (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). Between iterations, each task applies path compression to the edges in its partition.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.arrays import union_sets
from gaugeflow.llm.columns import salt
from gaugeflow.llm.workspace import Workspace

_MAX_BUFFERED_BATCHES = 50


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with `component`, its smallest reachable node.

    Self-loops and edges with a null endpoint are ignored. Nodes with no other edges are omitted.
    """
    workspace = Workspace(input_edges.sparkSession, "components")
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = edges.filter("high > low")
    for iteration in count():
        compressed_edges = edges.distinct().mapInArrow(
            _compress_paths, "high bigint, low bigint"
        )
        edges = workspace.store(str(iteration), compressed_edges)
        workspace.release(str(iteration - 1))
        # Converged once every component is a star: all of a node's edges share one low endpoint.
        incident_edges = edges.select(
            F.explode(F.array("high", "low")).alias("node"), "low"
        )
        components_df = incident_edges.groupBy("node").agg(
            F.min("low").alias("component"), F.max("low").alias("other")
        )
        if components_df.filter("component < other").count() == 0:
            return components_df.drop("other")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node of its neighbourhood."""
    low_to_high_edges = edges.selectExpr("low AS node", "high AS neighbour")
    bidirectional_edges = low_to_high_edges.union(edges.select("high", "low"))
    return (
        _with_min_neighbour(bidirectional_edges)
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, smallest) AS low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    high_to_low_edges = _with_min_neighbour(
        edges.selectExpr("high AS node", "low AS neighbour")
    )
    return high_to_low_edges.selectExpr(
        "IF(neighbour = smallest, node, neighbour) AS high", "smallest AS low"
    )


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    """Add each node's `smallest` neighbour, salting the join against high-degree node skew."""
    salted_df = neighbours.withColumn("salt", salt(neighbours, "neighbour"))
    min_neighbour_df = salted_df.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), F.collect_set("salt").alias("salt")
    )
    return salted_df.join(
        min_neighbour_df.withColumn("salt", F.explode("salt")), ["node", "salt"]
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for buffered_batches in batched(batches, _MAX_BUFFERED_BATCHES):
        edges = pa.Table.from_batches(buffered_batches)
        endpoints = np.stack(
            [edges["high"].to_numpy(), edges["low"].to_numpy()]
        ).astype(np.int64)
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        is_non_root = nodes[roots] < nodes
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[roots][is_non_root]}
        )
