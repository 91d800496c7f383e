"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearpulse.llm.execution import ScratchSpace, skew_join

BATCHES_PER_CONTRACTION = 64


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node id in its component.

    ``edges`` has two columns of 64-bit ids. Nodes with no edge to another node are omitted. The
    algorithm alternates large-star and small-star steps (Kiveris et al., 2014) until every
    component is a star, and converges in few iterations even on long chains. Each iteration also
    contracts edges locally within each partition.
    """
    edges = edges.toDF("node", "parent")
    while True:
        edges = scratch.store(
            edges.hint("rebalance", "parent").mapInArrow(_contract_edges, edges.schema)
        )
        roots = (
            edges.union(edges.select("parent", "parent"))
            .groupBy("node")
            .agg(F.min("parent").alias("root"), F.max("parent").alias("rival"))
        )
        if roots.filter("root != rival").count() == 0:
            return scratch.store(roots.drop("rival"))
        edges = _small_star(scratch.store(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    min_neighbors_df = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    )
    joined_df = skew_join(edges, min_neighbors_df, "parent", "left")
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors_df = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    neighbor_edges_df = skew_join(edges, min_neighbors_df, "node").select(
        "parent", "lowest"
    )
    return min_neighbors_df.union(neighbor_edges_df).toDF("node", "parent")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars in bounded-size chunks, preserving connectivity."""
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
            left, right = parent[left], parent[right]
        is_non_root = nodes != nodes[parent]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "parent": nodes[parent][is_non_root]}
        )
