"""Near-duplicate detection for embeddings, by thresholding the edges of an NN-descent graph.

Identical vectors are deduplicated into one node. Neighbour lists grow while they are saturated with
links, up to a maximum size. In components that saturate the maximum size, links are counted exactly
rather than materialized, so a large near-duplicate cluster does not add all its pairs to the graph.
Saturated components that are close enough to link are also compared exactly with each other.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gearpulse.llm.components import connected_components
from gearpulse.llm.execution import (
    ScratchSpace,
    set_default_arrow_batch_size,
    skew_join,
)
from gearpulse.llm.nn_descent import (
    NNDescentSettings,
    count_ground_truth_links,
    find_links,
    require_recall,
)
from gearpulse.llm.vectors import unit_lists, unit_vectors

TILE_ROWS = 1024

# Prevents rounding error from classifying a vector just outside the core as a core vector.
CORE_TOLERANCE = 1e-9

# Prevents rounding error from pruning a valid link; acos amplifies cosine error at small angles.
ANGLE_TOLERANCE = 1e-5


class NearDuplicates(NamedTuple):
    """Result of a near-duplicate search.

    ``groups`` has one row per input row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    ``edges`` has the graph edges that meet the threshold as ``left_id``, ``right_id`` and
    ``cosine``, with identical vectors represented by their smallest id. ``recall`` is the fraction
    of ground-truth links counted in ``n_links``, averaged over the audited vectors.
    """

    groups: DataFrame
    edges: DataFrame
    recall: float


def find_near_duplicates(
    vectors: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> NearDuplicates:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Similarity is computed in double precision, and no link is below the threshold. ``n_links`` is
    the number of other directly linked rows, ``component_id`` is the smallest ``vec_id`` in the
    connected component, and rows with that id are marked ``kept``. Raises ``RecallNotReached`` if
    the result fails the recall audit.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different lengths are not compared. Rows are counted
    separately regardless of id, so duplicate rows link to each other; ``component_id`` is null only
    if all ids in the component are null. Other columns are ignored, and empty input returns empty
    results.
    """
    set_default_arrow_batch_size(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid_rows = rows.filter(_is_usable())
    with ScratchSpace(vectors.sparkSession) as scratch:
        nodes = _build_nodes(valid_rows, scratch)
        ground_truth = count_ground_truth_links(nodes, settings, scratch)
        links = find_links(nodes, ground_truth, settings, scratch)
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges = scratch.store(
            links.groupBy(*endpoints).agg(F.max("cosine").alias("cosine"))
        )
        node_results = scratch.store(
            _compute_node_results(nodes, edges, settings, scratch)
        )
        recall = _compute_recall(node_results, ground_truth)
        require_recall(recall, settings)

        valid_results = valid_rows.join(node_results, ["label", "embedding"])
        singletons = rows.filter(~_is_usable()).select("vec_id", F.lit(0), "vec_id")
        groups = valid_results.select("vec_id", "n_links", "component_id").union(
            singletons
        )
        is_kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
        groups = scratch.result(groups.withColumn("kept", is_kept))
        return NearDuplicates(
            groups, scratch.result(_map_edges_to_vector_ids(edges, nodes)), recall
        )


def _is_usable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    return F.coalesce(F.isnotnull("label") & is_finite & is_non_zero, F.lit(False))


def _build_nodes(valid_rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign a node id to each distinct vector and a space id to each (label, length) pair."""
    distinct_vectors = scratch.store(
        valid_rows.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("embedding")}
        )
    )
    space_sizes = distinct_vectors.groupBy("label", "length").agg(
        F.count("*").alias("space_size")
    )
    spaces = scratch.store(
        space_sizes.withColumn("space", F.monotonically_increasing_id())
    )
    nodes = distinct_vectors.join(spaces, ["label", "length"])
    return scratch.store(nodes.withColumn("draw", F.xxhash64("label", "embedding")))


def _compute_node_results(
    nodes: DataFrame,
    edges: DataFrame,
    settings: NNDescentSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the ``n_links`` and ``component_id`` shared by the rows of each distinct vector."""
    pairs = edges.select("node", "other")
    degrees = (
        pairs.union(pairs.select("other", "node"))
        .join(nodes.select(F.col("node").alias("other"), "copies"), "other")
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.sum("copies").alias("n_listed"))
    )
    members = scratch.store(
        nodes.join(degrees, "node", "left")
        .join(connected_components(pairs, scratch), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    is_saturated = F.col("degree") >= settings.max_list_size
    any_saturated = members.filter(is_saturated).count() > 0
    if any_saturated:
        members = _merge_saturated_components(
            members, is_saturated, settings.threshold, scratch
        )
    is_dense = F.bool_or(is_saturated).alias("dense")
    components = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), is_dense
    )
    members = members.join(scratch.store(components), "root")

    n_matches = F.zeroifnull("n_listed") + F.col("copies")
    if any_saturated:
        dense_members = members.filter("dense").select(
            "root", "node", "copies", "embedding"
        )
        members = members.join(
            _dense_counts(dense_members, settings.threshold, scratch), "node", "left"
        )
        n_matches = F.coalesce("n_matches", n_matches)
    n_links = (n_matches - 1).alias("n_links")
    return members.select(
        "node", "copies", "label", "embedding", n_links, "component_id"
    )


def _compute_recall(node_results: DataFrame, ground_truth: DataFrame) -> float:
    """Return mean link recall over the audited nodes, excluding each node's exact duplicates."""
    node_recall = (F.col("n_links") - F.col("copies") + 1) / F.col("true_rows")
    return (
        node_results.join(ground_truth, "node")
        .agg(F.least(F.avg(node_recall), F.lit(1.0)))
        .first()[0]
    )


def _merge_saturated_components(
    members: DataFrame, is_saturated: Column, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Merge components whose connecting links were dropped from both endpoints' neighbour lists.

    Each saturated component has a bounding *ball* around its centroid direction. By the triangle
    inequality, only nodes within the threshold angle of that ball can link to the component. All
    such node pairs are compared in bounded-size tiles, so no link between two saturated components
    is missed.
    """
    max_angle = math.acos(threshold) + ANGLE_TOLERANCE
    saturated_roots = members.filter(is_saturated).select("root").distinct()
    dense_members = skew_join(
        members.select("root", "space", "node", "embedding"), saturated_roots, "root"
    )
    normalized = scratch.store(_with_unit_vectors(dense_members).drop("embedding"))
    centroids = scratch.store(_compute_centroids(normalized))
    # Materialize first: grouping directly after the join would force each component into one task.
    centroid_angle = _angle_to_centroid().alias("offset")
    angles = scratch.store(
        skew_join(normalized, centroids, "root").select("root", "space", centroid_angle)
    )
    radii = angles.groupBy("root", "space").agg(F.max("offset").alias("radius"))
    balls = scratch.store(radii.join(centroids, "root"))
    nearby_pairs = scratch.store(_find_nearby_balls(balls, max_angle))
    if nearby_pairs.count() == 0:
        return members

    target_balls = balls.drop("space").withColumnRenamed("root", "other")
    candidates = scratch.store(
        normalized.join(nearby_pairs.join(target_balls, "other"), "root")
        .filter(_angle_to_centroid() <= F.col("radius") + max_angle)
        .select(
            F.sort_array(F.array("root", "other")).alias("pair"), "root", "node", "unit"
        )
    )
    is_left = F.col("root") == F.col("pair")[0]
    bridges = _group_into_tiles(
        candidates.filter(is_left), candidates.filter(~is_left), "pair"
    ).applyInArrow(
        lambda tile: _find_bridges_in_tile(tile, threshold), "root long, other long"
    )
    root_mapping = connected_components(bridges, scratch).toDF("root", "merged")
    joined = members.join(root_mapping, "root", "left")
    return scratch.store(
        joined.withColumn("root", F.nvl("merged", "root")).drop("merged")
    )


def _find_nearby_balls(balls: DataFrame, max_angle: float) -> DataFrame:
    """Return (``root``, ``other``) pairs of balls in the same space at most ``max_angle`` apart."""
    tiles = _group_into_tiles(balls, balls, "space")
    return tiles.applyInArrow(
        lambda tile: _find_nearby_balls_in_tile(tile, max_angle),
        "root long, other long",
    )


def _group_into_tiles(left: DataFrame, right: DataFrame, key: str) -> GroupedData:
    """Split the per-key cross join into bounded-size tiles that cover each pair exactly once."""
    left_bucket_counts, right_bucket_counts = (
        df.groupBy(key).agg(F.ceil(F.count("*") / TILE_ROWS).alias(name))
        for df, name in ((left, "n_down"), (right, "n_across"))
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return skew_join(
            df, left_bucket_counts.join(right_bucket_counts, key), key
        ).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"n_{hash_axis}").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1)).alias(
                replicate_axis
            ),
            F.lit(hash_axis == "down").alias("is_down"),
        )

    tiled_rows = assign_tiles(left, "down", "across").unionByName(
        assign_tiles(right, "across", "down")
    )
    return tiled_rows.groupBy(key, "down", "across")


def _find_nearby_balls_in_tile(tile: pa.Table, max_angle: float) -> pa.Table:
    columns = ("is_down", "root", "radius", "centre_norm")
    is_left, roots, radii, norms = (tile[name].to_numpy() for name in columns)
    centroids = (
        np.stack(tile["centre"].to_numpy()) / np.where(norms > 0, norms, 1)[:, None]
    )
    angles = np.arccos(np.clip(centroids[is_left] @ centroids[~is_left].T, -1, 1))
    is_nearby = angles <= radii[is_left, None] + radii[~is_left] + max_angle
    left_idx, right_idx = np.nonzero(
        is_nearby & (roots[is_left, None] != roots[~is_left])
    )
    return pa.table(
        {"root": roots[is_left][left_idx], "other": roots[~is_left][right_idx]}
    )


def _find_bridges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return one edge between the tile's two component roots if any pair meets the threshold."""
    is_left = tile["is_down"].to_numpy()
    roots = tile["root"].to_numpy()
    vectors = np.stack(tile["unit"].to_numpy())
    n_bridges = int((vectors[is_left] @ vectors[~is_left].T >= threshold).any())
    return pa.table(
        {"root": roots[is_left][:n_bridges], "other": roots[~is_left][:n_bridges]}
    )


def _dense_counts(
    members: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return each node's exact count of matching rows in its component, including its own rows.

    A component's *core* is the nodes within half the threshold angle of its centroid direction. By
    the triangle inequality all core pairs meet the threshold, so only pairs with a non-core
    (*fringe*) node are compared, in bounded-size tiles.
    """
    members = scratch.store(_with_core_flag(members, threshold))
    component_stats = members.groupBy("root").agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_rows"),
        F.ceil(F.count("*") / TILE_ROWS).alias("n_across"),
        F.ceil(F.count_if(~F.col("core")) / TILE_ROWS).alias("n_down"),
    )
    members_with_stats = members.join(scratch.store(component_stats), "root")

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.select(
            *members.columns,
            F.pmod(F.xxhash64("node"), f"n_{hash_axis}").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1)).alias(
                replicate_axis
            ),
            F.lit(hash_axis == "down").alias("as_fringe"),
        )

    tile_matches = (
        assign_tiles(members_with_stats.filter("NOT core"), "down", "across")
        .unionByName(
            assign_tiles(members_with_stats.filter("n_down > 0"), "across", "down")
        )
        .groupBy("root", "down", "across")
        .applyInArrow(
            lambda tile: _count_tile_matches(tile, threshold), "node long, n long"
        )
    )
    counts = tile_matches.union(
        members_with_stats.filter("core").select("node", "core_rows")
    )
    return counts.groupBy("node").agg(F.sum("n").alias("n_matches"))


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    normalized = _with_unit_vectors(members)
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    is_core = _dot_with_centroid() > F.col("centre_norm") * (
        half_angle_cosine + CORE_TOLERANCE
    )
    return skew_join(normalized, _compute_centroids(normalized), "root").select(
        *members.columns, is_core.alias("core")
    )


def _with_unit_vectors(members: DataFrame) -> DataFrame:
    return members.withColumn(
        "unit", F.arrow_udf(unit_lists, "array<double>")("embedding")
    )


def _compute_centroids(normalized: DataFrame) -> DataFrame:
    return (
        normalized.select("root", F.posexplode_outer("unit"))
        .groupBy("root", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("root")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "centre"
            ),
            F.sqrt(F.sum(F.col("total") * F.col("total"))).alias("centre_norm"),
        )
    )


def _dot_with_centroid() -> Column:
    products = F.zip_with("unit", "centre", lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _angle_to_centroid() -> Column:
    """Return the angle to the centroid, or pi for a zero centroid so that nothing is pruned."""
    cosine = F.try_divide(_dot_with_centroid(), "centre_norm")
    return F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))


def _count_tile_matches(tile: pa.Table, threshold: float) -> pa.Table:
    """Count matching fringe rows for every node, and matching core rows for each fringe node."""
    is_fringe_side = tile["as_fringe"].to_numpy()
    is_core = tile["core"].to_numpy()
    vectors = unit_vectors(tile["embedding"])
    copies = tile["copies"].to_numpy()
    matches = vectors[is_fringe_side] @ vectors[~is_fringe_side].T >= threshold
    counts = np.empty(len(tile), np.int64)
    counts[~is_fringe_side] = copies[is_fringe_side] @ matches
    counts[is_fringe_side] = matches @ (copies * is_core)[~is_fringe_side]
    return pa.table({"node": tile["node"], "n": counts})


def _map_edges_to_vector_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    id_mapping = nodes.select("node", "first_id")
    return (
        edges.join(id_mapping, "node")
        .join(id_mapping.toDF("other", "other_id"), "other")
        .select(F.array_sort(F.array("first_id", "other_id")).alias("ids"), "cosine")
        .select(
            F.col("ids")[0].alias("left_id"),
            F.col("ids")[1].alias("right_id"),
            "cosine",
        )
    )
