"""Approximate nearest neighbour search with NN-descent (Dong et al., 2011).

The graph has one row per directed edge: ``node``, ``other``, their ``cosine`` similarity, and the
``step`` that found it. A link is an edge that meets the similarity threshold. Each node has an
``embedding`` and its hash, ``draw``, and is compared only within its ``space``, which contains
``space_size`` nodes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.functions.randomness import DEFAULT_SEED
from gearpulse.llm.arrays import rebatch_by_key
from gearpulse.llm.execution import ScratchSpace, skew_join
from gearpulse.llm.vectors import unit_groups, unit_vectors

log = logging.getLogger(__name__)

SIGN_BITS = 40
NO_CUTOFF = -2.0
AUDIT_BLOCK = 1024

# The graph has converged when a step adds links to less than this fraction of the linked nodes.
CONVERGENCE_THRESHOLD = 0.01


class RecallNotReached(RuntimeError):
    """Raised when estimated recall is still below ``min_recall`` after the last allowed step."""


@dataclass(frozen=True)
class NNDescentSettings:
    """Settings for an NN-descent search.

    A neighbour list starts with capacity ``list_size`` and doubles whenever links fill it, up to
    ``max_list_size``. Lists are initialized from ``projections`` random projections, each splitting
    a space into LSH buckets of about ``cell_size`` nodes. Recall is estimated by comparing a sample
    of ``audit_size`` nodes with all others.
    """

    threshold: float = 0.93
    list_size: int = 8
    max_list_size: int = 64
    projections: int = 6
    cell_size: int = 256
    audit_size: int = 2000
    min_recall: float = 0.98
    max_steps: int = 40
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 1 <= self.list_size <= self.max_list_size):
            raise ValueError(
                "Needs 0 < threshold < 1 and 1 <= list_size <= max_list_size."
            )
        if min(self.projections, self.cell_size, self.audit_size, self.max_steps) < 1:
            raise ValueError(
                "projections, cell_size, audit_size and max_steps must be positive."
            )

    @property
    def capacities(self) -> list[int]:
        """List capacity by link count, doubled until it exceeds the count or hits the maximum."""
        counts = range(self.max_list_size + 1)
        doubled = (self.list_size << (n // self.list_size).bit_length() for n in counts)
        return [min(size, self.max_list_size) for size in doubled]


def find_links(
    nodes: DataFrame,
    ground_truth: DataFrame,
    settings: NNDescentSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run NN-descent and return the edges that meet the similarity threshold.

    ``ground_truth`` is the output of :func:`count_ground_truth_links`. Iterates until the graph
    converges and estimated recall reaches ``min_recall``. While recall is too low, each step also
    adds LSH buckets from new projections to escape local optima.
    """
    groups = _build_lsh_buckets(nodes, settings, 0, scratch)
    graph = scratch.store(
        _keep_nearest_neighbours(_compare_within_groups(groups, settings, 0), settings)
    )
    node_stats = scratch.store(_summarize_neighbour_lists(graph, settings, 0))
    recall = 1.0
    for step in range(1, settings.max_steps + 1):
        groups = _build_neighbourhoods(graph, node_stats, nodes, settings, step)
        if recall < settings.min_recall:
            groups = groups.unionByName(
                _build_lsh_buckets(nodes, settings, step, scratch)
            )
        previous_state = graph, node_stats
        graph = scratch.store(
            _keep_nearest_neighbours(
                graph.union(_compare_within_groups(groups, settings, step)), settings
            )
        )
        node_stats = scratch.store(_summarize_neighbour_lists(graph, settings, step))
        scratch.discard(*previous_state)
        recall, update_rate = _measure_convergence(node_stats, ground_truth, settings)
        log.info(
            "Step %d: audited recall %.4f, %.4f of the lists grew",
            step,
            recall,
            update_rate,
        )
        if recall >= settings.min_recall and update_rate < CONVERGENCE_THRESHOLD:
            break
    require_recall(recall, settings)
    return graph.filter(F.col("cosine") >= settings.threshold)


def require_recall(recall: float, settings: NNDescentSettings) -> None:
    """Raise ``RecallNotReached`` if the estimated recall is below ``min_recall``."""
    if recall < settings.min_recall:
        raise RecallNotReached(
            f"The audited recall is {recall:.3f}; allow more steps or cuts."
        )


def _build_lsh_buckets(
    nodes: DataFrame, settings: NNDescentSettings, step: int, scratch: ScratchSpace
) -> DataFrame:
    """Group nodes by random-hyperplane LSH, salting oversized buckets to split them."""

    @F.arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        return _sign_codes(embeddings, settings.projections, [settings.seed, step])

    n_planes = F.ceil(
        F.log2(F.greatest(F.col("space_size") / settings.cell_size, F.lit(1.0)))
    )
    sign_bits = F.pmod("signs", F.pow(F.lit(2), n_planes).cast("long"))
    bucketed = (
        scratch.store(nodes.withColumn("codes", hash_embeddings("embedding")))
        .select("*", F.posexplode("codes").alias("projection", "signs"))
        .withColumn("cell", F.xxhash64("space", "projection", sign_bits, F.lit(step)))
    )
    n_parts = F.ceil(F.count("*") / (2 * settings.cell_size)).alias("n_parts")
    oversized_buckets = scratch.store(
        bucketed.groupBy("cell").agg(n_parts).filter("n_parts > 1")
    )
    salt = F.pmod(F.xxhash64("draw", "cell"), "n_parts")
    return bucketed.join(oversized_buckets, "cell", "left").select(
        F.xxhash64("cell", salt).alias("group"),
        "space",
        "node",
        "embedding",
        F.lit(NO_CUTOFF).alias("bar"),
        F.lit(True).alias("fresh"),
    )


def _build_neighbourhoods(
    graph: DataFrame,
    node_stats: DataFrame,
    nodes: DataFrame,
    settings: NNDescentSettings,
    step: int,
) -> DataFrame:
    """Group each node with its neighbours and its nearest reverse neighbours.

    Comparing a group's members covers neighbours of neighbours while shuffling a vector only once
    per list entry. Reverse neighbours are capped, so hub nodes have the same bound on group size.
    """
    is_new = (F.col("step") == step - 1).alias("fresh")
    rank = F.row_number().over(
        Window.partitionBy("other").orderBy(F.desc("cosine"), "node")
    )
    reverse_edges = graph.withColumn("place", rank).filter(
        F.col("place") <= settings.list_size
    )
    members = (
        graph.select(F.col("node").alias("group"), F.col("other").alias("node"), is_new)
        .union(reverse_edges.select("other", "node", is_new))
        .union(node_stats.select("node", "node", F.lit(False)))
        .repartition("group")
        .groupBy("group", "node")
        .agg(F.max("fresh").alias("fresh"))
        .withColumn("changed", F.max("fresh").over(Window.partitionBy("group")))
    )
    node_attrs = nodes.select("node", "space", "embedding").join(
        node_stats.select("node", "bar"), "node"
    )
    return skew_join(members.filter("changed").drop("changed"), node_attrs, "node")


def _partition_by_group(groups: DataFrame) -> DataFrame:
    return groups.repartition("group").sortWithinPartitions("group", "space", "node")


def _compare_within_groups(
    groups: DataFrame, settings: NNDescentSettings, step: int
) -> DataFrame:
    schema = "node long, other long, cosine double"
    candidates = _partition_by_group(groups).mapInArrow(
        partial(_generate_candidates, settings), schema
    )
    return candidates.withColumn("step", F.lit(step))


def _keep_nearest_neighbours(
    edges: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Keep each node's top-k neighbours, where k is the capacity for its link count."""
    by_node = Window.partitionBy("node")
    n_links = (
        F.count_if(F.col("cosine") >= settings.threshold).over(by_node).cast("int")
    )
    return (
        edges.groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), F.min("step").alias("step"))
        .withColumn(
            "place", F.row_number().over(by_node.orderBy(F.desc("cosine"), "other"))
        )
        .filter(F.col("place") <= settings.max_list_size)
        .withColumn("capacity", F.lit(settings.capacities)[n_links])
        .filter("place <= capacity")
        .drop("place", "capacity")
    )


def _summarize_neighbour_lists(
    graph: DataFrame, settings: NNDescentSettings, step: int
) -> DataFrame:
    """Return each node's link count, whether this step added a link, and its similarity cutoff."""
    is_link = F.col("cosine") >= settings.threshold
    n_links = F.count_if(is_link).cast("int")
    is_full = F.count("*") >= F.lit(settings.capacities)[n_links]
    return graph.groupBy("node").agg(
        n_links.alias("n_links"),
        F.bool_or(is_link & (F.col("step") == step)).alias("grew"),
        F.when(is_full, F.min("cosine")).otherwise(NO_CUTOFF).alias("bar"),
    )


def count_ground_truth_links(
    nodes: DataFrame, settings: NNDescentSettings, scratch: ScratchSpace
) -> DataFrame:
    """Count the links of sampled nodes in one brute-force pass, omitting nodes with no links.

    ``n_true`` is the number of other nodes linked to a node; ``true_rows`` sums their ``copies``.
    """
    vectors = nodes.select("node", "space", "embedding", "draw", "copies")
    sample = (
        vectors.orderBy("draw").limit(settings.audit_size).toArrow().sort_by("space")
    )
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _count_links(broadcast_sample.value, batches, settings.threshold)

    counts = vectors.mapInArrow(
        count_partition, "node long, copies long, n long, n_rows long"
    )
    n_true = (F.sum("n") - 1).alias("n_true")
    true_rows = (F.sum("n_rows") - F.max("copies")).alias("true_rows")
    return scratch.store(
        counts.groupBy("node").agg(n_true, true_rows).filter("n_true > 0")
    )


def _measure_convergence(
    node_stats: DataFrame, ground_truth: DataFrame, settings: NNDescentSettings
) -> tuple[float, float]:
    """Return estimated recall and the fraction of linked nodes with a new link and room for more.

    Recall is averaged over nodes so that large groups cannot mask missed pairs. A list with
    ``max_list_size`` links counts as complete, since no further step can add to it.
    """
    n_links = F.zeroifnull("n_links")
    max_links = settings.max_list_size
    recall = F.when(
        F.isnotnull("n_true"), n_links / F.least("n_true", F.lit(max_links))
    )
    is_updated = F.when(
        n_links > 0, (F.col("grew") & (n_links < max_links)).cast("int")
    )
    return (
        node_stats.join(ground_truth, "node", "full")
        .agg(F.least(F.avg(recall), F.lit(1.0)), F.zeroifnull(F.avg(is_updated)))
        .first()
    )


def _sign_codes(embeddings: pa.Array, n_projections: int, seed: list[int]) -> pa.Array:
    """Return an LSH code per vector and projection, with one sign bit per random hyperplane."""
    dims = embeddings.value_lengths().to_numpy()
    codes = np.zeros((len(dims), n_projections), np.int64)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        rng = np.random.default_rng(seed)
        vectors = unit_vectors(embeddings.take(rows))
        for projection in range(n_projections):
            sign_bits = vectors @ rng.standard_normal((dim, SIGN_BITS)) > 0
            codes[rows, projection] = sign_bits @ 2 ** np.arange(SIGN_BITS)
    return pa.ListArray.from_arrays(
        np.arange(len(dims) + 1) * n_projections, codes.ravel()
    )


def _generate_candidates(
    settings: NNDescentSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each node to the nearest group members that would improve its list."""
    capacities = np.array(settings.capacities)
    for batch in rebatch_by_key(batches, "group"):
        nodes = batch["node"].to_numpy()
        cutoffs = batch["bar"].to_numpy()
        is_old = ~batch["fresh"].to_numpy(zero_copy_only=False)
        keys = batch["group"].to_numpy(), batch["space"].to_numpy()
        candidates = []
        for rows, vectors in unit_groups(batch["embedding"], *keys):
            cosines = vectors @ vectors.T
            np.fill_diagonal(cosines, NO_CUTOFF)
            is_candidate = (cosines > cutoffs[rows, None]) & ~(
                is_old[rows, None] & is_old[rows]
            )
            if len(vectors) > 4 * settings.list_size:
                top_k = capacities.take(
                    (cosines >= settings.threshold).sum(axis=1), mode="clip"
                )
                cutoff_indices = np.maximum(len(vectors) - top_k, 0)[:, None]
                is_candidate &= cosines >= np.take_along_axis(
                    np.sort(cosines), cutoff_indices, axis=1
                )
            src, dst = np.nonzero(is_candidate)
            candidates.append((nodes[rows][src], nodes[rows][dst], cosines[src, dst]))
        yield pa.record_batch(
            [*map(np.concatenate, zip(*candidates))], ["node", "other", "cosine"]
        )


def _count_links(
    sample: pa.Table, batches: Iterator[pa.RecordBatch], threshold: float
) -> pa.RecordBatch:
    """Count the nodes, and their rows, that match each sampled node, including self-matches."""
    (counts, n_rows), spaces = (
        np.zeros((2, len(sample)), np.int64),
        sample["space"].to_numpy(),
    )
    groups = unit_groups(sample["embedding"].combine_chunks(), spaces)
    queries = {spaces[rows.start]: (rows, vectors) for rows, vectors in groups}
    for batch in batches:
        batch = batch.sort_by("space")
        batch_spaces = batch["space"].to_numpy()
        blocks = np.arange(len(batch)) // AUDIT_BLOCK
        for batch_rows, vectors in unit_groups(
            batch["embedding"], batch_spaces, blocks
        ):
            if batch_spaces[batch_rows.start] in queries:
                query_rows, query_vectors = queries[batch_spaces[batch_rows.start]]
                matches = query_vectors @ vectors.T >= threshold
                counts[query_rows] += matches.sum(axis=1)
                n_rows[query_rows] += matches @ batch["copies"].to_numpy()[batch_rows]
    columns = {name: sample[name].to_numpy() for name in ("node", "copies")}
    return pa.record_batch(columns | {"n": counts, "n_rows": n_rows}).filter(counts > 0)
