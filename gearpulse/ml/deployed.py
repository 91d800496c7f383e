"""Apply tree ensembles stored as a table with one row per tree.

Trees are broadcast, so readings are never shuffled or replicated per tree. Traversal is vectorised
over Arrow batches because, as SQL expressions, ensembles of a few thousand nodes exceed the
codegen method size limit.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS, predicted_label
from gearpulse.ml.kernels import (
    as_channel_matrix,
    as_matrix,
    find_leaves,
    leaf_paths,
    pack_tree,
    shapley_values,
)
from gearpulse.operators.feed import channel_name, deduplicate_deliveries
from gearpulse.operators.metrics import count_ratio
from gearpulse.schemas import CHANNELS_DDL
from gearpulse.workspace import materialize, create_small_df

log = logging.getLogger(__name__)

# About 50 MB once packed. Larger model tables are applied in several passes over the readings.
MAX_BROADCAST_NODES = 1_000_000

# Contributions below this magnitude are floating-point error from terms that cancel out.
NEGLIGIBLE_CONTRIBUTION = 1e-12

_LEAF_KEY = ["tree_id", "node_no"]
_COUNT_COLUMNS = ["n", "n_damaged", "n_healthy"]


def model_names(trees: DataFrame) -> DataFrame:
    """Return the distinct names of the stored models."""
    return trees.select("model_name").distinct()


def score_with_trees(
    readings: DataFrame, trees: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Return one row per reading and model, with ``model_name`` and ``p_damaged``.

    Supports streaming input. All channels must be finite. A forest's probability is its mean leaf
    value; for boosted trees it is the logistic function of twice the weighted sum of leaf values.
    """
    models = sorted(
        trees.groupBy("model_name")
        .agg(
            F.bool_or(F.col("model_kind") == "gbt").alias("is_boosted"),
            F.count("*").alias("n_trees"),
            F.sum(F.size("nodes")).alias("n_nodes"),
        )
        .collect()
    )
    if not models:
        log.warning("There are no trees to score with.")
        return readings.filter("false").selectExpr(
            "*", "'' AS model_name", "0D AS p_damaged"
        )
    names = [model.model_name for model in models]

    batches = _broadcast_tree_batches(
        trees, sum(model.n_nodes for model in models), max_nodes
    )
    rows, sums = _sum_across_batches(
        readings, (_leaf_sums(batch, names) for batch in batches)
    )

    def get_model_field(field: str) -> Column:
        return F.get(F.lit([model[field] for model in models]), "_model_no")

    total = F.col("_sum")
    probability = F.when(
        get_model_field("is_boosted"), 1 / (1 + F.exp(-2 * total))
    ).otherwise(total / get_model_field("n_trees"))
    score_cols = get_model_field("model_name").alias("model_name"), probability.alias(
        "p_damaged"
    )
    per_model = rows.select(
        *readings.columns, F.posexplode(sums).alias("_model_no", "_sum")
    )
    return per_model.select(*readings.columns, *score_cols)


def explain_alerts(
    deliveries: DataFrame,
    forest: DataFrame,
    healthy_samples: DataFrame,
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return one row per channel and distinct reading that a single ``forest`` predicts as damaged.

    ``p_baseline`` is the score of the mean healthy sample. ``contribution`` is the channel's exact
    Shapley value against that baseline, so a reading's eight contributions sum to
    ``p_damaged - p_baseline``. All channels must be finite. The result is empty if there are no
    trees or no healthy samples. Only flagged deliveries are shuffled for deduplication.
    """
    n_trees, n_nodes, is_boosted = forest.agg(
        F.count("*"),
        F.zeroifnull(F.sum(F.size("nodes"))),
        F.bool_or(F.col("model_kind") == "gbt"),
    ).first()
    if is_boosted:
        raise ValueError("Boosted trees do not add up to a probability; name a forest.")
    baseline = tuple(healthy_samples.agg(*map(F.avg, CHANNELS)).first())
    if n_trees and None not in baseline:
        mean_sample = create_small_df(
            healthy_samples.sparkSession, [baseline], CHANNELS_DDL
        )
        p_baseline = score_with_trees(mean_sample, forest, max_nodes).first().p_damaged
    else:
        deliveries, p_baseline = deliveries.limit(0), None

    scored = score_with_trees(deliveries, forest, max_nodes).drop("model_name")
    flagged = deduplicate_deliveries(
        scored.filter(predicted_label(F.col("p_damaged")) == 1)
    )
    batches = _broadcast_tree_batches(forest, n_nodes, max_nodes)
    rows, sums = _sum_across_batches(
        flagged, (_shapley_sums(batch, baseline) for batch in batches)
    )
    contribution = F.try_divide("_sum", F.lit(n_trees))
    return rows.select("*", F.posexplode(sums).alias("channel_no", "_sum")).select(
        "reading_id",
        channel_name(),
        "asset_id",
        "p_damaged",
        F.lit(p_baseline).cast("double").alias("p_baseline"),
        F.when(F.abs(contribution) < NEGLIGIBLE_CONTRIBUTION, 0.0)
        .otherwise(contribution)
        .alias("contribution"),
    )


def count_leaf_readings(
    readings: DataFrame, trees: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Count the total, damaged and healthy readings that reach each leaf.

    Readings need finite channels and a ``label``, which may be null. Each partition emits one
    row of partial counts per leaf.
    """
    n_nodes = trees.agg(F.zeroifnull(F.sum(F.size("nodes")))).first()[0]
    rows = readings.select(*CHANNELS, F.coalesce("label", F.lit(-1.0)).alias("label"))
    batches = _broadcast_tree_batches(trees, n_nodes, max_nodes)
    partials = _count_leaf_readings_for_batch(rows, next(batches))
    for batch in batches:
        partials = materialize(partials).union(
            _count_leaf_readings_for_batch(rows, batch)
        )
    totals = partials.groupBy(_LEAF_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return (
        trees.select("tree_id", "model_name", F.inline("nodes"))
        .filter(F.isnull("channel"))
        .join(totals, _LEAF_KEY, "left")
        .select(*_LEAF_KEY, "model_name", "leaf_value", *_COUNT_COLUMNS)
        .fillna(0, _COUNT_COLUMNS)
        .withColumn("damaged_share", count_ratio(["n_damaged"], ["n_healthy"]))
    )


def recall_with_dead_sensors(damaged: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute each model's recall on ``damaged`` readings with one channel at a time set to 0."""
    channel = F.col("channel")
    variants = damaged.select(
        *CHANNELS, F.explode(F.lit([None, *CHANNELS])).alias("channel")
    )
    zeroed = {
        name: F.when(channel == name, 0.0).otherwise(F.col(name)) for name in CHANNELS
    }
    recall = F.avg(predicted_label(F.col("p_damaged"))).alias("recall")
    baseline_recall = F.max(F.when(channel.isNull(), F.col("recall"))).over(
        Window.partitionBy("model_name")
    )
    return (
        score_with_trees(variants.withColumns(zeroed), trees)
        .groupBy("model_name", channel)
        .agg(F.count("*").alias("n_damaged"), recall)
        .withColumn("recall_lost", baseline_recall - F.col("recall"))
        .filter(channel.isNotNull())
    )


def extract_leaf_rules(trees: DataFrame) -> DataFrame:
    """Return each leaf's left-to-right index ``leaf_no`` and its decision rule as SQL text."""

    def build_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in (tree for batch in batches for tree in batch.to_pylist()):
            leaves, paths = zip(*leaf_paths(tree["nodes"]))
            yield pa.record_batch(
                {
                    "tree_id": pa.array([tree["tree_id"]] * len(leaves), pa.int64()),
                    "node_no": pa.array(
                        [leaf["node_no"] for leaf in leaves], pa.int32()
                    ),
                    "leaf_no": pa.array(range(len(leaves)), pa.int32()),
                    "rule_text": [" AND ".join(path) or "TRUE" for path in paths],
                }
            )

    schema = "tree_id bigint, node_no int, leaf_no int, rule_text string"
    return trees.select("tree_id", "nodes").mapInArrow(build_rules, schema)


def _broadcast_tree_batches(
    trees: DataFrame, n_nodes: int, max_nodes: int
) -> Iterator[Broadcast]:
    """Broadcast the trees in batches of about ``max_nodes`` nodes, one batch at a time."""
    n_batches = max(1, math.ceil(n_nodes / max_nodes))
    for batch_index in range(n_batches):
        batch = trees.filter(
            F.pmod(F.xxhash64("tree_id"), n_batches) == batch_index
        ).toArrow()
        packed = [
            pack_tree(tree, CHANNELS) for tree in batch.sort_by("tree_id").to_pylist()
        ]
        yield trees.sparkSession.sparkContext.broadcast(packed)


def _sum_across_batches(
    rows: DataFrame, partials: Iterator[Column]
) -> tuple[DataFrame, Column]:
    """Sum the per-batch array columns element-wise, with one pass over ``rows`` per tree batch."""
    sums = next(partials)
    for partial in partials:
        rows = rows.withColumn("_sums", sums)
        rows = rows if rows.isStreaming else materialize(rows)
        sums = F.zip_with("_sums", partial, lambda left, right: left + right)
    return rows, sums


def _shapley_sums(tree_batch: Broadcast, baseline: Sequence[float]) -> Column:
    """Return an array column of per-channel Shapley values summed over the batch's trees."""

    @F.arrow_udf("array<double>")
    def shapley_sums(*channels: pa.Array) -> pa.Array:
        sums = shapley_values(tree_batch.value, as_matrix(channels), baseline)
        offsets = np.arange(0, sums.size + 1, len(channels), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    return shapley_sums(*CHANNELS)


def _leaf_sums(tree_batch: Broadcast, names: list[str]) -> Column:
    """Return an array column of per-model weighted leaf values summed over the batch's trees."""
    model_index = {name: index for index, name in enumerate(names)}

    @F.arrow_udf("array<double>")
    def leaf_sums(*channels: pa.Array) -> pa.Array:
        readings = as_channel_matrix(channels)
        sums = np.zeros((len(model_index), len(channels[0])))
        for tree in tree_batch.value:
            sums[model_index[tree.model_name]] += tree.value[
                find_leaves(tree, readings)
            ]
        offsets = np.arange(0, sums.size + 1, len(model_index), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, sums.T.ravel())

    return leaf_sums(*CHANNELS)


def _count_leaf_readings_for_batch(rows: DataFrame, tree_batch: Broadcast) -> DataFrame:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = [
            np.zeros((3, len(tree.node_no)), dtype=np.int64)
            for tree in tree_batch.value
        ]
        for batch in record_batches:
            readings = as_channel_matrix(batch.columns[:-1])
            labels = batch["label"].to_numpy()
            selections = (
                slice(None),
                np.flatnonzero(labels == 1),
                np.flatnonzero(labels == 0),
            )
            for tree, tree_counts in zip(tree_batch.value, counts):
                leaves = find_leaves(tree, readings)
                for total, selection in zip(tree_counts, selections):
                    total += np.bincount(leaves[selection], minlength=len(total))
        for tree, tree_counts in zip(tree_batch.value, counts):
            tree_id = np.full(len(tree.node_no), tree.tree_id, dtype=np.int64)
            yield pa.record_batch(
                [tree_id, tree.node_no, *tree_counts], [*_LEAF_KEY, *_COUNT_COLUMNS]
            )

    schema = "tree_id bigint, node_no int, n bigint, n_damaged bigint, n_healthy bigint"
    return rows.mapInArrow(count_partition, schema)
