"""Export trained ensembles to the ``model_trees`` schema, with thresholds in sensor units."""

from __future__ import annotations

import decimal
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession

from gearpulse.schemas import MODEL_TREES_SCHEMA
from gearpulse.sources.outputs import OutputStore
from gearpulse.workspace import create_small_df

# Exceeds sensor precision, with few enough digits for any SQL engine to parse a threshold exactly.
_THRESHOLD_DECIMAL_CONTEXT = decimal.Context(prec=12)


def export_trees(
    spark: SparkSession, model: PipelineModel, model_name: str
) -> DataFrame:
    """Export the model's trees, numbered from 0. They give the same probabilities as the model."""
    return _build_tree_table(spark, _Ensemble(spark, model).trees(model_name))


def export_truncated_forests(
    spark: SparkSession, model: PipelineModel, depths: Sequence[int]
) -> DataFrame:
    """Export the forest truncated to each of ``depths``, using the depth as the model name.

    Each matches the forest trained with the same seed and that maximum depth, provided MLlib has
    enough memory to split a whole level at once, as it does for shallow forests with default
    settings. Otherwise it samples features in a different order, and the forests differ but are
    of equal quality.
    """
    forest = _Ensemble(spark, model)
    trees = [tree for depth in depths for tree in forest.trees(str(depth), depth)]
    return _build_tree_table(spark, trees)


def _build_tree_table(spark: SparkSession, trees: list[tuple]) -> DataFrame:
    return create_small_df(
        spark,
        [(tree_id, *tree) for tree_id, tree in enumerate(trees)],
        MODEL_TREES_SCHEMA,
    )


class _Ensemble:
    """A model's tree nodes, read from its saved Parquet files as PySpark has no API for them."""

    def __init__(self, spark: SparkSession, model: PipelineModel) -> None:
        assembler, *scalers, ensemble = model.stages
        self.channels = assembler.getInputCols()
        self.deviations = (
            scalers[0].std.tolist() if scalers else [1.0] * len(self.channels)
        )
        self.is_boosted = isinstance(ensemble, GBTClassificationModel)
        self.weights = ensemble.treeWeights
        model_path = OutputStore(spark).path("ensemble")
        ensemble.save(model_path)
        self.nodes = defaultdict(dict)
        for row in spark.read.parquet(f"{model_path}/data").collect():
            self.nodes[row.treeID][row.nodeData.id] = row.nodeData

    def trees(self, model_name: str, max_depth: float = math.inf) -> list[tuple]:
        """Return a (model name, model kind, weight, nodes) tuple for each tree."""
        model_kind = "gbt" if self.is_boosted else "forest"
        return [
            (
                model_name,
                model_kind,
                weight,
                self._subtree(self.nodes[tree_id], 0, max_depth),
            )
            for tree_id, weight in enumerate(self.weights)
        ]

    def _subtree(
        self, nodes: dict[int, Row], node_no: int, max_depth: float
    ) -> list[tuple]:
        node = nodes[node_no]
        as_leaf = [(node_no, None, None, None, None, self._output(node))]
        if node.leftChild < 0 or max_depth == 0:
            return as_leaf
        children = node.leftChild, node.rightChild
        descendants = [
            entry
            for child in children
            for entry in self._subtree(nodes, child, max_depth - 1)
        ]
        # MLlib merges sibling leaves with the same prediction; truncation can create new such pairs.
        if (
            len(descendants) == 2
            and len({nodes[child].prediction for child in children}) == 1
        ):
            return as_leaf
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        condition = self.channels[feature], _unscale_threshold(
            threshold, self.deviations[feature]
        )
        return [(node_no, *condition, *children, None), *descendants]

    def _output(self, node: Row) -> float:
        """Return a boosted node's margin, or the damaged fraction of a forest node's samples."""
        if self.is_boosted:
            return node.prediction
        n_healthy, n_damaged = node.impurityStats
        return n_damaged / (n_healthy + n_damaged) if n_damaged else 0.0


def _unscale_threshold(scaled_threshold: float, std: float) -> float:
    """Return the largest 12-significant-digit value that scales to at most ``scaled_threshold``."""
    nearest = _THRESHOLD_DECIMAL_CONTEXT.create_decimal(scaled_threshold * std)
    goes_left = float(nearest) * (1 / std) <= scaled_threshold
    return float(
        nearest if goes_left else _THRESHOLD_DECIMAL_CONTEXT.next_minus(nearest)
    )
