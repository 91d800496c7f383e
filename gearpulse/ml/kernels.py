"""NumPy kernels that run on executors.

This module imports nothing else from the library and is pickled by value with each task, so
executors do not need the package installed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert non-null Arrow columns to a matrix with one row per reading."""
    return np.column_stack([column.to_numpy() for column in columns])


def as_channel_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert non-null Arrow columns to a matrix with one row per channel."""
    return np.stack([column.to_numpy() for column in columns])


def leaf_paths(nodes: Sequence[dict]) -> Iterator[tuple[dict, list[str]]]:
    """Yield a tree's leaves from left to right, each with the split conditions on its path."""
    nodes_by_no = {node["node_no"]: node for node in nodes}
    stack = [(nodes_by_no[0], [])]
    while stack:
        node, path = stack.pop()
        if node["channel"] is None:
            yield node, path
            continue
        threshold = np.format_float_positional(node["threshold"], trim="0")
        for child_key, operator in (("right_no", ">"), ("left_no", "<=")):
            condition = f"{node['channel']} {operator} {threshold}"
            stack.append((nodes_by_no[node[child_key]], [*path, condition]))


def pack_tree(tree: dict, channels: Sequence[str]) -> SimpleNamespace:
    """Convert a stored tree to node-indexed arrays, applying the tree weight to boosted leaves."""
    nodes = tree["nodes"]
    node_index = {node["node_no"]: index for index, node in enumerate(nodes)}
    weight = tree["tree_weight"] if tree["model_kind"] == "gbt" else 1.0
    channel = np.zeros(len(nodes), dtype=np.intp)
    # Both children of a leaf point to the leaf itself, so further traversal steps are no-ops.
    children = np.repeat(np.arange(len(nodes)), 2)
    for index, node in enumerate(nodes):
        if node["channel"] is not None:
            channel[index] = channels.index(node["channel"])
            children[2 * index : 2 * index + 2] = (
                node_index[node["left_no"]],
                node_index[node["right_no"]],
            )
    return SimpleNamespace(
        tree_id=tree["tree_id"],
        model_name=tree["model_name"],
        root=node_index[0],
        depth=max(len(path) for _, path in leaf_paths(nodes)),
        node_no=np.array(list(node_index), dtype=np.int32),
        value=weight * np.array([node["leaf_value"] or 0.0 for node in nodes]),
        threshold=np.array([node["threshold"] or 0.0 for node in nodes]),
        channel=channel,
        children=children,
    )


def find_leaves(tree: SimpleNamespace, channels: np.ndarray) -> np.ndarray:
    """Return the leaf index for each reading, given a matrix with one row per channel.

    If node indexes fit in a byte, evaluating every split on whole channels is faster than looking
    up each reading's split. Larger trees are traversed one level at a time for all readings.
    """
    n_readings = channels.shape[1]
    if len(tree.channel) <= 256:
        return np.full(
            n_readings, _find_subtree_leaves(tree, tree.root, channels), dtype=np.intp
        )
    flat_values = channels.ravel()
    channel_offsets = tree.channel * n_readings
    reading_index = np.arange(n_readings)
    node = np.full(n_readings, tree.root)
    for _ in range(tree.depth):
        goes_right = (
            flat_values[channel_offsets[node] + reading_index] > tree.threshold[node]
        )
        node = tree.children[2 * node + goes_right]
    return node


def _find_subtree_leaves(
    tree: SimpleNamespace, node: int, channels: np.ndarray
) -> np.ndarray | np.uint8:
    """Return the leaf index for each reading in the subtree rooted at ``node``."""
    children = tree.children[2 * node : 2 * node + 2].tolist()
    if children[0] == node:
        return np.uint8(node)
    left, right = [_find_subtree_leaves(tree, child, channels) for child in children]
    goes_right = channels[tree.channel[node]] > tree.threshold[node]
    # Branchless select between left and right; np.where would branch on every reading.
    return left ^ (goes_right.view(np.uint8) * (left ^ right))


def shapley_values(
    trees: Sequence[SimpleNamespace], readings: np.ndarray, baseline: Sequence[float]
) -> np.ndarray:
    """Compute exact per-channel Shapley values for the sum of the trees, against one baseline.

    A coalition takes its channels from the reading and the rest from the baseline. It reaches a
    leaf if it contains every channel where the baseline fails the path's conditions (required) and
    none where the reading fails them (excluded). This game has closed-form Shapley values
    (Lundberg et al., 2020), so each leaf is visited once.
    """
    weights = _leaf_shapley_weights(readings.shape[1])
    values = np.zeros(readings.shape)
    for tree in trees:
        stack = [(tree.root, 0, np.zeros(len(readings), np.intp))]
        while stack:
            node, required, excluded = stack.pop()
            children = tree.children[2 * node : 2 * node + 2]
            channel = tree.channel[node]
            if children[0] == node:
                values += (tree.value[node] * weights[required]).take(excluded, axis=0)
                continue
            goes_right = readings[:, channel] > tree.threshold[node]
            baseline_goes_right = baseline[channel] > tree.threshold[node]
            for is_right, child in enumerate(children):
                child_required = required | (baseline_goes_right != is_right) << channel
                stack.append(
                    (
                        child,
                        child_required,
                        excluded | (goes_right != is_right) << channel,
                    )
                )
    return values


def _leaf_shapley_weights(n_channels: int) -> np.ndarray:
    """Return per-channel Shapley weights, indexed by required and excluded channel bitmasks."""
    members = np.arange(2**n_channels)[:, None] >> np.arange(n_channels) & 1
    sizes = members.sum(axis=1)
    size_range = range(n_channels + 1)
    binomials = np.array(
        [[math.comb(a + b, a) for b in size_range] for a in size_range]
    )
    probability = (members @ members.T == 0) / binomials[np.ix_(sizes, sizes)]
    member_weights = members / np.maximum(sizes, 1)[:, None]
    return probability[:, :, None] * (member_weights[:, None] - member_weights[None, :])


def mixture_moments(
    readings: np.ndarray, components: Sequence[tuple[float, np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return one batch's E-step sufficient statistics as a vector that can be summed over batches.

    Each component is a (log peak density, mean, whitening matrix) tuple. The vector holds the log
    likelihood, then each component's weighted cross products of ``[1, reading - mean]``.
    """
    residuals = [readings - mean for _, mean, _ in components]
    log_densities = np.array(
        [
            log_peak - 0.5 * np.square(residual @ whitener.T).sum(axis=1)
            for residual, (log_peak, _, whitener) in zip(residuals, components)
        ]
    )
    log_likelihoods = np.logaddexp.reduce(log_densities)
    stats = [[log_likelihoods.sum()]]
    for residual, responsibility in zip(
        residuals, np.exp(log_densities - log_likelihoods)
    ):
        augmented = np.column_stack([np.ones(len(residual)), residual])
        stats.append(((augmented.T * responsibility) @ augmented).ravel())
    return np.concatenate(stats)
