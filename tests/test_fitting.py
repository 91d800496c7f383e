"""Tests for limiting concurrent fits by executor memory and for exact tree traversal."""

import threading
import time

import numpy as np
import pyarrow as pa
import pytest

from gearpulse.functions.readings import CHANNELS
from gearpulse.ml import classifiers
from gearpulse.ml.classifiers import FIT_BYTES_PER_ROW, run_fits
from gearpulse.ml.kernels import as_channel_matrix, find_leaves, pack_tree
from gearpulse.workspace import storage_bytes

N_ROWS = 10**9


class ConcurrencyTracker:
    """Fake fit that blocks until ``expected`` calls are running and records the concurrency."""

    def __init__(self, expected):
        self.together = threading.Barrier(expected)
        self.running = []
        self.seen = []

    def __call__(self, item):
        self.running.append(item)
        self.together.wait(timeout=30)
        time.sleep(0.1)
        self.seen.append(len(self.running))
        self.running.pop()
        return item


def mock_storage_memory(n_fits, monkeypatch):
    memory_bytes = 2 * n_fits * N_ROWS * FIT_BYTES_PER_ROW + 1024
    monkeypatch.setattr(classifiers, "storage_bytes", lambda _: memory_bytes)


@pytest.mark.parametrize("room, at_once", [(0, 1), (1, 1), (3, 3)])
def test_fit_concurrency_is_limited_by_storage_memory(
    spark, monkeypatch, room, at_once
):
    mock_storage_memory(room, monkeypatch)
    fit = ConcurrencyTracker(at_once)
    assert run_fits(spark, fit, range(6), N_ROWS) == list(range(6))
    assert max(fit.seen) == at_once


def test_concurrent_searches_share_memory_budget(spark, monkeypatch):
    mock_storage_memory(4, monkeypatch)
    fit = ConcurrencyTracker(4)
    run_fits(spark, lambda _: run_fits(spark, fit, range(4), N_ROWS), range(2), N_ROWS)
    assert max(fit.seen) == 4


def test_storage_memory_is_fraction_of_heap(spark):
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 2 < storage_bytes(spark) < heap_bytes


@pytest.mark.parametrize("n_splits", [0, 1, 40, 127, 128, 300])
def test_find_leaves_matches_reference_traversal(n_splits):
    rng = np.random.default_rng(n_splits)
    nodes = [
        {
            "node_no": node_no,
            "channel": rng.choice(CHANNELS) if node_no < n_splits else None,
            "threshold": float(rng.integers(-1, 2)),
            "left_no": 2 * node_no + 1,
            "right_no": 2 * node_no + 2,
            "leaf_value": 0.0,
        }
        for node_no in range(2 * n_splits + 1)
    ]
    tree_row = {
        "tree_id": 0,
        "model_name": "a",
        "model_kind": "forest",
        "nodes": nodes[::-1],
    }
    readings = rng.integers(-3, 4, (500, len(CHANNELS))).astype(float)

    def find_expected_leaf(reading):
        node = nodes[0]
        while node["channel"]:
            goes_left = reading[CHANNELS.index(node["channel"])] <= node["threshold"]
            node = nodes[node["left_no" if goes_left else "right_no"]]
        return node["node_no"]

    tree = pack_tree(tree_row, CHANNELS)
    leaves = find_leaves(
        tree, as_channel_matrix([pa.array(values) for values in readings.T])
    )
    assert tree.node_no[leaves].tolist() == [
        find_expected_leaf(reading) for reading in readings
    ]
