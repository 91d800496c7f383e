"""Tests for scratch tables and the connected components algorithm that uses them."""

import random
from pathlib import Path
from urllib.parse import urlparse

from gearpulse.llm import components
from gearpulse.llm.execution import STEP_SETTINGS, ScratchSpace
from tests.llm.corpora import create_documents_df


def test_result_survives_scratch_cleanup_and_settings_are_restored(spark):
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    with ScratchSpace(spark) as scratch:
        scratch_df = scratch.store(spark.range(10))
        scratch_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parents[1]
        result = scratch.result(scratch_df.filter("id < 3"))
    assert not scratch_dir.exists() and scratch_dir.parent.exists()
    assert result.count() == 3
    assert {name: spark.conf.get(name) for name in STEP_SETTINGS} == original_conf


def test_connected_components_with_few_edges_per_task(spark, monkeypatch):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    monkeypatch.setattr(components, "BATCHES_PER_CONTRACTION", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        with ScratchSpace(spark) as scratch:
            edges_df = create_documents_df(spark, edges, "a long, b long")
            roots = dict(components.connected_components(edges_df, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [199, *range(100, 140)], 100
    )
