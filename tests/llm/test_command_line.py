"""Tests for the corpus jobs' command-line interface."""

import runpy
import sys

from gearpulse.cli import discover_jobs
from gearpulse.llm import jobs, jobs_sql
from tests.llm.corpora import assert_matches_query


def test_cli_discovers_all_jobs_and_saves_output(
    spark, small_dir, tmp_path, monkeypatch
):
    output_path = str(tmp_path / "verdicts")
    monkeypatch.setattr(
        sys, "argv", ["corpus", "url_verdicts", small_dir, "--save-to", output_path]
    )
    runpy.run_module("gearpulse.llm", run_name="__main__")
    assert_matches_query(
        spark.read.parquet(output_path), small_dir, jobs_sql.URL_VERDICTS
    )
    assert len(discover_jobs(jobs)) == 10
