"""Tests for the command-line interface."""

import random

import pytest
from pyspark.ml import PipelineModel

from gearpulse.cli import get_all_jobs, main
from gearpulse.operators.sampling import with_split
from gearpulse.operators.uploads import EXPORT_COLUMNS
from gearpulse.schemas import LINE_KEY


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_exploration_jobs_run_on_generated_samples(spark, tmp_path, capsys):
    data_path = str(tmp_path / "data")
    output_path = str(tmp_path / "preview")
    main(["generate", data_path, "--healthy-rows", "3000", "--damaged-rows", "300"])
    main(["channel_spread_ranking", data_path])
    assert capsys.readouterr().out.splitlines()[3].startswith("|an9")
    main(["preview_rows", data_path, "--n-rows", "4", "--save-to", output_path])
    assert spark.read.parquet(output_path).count() == 8


def test_own_data_study_applies_options_and_quarantines_malformed_lines(
    spark, tmp_path, outputs
):
    # Build a synthetic export with two malformed lines.
    rng = random.Random(0)
    rows = [
        [
            n,
            *(rng.gauss(0, 1 + 3 * (n % 2)) for _ in range(8)),
            ["healthy", "DAMAGED"][n % 2],
        ]
        for n in range(300)
    ]
    malformed_lines = {
        "1;2;3": "bad_shape",
        "7,1,2,3,4,5,6,7,NaN,HEALTHY": "bad_channel",
    }
    export_path = tmp_path / "export.csv"
    output_path = str(tmp_path / "scored")
    lines = [",".join(map(str, row)) for row in [EXPORT_COLUMNS, *rows]]
    export_path.write_text("\r\n".join([*lines, *malformed_lines]))
    options = "--file-format csv --table-format orc --depths 3 2 --rounds 2 --folds 2 --seed 7"
    output_args = ["--output-dir", outputs.folder, "--save-to", output_path]
    main(["own_data_study", str(export_path), *options.split(), *output_args])

    scored_df = spark.read.parquet(output_path)
    assert scored_df.count() == 600
    assert with_split(scored_df, LINE_KEY, seed=7).collect() == scored_df.collect()
    quarantine_df = spark.read.parquet(outputs.path("quarantine"))
    assert (
        dict(quarantine_df.select("line_text", "reason").collect()) == malformed_lines
    )
    grid_df = spark.read.parquet(outputs.path("forest/cross_validation")).select(
        "max_depth", "fold"
    )
    assert sorted(grid_df.collect()) == [(2, 0), (2, 1), (3, 0), (3, 1)]
    _, scaler, gbt_model = PipelineModel.load(outputs.path("gbt/model")).stages
    assert (len(scaler.std), gbt_model.getNumTrees, gbt_model.getSeed()) == (8, 2, 7)
    assert (
        spark.table("gearpulse_own_data.bronze_wt_data")
        .inputFiles()[0]
        .endswith(".orc")
    )
