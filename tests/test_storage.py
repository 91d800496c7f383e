"""Test that loads tolerate reruns, reordering and failures, and quarantine rejected records."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS
from gearpulse.operators.uploads import EXPORT_COLUMNS
from gearpulse.plans import (
    datasets,
    ingestion,
    ingestion_sql,
    master_data,
    master_data_sql,
    scoring,
)
from gearpulse.sources.database import reset_database
from gearpulse.sources.files import read_upload_lines
from gearpulse.sources.increments import IncrementalTable, KeyedTable
from gearpulse.sources.stores import AssetMaster, ReviewedReadings, WeeklyArchive
from gearpulse.sources.tables import read_feed, read_table
from tests.awkward_tables import write_tables
from tests.compare import assert_matches_sql, assert_same_rows


def test_increment_writes_are_idempotent_and_atomic(spark, outputs):
    table = IncrementalTable(outputs, "numbers", "id bigint")
    assert table.read().collect() == []
    table.add("a", spark.range(3))
    table.add("a", spark.range(50))
    with pytest.raises(PySparkException):
        table.add(
            "b", spark.range(3, 6).filter(F.isnull(F.assert_true(F.col("id") < 5)))
        )
    spark.range(90, 95).write.parquet(f"{table.path}/increment=c")
    assert (table.increments(), table.read().count()) == (["a"], 3)
    table.add("b", spark.range(3, 6))
    table.add("c", spark.range(6, 7))
    assert sorted(row.id for row in table.read().collect()) == list(range(7))


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, outputs):
    table = KeyedTable(outputs, "t", "id bigint, step int", ["id"], max_changes=2)
    expected = {}
    for step in (0, 1, 2, 9, 10, 11):
        table.upsert(
            spark.range(step, step + 3).withColumn("step", F.lit(step)), version=step
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert_same_rows(table.read().collect(), expected.items())
    table.upsert(spark.range(20).withColumn("step", F.lit(-1)), version=11)
    assert_same_rows(table.read().collect(), expected.items())
    assert not any(
        "increment=000000000000" in path for path in table.read().inputFiles()
    )


def test_bronze_load_resets_database_and_shuffles_classes(spark, data_dir, outputs):
    ingestion.bronze_load(spark, data_dir, outputs.folder, "bronze_test")
    spark.range(1).write.saveAsTable("bronze_test.left_over")
    bronze_df = ingestion.bronze_load(spark, data_dir, outputs.folder, "bronze_test")
    assert_matches_sql(bronze_df, data_dir, ingestion_sql.STORED_SAMPLES)
    tables = {
        table.name: table.tableType for table in spark.catalog.listTables("bronze_test")
    }
    assert "left_over" not in tables and tables["bronze_wt_data"] == "MANAGED"
    damaged = [row.reading_type == "DAMAGED" for row in bronze_df.collect()]
    assert 0.4 < sum(damaged[: len(damaged) // 2]) / sum(damaged) < 0.6
    assert spark.table("turbine_damaged").count() == sum(damaged)
    counts = spark.read.parquet(outputs.path("class_counts")).drop("n").collect()
    assert dict(counts) == {
        "DAMAGED": sum(damaged),
        "HEALTHY": len(damaged) - sum(damaged),
    }


def test_reset_database_rejects_unowned_database_and_invalid_name(spark, tmp_path):
    spark.sql("CREATE DATABASE somebody_elses")
    with pytest.raises(ValueError, match="not created by this library"):
        reset_database(spark, "somebody_elses", str(tmp_path))
    with pytest.raises(ValueError, match="plain database name"):
        reset_database(spark, "a` CASCADE", str(tmp_path))
    assert spark.catalog.databaseExists("somebody_elses")


def test_every_upload_line_is_skipped_accepted_or_quarantined(
    spark, awkward_dir, outputs
):
    for _ in range(2):
        accepted_df = ingestion.ingest_csv_uploads(spark, awkward_dir, outputs.folder)
    quarantine_df = spark.read.parquet(outputs.path("quarantine"))
    report_df = ingestion.upload_validation_report(spark, awkward_dir)
    n_validated = report_df.agg(F.sum(F.col("n_lines") - F.col("n_skipped"))).first()[0]
    assert accepted_df.count() + quarantine_df.count() == n_validated
    reasons = dict(quarantine_df.select("line_text", "reason").collect())
    assert reasons["9,1,2"] == "bad_shape"
    assert reasons["1.0,1,2,3,4,5,6,7,8,HEALTHY"] == "bad_id"
    assert reasons['7,1,2,3,4,5,6,7,"1,5",DAMAGED'] == "bad_channel"
    assert reasons['8,1,2,3,4,5,6,7,8,"a,b"'] == "bad_label"


def test_non_enclosing_quotes_are_parsed_as_literals(spark, tmp_path, outputs):
    # Synthetic CSV lines.
    reasons = {
        '1,1,2,3,4,5,6,7,8,"HEALTHY': "bad_label",
        '2,1,2,3,4,5,6,7,8,"HEALTHY"\t': "bad_label",
        '3,"1,2,3,4,5,6,7,8,HEALTHY': "bad_channel",
        '4,"1,2,3,4,5,6,7,8,HEALTHY"': "bad_shape",
    }
    lines = ["header", '5,1,2,3,4,5,6,7,8, "HEALTHY" ', *reasons]
    folder = write_tables(
        tmp_path, upload_lines=[("f", *line) for line in enumerate(lines, 1)]
    )
    accepted_df = ingestion.ingest_csv_uploads(spark, folder, outputs.folder)
    assert [row.id for row in accepted_df.collect()] == [5]
    quarantine_df = spark.read.parquet(outputs.path("quarantine"))
    assert dict(quarantine_df.select("line_text", "reason").collect()) == reasons
    assert ingestion.upload_validation_report(spark, folder).first() == (
        "f",
        6,
        1,
        1,
        0,
        1,
        2,
        1,
    )


def test_flatten_quarantines_raw_text_of_malformed_records(spark, awkward_dir, outputs):
    master_data.asset_master_flatten(spark, awkward_dir, outputs.folder)
    quarantine_df = spark.read.parquet(outputs.path("quarantine"))
    assert_matches_sql(quarantine_df, awkward_dir, master_data_sql.MALFORMED_RECORDS)


def test_log_labelling_overwrites_training_table_and_reports_agreement(
    spark, awkward_dir, outputs
):
    outputs.write("training_readings", spark.range(3))
    rows = datasets.label_from_service_log(spark, awkward_dir, outputs.folder).collect()
    stored_df = spark.read.parquet(outputs.path("training_readings"))
    assert (
        stored_df.select(*CHANNELS).dropna().count() == stored_df.count() == len(rows)
    )
    mismatches = Counter(row.log_label for row in rows if row.disagrees)
    label_counts = Counter(row.log_label for row in rows)
    assert set(label_counts) == {"HEALTHY", "DAMAGED", None}
    report = spark.read.parquet(outputs.path("label_agreement")).collect()
    assert_same_rows(
        report, [(label, n, mismatches[label]) for label, n in label_counts.items()]
    )


def test_fleet_ingestion_is_idempotent(spark, awkward_dir, outputs):
    for _ in range(2):
        outcomes_df = ingestion.ingest_fleet_readings(
            spark, awkward_dir, outputs.folder
        )
    assert_matches_sql(outcomes_df, awkward_dir, ingestion_sql.READING_OUTCOMES)
    n_accepted = outcomes_df.filter("outcome = 'accepted'").count()
    assert spark.read.parquet(outputs.path("clean")).count() == n_accepted


def test_weekly_load_appends_to_partial_week_and_retries_failed_week(
    spark, awkward_dir, outputs
):
    archive = WeeklyArchive(outputs)
    feed_df = read_feed(spark, awkward_dir)
    archive.load(feed_df.filter("sent_at < TIMESTAMP_NTZ '2025-03-19'"))
    markers = sorted(Path(archive.readings.path, "_complete").glob("2025*"))
    first_week_files = set(archive.readings.read([markers[0].name]).inputFiles())
    markers[1].unlink()
    for _ in range(2):
        contents_df = ingestion.incremental_fleet_load(
            spark, awkward_dir, outputs.folder
        )
    assert_matches_sql(contents_df, awkward_dir, ingestion_sql.ARCHIVE_CONTENTS)
    stored_df = archive.readings.read().select(feed_df.columns)
    assert_matches_sql(stored_df, awkward_dir, ingestion_sql.ARCHIVED_READINGS)
    assert first_week_files <= set(stored_df.inputFiles())


def test_weekly_load_distinguishes_equal_size_batches_in_same_week(
    spark, awkward_dir, outputs
):
    archive = WeeklyArchive(outputs)
    single_row_df = read_feed(spark, awkward_dir).orderBy("reading_id").limit(1)
    # These two ids have colliding 32-bit hashes.
    ids = [239226717678, 520608561821]
    for reading_id in ids * 2:
        archive.load(
            single_row_df.withColumn("reading_id", F.lit(reading_id).cast("bigint"))
        )
    assert sorted(row.reading_id for row in archive.readings.read().collect()) == ids


def test_weekly_load_scans_feed_twice_and_writes_one_file_per_date(
    spark, small_dir, outputs
):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    archive = WeeklyArchive(outputs)
    feed_df = read_feed(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        archive.load(feed_df.mapInArrow(count_rows, feed_df.schema))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(archive.readings.increments()) > 3 and n_read.value == 2 * feed_df.count()
    )
    files = Path(archive.readings.path).rglob("*.parquet")
    assert set(Counter(path.parent for path in files).values()) == {1}


def test_reviews_merge_in_any_order_and_change_only_labels(spark, awkward_dir, outputs):
    store = ReviewedReadings(outputs)
    feed_df = read_feed(spark, awkward_dir)
    reviews_df = read_table(spark, awkward_dir, "label_reviews")
    store.add_readings(feed_df)
    for remainder in (2, 0, 1, 0):
        store.merge_reviews(reviews_df.filter(F.col("review_id") % 3 == remainder))
    store.add_readings(feed_df)
    stored_df = store.readings.read()
    labels_df = stored_df.select("reading_id", "reading_type", "review_id")
    assert_matches_sql(labels_df, awkward_dir, ingestion_sql.REVIEWED_LABELS)
    without_label_df = stored_df.select(feed_df.drop("reading_type").columns)
    assert_matches_sql(
        without_label_df, awkward_dir, ingestion_sql.READINGS_WITHOUT_LABEL
    )
    assert_matches_sql(
        store.unusable.read(), awkward_dir, ingestion_sql.INVALID_REVIEWS
    )


def test_asset_master_upsert_is_order_independent(spark, awkward_dir, outputs):
    master = AssetMaster(outputs)
    records_df = read_table(spark, awkward_dir, "asset_records")
    for remainder in (1, 2, 0, 2):
        master.apply(records_df.filter(F.col("record_id") % 3 == remainder))
    assert_matches_sql(
        master.current.read(), awkward_dir, master_data_sql.CURRENT_ASSETS
    )
    assert_matches_sql(
        master.quarantine.read(), awkward_dir, master_data_sql.MALFORMED_RECORDS
    )
    rerun_df = master_data.asset_master_upsert(
        spark, awkward_dir, outputs.folder, n_increments=3
    )
    assert_matches_sql(rerun_df, awkward_dir, master_data_sql.CURRENT_ASSETS)


def test_comparison_history_deduplicates_runs(spark, awkward_dir, outputs):
    runs = [
        scoring.model_comparison(spark, awkward_dir, outputs.folder, run_id).collect()
        for run_id in (None, "nightly", "nightly")
    ]
    assert runs[0][0].run_id != "nightly" and runs[1] == runs[2]
    history_df = spark.read.parquet(outputs.path("history")).drop("increment")
    assert_same_rows(history_df.collect(), runs[0] + runs[1])


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_labelled_files_are_parsed_and_validated(spark, tmp_path, outputs, file_format):
    # Synthetic rows: one valid, and one each with an invalid id, channel and label.
    rows = [
        [1, *[0.5] * 8, " damaged"],
        ["x", *[1] * 8, "HEALTHY"],
        [3, *["NaN"] * 8, "HEALTHY"],
    ]
    rows.append([4, *[1] * 8, "fine"])
    lines = {
        "csv": [",".join(map(str, row)) for row in [EXPORT_COLUMNS, *rows]],
        "json": [json.dumps(dict(zip(EXPORT_COLUMNS, row))) for row in rows],
    }
    (tmp_path / "export").write_text("\n".join(lines[file_format]))
    for job in (ingestion.ingest_readings, ingestion.ingest_csv_uploads):
        accepted_df = job(spark, str(tmp_path / "export"), outputs.folder, file_format)
        assert_same_rows(
            accepted_df.drop("file_name").collect(), [(1, *[0.5] * 8, "DAMAGED")]
        )
        rejected = spark.read.parquet(outputs.path("quarantine")).collect()
        assert sorted(row.reason for row in rejected) == [
            "bad_channel",
            "bad_id",
            "bad_label",
        ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name, n_lines in (("long.csv", 3000), ("short.csv", 2)):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, n_lines + 1)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = read_upload_lines(session, str(tmp_path)).collect()
    assert len(lines) == 3002 and all(
        line.line_no == int(line.line_text) for line in lines
    )
