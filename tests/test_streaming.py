"""Streams end up with the batch result, whatever the arrival order, batching or interruptions."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gearpulse.plans import live, live_sql
from gearpulse.sources.increments import IncrementalTable
from gearpulse.sources.tables import read_table, stream_table
from gearpulse.streaming import retraining
from gearpulse.streaming.alerting import ProviderAlerts, SlidingAlerts
from gearpulse.streaming.runtime import await_all
from tests.awkward_tables import START, make_edge_case_tables, write_table
from tests.compare import assert_matches_sql, to_pandas

STREAMED_TABLES = ("fleet_readings", "label_reviews", "gateway_messages")

REFERENCE_SQL = {
    live.stream_ingest_gateway: live_sql.GATEWAY_READINGS,
    live.stream_damage_alerts: live_sql.SLIDING_ALERTS,
    live.stream_monitor_and_notify: live_sql.PROVIDER_ALERTS,
    live.stream_asset_state: live_sql.TURBINE_STATUS,
    live.stream_live_metrics: live_sql.METRICS_BY_REVIEW_DATE,
}


@pytest.fixture
def inbox(spark, tmp_path):
    return str(tmp_path / "inbox")


def write_input_batch(inbox, part, n_parts=3):
    """Add a share of the streamed tables: out of order, late, and with earlier rows again."""
    for name, rows in make_edge_case_tables().items():
        if name in STREAMED_TABLES:
            write_table(inbox, name, rows[part::n_parts], part)
        elif part == 0:
            write_table(inbox, name, rows)


def make_reading(reading_id, value, hour=0):
    return reading_id, 1, START.replace(hour=hour), START, *[float(value)] * 8, None


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_a_stream_resumes_after_stopping_in_mid_batch(
    spark, inbox, outputs, monkeypatch, job
):
    add = IncrementalTable.add

    def add_and_stop(table, name, rows):
        add(table, name, rows)
        raise RuntimeError("stopped on purpose")

    write_input_batch(inbox, 0)
    job(spark, inbox, outputs.folder)
    write_input_batch(inbox, 1)
    with monkeypatch.context() as patched:
        patched.setattr(IncrementalTable, "add", add_and_stop)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, inbox, outputs.folder)
    write_input_batch(inbox, 2)
    assert_matches_sql(job(spark, inbox, outputs.folder), inbox, REFERENCE_SQL[job])
    assert not spark.streams.active


def test_a_running_stream_corrects_its_alerts(spark, inbox, outputs):
    service = SlidingAlerts(outputs)
    write_table(inbox, "fleet_readings", [], part=0)
    (query,) = service.start(
        stream_table(spark, inbox, "fleet_readings"), "100 milliseconds"
    )

    def counts_after(part, *readings):
        write_table(inbox, "fleet_readings", readings, part)
        query.processAllAvailable()
        return [(row.n, row.n_flagged) for row in service.alerts.read().collect()]

    try:
        assert (
            counts_after(1, make_reading(1, 9, hour=2), make_reading(1, 9, hour=2))
            == []
        )
        assert counts_after(2, make_reading(2, 9, hour=3)) == [(2, 2)] * 4
        assert (
            counts_after(3, make_reading(3, 0, hour=1), make_reading(2, 9, hour=3))
            == [(3, 2)] * 4
        )
    finally:
        query.stop()


def test_a_late_reading_cuts_a_streak(spark, inbox, outputs):
    deliveries = [
        [make_reading(n, 9, hour=n) for n in (2, 4, 6, 8)],
        [make_reading(5, 0, hour=5)],
        [
            make_reading(3, 9, hour=3),
            make_reading(7, 9, hour=7),
            make_reading(1, 0, hour=1),
        ],
    ]
    streaks = []
    for part, readings in enumerate(deliveries):
        write_table(inbox, "fleet_readings", readings, part)
        streaks.append(
            live.stream_asset_state(spark, inbox, outputs.folder).first().flag_streak
        )
    assert streaks == [4, 2, 3]


def test_a_small_batch_after_a_long_streak_writes_little(spark, inbox, outputs):
    def rows_stored():
        files = Path(outputs.folder).rglob("*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in files)

    write_table(
        inbox, "fleet_readings", [make_reading(n, 9) for n in range(100_000)], part=0
    )
    live.stream_asset_state(spark, inbox, outputs.folder)
    before = rows_stored()
    write_table(inbox, "fleet_readings", [make_reading(-1, 9, hour=1)], part=1)
    assert (
        live.stream_asset_state(spark, inbox, outputs.folder).first().flag_streak
        == 100_001
    )
    assert rows_stored() - before == 2


def test_a_repeated_key_costs_no_reading(spark, inbox):
    # A message made up for the test.
    fields = '"ts": "2025-03-03T00:00:00Z", ' + ", ".join(
        f'"AN{n}": {n}' for n in range(3, 11)
    )
    elements = (
        f'{{{fields}}}, {{"x": 1, "x": 2, {fields}}}, {{"x": 1, "x": 2}}, {{{fields}}}'
    )
    payload = f'{{"asset_id": 7, "readings": [{elements}]}}'
    write_table(inbox, "gateway_messages", [(1, START, payload)])
    stored = sorted(live.stream_ingest_gateway(spark, inbox).collect())
    assert stored == [
        (1, place, 7, START, 3, 4, 5, 6, 7, 8, 9, 10) for place in (0, 1, 3)
    ]


def test_all_alerts_go_to_the_current_provider(spark, inbox, outputs):
    def contract(part, provider):
        record = json.dumps({"data": {"ContractedMaintenanceProvider": provider}})
        write_table(inbox, "asset_records", [(part, 1, START, record)], part)

    always_flags = (1, "forest_v2", "forest", 1.0, [(0, None, None, None, None, 1.0)])
    write_table(inbox, "model_trees", [always_flags])
    write_table(
        inbox, "fleet_readings", [make_reading(1, 0), make_reading(2, 0)], part=0
    )
    contract(0, "Old")
    table = partial(read_table, spark, inbox)
    service = ProviderAlerts(
        outputs, table("model_trees"), "forest_v2", partial(table, "asset_records")
    )
    queries = service.start(
        stream_table(spark, inbox, "fleet_readings"), "100 milliseconds"
    )
    try:
        for query in queries:
            query.processAllAvailable()
        assert service.addressed_alerts().first().provider == "Old"
        contract(1, "New")
        running = service.addressed_alerts().collect()
    finally:
        for query in queries:
            query.stop()
    resumed = live.stream_monitor_and_notify(spark, inbox, outputs.folder).collect()
    fresh = live.stream_monitor_and_notify(spark, inbox).collect()
    assert running == resumed == fresh == [(1, START.date(), 2, 2, 1.0, "New")]


def test_gateway_faults_are_quarantined_with_their_reason(spark, awkward_dir, outputs):
    live.stream_ingest_gateway(spark, awkward_dir, outputs.folder)
    faults = to_pandas(spark.read.parquet(outputs.path("quarantine")))
    assert not faults.duplicated(["message_id", "reading_no"]).any()
    of_message = faults[faults.reading_no.isna()]
    of_element = faults[faults.reading_no.notna()]
    assert set(of_message.reason) == {
        "not_a_json_object",
        "no_asset",
        "no_readings_list",
    }
    assert set(of_element.reason) == {"bad_time", "bad_channel"}
    assert (
        "[]" in set(of_message.raw_text)
        and of_element.raw_text.str.contains("02-30").any()
    )


def test_monitoring_sets_unusable_readings_aside(spark, awkward_dir, outputs):
    live.stream_monitor_and_notify(spark, awkward_dir, outputs.folder)
    set_aside = spark.read.parquet(outputs.path("quarantine")).select(
        "reading_id", "outcome"
    )
    assert_matches_sql(set_aside, awkward_dir, live_sql.UNMONITORED_READINGS)


def test_an_unknown_model_raises_no_alerts_but_a_warning(spark, awkward_dir, caplog):
    assert (
        live.stream_monitor_and_notify(spark, awkward_dir, model_name="none").collect()
        == []
    )
    assert "no trees" in caplog.text


def test_repeats_are_thinned_out_before_they_reach_the_state(spark, inbox, outputs):
    write_table(inbox, "fleet_readings", [make_reading(1, 9)] * 30_000)
    queries = SlidingAlerts(outputs).start(stream_table(spark, inbox, "fleet_readings"))
    await_all(queries)
    operators = queries[0].recentProgress[0].stateOperators
    (seen_ids,) = [
        operator for operator in operators if operator.operatorName == "dedupe"
    ]
    assert (
        seen_ids.numRowsUpdated == 1
        and seen_ids.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_stream_and_batch_give_the_same_scores(spark, inbox, outputs):
    for part in range(2):
        write_input_batch(inbox, part, n_parts=2)
        scored = live.stream_score_fleet(spark, inbox, outputs.folder)
    agreeing = scored.where("p_damaged = p_batch AND prediction = int(p_damaged > 0.5)")
    fixed = agreeing.select("reading_id", "asset_id", "ts")
    assert_matches_sql(fixed, inbox, live_sql.SCORED_READINGS)
    set_aside = spark.read.parquet(outputs.path("quarantine")).select("reading_id")
    assert_matches_sql(set_aside, inbox, live_sql.UNSCORED_READINGS)


def test_only_a_better_model_takes_over_the_running_stream(
    spark, inbox, outputs, monkeypatch
):
    # The samples know only damage that shows as high values; the fleet's shows as low ones.
    write_table(
        inbox, "healthy_readings", [(n, *[0.0] * 8, "HEALTHY") for n in range(50)]
    )
    write_table(
        inbox, "damaged_readings", [(n, *[9.0] * 8, "DAMAGED") for n in range(50)]
    )
    fits, train = [], retraining.train_model

    def train_and_count(*arguments, **options):
        fits.append(train(*arguments, **options))
        return fits[-1]

    def send(part, ids):
        write_table(
            inbox, "fleet_readings", [make_reading(n, -9 * (n % 2)) for n in ids], part
        )
        return True

    def review(part, ids):
        verdicts = [
            (1000 * part + n, n, START, ["HEALTHY", "DAMAGED"][n % 2], None)
            for n in ids
        ]
        write_table(inbox, "label_reviews", verdicts, part)
        return True

    def arrivals():
        yield review(0, range(0, 100, 2))
        assert len(fits) == 1, "a holdout of one class can judge no challenger"
        yield review(1, range(200))
        assert len(fits) == 2
        yield review(2, [*range(50), 999])
        assert len(fits) == 2, "confirmations and unknown readings change no example"
        yield send(1, [0, *range(100, 200)])
        assert len(fits) == 3, "reviews that were ahead of their readings count now"

    monkeypatch.setattr(retraining, "train_model", train_and_count)
    send(0, range(100))
    expect_more = partial(next, arrivals(), False)
    scored = live.stream_retrain_and_swap(
        spark, inbox, outputs.folder, expect_more=expect_more
    )
    assert set(to_pandas(scored).model_version) == {0, 1} and not spark.streams.active
    decisions = spark.read.parquet(outputs.path("decisions")).select(
        "model_version", "is_promoted"
    )
    assert dict(decisions.collect()) == {0: True, 1: True, 2: False}

    send("after_restart", [200, 201])
    rows = to_pandas(
        live.stream_retrain_and_swap(spark, inbox, outputs.folder).sort("reading_id")
    )
    assert rows.reading_id.tolist() == list(range(202)) and len(fits) == 3
    assert rows.model_version.tolist() == [0] * 100 + [1] * 102
    assert rows.prediction.tolist() == [0] * 100 + [0, 1] * 51
