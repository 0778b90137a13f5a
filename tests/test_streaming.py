"""Tests for streaming jobs across micro-batches: late data, alert retraction and crash recovery."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, create_dataframe, physical_plan
from wattpath.operators.policies import Policy
from wattpath.skew import deduplicate_by_id
from wattpath.sources.tables import SCHEMAS
from wattpath.streaming import StreamJob
from wattpath.streaming.feeds import read_landing_folder
from wattpath.streaming.observations import (
    ingest,
    monitor_hourly_consumption,
    track_beliefs,
    monitor_drift,
)
from wattpath.streaming.requests import learn_online
from wattpath.streaming.trips import track_trip_costs

# This hour does not exist in Europe/Stockholm because of the DST transition.
HOUR = datetime(2025, 3, 30, 2)


class LandingZone:
    def __init__(self, spark, folder, table):
        self._spark = spark
        self._folder = str(folder)
        self._table = table
        self.stream = read_landing_folder(spark, self._folder, table)

    def deliver(self, *rows):
        create_dataframe(self._spark, SCHEMAS[self._table], rows).write.mode(
            "append"
        ).parquet(self._folder)


@pytest.fixture
def landing(spark, tmp_path_factory, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return lambda table: LandingZone(spark, tmp_path_factory.mktemp(table), table)


@pytest.fixture
def beliefs(spark):
    rows = [(1, 5, 6, 100.0, 25.0, 25.0, 0), (2, 5, 6, 101.0, 25.0, 25.0, 0)]
    return create_dataframe(spark, SCHEMAS["stored_beliefs"], rows)


def make_observation(obs_id, cost, days_late=0):
    ts = HOUR + timedelta(minutes=30)
    return obs_id, 1, 7, 1, cost, ts, ts + timedelta(days=days_late)


def run_batch_without_commit(job):
    """Run a micro-batch that writes its output, then fails before Spark commits it."""

    def process_then_fail(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        replace(job, handle=process_then_fail).catch_up()


def test_beliefs_count_retried_batch_and_late_duplicate_once(
    landing, beliefs, tmp_path
):
    observations = landing("observations")
    job = track_beliefs(observations.stream, beliefs, str(tmp_path))
    observations.deliver(make_observation(1, 90.0))
    run_batch_without_commit(job)
    observations.deliver(make_observation(1, 90.0), make_observation(2, 110.0))
    job.catch_up()
    assert_same_rows(
        job.result().select("mean", "variance", "n_obs"), [(100.0, 25 / 3, 2)]
    )


def test_deduplicates_before_shuffle_and_runs_batches_with_aqe(landing, tmp_path):
    observations, plans = landing("observations"), []

    def capture_plan(batch_df, _):
        plans.append(physical_plan(batch_df.distinct()))

    job = StreamJob(
        deduplicate_by_id(observations.stream, "obs_id"),
        str(tmp_path),
        capture_plan,
        result=list,
    )
    observations.deliver(*[make_observation(1, 90.0)] * 5000)
    query = job.start(availableNow=True)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated == 1
        and state.customMetrics["numDroppedDuplicateRows"] < 10
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_ingest_writes_retried_batch_exactly_once(landing, beliefs, tmp_path):
    observations = landing("observations")
    job = ingest(observations.stream, beliefs, str(tmp_path))
    observations.deliver(make_observation(1, -3.0), make_observation(2, None))
    run_batch_without_commit(job)
    job.catch_up()
    ingested_df = job.result().select("obs_id", "observed_cost", "cost", "status")
    assert_same_rows(
        ingested_df, [(1, -3.0, 0.0, "accepted"), (2, None, None, "bad_cost")]
    )
    assert list(tmp_path.glob("log/*/round_no=1/*.parquet"))


def test_drift_alert_is_raised_retracted_and_raised_again(landing, beliefs, tmp_path):
    observations = landing("observations")
    job = monitor_drift(observations.stream, beliefs, str(tmp_path))
    steps = [(140.0, [(1, 140.0)]), (60.0, []), (10.0, [(3, 70.0)])]
    for obs_id, (cost, expected_alerts) in enumerate(steps):
        observations.deliver(make_observation(obs_id, cost))
        job.catch_up()
        assert_same_rows(job.result().select("n_obs", "observed_mean"), expected_alerts)


def test_late_row_updates_hourly_window_regardless_of_session_timezone(
    spark, landing, configure, tmp_path
):
    configure({"spark.sql.session.timeZone": "Europe/Stockholm"})
    observations = landing("observations")
    segments_df = create_dataframe(
        spark, "segment_id long, from_id long, mean_consumption double", [(1, 5, 8.0)]
    )
    job = monitor_hourly_consumption(
        observations.stream,
        segments_df,
        create_dataframe(spark, SCHEMAS["junctions"], []),
        str(tmp_path),
    )
    observations.deliver(make_observation(1, 10.0))
    run_batch_without_commit(job)
    observations.deliver(make_observation(2, 20.0, days_late=400))
    job.catch_up()
    assert_same_rows(job.result(), [(HOUR, -1, 2, 30.0, 16.0, 1)])


def test_observations_are_joined_with_late_arriving_trip(landing, tmp_path):
    trips = landing("trips")
    observations = landing("observations")
    job = track_trip_costs(trips.stream, observations.stream, str(tmp_path))
    observations.deliver(make_observation(1, 10.0))
    job.catch_up()
    assert job.result().isEmpty()
    trips.deliver((7, " UCB", 1, 5, 6, None))
    job.catch_up()
    assert_same_rows(job.result().drop("last_ts"), [(7, "ucb", 1, 10.0)])


def test_online_learning_avoids_segment_with_high_observed_cost(
    landing, beliefs, tmp_path
):
    requests = landing("route_requests")
    observations = landing("observations")
    job = learn_online(
        requests.stream, observations.stream, beliefs, Policy("greedy"), str(tmp_path)
    )
    requests.deliver((1, 5, 6, None))
    observations.deliver(make_observation(1, 200.0))
    run_batch_without_commit(job)
    requests.deliver((1, 5, 6, None), (2, 5, 6, None))
    job.catch_up()
    assert_same_rows(
        job.result().select("request_id", "expected_cost"), [(1, 100.0), (2, 101.0)]
    )


def test_evidence_is_compacted_when_rounds_observe_most_segments(
    spark, landing, beliefs, tmp_path
):
    requests = landing("route_requests")
    observations = landing("observations")
    job = learn_online(
        requests.stream, observations.stream, beliefs, Policy("greedy"), str(tmp_path)
    )
    observations.deliver(make_observation(1, 200.0))
    job.catch_up()
    observations.deliver(make_observation(2, 50.0))
    run_batch_without_commit(job)
    job.catch_up()
    evidence_df = spark.read.parquet(f"{tmp_path}/evidence")
    assert_same_rows(evidence_df.select("segment_id", "n", "total"), [(1, 2, 250.0)])
