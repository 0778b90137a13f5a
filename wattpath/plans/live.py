"""Backfill the streaming jobs from the stored logs and return their final results.

The logs are replayed in several batches, and each job stops and resumes between batches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wattpath.operators.clustering import coordinate_features, fit_kmeans
from wattpath.operators.policies import Policy
from wattpath.operators.regions import find_region
from wattpath.operators.segments import costed, filter_bbox, with_true_costs
from wattpath.plans.layouts import KMEANS_PARTS
from wattpath.sources.tables import ENDPOINT_ID_COLUMNS, read_table, read_tables
from wattpath.streaming.feeds import create_log_feed, replay_feeds
from wattpath.streaming.observations import (
    ingest,
    monitor_hourly_consumption,
    track_beliefs,
    monitor_drift,
)
from wattpath.streaming.requests import serve_route_requests, learn_online
from wattpath.streaming.segments import assign_segments_to_clusters
from wattpath.streaming.trips import score_policies, track_trip_costs
from wattpath.workspace import generate_unique_path

ROUND_INTERVAL = timedelta(hours=12)


def stream_beliefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beliefs updated by the observation stream."""
    feed = create_log_feed(spark, data_dir, "observations")
    priors = read_table(spark, data_dir, "stored_beliefs")
    job = track_beliefs(feed.stream, priors, generate_unique_path(spark, "beliefs"))
    return replay_feeds(job, feed).select("segment_id", "mean", "variance", "n_obs")


def stream_observation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming observations, then accept each or quarantine it with a reason."""
    feed = create_log_feed(spark, data_dir, "observations")
    roads = read_table(spark, data_dir, "road_segments")
    job = ingest(feed.stream, roads, generate_unique_path(spark, "ingest"))
    return replay_feeds(job, feed).select(
        "obs_id", "segment_id", "round_no", "cost", "status"
    )


def stream_hourly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed and assumed consumption by hour and district, including late data."""
    feed = create_log_feed(spark, data_dir, "observations")
    roads, junctions = read_tables(spark, data_dir, "road_segments", "junctions")
    return replay_feeds(
        monitor_hourly_consumption(
            feed.stream, roads, junctions, generate_unique_path(spark, "hours")
        ),
        feed,
    )


def stream_cost_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect segments whose mean observed cost in a round has drifted from the stored belief."""
    feed = create_log_feed(spark, data_dir, "observations")
    beliefs = read_table(spark, data_dir, "stored_beliefs")
    return replay_feeds(
        monitor_drift(feed.stream, beliefs, generate_unique_path(spark, "drift")), feed
    )


def stream_trip_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measured energy per trip by joining the trip and observation streams."""
    trips, observations = (
        create_log_feed(spark, data_dir, name) for name in ("trips", "observations")
    )
    job = track_trip_costs(
        trips.stream, observations.stream, generate_unique_path(spark, "trip-costs")
    )
    return replay_feeds(job, trips, observations)


def stream_policy_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate regret per policy as completed trips arrive."""
    feed = create_log_feed(spark, data_dir, "trips")
    points, roads, true_costs = read_tables(
        spark, data_dir, "trip_points", "road_segments", "true_costs"
    )
    edges = with_true_costs(costed(roads), true_costs)
    return replay_feeds(
        score_policies(
            feed.stream, points, edges, generate_unique_path(spark, "scoreboard")
        ),
        feed,
    )


def stream_route_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lowest-cost route per incoming request, based on the stored beliefs."""
    feed = create_log_feed(spark, data_dir, "route_requests")
    beliefs = read_table(spark, data_dir, "stored_beliefs")
    job = serve_route_requests(
        feed.stream, beliefs, generate_unique_path(spark, "answers")
    )
    return replay_feeds(job, feed).select(
        "request_id", "reachable", "path", "expected_cost"
    )


def stream_segment_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incoming metro segments with a saved k-means model fitted on existing segments."""
    roads, regions = read_tables(spark, data_dir, "road_segments", "map_regions")
    bbox = find_region(regions, "metro").box
    work_dir = generate_unique_path(spark, "layout")
    fit_kmeans(coordinate_features(filter_bbox(roads, bbox)), KMEANS_PARTS).save(
        f"{work_dir}/model"
    )
    feed = create_log_feed(spark, data_dir, "segment_lines")
    clustered = replay_feeds(
        assign_segments_to_clusters(feed.stream, f"{work_dir}/model", bbox, work_dir),
        feed,
    )
    return clustered.select(
        "line_id", *ENDPOINT_ID_COLUMNS, "features", "cluster", "centre"
    )


def online_route_learning(
    spark: SparkSession, data_dir: str, interval: timedelta = ROUND_INTERVAL
) -> DataFrame:
    """Route incoming requests by Thompson sampling while the observation stream updates beliefs.

    Each ``interval`` with requests is one round and uses all observations that arrived before it.
    """
    requests = create_log_feed(spark, data_dir, "route_requests")
    observations = create_log_feed(spark, data_dir, "observations")
    priors = read_table(spark, data_dir, "stored_beliefs")
    policy = Policy("thompson")
    work_dir = generate_unique_path(spark, "online")
    job = learn_online(requests.stream, observations.stream, priors, policy, work_dir)
    return replay_feeds(job, requests, observations, interval=interval)
