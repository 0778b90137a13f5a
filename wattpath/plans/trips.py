"""Queries over the routes, observations and costs of logged trips."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.functions.gaussian import can_route
from wattpath.jobs.upkeep import validate_trips
from wattpath.operators import trips as trip_ops
from wattpath.operators.blocks import split_into_blocks
from wattpath.operators.graph import graph_vertices
from wattpath.operators.observations import observation_totals, clean_observations
from wattpath.operators.search import pair_costs
from wattpath.operators.segments import costed, linked, with_true_costs
from wattpath.sources.route_store import RouteStore
from wattpath.sources.tables import read_tables
from wattpath.workspace import generate_unique_path, stage


def tag_route_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each vertex with an on-route flag, its trip count and its earliest path position."""
    roads, points = read_tables(spark, data_dir, "road_segments", "trip_points")
    return trip_ops.tag_route_vertices(
        graph_vertices(linked(roads)).select("id"), points
    )


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges each trip updates: all with both endpoints on its path, traversed or not."""
    roads, points = read_tables(spark, data_dir, "road_segments", "trip_points")
    return trip_ops.route_edges(linked(roads), points)


def route_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that the learner receives as feedback from each round's trips."""
    roads, trips, points, observations = read_tables(
        spark, data_dir, "road_segments", "trips", "trip_points", "observations"
    )
    join_keys = ["segment_id", "round_no"]
    revealed_segments = trip_ops.revealed_segments(linked(roads), trips, points)
    matched = clean_observations(observations, *join_keys).join(
        revealed_segments, join_keys
    )
    return matched.select("obs_id", *join_keys, "observed_cost", "n_trips")


def validate_trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trip is a connected path from source to target; quarantine invalid trips."""
    roads, trips, points = read_tables(
        spark, data_dir, "road_segments", "trips", "trip_points"
    )
    return validate_trips(
        trips, points, linked(roads), generate_unique_path(spark, "trip-quarantine")
    )


def route_cost_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's expected cost and its standard deviation under the stored beliefs."""
    points, beliefs = read_tables(spark, data_dir, "trip_points", "stored_beliefs")
    return trip_ops.cost_uncertainty(points, beliefs.filter(can_route()))


def route_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid trip's regret: its true cost minus that of the optimal route."""
    trips = _load_trips_with_regret(spark, data_dir)
    return trips.select("trip_id", "scored", "actual_cost", "best_cost", "regret")


def regret_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's per-round, cumulative and mean per-trip regret from logged trips."""
    return trip_ops.regret_curve(
        trip_ops.normalize_trip_policies(_load_trips_with_regret(spark, data_dir))
    )


def policy_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct paths and new links that each policy explores per round."""
    return trip_ops.exploration_stats(
        *read_tables(spark, data_dir, "trips", "trip_points")
    )


def write_route_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each trip's path and observed cost as Parquet and as CSV, and read both back."""
    trips, points, observations = read_tables(
        spark, data_dir, "trips", "trip_points", "observations"
    )
    records = stage(
        trip_ops.normalize_trip_policies(trips)
        .join(trip_ops.trip_paths(points), "trip_id", "left")
        .join(observation_totals(observations, "trip_id"), "trip_id", "left")
        .selectExpr(
            "trip_id",
            "policy",
            "round_no",
            "path",
            "nvl(n, 0) AS n_obs",
            "total AS observed_cost",
        )
    )
    output_dir = generate_unique_path(spark, "routes")
    results = []
    for file_format in ("parquet", "csv"):
        store = RouteStore(spark, f"{output_dir}/{file_format}", file_format)
        store.write(records)
        results.append(store.read().select(F.lit(file_format).alias("format"), "*"))
    return reduce(DataFrame.unionByName, results)


def _load_trips_with_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    roads, true_costs, trips, points = read_tables(
        spark, data_dir, "road_segments", "true_costs", "trips", "trip_points"
    )
    network = split_into_blocks(
        with_true_costs(costed(roads), true_costs), ["true_cost"]
    )
    true_cost = F.col("true_cost")
    path_summaries = trip_ops.summarize_paths(points, network.edges, true_cost)
    trips_with_costs = stage(trip_ops.with_actual_costs(trips, path_summaries))
    best_costs = pair_costs(
        network.weighted(truth=true_cost), trips_with_costs.filter("scored")
    )
    return trip_ops.with_regret(trips_with_costs, best_costs)
