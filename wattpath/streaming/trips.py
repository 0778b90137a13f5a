"""Streaming jobs that process trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.operators.blocks import split_into_blocks
from wattpath.operators.observations import clean_observations
from wattpath.operators.routing import PAIR_KEYS
from wattpath.operators.search import pair_costs
from wattpath.operators.trips import (
    normalize_trip_policies,
    summarize_paths,
    with_actual_costs,
    with_regret,
)
from wattpath.sources.versioned import VersionedTable
from wattpath.streaming.job import (
    StreamJob,
    upsert_running_aggregates,
    format_batch_tag,
    create_upsert_job,
)
from wattpath.workspace import stage


def track_trip_costs(
    trips_df: DataFrame, observations_df: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert each trip's total observed energy into ``<output_dir>/trip_costs``.

    A trip and its observations may arrive in any order. The streams are unioned and aggregated
    instead of joined, which keeps state at one row per trip regardless of how many observations
    it has or how late the trip record arrives.
    """
    cleaned_df = clean_observations(
        observations_df.dropna(subset="trip_id"), "trip_id", "ts"
    )
    trip_policies_df = normalize_trip_policies(trips_df).select("trip_id", "policy")
    totals_df = (
        cleaned_df.unionByName(trip_policies_df, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(
            F.max("policy").alias("policy"),
            F.count("obs_id").alias("n_obs"),
            F.sum("observed_cost").alias("observed_total"),
            F.max("ts").alias("last_ts"),
        )
    )
    return create_upsert_job(
        totals_df.filter("policy IS NOT NULL"), output_dir, "trip_costs", ["trip_id"]
    )


def score_policies(
    trips_df: DataFrame, trip_points_df: DataFrame, edges_df: DataFrame, output_dir: str
) -> StreamJob:
    """Aggregate trip counts and regret by policy into ``<output_dir>/scoreboard``.

    The optimal cost of each source-target pair is computed once, on its first scored trip, and
    cached in ``<output_dir>/best_costs``. The job fails if a source can reach a negative cycle.

    Args:
        edges_df: edges with a ``true_cost`` column.
    """
    spark = trips_df.sparkSession
    scoreboard_table = VersionedTable(
        spark, f"{output_dir}/scoreboard", keys=["policy"]
    )
    best_costs_table = VersionedTable(spark, f"{output_dir}/best_costs")
    network = split_into_blocks(edges_df, ["true_cost"])
    true_cost_network = network.weighted(truth=F.col("true_cost"))
    path_summaries_df = stage(
        summarize_paths(trip_points_df, network.edges, F.col("true_cost"))
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_trips", "n_scored", "total_regret")
    ]

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        trip_costs_df = stage(with_actual_costs(batch_df, path_summaries_df))
        pairs_df = trip_costs_df.filter("scored").select(PAIR_KEYS).distinct()
        if best_costs_table.tags():
            pairs_df = pairs_df.join(best_costs_table.read(), PAIR_KEYS, "left_anti")
        best_costs_table.add(
            pair_costs(true_cost_network, pairs_df).select(*PAIR_KEYS, "cost"),
            format_batch_tag(batch_id),
        )
        scores_df = with_regret(trip_costs_df, best_costs_table.read()).selectExpr(
            "policy",
            "1L AS n_trips",
            "bigint(scored) AS n_scored",
            "regret AS total_regret",
            "regret AS max_regret",
        )
        upsert_running_aggregates(
            scoreboard_table,
            scores_df,
            [*sum_exprs, F.max("max_regret").alias("max_regret")],
            batch_id,
        )

    return StreamJob(
        normalize_trip_policies(trips_df),
        output_dir,
        score_batch,
        scoreboard_table.read,
    )
