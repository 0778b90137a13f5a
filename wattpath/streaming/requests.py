"""Streaming jobs that serve route requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.functions.gaussian import can_route
from wattpath.functions.numeric import floored, is_finite
from wattpath.operators.beliefs import update_beliefs
from wattpath.operators.blocks import split_into_blocks
from wattpath.operators.observations import clean_observations
from wattpath.operators.places import with_locality_keys
from wattpath.operators.policies import Policy
from wattpath.operators.routing import (
    PAIR_KEYS,
    join_routes_to_requests,
    deduplicate_requests,
)
from wattpath.operators.search import shortest_routes
from wattpath.sources.versioned import VersionedTable
from wattpath.streaming.job import (
    StreamJob,
    upsert_running_aggregates,
    format_batch_tag,
)

# Every round reads the full evidence table, so a batch that observes more than this fraction of
# the edges rewrites the table to avoid merge-on-read costs.
MAX_UPSERT_FRACTION = 1 / 8

_REQUEST_COLUMNS = ["request_id", *PAIR_KEYS]


def serve_route_requests(
    requests_df: DataFrame, beliefs_df: DataFrame, output_dir: str
) -> StreamJob:
    """Append the lowest expected-cost route for each unique request to ``<output_dir>/answers``."""
    answers_table = VersionedTable(requests_df.sparkSession, f"{output_dir}/answers")
    network = split_into_blocks(
        with_locality_keys(beliefs_df.filter(is_finite("mean"))), ["mean"]
    )
    weighted_network = network.weighted(believed=floored("mean"))

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = join_routes_to_requests(
            batch_df, shortest_routes(weighted_network, batch_df)
        )
        answers_df = routed_df.selectExpr(
            *_REQUEST_COLUMNS, "reachable", "path", "cost AS expected_cost"
        )
        answers_table.add(answers_df, format_batch_tag(batch_id))

    return StreamJob(
        deduplicate_requests(requests_df), output_dir, route_batch, answers_table.read
    )


def learn_online(
    requests_df: DataFrame,
    observations_df: DataFrame,
    priors_df: DataFrame,
    policy: Policy,
    output_dir: str,
) -> StreamJob:
    """Route requests using ``policy`` while updating beliefs from incoming observations.

    Each micro-batch is one round of the policy. Its requests are routed first, using evidence from
    earlier batches, and appended to ``<output_dir>/answers``. Its observations are then merged into
    ``<output_dir>/evidence``, which stores a count and a sum per segment. This order ensures that
    the answers of a retried batch never depend on its own observations.
    """
    spark = requests_df.sparkSession
    answers_table = VersionedTable(spark, f"{output_dir}/answers")
    evidence_table = VersionedTable(
        spark, f"{output_dir}/evidence", keys=["segment_id"]
    )
    network = split_into_blocks(
        with_locality_keys(priors_df.filter(can_route()))
    ).copied([policy.kind])

    def route_and_update_evidence(batch_df: DataFrame, batch_id: int) -> None:
        round_no = batch_id + 1
        beliefs_df = network.edges
        if evidence_table.tags():
            beliefs_df = update_beliefs(beliefs_df, evidence_table.read())
        weighted_network = network.with_edges(
            beliefs_df.withColumn("weight", policy.weight(round_no))
        )
        batch_requests_df = batch_df.filter("request_id IS NOT NULL").select(
            _REQUEST_COLUMNS
        )
        routed_df = join_routes_to_requests(
            batch_requests_df,
            shortest_routes(weighted_network, batch_requests_df, carry=["mean"]),
        )
        answers_df = routed_df.selectExpr(
            *_REQUEST_COLUMNS,
            f"{round_no} AS round_no",
            "reachable",
            "path",
            "cost AS planned_cost",
            "mean AS expected_cost",
        )
        answers_table.add(answers_df, format_batch_tag(batch_id))

        batch_observations_df = batch_df.filter("obs_id IS NOT NULL")
        upsert_running_aggregates(
            evidence_table,
            batch_observations_df.selectExpr(
                "segment_id", "1L AS n", "observed_cost AS total"
            ),
            [F.sum(name).alias(name) for name in ("n", "total")],
            batch_id,
            max_upserts=MAX_UPSERT_FRACTION * network.n_edges,
        )

    cleaned_df = clean_observations(
        observations_df.dropna(subset="segment_id"), "segment_id"
    )
    events_df = deduplicate_requests(requests_df).unionByName(
        cleaned_df, allowMissingColumns=True
    )
    return StreamJob(
        events_df, output_dir, route_and_update_evidence, answers_table.read
    )
