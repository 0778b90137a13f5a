"""Recurring maintenance jobs for the belief, summary and trip tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.operators import trips as trip_ops
from wattpath.operators.beliefs import reconcile_beliefs, get_belief_upserts
from wattpath.operators.observations import THETA_BITS, round_sketches, round_totals
from wattpath.sources.versioned import VersionedTable
from wattpath.workspace import measured, stage

log = logging.getLogger(__name__)


def merge_rounds(
    beliefs: VersionedTable, observations: DataFrame, priors: DataFrame
) -> list[int]:
    """Merge each round of observations into a belief table keyed by ``segment_id``.

    Each round is merged atomically and at most once, and only changed rows are written. An
    observed segment without a belief is initialized from its row in ``priors``.

    Returns:
        The round numbers merged by this call.
    """
    totals, metrics = measured(
        lambda df: stage(df, partition_by=["round_no"]),
        round_totals(observations),
        F.collect_set("round_no").alias("rounds"),
    )
    merged_rounds = []
    for round_no in sorted(metrics.get("rounds", [])):
        current_totals = totals.filter(F.col("round_no") == round_no)
        if beliefs.add(
            get_belief_upserts(beliefs.read(), priors, current_totals),
            f"round-{round_no}",
        ):
            merged_rounds.append(round_no)
        else:
            (n_skipped,) = current_totals.agg(F.sum("n")).first()
            log.warning(
                "round %d is already merged; skipped %d observations",
                round_no,
                n_skipped,
            )
    return merged_rounds


def reconcile(priors: DataFrame, stored_beliefs: DataFrame, folder: str) -> DataFrame:
    """Reconcile stored beliefs with the current network and overwrite ``<folder>/beliefs``.

    Stored beliefs with status ``reset`` or ``dropped`` are first written to ``<folder>/archive``.
    """
    spark = priors.sparkSession
    reconciled = stage(reconcile_beliefs(priors, stored_beliefs))
    with_status = stored_beliefs.join(
        reconciled.select("segment_id", "status"), "segment_id", "left"
    )
    archive = VersionedTable(spark, f"{folder}/archive", keys=["segment_id"])
    archive.add(with_status.fillna("dropped", "status").filter("status <> 'kept'"))
    beliefs = VersionedTable(spark, f"{folder}/beliefs")
    beliefs.replace(reconciled)
    return beliefs.read()


def summarise_rounds(observations: DataFrame, path: str) -> DataFrame:
    """Append sketches of new observations to the table at ``path`` without rereading older ones.

    Tolerates late-arriving and duplicate rows.

    Returns:
        One ``sketch`` per ``round_no``, covering all observations added so far.
    """
    table = VersionedTable(observations.sparkSession, path, partition_by=["round_no"])
    table.add(round_sketches(observations))
    merged_sketch = F.theta_union_agg("sketch", THETA_BITS).alias("sketch")
    return table.read().groupBy("round_no").agg(merged_sketch)


def validate_trips(
    trips: DataFrame, trip_points: DataFrame, edges: DataFrame, quarantine_path: str
) -> DataFrame:
    """Return each trip's validation status and overwrite the quarantine table with invalid trips."""
    logged_trip_ids = trip_points.select("trip_id").distinct()
    path_summaries = logged_trip_ids.join(
        trip_ops.summarize_paths(trip_points, edges), "trip_id", "left"
    )
    trip_statuses = stage(trip_ops.validate_trips(trips, path_summaries))
    quarantine = VersionedTable(
        trips.sparkSession, quarantine_path, partition_by=["status"]
    )
    quarantine.replace(
        trip_statuses.filter("status <> 'valid'").join(trips, "trip_id", "left")
    )
    return trip_statuses
