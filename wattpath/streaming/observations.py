"""Streaming jobs that process cost observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.functions.numeric import floored, is_finite
from wattpath.operators.beliefs import (
    OUTLIER_Z_THRESHOLD,
    get_changed_beliefs,
    drift_scores,
)
from wattpath.operators.graph import with_district
from wattpath.operators.observations import observation_totals, clean_observations
from wattpath.skew import deduplicate_by_id
from wattpath.sources.versioned import VersionedTable
from wattpath.streaming.job import (
    StreamJob,
    upsert_running_aggregates,
    format_batch_tag,
    create_upsert_job,
)


def track_beliefs(
    observations_df: DataFrame, priors_df: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert beliefs that observations have changed from their priors into ``<output_dir>/beliefs``.

    The update uses only a count and a sum per segment, so it is independent of arrival order.
    """
    posteriors_df = get_changed_beliefs(
        priors_df, observation_totals(observations_df, "segment_id")
    )
    return create_upsert_job(posteriors_df, output_dir, "beliefs", ["segment_id"])


def monitor_drift(
    observations_df: DataFrame,
    beliefs_df: DataFrame,
    output_dir: str,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
) -> StreamJob:
    """Alert on segments whose mean cost in a round drifts from the belief.

    An alert is active while the absolute z-score exceeds ``z_threshold``. If later observations
    resolve it, it stays in ``<output_dir>/alerts`` with ``active`` set to false so that consumers
    see the change. The job's result contains only active alerts.
    """
    keys = ["segment_id", "round_no"]
    alerts_table = VersionedTable(
        observations_df.sparkSession, f"{output_dir}/alerts", keys=keys
    )

    def read_active_alerts() -> DataFrame:
        return alerts_table.read().filter("active").drop("active")

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.filter("active")
        if alerts_table.tags():
            resolved_df = batch_df.filter("NOT active").join(
                read_active_alerts(), keys, "left_semi"
            )
            updates_df = updates_df.unionByName(resolved_df)
        alerts_table.add(updates_df, format_batch_tag(batch_id))

    scores_df = drift_scores(beliefs_df, observations_df).withColumn(
        "active", F.abs("score") > z_threshold
    )
    return StreamJob(
        scores_df, output_dir, upsert_alerts, read_active_alerts, output_mode="update"
    )


def ingest(
    observations_df: DataFrame, segments_df: DataFrame, output_dir: str
) -> StreamJob:
    """Deduplicate and validate observations, quarantining the invalid ones.

    Accepted rows go to ``<output_dir>/log``, partitioned by round, and the rest go to
    ``<output_dir>/quarantine``. All rows keep their raw values and get a ``status``; accepted rows
    also get a floored ``cost``.
    """
    spark = observations_df.sparkSession
    log_table = VersionedTable(spark, f"{output_dir}/log", partition_by=["round_no"])
    quarantine_table = VersionedTable(spark, f"{output_dir}/quarantine")
    known_segments_df = segments_df.select("segment_id", F.lit(True).alias("known"))
    status = (
        F.when(F.isnull("known"), "unknown_segment")
        .when(F.isnull("round_no") | (F.col("round_no") < 1), "bad_round")
        .when(~is_finite("observed_cost"), "bad_cost")
        .otherwise("accepted")
    )
    is_accepted = F.col("status") == "accepted"

    def validate_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Join per micro-batch, because a streaming join cannot split skewed segment partitions.
        validated_df = (
            batch_df.join(known_segments_df, "segment_id", "left")
            .withColumn("status", status)
            .drop("known")
        )
        output_df = validated_df.withColumn(
            "cost", F.when(is_accepted, floored("observed_cost"))
        )
        log_table.add(output_df.filter(is_accepted), format_batch_tag(batch_id))
        quarantine_table.add(output_df.filter(~is_accepted), format_batch_tag(batch_id))

    deduplicated_df = deduplicate_by_id(observations_df, "obs_id")
    return StreamJob(
        deduplicated_df,
        output_dir,
        validate_and_write_batch,
        lambda: log_table.read().unionByName(quarantine_table.read()),
    )


def monitor_hourly_consumption(
    observations_df: DataFrame,
    segments_df: DataFrame,
    junctions_df: DataFrame,
    output_dir: str,
) -> StreamJob:
    """Aggregate observed and assumed consumption by hour and district into ``<output_dir>/hours``.

    Late observations update their event-time hour; ``n_late`` counts those received after it ended.
    """
    keys = ["hour_start", "district"]
    sum_cols = ["n_obs", "observed_total", "assumed_total", "n_late"]
    hourly_table = VersionedTable(
        observations_df.sparkSession, f"{output_dir}/hours", keys=keys
    )
    segment_lookup_df = with_district(
        segments_df.filter(is_finite("mean_consumption")), junctions_df
    ).select(
        "segment_id", "district", floored("mean_consumption").alias("assumed_total")
    )
    # Avoid date_trunc, which would apply the session time zone to these timestamp_ntz values.
    hour_start = F.expr(
        "cast(date(ts) AS timestamp_ntz) + make_dt_interval(0, hour(ts))"
    )

    def upsert_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            batch_df.join(segment_lookup_df, "segment_id")
            .withColumn("hour_start", hour_start)
            .selectExpr(
                *keys,
                "1L AS n_obs",
                "observed_cost AS observed_total",
                "assumed_total",
                "bigint(received_at >= hour_start + INTERVAL 1 HOUR) AS n_late",
            )
        )
        upsert_running_aggregates(
            hourly_table,
            increments_df,
            [F.sum(name).alias(name) for name in sum_cols],
            batch_id,
        )

    non_null_df = observations_df.dropna(subset=["segment_id", "ts"])
    cleaned_df = clean_observations(non_null_df, "segment_id", "ts", "received_at")
    return StreamJob(cleaned_df, output_dir, upsert_hourly_totals, hourly_table.read)
