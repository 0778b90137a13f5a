"""Clean, deduplicate and aggregate the log of observed costs."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpath.functions.numeric import floored, is_finite
from wattpath.skew import deduplicate_by_id

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch with n counters has an error of at most COUNTER_ERROR * total_rows / n.
COUNTER_ERROR = 3.5
# Number of tasks that partially merge sketches before the final single-task merge.
MERGE_TASKS = 64
# Theta sketches keep the 2^14 smallest hashes: a standard error of 0.8%, regardless of row order.
THETA_BITS = 14


def clean_observations(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return finite costs floored at zero, deduplicated by ``obs_id``, with ``extra_cols``."""
    valid = observations.filter(is_finite("observed_cost")).select(
        "obs_id", *extra_cols, floored("observed_cost").alias("observed_cost")
    )
    return deduplicate_by_id(valid, "obs_id")


def observation_totals(observations: DataFrame, *keys: str) -> DataFrame:
    """Count (``n``) and sum (``total``) the valid observations per non-null key."""
    return (
        clean_observations(observations.dropna(subset=keys), *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.sum("observed_cost").alias("total"))
    )


def round_totals(observations: DataFrame) -> DataFrame:
    """Compute :func:`observation_totals` per ``segment_id`` and positive ``round_no``."""
    return observation_totals(
        observations.filter("round_no >= 1"), "segment_id", "round_no"
    )


def mean_observed_costs(observations: DataFrame) -> DataFrame:
    """Compute the ``observed_mean`` of finite costs per ``segment_id``, without flooring them."""
    valid = observations.filter(
        is_finite("observed_cost") & F.col("segment_id").isNotNull()
    )
    deduped = deduplicate_by_id(
        valid.select("obs_id", "segment_id", "observed_cost"), "obs_id"
    )
    return deduped.groupBy("segment_id").agg(
        F.avg("observed_cost").alias("observed_mean")
    )


def logged_rounds(observations: DataFrame) -> DataFrame:
    """Return each distinct positive ``round_no``, including rounds with no valid rows."""
    return observations.filter("round_no >= 1").select("round_no").distinct()


def last_round(observations: DataFrame) -> int:
    """Return the maximum ``round_no`` in the log, or 0 if none is positive."""
    return max(0, observations.agg(F.max("round_no")).first()[0] or 0)


def assign_rounds_by_arrival(observations: DataFrame, n_rounds: int) -> DataFrame:
    """Reassign ``round_no`` by bucketing ``received_at`` into equal-width intervals."""
    micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at)"
    )
    time_range = observations.selectExpr(
        f"nvl(min({micros}), 0)", f"nvl(max({micros}), 0)"
    )
    start, end = time_range.first()
    round_no = f"int(1 + {n_rounds}BD * ({micros} - ({start})) DIV {end - start + 1}BD)"
    return observations.withColumn("round_no", F.expr(round_no))


def coverage(
    observations: DataFrame, region_segments: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count the observed segments per region and logged round, with a cumulative distinct count.

    Args:
        region_segments: ``region_name`` and ``segment_id`` of each region's segments.
    """
    first_round = F.min("round_no").over(Window.partitionBy("segment_id"))
    totals = round_totals(observations).withColumn(
        "is_new", F.col("round_no") == first_round
    )
    observed = (
        totals.join(region_segments, "segment_id")
        .groupBy("region_name", "round_no")
        .agg(
            F.sum("n").alias("n_obs"),
            F.count("*").alias("n_observed"),
            F.count_if("is_new").alias("n_new"),
        )
    )
    region_sizes = region_segments.groupBy("region_name").agg(
        F.count("*").alias("n_segments")
    )
    region_rounds = (
        regions.join(region_sizes, "region_name", "left")
        .withColumn(
            "rounds",
            logged_rounds(observations).agg(F.collect_list("round_no")).scalar(),
        )
        .select("region_name", F.explode("rounds").alias("round_no"), "n_segments")
    )
    cumulative_window = Window.partitionBy("region_name").orderBy("round_no")
    return (
        region_rounds.join(observed, ["region_name", "round_no"], "left")
        .fillna(0)
        .withColumn("n_observed_so_far", F.sum("n_new").over(cumulative_window))
        .drop("n_new")
    )


def cost_quantiles(
    observations: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_obs`` and the named approximate quantiles per segment, in bounded memory."""
    estimates = F.percentile_approx(
        "observed_cost", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        clean_observations(observations.dropna(subset="segment_id"), "segment_id")
        .groupBy("segment_id")
        .agg(F.count("*").alias("n_obs"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )


def heavy_hitter_segments(
    observations: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find segments with at least ``min_share`` of the raw log rows.

    Runs in one pass and shuffles only sketches. Every qualifying segment is reported, and none
    below half the threshold. ``approx_rows`` is within a quarter of ``min_share * total_rows`` of
    the segment's true row count.
    """
    n_counters = math.ceil(COUNTER_ERROR / (min_share / 4))
    partial_sketches = (
        observations.dropna(subset="segment_id")
        .withColumn("merge_task", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            F.expr(f"approx_top_k_accumulate(segment_id, {n_counters}) AS sketch"),
            F.count("*").alias("n_rows"),
        )
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n_rows").alias("total_rows"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {n_counters})) AS (segment_id, approx_rows)",
        "total_rows",
    )
    return candidates.filter(
        F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows")
    )


def round_sketches(observations: DataFrame) -> DataFrame:
    """Build a mergeable ``sketch`` of the segments with a finite cost per positive ``round_no``."""
    valid = observations.filter(
        is_finite("observed_cost") & F.col("segment_id").isNotNull()
    )
    return (
        valid.filter("round_no >= 1")
        .groupBy("round_no")
        .agg(F.theta_sketch_agg("segment_id", THETA_BITS).alias("sketch"))
    )


def estimate_observed_segments(sketches: DataFrame) -> DataFrame:
    """Estimate per-round and cumulative distinct segment counts from one sketch row per round."""
    # An unpartitioned window is safe here because there is only one row per round.
    cumulative_sketch = F.theta_union_agg("sketch", THETA_BITS).over(
        Window.orderBy("round_no")
    )
    return sketches.select(
        "round_no",
        F.theta_sketch_estimate("sketch").alias("approx_segments"),
        F.theta_sketch_estimate(cumulative_sketch).alias("approx_segments_so_far"),
    )
