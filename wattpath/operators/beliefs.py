"""Gaussian beliefs about each segment's cost, with Bayesian updates from observations.

A belief has a ``mean`` and ``variance``, the ``noise_variance`` of a single observation, and the
number ``n_obs`` of observations applied so far.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpath.functions.gaussian import can_learn, can_route, posterior
from wattpath.functions.numeric import floored, is_finite, is_non_negative
from wattpath.operators.observations import (
    logged_rounds,
    round_totals,
    clean_observations,
)
from wattpath.operators.policies import Policy
from wattpath.operators.segments import costed
from wattpath.skew import assign_range_chunks, compute_chunked_windows
from wattpath.sources.tables import ENDPOINT_ID_COLUMNS

# Standard deviation of the prior and of a single observation, as a fraction of the assumed cost.
DEFAULT_RELATIVE_STDDEV = 0.05
# Absolute z-scores above this threshold are outliers.
OUTLIER_Z_THRESHOLD = 3.0
# Half-width of a 95% interval, in standard deviations.
INTERVAL_Z_SCORE = 1.96

STATE_COLUMNS = ("mean", "variance", "noise_variance", "n_obs")
BELIEF_COLUMNS = ("segment_id", *ENDPOINT_ID_COLUMNS, *STATE_COLUMNS)

_SCORING_COLUMNS = ("mean", "variance", "true_cost")
_MAX_ROUND_NO = 2**31 - 1


def init_beliefs(
    segments: DataFrame,
    relative_stddev: float | Column = DEFAULT_RELATIVE_STDDEV,
    cost_col: str = "mean_consumption",
) -> DataFrame:
    """Add a prior centred on the assumed cost. Unroutable segments are dropped."""
    stddev = F.col(cost_col) * relative_stddev
    return costed(segments, cost_col).withColumns(
        {
            "mean": F.col(cost_col),
            "variance": stddev * stddev,
            "noise_variance": stddev * stddev,
            "n_obs": F.lit(0).cast("long"),
        }
    )


def learn(beliefs: DataFrame, n: Column, total: Column) -> DataFrame:
    """Apply ``n`` observations that sum to ``total`` to each updatable belief."""
    n = F.when(can_learn(), n)
    return beliefs.withColumns(
        {**posterior(n, total), "n_obs": F.col("n_obs") + F.zeroifnull(n)}
    )


def update_beliefs(beliefs: DataFrame, totals: DataFrame) -> DataFrame:
    """Return all beliefs after applying ``totals`` (``segment_id``, ``n``, ``total``)."""
    joined = beliefs.join(totals, "segment_id", "left")
    return learn(joined, F.col("n"), F.col("total")).select(beliefs.columns)


def get_changed_beliefs(beliefs: DataFrame, totals: DataFrame) -> DataFrame:
    """Like :func:`update_beliefs`, but return only the updated beliefs. Supports streaming."""
    joined = totals.join(beliefs.filter(can_learn()), "segment_id")
    return learn(joined, F.col("n"), F.col("total")).select(beliefs.columns)


def get_belief_upserts(
    beliefs: DataFrame, priors: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return the belief rows to upsert after applying ``totals``. New rows start from a prior."""
    belief = F.struct(*BELIEF_COLUMNS[1:])
    matched = (
        totals.join(
            beliefs.select("segment_id", belief.alias("stored")), "segment_id", "left"
        )
        .join(priors.select("segment_id", belief.alias("prior")), "segment_id", "left")
        .withColumn("belief", F.coalesce("stored", "prior"))
        .filter("belief IS NOT NULL")
        .select(
            "segment_id", "belief.*", "n", "total", F.isnull("stored").alias("is_new")
        )
    )
    affected = matched.filter(F.col("is_new") | can_learn())
    return learn(affected, F.col("n"), F.col("total")).select(*BELIEF_COLUMNS)


def with_weight_bounds(
    beliefs: DataFrame, totals: DataFrame, policies: Iterable[Policy], rounds: range
) -> DataFrame:
    """Add ``low`` and ``high`` edge weight bounds that hold across all updates in ``rounds``.

    Updates only shrink the variance and move the mean towards the observed per-round averages.

    Args:
        totals: the observation log's ``n`` and ``total`` per ``segment_id`` and ``round_no``.
    """
    round_mean = F.col("total") / F.col("n")
    observed_range = (
        totals.filter(F.col("round_no").between(rounds[0], rounds[-1]))
        .groupBy("segment_id")
        .agg(F.min(round_mean).alias("least"), F.max(round_mean).alias("most"))
    )
    z_scores = F.concat(F.lit([0.0]), *(policy.all_z(rounds) for policy in policies))
    stddev = F.sqrt("variance")
    return (
        beliefs.join(observed_range, "segment_id", "left")
        .withColumn("shifts", z_scores)
        .select(
            *beliefs.columns,
            floored(F.least("mean", "least") - F.array_max("shifts") * stddev).alias(
                "low"
            ),
            floored(F.greatest("mean", "most") - F.array_min("shifts") * stddev).alias(
                "high"
            ),
        )
    )


def belief_history(beliefs: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each belief after every ``round_no`` that updated it with ``n_round`` observations.

    The log is pre-aggregated, so the window sees one row per round even for high-traffic segments.
    """
    running_window = Window.partitionBy("segment_id").orderBy("round_no")
    joined = round_totals(observations).join(beliefs.filter(can_learn()), "segment_id")
    running_totals = joined.withColumns(
        {
            "n_round": F.col("n"),
            "n": F.sum("n").over(running_window),
            "total": F.sum("total").over(running_window),
        }
    )
    return learn(running_totals, F.col("n"), F.col("total")).drop("n", "total")


def belief_errors(
    beliefs: DataFrame, observations: DataFrame, true_costs: DataFrame
) -> DataFrame:
    """Compute errors against the true costs before any update (round 0) and after each round.

    ``n_covered`` counts the beliefs whose 95% interval contains the true cost. Beliefs are not
    replicated per round: their errors are aggregated by validity interval. The sums never use
    subtraction, so one huge error cannot degrade the precision of later rounds.
    """
    labelled = beliefs.filter(can_learn()).join(
        true_costs.filter(is_finite("true_cost")), "segment_id"
    )
    error = F.abs(F.col("mean") - F.col("true_cost"))
    metrics = {
        "n_edges": F.lit(1),
        "absolute": error,
        "squared": error * error,
        "n_covered": (error <= INTERVAL_Z_SCORE * F.sqrt("variance")).cast("int"),
    }
    states = belief_history(labelled, observations).select(
        "segment_id", "round_no", *_SCORING_COLUMNS
    )
    states = states.union(labelled.select("segment_id", F.lit(0), *_SCORING_COLUMNS))
    next_change = F.lead("round_no").over(
        Window.partitionBy("segment_id").orderBy("round_no")
    )
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in metrics]
    interval_sums = (
        states.withColumns(
            {"last": F.coalesce(next_change - 1, F.lit(_MAX_ROUND_NO)), **metrics}
        )
        .groupBy(F.col("round_no").alias("first"), "last")
        .agg(*sum_exprs)
    )
    # For each round and each start up to it, sum the intervals that end at or after that round.
    all_rounds = F.expr("array(0) || collect_list(round_no) AS rounds")
    round_spine = logged_rounds(observations).agg(all_rounds)
    probes = round_spine.selectExpr("rounds", "explode(rounds) AS first").selectExpr(
        "first", "explode(filter(rounds, r -> r >= first)) AS last", "true AS is_probe"
    )
    interval_window = Window.partitionBy("first").orderBy(F.desc("last"))
    round_sums = (
        interval_sums.unionByName(probes, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(interval_window) for name in metrics})
        .filter("is_probe")
        .groupBy(F.col("last").alias("round_no"))
        .agg(*sum_exprs)
    )
    return round_sums.select(
        "round_no",
        "n_edges",
        F.try_divide("absolute", "n_edges").alias("mean_abs_error"),
        F.sqrt(F.try_divide("squared", "n_edges")).alias("rms_error"),
        "n_covered",
    )


def find_outlier_observations(
    beliefs: DataFrame,
    observations: DataFrame,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Return observations more than ``z_threshold`` standard deviations from their prediction.

    Each prediction is conditioned on the segment's ``n_before`` earlier observations, by ``ts``.
    """
    non_null = observations.dropna(subset=["segment_id", "ts"])
    cleaned = clean_observations(non_null, "segment_id", "ts")
    partition_cols = ["segment_id"]
    order_cols = ["ts", "obs_id"]
    running_totals = compute_chunked_windows(
        assign_range_chunks(cleaned, partition_cols, order_cols),
        partition_cols,
        order_cols,
        sum_before={"n_before": F.lit(1), "total_before": F.col("observed_cost")},
    )
    predictions = running_totals.join(
        beliefs.filter(can_learn()), "segment_id"
    ).withColumns(posterior(F.col("n_before"), F.col("total_before")))
    scored = predictions.selectExpr(
        "obs_id",
        "segment_id",
        "n_before",
        "mean AS predicted",
        "(observed_cost - mean) / sqrt(variance + noise_variance) AS score",
    )
    return scored.filter(F.abs("score") > z_threshold)


def drift_scores(beliefs: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the z-score of the observed mean against the belief, per segment and round."""
    joined = round_totals(observations).join(beliefs.filter(can_learn()), "segment_id")
    return joined.selectExpr(
        "segment_id",
        "round_no",
        "n AS n_obs",
        "total / n AS observed_mean",
        "(total / n - mean) / sqrt(variance + noise_variance / n) AS score",
    )


def reconcile_beliefs(priors: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one belief per prior: the stored one if valid with the same endpoints, else the prior.

    ``status`` is ``kept``, ``reset`` (the stored belief was unusable) or ``new`` (there was none).
    """
    is_valid = can_route() & is_non_negative("noise_variance")
    candidates = stored.select(
        "segment_id",
        F.struct(*ENDPOINT_ID_COLUMNS).alias("stored_ends"),
        F.struct(*STATE_COLUMNS).alias("stored"),
        is_valid.alias("sound"),
    )
    use_stored = F.col("sound") & (
        F.col("stored_ends") == F.struct(*ENDPOINT_ID_COLUMNS)
    )
    reconciled = priors.join(candidates, "segment_id", "left").withColumns(
        {
            "belief": F.when(use_stored, F.col("stored")).otherwise(
                F.struct(*STATE_COLUMNS)
            ),
            "status": F.when(use_stored, "kept")
            .when(F.isnull("sound"), "new")
            .otherwise("reset"),
        }
    )
    return reconciled.select("segment_id", *ENDPOINT_ID_COLUMNS, "belief.*", "status")
