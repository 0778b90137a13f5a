"""Validate prior assumptions against data and estimate priors where a cost is missing."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.functions.numeric import is_finite, is_positive
from wattpath.operators.graph import edge_triplets, with_district
from wattpath.operators.observations import clean_observations
from wattpath.skew import assign_range_chunks, compute_chunked_windows
from wattpath.workspace import measured, stage

# Iteratively reweighted least squares: each refit downweights rows by their previous residual.
# This approximates least absolute error, so a few outlier costs cannot distort the model.
N_REFITS = 3
NEGLIGIBLE_ERROR_WH = 0.1


def noise_scale(
    observations: DataFrame, segments: DataFrame, junctions: DataFrame
) -> DataFrame:
    """Compute each district's exact median ratio of observed standard deviation to assumed cost.

    Segments need a positive cost and at least two observations, and are weighted equally
    regardless of traffic.
    """
    segment_stats = (
        clean_observations(observations, "segment_id")
        .groupBy("segment_id")
        .agg(
            F.count("*").alias("n_obs"),
            F.stddev_samp("observed_cost").alias("deviation"),
        )
        .filter("n_obs >= 2")
    )
    eligible = segments.filter(is_positive("mean_consumption")).join(
        segment_stats, "segment_id"
    )
    relative_stddevs = with_district(eligible, junctions).selectExpr(
        "district", "segment_id", "n_obs", "deviation / mean_consumption AS spread"
    )
    # Rank in chunks, because the median aggregate would load a whole district into one task.
    partition_cols = ["district"]
    order_cols = ["spread", "segment_id"]
    ranked = compute_chunked_windows(
        assign_range_chunks(relative_stddevs, partition_cols, order_cols),
        partition_cols,
        order_cols,
        sum_before={"n_below": F.lit(1)},
        sum_overall={"n_segments": F.lit(1)},
    )
    is_median_row = F.abs(2 * F.col("n_below") + 1 - F.col("n_segments")) <= 1
    return ranked.groupBy("district", "n_segments").agg(
        F.sum("n_obs").alias("n_obs"),
        F.avg(F.when(is_median_row, F.col("spread"))).alias("noise_scale"),
    )


def with_climb(segments: DataFrame, junctions: DataFrame) -> DataFrame:
    """Add ``climb``, keeping only segments with a valid length, speed and endpoint elevations."""
    valid_segments = segments.filter(is_positive("length") & is_finite("speed"))
    triplets = edge_triplets(valid_segments, junctions, ["elevation"])
    return triplets.filter(is_finite("from_elevation", "to_elevation")).select(
        *segments.columns,
        (F.col("to_elevation") - F.col("from_elevation")).alias("climb")
    )


def fit_consumption(training: DataFrame) -> Column:
    """Fit a regression of ``mean_consumption`` on ``length``, ``speed`` and ``climb``.

    The model follows the physics of driving: rolling resistance and drag grow with distance and
    speed, a climb costs energy and a descent recovers part of it.

    Returns:
        The prediction as an expression over those three columns; null if ``training`` is empty.
    """
    length = F.col("length")
    speed = F.col("speed")
    climb = F.col("climb")
    features = [
        length,
        length * speed,
        length * speed * speed,
        F.greatest(climb, F.lit(0.0)),
        F.least(climb, F.lit(0.0)),
    ]
    labelled, stats = measured(
        stage,
        training.select(length, speed, climb, F.col("mean_consumption").alias("label")),
        F.count("*").alias("n_rows"),
    )
    if not stats["n_rows"]:
        return F.lit(None).cast("double")

    examples = labelled.withColumn("features", array_to_vector(F.array(*features)))
    regression = LinearRegression(solver="normal", weightCol="weight")
    prediction = F.lit(0.0)
    for _ in range(1 + N_REFITS):
        residual = F.greatest(
            F.abs(F.col("label") - prediction), F.lit(NEGLIGIBLE_ERROR_WH)
        )
        model = regression.fit(examples.withColumn("weight", 1 / residual))
        coefs = model.coefficients.toArray().tolist()
        prediction = (
            sum(coef * feature for coef, feature in zip(coefs, features))
            + model.intercept
        )
    return prediction
