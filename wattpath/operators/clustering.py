"""Cluster edges geographically, using k-means or a Gaussian mixture on unscaled coordinates."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.clustering import GaussianMixture, KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.functions.numeric import is_finite
from wattpath.skew import skew_aware_join
from wattpath.sources.tables import COORDINATE_COLUMNS

ORIGIN = ("from_y", "from_x")
DEFAULT_SEED = 1

# Origins are jittered by about a decimetre for fitting. Otherwise a very high-degree junction
# collapses a component onto a single point, making its covariance matrix singular.
JITTER_DEGREES = 1e-6
# Fitting stops when the mean log-likelihood improves by less than this in an iteration.
LIKELIHOOD_TOLERANCE = 1e-4


def coordinate_features(
    edges: DataFrame, columns: Sequence[str] = COORDINATE_COLUMNS
) -> DataFrame:
    """Assemble ``columns`` into a ``features`` array, keeping only edges where all are finite."""
    return edges.filter(is_finite(*columns)).withColumn("features", F.array(*columns))


def fit_kmeans(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> KMeansModel:
    """Fit ``k`` centres to ``features``: fewer if there are too few points, but at least one."""
    if points.isEmpty():
        zero_vector = F.lit([0.0] * len(COORDINATE_COLUMNS))
        points = points.sparkSession.range(1).withColumn("features", zero_vector)
    # MLlib's block solver fails when it finds fewer than k centres.
    kmeans = KMeans(
        k=k, seed=seed, featuresCol="vector", predictionCol="cluster", solver="row"
    )
    return kmeans.fit(points.select(array_to_vector("features").alias("vector")))


def assign_nearest_centres(points: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the ``cluster`` and ``centre`` nearest to each row's ``features``. Supports streaming."""
    labelled = model.transform(points.withColumn("vector", array_to_vector("features")))
    centres = F.array(*(F.lit(centre) for centre in model.clusterCenters()))
    return labelled.drop("vector").withColumn("centre", centres[F.col("cluster")])


def kmeans_clusters(edges: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster edges on both endpoints, adding ``features``, ``cluster`` and ``centre``."""
    points = coordinate_features(edges)
    return assign_nearest_centres(points, fit_kmeans(points, k, seed))


def squared_distance_to_centre() -> Column:
    """Return the squared Euclidean distance between ``features`` and ``centre``."""
    squared_diffs = F.zip_with("features", "centre", lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class GaussianComponent:
    """One component of a Gaussian mixture over (``from_y``, ``from_x``)."""

    weight: float
    centre: np.ndarray
    covariance: np.ndarray

    def log_density(self) -> Column:
        """Return the log of the weighted density at a row's origin, up to a shared constant."""
        (yy, yx), (_, xx) = np.linalg.inv(self.covariance).tolist()
        dy, dx = (F.col(name) - float(mean) for name, mean in zip(ORIGIN, self.centre))
        log_scale = (
            math.log(self.weight)
            - float(np.linalg.slogdet(self.covariance).logabsdet) / 2
        )
        return log_scale - (yy * dy * dy + 2 * yx * dy * dx + xx * dx * dx) / 2


def fit_mixture(
    edges: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> list[GaussianComponent]:
    """Fit ``k`` full-covariance Gaussians to finite edge origins, with one sample per edge.

    If the data cannot support ``k`` components because one collapses onto a single row, fall back
    to ``k`` copies of the best-fitting single Gaussian.
    """
    covariance_exprs = (F.covar_pop(a, b) for a in ORIGIN for b in ORIGIN)
    n_points, *moments = edges.agg(
        F.count("*"), *map(F.avg, ORIGIN), *covariance_exprs
    ).first()
    global_mean, *covariance = np.reshape([value or 0.0 for value in moments], (3, 2))
    regularization = np.eye(2) * JITTER_DEGREES**2
    fallback = [GaussianComponent(1 / k, global_mean, covariance + regularization)] * k
    if not n_points:
        return fallback
    jittered = (
        F.col(name)
        - float(mean)
        + F.hash("segment_id", F.lit(name)) / 2.0**31 * JITTER_DEGREES
        for name, mean in zip(ORIGIN, global_mean)
    )
    vectors = edges.select(array_to_vector(F.array(*jittered)).alias("features"))
    try:
        model = GaussianMixture(
            k=k, seed=seed, tol=LIKELIHOOD_TOLERANCE * n_points
        ).fit(vectors)
    except (Py4JJavaError, PySparkException) as error:
        if "no non-zero singular values" not in str(error):
            raise
        return fallback
    return [
        GaussianComponent(
            weight,
            gaussian.mean.toArray() + global_mean,
            gaussian.cov.toArray() + regularization,
        )
        for weight, gaussian in zip(model.weights, model.gaussians)
    ]


def gmm_clusters(edges: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster edges on their origin only, so a junction's outgoing edges share a cluster.

    Adds the most likely ``cluster``, its posterior ``probability``, and its ``weight``, ``centre``
    and ``covariance``. Posteriors are computed in log space because MLlib's degrade to a uniform
    distribution for points far from every component.
    """
    points = edges.filter(is_finite(*ORIGIN))
    components = fit_mixture(points, k, seed)
    component_params = F.array(
        *(
            F.struct(
                F.lit(component.weight).alias("weight"),
                F.lit(component.centre).alias("centre"),
                F.lit(component.covariance.ravel()).alias("covariance"),
            )
            for component in components
        )
    )
    scores = F.col("scores")
    max_score = F.array_max("scores")
    labelled = (
        points.withColumn(
            "scores", F.array(*(component.log_density() for component in components))
        )
        .withColumn("cluster", F.array_position(scores, max_score).cast("int") - 1)
        .withColumn(
            "probability", 1 / sum(F.exp(scores[i] - max_score) for i in range(k))
        )
        .withColumn("component", component_params[F.col("cluster")])
    )
    return labelled.select(*points.columns, "cluster", "probability", "component.*")


def attach_clusters(
    edges: DataFrame, labels: DataFrame, join_keys: Sequence[str] = ORIGIN
) -> DataFrame:
    """Join ``cluster`` labels to edges on exact coordinates, dropping unmatched edges.

    Labels are deduplicated first, so repeated labels do not cause join fan-out.
    """
    valid_labels = labels.filter(is_finite(*join_keys) & F.col("cluster").isNotNull())
    return skew_aware_join(
        edges, valid_labels.select(*join_keys, "cluster").distinct(), join_keys
    )
