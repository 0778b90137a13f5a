"""Document quality classifier based on Bradley-Terry pairwise ranking.

A document's utility is linear in its features, and it is preferred to another with probability
``sigmoid(utility - other utility)``. The weights minimise the logistic loss on the feature
differences of a bounded sample of preference pairs. Utilities are only relative, so the
classification threshold is set at a quantile of the utilities of all documents.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpath.llm.labels import sample_labels, attach_texts
from wattpath.llm.quality_features import N_FEATURES, extract_text_features
from wattpath.llm.rows import add_row_keys, unpacked, drop_rows_by_key
from wattpath.llm.tasks import map_texts
from wattpath.workspace import stage

# The quantile is computed from a histogram of all utilities. These two values bound its size.
MAX_UTILITY = 64
BINS_PER_UNIT = 1024

_PAIRS_PER_CHUNK = 4096
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model.

    ``slope * utility + intercept`` is the log-odds that a training document is a pair's winner.
    """

    weights: np.ndarray
    slope: float = 0.0
    intercept: float = math.inf

    def utility(self, text: Column) -> Column:
        """Compute the utility of the full text. Null is treated as empty and scored as usual."""

        def compute_utilities(texts: list[bytes]) -> pa.Array:
            utilities = [extract_text_features(text) @ self.weights for text in texts]
            return pa.array(np.clip(utilities, -MAX_UTILITY, MAX_UTILITY))

        return map_texts(text, compute_utilities, "double")


@dataclass(frozen=True)
class Ranking:
    """Staged utilities for all documents, including rows with null or duplicate ids."""

    ranker: Ranker
    table: DataFrame
    utilities: DataFrame

    def expected_bad_share(self) -> float:
        """Estimate the fraction of documents that resemble the losers of the training pairs.

        Averages the ranker's logistic curve over all documents. Unlike the fraction of bad labels,
        this reflects the corpus regardless of which documents were selected for labelling.
        """
        centres, counts = self._histogram
        bad_probs = _sigmoid(-self.ranker.slope * centres - self.ranker.intercept)
        return float(bad_probs @ counts / max(counts.sum(), 1))

    def threshold(self, reject_share: float) -> float:
        """Return the ``reject_share`` utility quantile. Tied documents stay above the threshold."""
        if not 0 <= reject_share <= 1:
            raise ValueError("reject_share must lie between 0 and 1")
        centres, counts = self._histogram
        if not len(centres):
            return 0.0
        n_below = np.searchsorted(
            np.cumsum(counts), round(reject_share * counts.sum()), "right"
        )
        padded = np.concatenate([centres[:1] - 1, centres, centres[-1:] + 1])
        return float(padded[n_below : n_below + 2].mean())

    def scored(self, reject_share: float) -> DataFrame:
        """Add ``score``, the probability that a document is preferred to one at the threshold.

        Documents scoring below 0.5 are rejected. An existing ``score`` column is replaced.
        """
        score = 1 / (1 + F.exp(self.threshold(reject_share) - F.col("utility")))
        return unpacked(self.table.join(self.utilities, "key"), score=score)

    def kept(self, reject_share: float) -> DataFrame:
        """Drop the lowest-ranked ``reject_share`` of documents and return the rest unchanged."""
        rejected = self.utilities.filter(
            F.col("utility") < self.threshold(reject_share)
        )
        return drop_rows_by_key(self.table, rejected)

    @cached_property
    def _histogram(self) -> np.ndarray:
        """Centres and counts of the non-empty bins, in ascending order of centre."""
        centre = (F.floor(F.col("utility") * BINS_PER_UNIT) + 0.5) / BINS_PER_UNIT
        bins = self.utilities.groupBy(centre).count().collect()
        return np.array(sorted(bins), float).reshape(-1, 2).T


def preferences_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    n_partners: int = 4,
) -> DataFrame:
    """Convert labels (``doc_id``, ``label`` 0 or 1) to pairs of ``winner_id`` and ``loser_id``.

    Samples at most ``max_examples`` documents and pairs each with ``n_partners`` pseudo-random
    documents of the opposite label. Returns no pairs unless both classes are present.
    """
    label_window = Window.partitionBy("label").orderBy("doc_id")
    indexed = sample_labels(documents, labels, max_examples).withColumn(
        "seat", F.row_number().over(label_window) - 1
    )
    partners = indexed.select(
        (1 - F.col("label")).alias("label"), "seat", F.col("doc_id").alias("partner_id")
    )
    pairs = (
        indexed.join(partners.groupBy("label").count(), "label")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(n_partners))))
        .withColumn("seat", F.pmod(F.xxhash64("doc_id", "draw"), "count"))
        .join(partners, ["label", "seat"])
    )
    return pairs.selectExpr(
        "if(label = 1, doc_id, partner_id) AS winner_id",
        "if(label = 1, partner_id, doc_id) AS loser_id",
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 40_000,
    penalty: float = 1.0,
) -> Ranker:
    """Fit a ranker to a deterministic sample of at most ``max_pairs`` preferences.

    Only the sampled pairs and their documents' features are collected to the driver. Pairs that
    reference a missing document are dropped, and duplicate pairs count once per occurrence. With
    no valid pairs, all weights are 0 and all documents tie.

    Args:
        documents: ``doc_id`` and ``text``.
        preferences: ``winner_id`` and ``loser_id``.
        penalty: L2 regularisation strength (the precision of a Gaussian prior on each weight).
    """
    id_cols = ["winner_id", "loser_id"]
    pairs = (
        preferences.select(id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    pairs = stage(pairs)
    doc_ids = pairs.select(F.explode(F.array(*id_cols)).alias("doc_id")).distinct()
    feature_bytes = map_texts(
        F.col("text"),
        lambda texts: pa.array(extract_text_features(t).tobytes() for t in texts),
        "binary",
    )
    feature_rows = sorted(
        attach_texts(documents, doc_ids).select("doc_id", feature_bytes).collect()
    )
    index_by_id = {doc_id: i for i, (doc_id, _) in enumerate(feature_rows)}
    valid_pairs = [
        (index_by_id[a], index_by_id[b])
        for a, b in sorted(pairs.collect())
        if {a, b} <= index_by_id.keys()
    ]
    if not valid_pairs:
        return Ranker(np.zeros(N_FEATURES))
    features = np.array(
        [np.frombuffer(buffer, np.float32) for _, buffer in feature_rows]
    )
    winners, losers = np.array(valid_pairs).T

    def iter_feature_diffs() -> Iterable[np.ndarray]:
        for chunk in np.array_split(
            np.arange(len(valid_pairs)), len(valid_pairs) // _PAIRS_PER_CHUNK + 1
        ):
            yield np.subtract(
                features[winners[chunk]], features[losers[chunk]], dtype=np.float64
            )

    weights = _minimise_logistic_loss(iter_feature_diffs, N_FEATURES, penalty)
    design_matrix = np.array([(row @ weights, 1) for row in features])
    calibration_chunks = [
        design_matrix[np.unique(winners)],
        -design_matrix[np.unique(losers)],
    ]
    return Ranker(
        weights, *_minimise_logistic_loss(lambda: calibration_chunks, 2, penalty=1e-3)
    )


def rank_documents(documents: DataFrame, ranker: Ranker) -> Ranking:
    """Compute and stage the utility of each full ``text``. Empty input gives an empty ranking."""
    keyed_df = add_row_keys(documents, "doc_id")
    utility = ranker.utility(F.col("row.text"))
    return Ranking(
        ranker, keyed_df, stage(keyed_df.select("key", utility.alias("utility")))
    )


def _minimise_logistic_loss(
    get_chunks: Callable[[], Iterable[np.ndarray]], n_features: int, penalty: float
) -> np.ndarray:
    """Minimise ``sum(log(1 + exp(-row @ w))) + penalty * w @ w / 2`` with Newton's method."""
    weights = np.zeros(n_features)
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = penalty * weights
        hessian = penalty * np.eye(n_features)
        for rows in get_chunks():
            error_probs = _sigmoid(-rows @ weights)
            gradient -= rows.T @ error_probs
            scaled = rows * np.sqrt(error_probs * (1 - error_probs))[:, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if gradient @ step < 1e-6:
            break
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))
