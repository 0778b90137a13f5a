from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, data_dir, prose
from wattpath.llm.labels import is_held_out, get_training_labels
from wattpath.llm.quality_ranker import (
    fit_ranker,
    preferences_from_labels,
    rank_documents,
)
from wattpath.llm.queries import pairwise_quality_scores, read_table
from wattpath.workspace import stage


@pytest.fixture(scope="module")
def graded(spark):
    """Build synthetic documents where document n has symbols appended to 2n of its 100 words."""

    def make_noisy_text(n):
        return " ".join(
            word + "##" * (i < 2 * n) for i, word in enumerate(prose(n, 100).split())
        )

    return stage(
        spark.createDataFrame(
            [(n, make_noisy_text(n), "web") for n in range(50)], DOCUMENT_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def ranker(spark, graded):
    pairs = [(a, b) for a in range(50) for b in range(a + 1, 50)] + [
        (None, 1),
        (1, 999),
    ]
    return fit_ranker(
        graded, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )


def test_learns_ranking_from_pairs_and_filters_by_quantile(graded, ranker):
    ranking = rank_documents(graded, ranker)
    scores = [row.score for row in ranking.scored(0.2).orderBy("doc_id").collect()]
    assert np.corrcoef(np.argsort(np.argsort(scores)), range(50))[0, 1] < -0.99
    assert sum(score < 0.5 for score in scores) == 10
    retained_ids = {row.doc_id for row in ranking.kept(0.2).collect()}
    assert retained_ids == {
        doc_id for doc_id, score in enumerate(scores) if score >= 0.5
    }
    assert (ranking.kept(0).count(), ranking.kept(1).count()) == (50, 0)


def test_edge_case_scores_depend_only_on_text(odd, ranker):
    ranking = rank_documents(odd.withColumn("score", F.lit("old")), ranker)
    scored_df = ranking.scored(0.3)
    rows = scored_df.collect()
    assert Counter(row[:-1] for row in rows) == Counter(map(tuple, odd.collect()))
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )


def test_single_class_labels_retain_all_documents(spark, odd, empty):
    labels_df = spark.createDataFrame([(1, 1), (5, 1)], "doc_id long, label int")
    ranker = fit_ranker(odd, preferences_from_labels(odd, labels_df))
    ranking = rank_documents(odd, ranker)
    assert ranking.expected_bad_share() == 0
    assert Counter(ranking.kept(0.5).collect()) == Counter(odd.collect())
    empty_ranking = rank_documents(empty, ranker)
    assert empty_ranking.scored(empty_ranking.expected_bad_share()).collect() == []


def test_training_excludes_held_out_null_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 1), (7, 0), (7, 1), (8, None), (None, 0), (9, 0)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    assert {
        row.doc_id for row in labels_df.filter(is_held_out(F.col("doc_id"))).collect()
    } == {2}
    assert sorted(get_training_labels(labels_df).collect()) == [(1, 1), (9, 0)]


def test_held_out_accuracy(spark):
    scores_df = pairwise_quality_scores(spark, data_dir("sf0.01")).filter("held_out")
    rows = scores_df.join(
        read_table(spark, data_dir("sf0.01"), "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.95
        )
