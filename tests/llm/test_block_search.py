import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import data_dir
from wattpath.llm.block_search import Segment, build_index, quantize, search_index
from wattpath.llm.queries import nearest_embeddings
from wattpath.llm.queries_sql import NEAREST_EMBEDDINGS

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_search(rows, k):
    valid_rows = [
        (i, tuple(v))
        for i, v in rows
        if i is not None and v is not None and None not in v
    ]
    for query_id, query in set(valid_rows):
        hits = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in valid_rows
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(hits)[:k], 1)
        )


def test_prunes_blocks_below_kth_score():
    centroids = np.eye(8, dtype=int).repeat(128, axis=0)
    vectors = 100 * centroids + np.random.default_rng(0).integers(
        -5, 6, centroids.shape
    )
    top_k = [[]]
    n_scored = Segment.of(np.arange(1024), vectors, 16).search(
        [0], vectors[:1], top_k, 5
    )
    assert n_scored <= 8
    assert (
        top_k[0]
        == sorted((-score, i) for i, score in enumerate(vectors @ vectors[0]) if i)[:5]
    )


def test_bounds_exceeding_int64_do_not_drop_hits():
    vectors = 2**31 * np.eye(4, dtype=int)
    top_k = [[]]
    Segment.of(np.arange(4), vectors, 2).search(
        [9], np.array([[1, 1, 2**31, 2**31]]), top_k, 1
    )
    assert top_k == [[(-(2**62), 2)]]


def test_search_matches_brute_force_on_ties_and_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (i, [rng.randint(-2, 2) for _ in range(rng.choice([3, 3, 5]))])
        for i in range(200)
    ]
    rows += [(i, [1, 1, 1]) for i in range(200, 300)]
    rows += [
        (None, [9]),
        (-1, None),
        (-2, [9, None]),
        (-3, []),
        (-4, [128] * 5000),
        rows[7],
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    vectors_df = vectors_df.withColumns(
        {name: F.lit(0) for name in ("score", "rank", "batch", "lane")}
    )
    index = build_index(vectors_df, block_size=2, segment_size=15)
    actual = search_index(index, vectors_df, 5, batch_size=100).collect()
    assert sorted(actual) == sorted(reference_search(rows, 5))


def test_search_handles_few_candidates_and_empty_input(spark):
    vectors_df = spark.createDataFrame([(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    index = build_index(vectors_df)
    empty_df = vectors_df.limit(0)
    assert sorted(search_index(index, vectors_df, 5).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert search_index(index, empty_df, 5).collect() == []
    assert search_index(build_index(empty_df), vectors_df, 5).collect() == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.999, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "x array<float>")
    actual = [row[0] for row in df.select(quantize(F.col("x"), 256)).collect()]
    assert actual == [[255, -1], [], None, None, None, None]


def test_nearest_embeddings_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir('sf0.1')}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(NEAREST_EMBEDDINGS).fetchall()
    assert sorted(nearest_embeddings(spark, data_dir("sf0.1")).collect()) == sorted(
        expected
    )
