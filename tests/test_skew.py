"""Tests that skew handling splits hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_dataframe, physical_plan
from wattpath.operators.clustering import gmm_clusters, kmeans_clusters
from wattpath.operators.observations import heavy_hitter_segments
from wattpath.skew import (
    assign_range_chunks,
    skew_aware_join,
    compute_chunked_windows,
    salted_join,
)


def test_chunked_windows_match_native_window_functions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(5)
    rows = [
        (rng.choice([0, rng.randrange(40)]), n // 7, n, rng.choice([None, 1, 5]))
        for n in range(900)
    ]
    df = create_dataframe(spark, "key long, time long, id long, value long", rows)
    chunked_df = assign_range_chunks(df, ["key"], ["time", "id"])
    value = F.col("value")
    assert chunked_df.filter("key = 0").select("chunk").distinct().count() >= 3

    result_df = compute_chunked_windows(
        chunked_df,
        ["key"],
        ["time", "id"],
        sum_before={"before": value},
        sum_overall={"overall": value},
        previous={"last": value},
    )
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.select(
        "*",
        F.zeroifnull(
            F.sum(value).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.zeroifnull(F.sum(value).over(Window.partitionBy("key"))),
        F.lag(value).over(ordered_window),
    )
    assert_same_rows(result_df.drop("chunk"), expected_df)


def test_skew_aware_join_with_aggregate_splits_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in physical_plan(joined_df)


def test_salted_join_distributes_hot_key_without_broadcast_or_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(4000).selectExpr(
        "id", "if(id % 10 > 0, 0, nullif(id % 4, 0)) AS key"
    )
    lookup_df = create_dataframe(
        spark, "key long, name string", [(0, "hot"), (2, "a"), (2, "b"), (None, "none")]
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 4000 / 2


def test_finds_heavy_hitters_when_segments_outnumber_counters(spark):
    observations_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 ELSE id END AS segment_id"
    )
    approx_counts = {
        row.segment_id: row.approx_rows
        for row in heavy_hitter_segments(observations_df).collect()
    }
    assert approx_counts == pytest.approx({-1: 100_000, -2: 301}, abs=75)


@pytest.mark.parametrize("cluster", [kmeans_clusters, gmm_clusters])
@pytest.mark.parametrize("n_rows, n_points", [(1, 1), (50, 1), (50, 2), (900, 600)])
def test_clustering_handles_duplicate_coordinates(spark, cluster, n_rows, n_points):
    edges_df = spark.range(n_rows).selectExpr(
        "id AS segment_id",
        *(
            f"55 + hash(least(id, {n_points - 1}), 1) / 1e10 AS {end}_y"
            for end in ("from", "to")
        ),
        *(
            f"13 + hash(least(id, {n_points - 1}), 2) / 1e10 AS {end}_x"
            for end in ("from", "to")
        ),
    )
    rows = cluster(edges_df, 2).collect()
    assert len(rows) == n_rows
    assert (
        len({(row.from_x, row.cluster) for row in rows if row.cluster in (0, 1)})
        == n_points
    )
