"""Cluster and partition the road network, and compare partition layouts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.functions.hashing import canonical_part, grid_part, origin_part, pair_part
from wattpath.jobs.backtests import time_layouts
from wattpath.jobs.network import write_partitioned_edges
from wattpath.operators import clustering, layouts
from wattpath.operators.graph import with_district
from wattpath.operators.regions import find_region
from wattpath.operators.segments import clean_edges, filter_bbox, linked
from wattpath.operators.trips import layout_crossings
from wattpath.skew import skew_aware_join
from wattpath.sources.tables import ENDPOINT_ID_COLUMNS, read_table, read_tables
from wattpath.workspace import generate_unique_path

KMEANS_PARTS = 12
MIXTURE_PARTS = 2
HASH_PARTS = 8
KMEANS_LAYOUT = layouts.Layout("kmeans", KMEANS_PARTS)
MIXTURE_LAYOUT = layouts.Layout("gmm", MIXTURE_PARTS)
GRID_LAYOUT = layouts.Layout("grid", HASH_PARTS)
SWEPT_PART_COUNTS = (2, 8, 12)
# A fifth, two thirds and nearly all of the network; each is timed at every swept partition count.
TIMED_REGIONS = ("centre", "metro", "province")
TIMED_KINDS = ("kmeans", "gmm", "grid")


def coordinate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a clustering feature vector for each segment with four finite coordinates."""
    roads = read_table(spark, data_dir, "road_segments")
    return clustering.coordinate_features(roads).select("segment_id", "features")


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign metro segments to twelve k-means clusters based on both endpoints."""
    clustered = clustering.kmeans_clusters(
        _load_metro_segments(spark, data_dir), KMEANS_PARTS
    )
    return clustered.select("segment_id", "features", "cluster", "centre")


def gmm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster metro segments by origin with a two-component Gaussian mixture."""
    clustered = clustering.gmm_clusters(
        _load_metro_segments(spark, data_dir), MIXTURE_PARTS
    )
    component_columns = ("weight", "centre", "covariance")
    return clustered.select("segment_id", "cluster", "probability", *component_columns)


def kmeans_part_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, squared error and cut vertices per k-means partition for k = 2, 8 and 12."""
    edges = linked(_load_metro_segments(spark, data_dir))
    clusterings = (
        clustering.kmeans_clusters(edges, k).withColumn("layout", F.lit(k))
        for k in SWEPT_PART_COUNTS
    )
    assignments = reduce(DataFrame.union, clusterings).withColumnRenamed(
        "cluster", "part_id"
    )
    inertia = assignments.groupBy("layout", "part_id", "centre").agg(
        F.sum(clustering.squared_distance_to_centre()).alias("squared_distance")
    )
    return inertia.join(
        layouts.partition_stats(assignments), ["layout", "part_id"]
    ).selectExpr(
        "layout AS k",
        "part_id AS cluster",
        "centre",
        "n_edges",
        "n_vertices",
        "n_cut_vertices",
        "squared_distance",
    )


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label segments with the district of each junction that lies exactly at their origin."""
    roads, junctions = read_tables(spark, data_dir, "road_segments", "junctions")
    labels = junctions.selectExpr("y AS from_y", "x AS from_x", "district AS cluster")
    return clustering.attach_clusters(roads, labels).select(
        "segment_id", "cluster", *ENDPOINT_ID_COLUMNS
    )


def layout_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write edges partitioned by district and read them back with their partition size."""
    edges = _load_district_edges(spark, data_dir).selectExpr(
        "segment_id", *ENDPOINT_ID_COLUMNS, "mean_consumption", "district AS part_id"
    )
    stored = write_partitioned_edges(
        edges, generate_unique_path(spark, "district-layout")
    )
    sizes = stored.groupBy("part_id").agg(F.count("*").alias("part_size"))
    return skew_aware_join(stored, sizes, "part_id").select(
        *stored.columns, "part_size"
    )


def layout_by_grid_hash(
    spark: SparkSession, data_dir: str, n_parts: int = HASH_PARTS
) -> DataFrame:
    """Write edges partitioned by a 2D endpoint hash, which bounds vertex replication."""
    edges = linked(read_table(spark, data_dir, "road_segments")).select(
        "segment_id", *ENDPOINT_ID_COLUMNS
    )
    assignments = layouts.Layout("grid", n_parts).assign(edges)
    return write_partitioned_edges(
        assignments, generate_unique_path(spark, "grid-layout")
    )


def layout_by_endpoint_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's hash partition by origin, ordered endpoints and unordered endpoints."""
    return linked(read_table(spark, data_dir, "road_segments")).select(
        "segment_id",
        *ENDPOINT_ID_COLUMNS,
        origin_part(HASH_PARTS).alias("origin_part"),
        pair_part(HASH_PARTS).alias("pair_part"),
        canonical_part(HASH_PARTS).alias("canonical_part"),
    )


def layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balance, cut vertices and replication for the district, origin and grid layouts."""
    partition_exprs = {
        **_district_and_grid_partitions(),
        "origin": origin_part(HASH_PARTS),
    }
    return layouts.layout_report(
        layouts.place(_load_district_edges(spark, data_dir), partition_exprs)
    )


def fitted_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balance, cut vertices and replication for the three layouts used by learning runs."""
    edges = clean_edges(_load_metro_segments(spark, data_dir))
    assignments = (
        layout.assign(edges).withColumn("layout", F.lit(layout.kind))
        for layout in (KMEANS_LAYOUT, MIXTURE_LAYOUT, GRID_LAYOUT)
    )
    return layouts.layout_report(reduce(DataFrame.union, assignments))


def layout_shared_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the junctions linking each ordered partition pair in the district and grid layouts."""
    assignments = layouts.place(
        _load_district_edges(spark, data_dir), _district_and_grid_partitions()
    )
    return layouts.shared_vertices(assignments)


def approx_layout_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vertex counts for each district and grid partition, and for the whole network."""
    partition_exprs = {**_district_and_grid_partitions(), "whole": F.lit(0)}
    return layouts.estimate_part_vertices(
        layouts.place(_load_district_edges(spark, data_dir), partition_exprs)
    )


def route_layout_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partition crossings on driven routes under the district and grid layouts."""
    points, junctions = read_tables(spark, data_dir, "trip_points", "junctions")
    return layout_crossings(points, junctions, _district_and_grid_partitions())


def layout_timing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seconds per route search by layout (k-means, GMM, grid), region and partition count."""
    roads, regions, observations = read_tables(
        spark, data_dir, "road_segments", "map_regions", "observations"
    )
    candidates = [
        layouts.Layout(kind, n_parts)
        for n_parts in SWEPT_PART_COUNTS
        for kind in TIMED_KINDS
    ]
    trials = {find_region(regions, name): candidates for name in TIMED_REGIONS}
    return time_layouts(roads, observations, trials, concurrent_regions=len(trials))


def _load_metro_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    roads, regions = read_tables(spark, data_dir, "road_segments", "map_regions")
    return filter_bbox(roads, find_region(regions, "metro").box)


def _load_district_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    roads, junctions = read_tables(spark, data_dir, "road_segments", "junctions")
    return with_district(linked(roads), junctions)


def _district_and_grid_partitions() -> dict[str, Column]:
    return {"district": F.col("district"), "grid": grid_part(HASH_PARTS)}
