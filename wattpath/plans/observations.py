"""Exact and approximate summaries of the observation log."""

from pyspark.sql import DataFrame, SparkSession

from wattpath.jobs.upkeep import summarise_rounds
from wattpath.operators import observations as log_ops
from wattpath.operators.regions import crop_to_regions
from wattpath.sources.tables import read_table, read_tables
from wattpath.workspace import generate_unique_path

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def observation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment coverage per region and round; gaps slow learning during policy replay."""
    roads, regions, observations = read_tables(
        spark, data_dir, "road_segments", "map_regions", "observations"
    )
    region_segments = crop_to_regions(roads, regions).select(
        "region_name", "segment_id"
    )
    return log_ops.coverage(observations, region_segments, regions)


def approx_observed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-round and cumulative counts of observed segments from stored sketches."""
    observations = read_table(spark, data_dir, "observations")
    sketches = summarise_rounds(
        observations, generate_unique_path(spark, "round-sketches")
    )
    return log_ops.estimate_observed_segments(sketches)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 5th and 95th percentiles of each segment's observed costs."""
    return log_ops.cost_quantiles(
        read_table(spark, data_dir, "observations"), QUANTILES
    )


def approx_busy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: segments that each account for at least 0.1% of the raw log."""
    return log_ops.heavy_hitter_segments(read_table(spark, data_dir, "observations"))
