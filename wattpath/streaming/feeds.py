"""Streaming file sources for landing folders, and helpers to replay stored logs through them."""

import math
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from wattpath.sources.tables import SCHEMAS, read_table
from wattpath.streaming.job import StreamJob
from wattpath.workspace import generate_unique_path

DEFAULT_BATCHES = 3
# The column that defines the arrival order of each log table.
ARRIVAL_ORDER_COLUMNS = {
    "observations": "received_at",
    "route_requests": "requested_at",
    "segment_lines": "line_id",
    "trips": "started_at",
}


def read_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class LogFeed:
    """A stored ``log`` and the ``stream`` that :func:`replay_feeds` replays it into."""

    log: DataFrame
    arrival: Column
    folder: str
    stream: DataFrame


def create_log_feed(spark: SparkSession, data_dir: str, table_name: str) -> LogFeed:
    """Create a feed to backfill a streaming job from a table in ``ARRIVAL_ORDER_COLUMNS``."""
    log_df = read_table(spark, data_dir, table_name)
    arrival_col = F.col(ARRIVAL_ORDER_COLUMNS[table_name])
    if log_df.schema[ARRIVAL_ORDER_COLUMNS[table_name]].dataType == TimestampNTZType():
        arrival_col = arrival_col.cast("timestamp")
    landing_dir = generate_unique_path(spark, f"landing-{table_name}")
    stream_df = read_landing_folder(spark, f"{landing_dir}/*", table_name)
    return LogFeed(log_df, arrival_col.cast("double"), landing_dir, stream_df)


def replay_feeds(
    job: StreamJob, *feeds: LogFeed, interval: timedelta | None = None
) -> DataFrame:
    """Replay logs in batches in arrival order and return the job's final result.

    The job is started and stopped for each batch, simulating scheduled runs. All feeds use the
    batch boundaries derived from the first feed. Rows with a null arrival go in the first batch.

    Args:
        interval: start a batch at each time window of this length in which the first feed has
            rows. If omitted, that feed is split into ``DEFAULT_BATCHES`` roughly equal batches.
    """
    arrivals_df = feeds[0].log.select(feeds[0].arrival.alias("arrival")).dropna()
    if interval:
        seconds = interval.total_seconds()
        window_starts_df = arrivals_df.select(
            F.floor(F.col("arrival") / seconds) * seconds
        ).distinct()
        boundaries = sorted(start for (start,) in window_starts_df.collect())[1:]
    else:
        probabilities = [index / DEFAULT_BATCHES for index in range(1, DEFAULT_BATCHES)]
        boundaries = arrivals_df.approxQuantile("arrival", probabilities, 0.001)
    for index, (start, end) in enumerate(pairwise([-math.inf, *boundaries, math.inf])):
        for feed in feeds:
            arrival_col = F.coalesce(feed.arrival, F.lit(-math.inf))
            batch_df = feed.log.filter((arrival_col >= start) & (arrival_col < end))
            batch_df.write.parquet(f"{feed.folder}/delivery-{index}")
        job.catch_up()
    return job.result()
