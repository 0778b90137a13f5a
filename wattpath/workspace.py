"""Materialize intermediate results so that they survive executor loss.

All data is written to an application-specific subfolder of ``spark.checkpoint.dir``, which can be
deleted once the application has finished.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wattpath.files import temporary_folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder on shared storage, setting it if necessary.

    Only local-mode sessions may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    if not configured_dir and not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wattpath-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this context on exit, so that long loops do not accumulate files."""
    with temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The fastest option for iterative state."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back. Use for data that is read repeatedly.

    Unlike a checkpoint, the staged copy is compressed, supports column pruning and has size
    statistics that Spark uses to decide whether to broadcast it in a join.
    """
    spark = rows.sparkSession
    staging_dir = generate_unique_path(spark, "stage")
    cluster_for_write(rows, partition_by).write.partitionBy(*partition_by).parquet(
        staging_dir
    )
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` in this context so that joins on their partition key do not reshuffle them."""
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def cluster_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write to avoid small files and split large partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def measured(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply :func:`stage` or :func:`checkpoint` and collect named ``metrics`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, observation.get
