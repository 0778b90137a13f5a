"""Partition a road network into blocks of bounded size, the unit of work of every search.

A *gate* is a boundary junction whose edges lie in several blocks. Searches exchange labels only
for gates, so compact blocks make them faster; results never depend on the partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.functions.geo import z_order
from wattpath.sources.tables import COORDINATE_COLUMNS, ENDPOINT_ID_COLUMNS
from wattpath.workspace import measured, stage

MAX_BLOCK_EDGES_SETTING = "spark.wattpath.maxBlockEdges"
DEFAULT_MAX_BLOCK_EDGES = 400_000
# Partition even the smallest network, so that all sizes use the same search code path.
MIN_BLOCKS = 2
# Below this size, the communication overhead of another block outweighs the gain in parallelism.
TARGET_BLOCK_EDGES = 25_000
# Maximum number of full blocks per core when a search replicates the network across scenarios.
BLOCKS_PER_CORE = 4


@dataclass(frozen=True)
class BlockNetwork:
    """A network that is partitioned once and can be searched with any edge weights.

    ``edges`` may hold several copies of an edge, distinguished by ``scenario``: one per cost
    metric, policy or region. A single search processes all scenarios in the same iterations.

    Attributes:
        edges: the input columns, ``place`` and ``block``; for a search also ``scenario`` and
            ``weight``.
        junctions: ``id`` and ``blocks``, the blocks that contain the junction.
        n_gates: the total number of boundary junctions, counted once per block they belong to.
        scenarios: the scenario names, unless they are derived from data.
    """

    edges: DataFrame
    junctions: DataFrame
    n_blocks: int
    n_edges: int
    n_vertices: int
    n_gates: int
    scenarios: tuple[str, ...] = ()

    def with_edges(self, edges: DataFrame) -> Self:
        """Reuse the blocks for edges that were filtered, copied, reversed or given new columns."""
        return replace(self, edges=edges)

    def copied(self, scenarios: Sequence[str]) -> Self:
        """Replicate every edge once per scenario."""
        replicated = self.edges.withColumn(
            "scenario", F.explode(F.lit(list(scenarios)))
        )
        return replace(self, edges=replicated, scenarios=tuple(scenarios))

    def weighted(self, **weights: Column) -> Self:
        """Create one scenario per keyword argument, using its expression as the edge weight."""
        scenario_weights = [
            F.struct(
                F.lit(name).alias("scenario"), weight.cast("double").alias("weight")
            )
            for name, weight in weights.items()
        ]
        replicated = self.edges.select(
            "*", F.explode(F.array(*scenario_weights)).alias("choice")
        )
        edges = (
            replicated.drop("scenario", "weight").select("*", "choice.*").drop("choice")
        )
        return replace(self, edges=edges, scenarios=tuple(weights))

    def max_copies(self) -> int:
        """Return how many copies of the edges the cluster can hold in one search (at least one)."""
        spark = self.edges.sparkSession
        capacity = (
            BLOCKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            * _max_block_edges(spark)
        )
        return max(1, capacity // max(1, self.n_edges))

    def copies_per_task(self, n_copies: int) -> int:
        """Return the number of block copies per task that uses all cores within the size limit."""
        spark = self.edges.sparkSession
        copies_per_core = math.ceil(n_copies / spark.sparkContext.defaultParallelism)
        task_capacity = _max_block_edges(spark) * self.n_blocks // max(1, self.n_edges)
        return max(1, min(copies_per_core, task_capacity))

    def waves(self, scenarios: Sequence[str]) -> Iterator[Self]:
        """Like :meth:`copied`, but yield the scenarios in batches that fit in the cluster."""
        batch_size = self.max_copies()
        for start in range(0, len(scenarios), batch_size):
            yield self.copied(scenarios[start : start + batch_size])

    def in_each_scenario(self, df: DataFrame) -> DataFrame:
        """Replicate rows for each scenario, unless ``df`` already has a ``scenario`` column."""
        if "scenario" in df.columns:
            return df
        if not self.scenarios:
            raise ValueError(
                "the network has no named scenarios: call weighted() or copied()"
            )
        return df.withColumn("scenario", F.explode(F.lit(list(self.scenarios))))


def split_into_blocks(
    edges: DataFrame, keep: Sequence[str] | None = None
) -> BlockNetwork:
    """Partition edges with a unique ``segment_id``, ``from_id`` and ``to_id`` into blocks.

    Blocks are equal-sized ranges of the ``place`` column if present, else of the Z-order curve if
    the edges have coordinates, else of ``segment_id``. The edges of a very high-degree junction
    are spread across many blocks.

    Args:
        keep: the columns to retain in addition to the three ids; defaults to all.
    """
    # Materialize the edges so counting, sampling and partitioning don't each rerun upstream joins.
    keyed_edges, stats = measured(
        stage, with_partition_key(edges, keep), F.count("*").alias("n_edges")
    )
    n_blocks = max(
        MIN_BLOCKS, _choose_block_count(edges.sparkSession, stats["n_edges"])
    )
    return _network(_range_partition_edges(keyed_edges, n_blocks), stats["n_edges"])


def blocks_of_layout(edges: DataFrame) -> BlockNetwork:
    """Create one block per zero-based ``part_id``, splitting further to bound the block size.

    A block never spans two parts. Edges are sorted only if a part exceeds the block size limit.
    """
    part_sizes = [size for _, size in edges.groupBy("part_id").count().collect()]
    n_edges = sum(part_sizes)
    max_edges = _max_block_edges(edges.sparkSession)
    if all(size <= max_edges for size in part_sizes):
        return _network(
            with_partition_key(edges).withColumn("block", F.expr("int(part_id)")),
            n_edges,
        )
    partitioned = _range_partition_edges(edges, n_edges // max_edges + 1, "part_id")
    # Range and part ids are both non-decreasing in sort order, so their sum is unique per pair.
    return _network(
        partitioned.withColumn("block", F.expr("int(block + part_id)")), n_edges
    )


def with_partition_key(
    edges: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``place``, the key used to partition edges into blocks, if it is missing.

    Args:
        keep: the columns to retain in addition to the key and the ids; defaults to all.
    """
    keyed = (
        edges
        if "place" in edges.columns
        else edges.withColumn("place", _z_order_key(edges))
    )
    return (
        keyed
        if keep is None
        else keyed.select("segment_id", *ENDPOINT_ID_COLUMNS, *keep, "place")
    )


def _range_partition_edges(
    edges: DataFrame, n_partitions: int, *leading_cols: str
) -> DataFrame:
    partitioned = with_partition_key(edges).repartitionByRange(
        n_partitions, *leading_cols, "place", "segment_id"
    )
    return partitioned.withColumn("block", F.spark_partition_id())


def _network(edges: DataFrame, n_edges: int) -> BlockNetwork:
    staged_edges = stage(edges)
    endpoints = staged_edges.select(
        "block", F.explode(F.array(*ENDPOINT_ID_COLUMNS)).alias("id")
    )
    junctions, stats = measured(
        stage,
        endpoints.distinct().groupBy("id").agg(F.collect_list("block").alias("blocks")),
        F.count("*").alias("n_vertices"),
        F.expr("coalesce(sum(if(size(blocks) > 1, size(blocks), 0)), 0) AS n_gates"),
        F.max(F.array_max("blocks")).alias("last_block"),
    )
    counts = (
        (stats["last_block"] or 0) + 1,
        n_edges,
        stats["n_vertices"],
        stats["n_gates"],
    )
    return BlockNetwork(staged_edges, junctions, *counts)


def _z_order_key(edges: DataFrame) -> Column:
    if not set(COORDINATE_COLUMNS) <= set(edges.columns):
        return F.lit(0)
    # The key is the same for both directions of a road and tolerates one invalid endpoint.
    return F.greatest(z_order("from_x", "from_y"), z_order("to_x", "to_y"))


def _choose_block_count(spark: SparkSession, n_edges: int) -> int:
    """Return a block count that keeps the cores busy and respects the task size limit."""
    n_cores = spark.sparkContext.defaultParallelism
    target_parallelism = min(n_cores, math.ceil(n_edges / TARGET_BLOCK_EDGES))
    return max(target_parallelism, math.ceil(n_edges / _max_block_edges(spark)))


def _max_block_edges(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BLOCK_EDGES_SETTING, str(DEFAULT_MAX_BLOCK_EDGES)))
