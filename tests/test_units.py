"""Tests that the number of blocks per task stays bounded as scenarios replicate the network."""

from pyspark.sql import functions as F

from wattpath.operators.blocks import (
    BLOCKS_PER_CORE,
    MAX_BLOCK_EDGES_SETTING,
    split_into_blocks,
)
from wattpath.operators.routing import create_pair_df
from wattpath.operators.search import Search


def test_task_count_scales_with_scenarios_when_blocks_are_full(spark, configure):
    configure({MAX_BLOCK_EDGES_SETTING: 10})
    chain_df = spark.range(40).selectExpr(
        "id AS segment_id", "id AS from_id", "id + 1 AS to_id"
    )
    network = split_into_blocks(chain_df).copied([str(n) for n in range(24)])
    with Search.between(network, create_pair_df(spark, 0, 40)).laid_out(
        network.edges
    ) as partitioned_df:
        units_per_task = (
            partitioned_df.groupBy(F.spark_partition_id())
            .agg(F.count_distinct("unit"))
            .collect()
        )
    assert sum(n_units for _, n_units in units_per_task) == 24 * network.n_blocks
    assert max(n_units for _, n_units in units_per_task) <= BLOCKS_PER_CORE
