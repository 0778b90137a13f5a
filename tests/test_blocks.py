"""Test that partitioning a network into blocks does not recompute its edges."""

from tests.support import assert_same_rows
from wattpath.operators.blocks import (
    MAX_BLOCK_EDGES_SETTING,
    blocks_of_layout,
    split_into_blocks,
)


def test_edges_are_computed_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    chain = spark.range(100).selectExpr(
        "id AS segment_id", "id AS from_id", "id + 1 AS to_id"
    )
    network = split_into_blocks(chain.mapInArrow(count_rows, chain.schema))
    assert row_counter.value == network.n_edges == network.edges.count() == 100


def test_partitions_within_block_size_limit_are_not_split(spark, configure):
    configure({MAX_BLOCK_EDGES_SETTING: 200})
    chain = spark.range(300).selectExpr(
        "id AS segment_id", "id AS from_id", "id + 1 AS to_id", "int(id % 3) AS part_id"
    )
    sizes = blocks_of_layout(chain).edges.groupBy("part_id", "block").count()
    assert_same_rows(sizes, [(part_id, part_id, 100) for part_id in range(3)])
