"""Batched multi-round draws match per-round draws and require no extra hashing."""

from tests.support import physical_plan
from wattpath.operators.policies import Policy


def test_each_draw_hashes_its_key_once(spark):
    edges_df = spark.range(20).toDF("segment_id")
    policy = Policy("thompson")
    batched_df = edges_df.select(policy.all_z(range(2, 5)).alias("draws"))
    per_round_df = edges_df.select(*(policy.z(round_no) for round_no in range(2, 5)))
    assert [row.draws for row in batched_df.collect()] == [
        list(row) for row in per_round_df.collect()
    ]
    assert physical_plan(batched_df).count("md5(") == 1
