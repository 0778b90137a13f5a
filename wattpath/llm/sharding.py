"""Sharding that preserves the corpus's source distribution by proportional stratified interleaving.

Each source is ordered by a seeded hash and spread evenly over [0, 1). Sorting all rows by that
fractional rank interleaves the sources proportionally, so any contiguous range, and thus every
shard, matches the overall distribution to within a few rows per source.

Both ranking steps operate only on keys and use range partitioning, so large sources are split
across partitions. The full rows are shuffled once, to join them to their shard assignments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.llm.rows import add_row_keys, unpacked
from wattpath.skew import assign_range_chunks, compute_chunked_windows


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    stratum_col: str = "source",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive 0-based position in the shard.

    Shard row counts differ by at most one, and the result does not depend on partitioning. Rows
    with a null source form their own stratum. Rows with null or duplicate ids each get a distinct
    slot. Other columns do not affect the assignment; existing ``shard`` and ``slot`` columns are
    replaced. With fewer rows than shards, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed_df = add_row_keys(df, id_col)
    hashed_keys = keyed_df.select(
        "key",
        F.struct(F.col("row")[stratum_col].alias("name")).alias("stratum"),
        F.xxhash64(F.lit(seed), "key").alias("draw"),
    )
    # Give each source its own offset, or all single-row sources would land in the same shard.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 11) / 2.0**53
    fractional_ranks = _rank_within_groups(hashed_keys, ["stratum"], "draw").select(
        "key", ((F.col("rank") + offset) / F.col("n_rows")).alias("fraction")
    )
    assignments = (
        _rank_within_groups(fractional_ranks, [], "fraction")
        .withColumn("shard", F.expr(f"int(rank * {n_shards} div n_rows)"))
        .withColumn(
            "slot", F.expr(f"rank - (shard * n_rows + {n_shards - 1}) div {n_shards}")
        )
    )
    return unpacked(
        keyed_df.join(assignments, "key"), shard=F.col("shard"), slot=F.col("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by ``shard``, and read them back.

    Every file is sorted by ``slot`` and holds a uniform sample of its shard. A loader may read a
    shard's files in any order, or merge them by slot for the exact interleaving.
    """
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add the 0-based ``rank`` in each group and the group's ``n_rows``, breaking ties by key."""
    sort_cols = [order_col, "key"]
    return compute_chunked_windows(
        assign_range_chunks(df, group_cols, sort_cols),
        group_cols,
        sort_cols,
        sum_before={"rank": F.lit(1)},
        sum_overall={"n_rows": F.lit(1)},
    )
