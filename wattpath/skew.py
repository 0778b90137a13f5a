"""Joins, deduplication and window functions that stay parallel on skewed keys."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpath.workspace import stage

CHUNK_COLUMN = "chunk"
N_SALTS = 16

_SALT_COLUMN = "join_salt"


def skew_aware_join(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to the result of an aggregation.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. An aggregation on the join key shares the join's shuffle, which disables this
    optimization; rebalancing its output re-enables it. A small table is still broadcast.
    """
    return skewed_df.join(
        aggregated_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Join a large DataFrame to a lookup with few keys, using salting instead of a broadcast.

    The lookup is replicated ``N_SALTS`` times, and each row of ``df`` is salted with a hash of its
    ``salt_by`` columns. AQE can split each salted partition further.
    """
    salted_df = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(*salt_by), N_SALTS))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [*on, _SALT_COLUMN]).drop(_SALT_COLUMN)


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ``id_col`` value. Streaming queries keep the ids in state indefinitely.

    Spark deduplicates before the shuffle only in batch queries. For streams, this function adds
    that map-side step so that a repeatedly redelivered row cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([id_col])


def assign_range_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and add the ``chunk`` column for :func:`compute_chunked_windows`."""
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return stage(partitioned_df.withColumn(CHUNK_COLUMN, F.spark_partition_id()))


def compute_chunked_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sum_before: Mapping[str, Column] | None = None,
    sum_overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute window functions per key without shuffling all of a key's rows to one task.

    Windows are evaluated within each chunk, then combined using one summary row per chunk.

    Args:
        df: input with non-null ``keys`` and a ``chunk`` that is non-decreasing along ``order_by``.
        order_by: sort columns that uniquely identify a row within a key.
        sum_before: output columns that sum a value over the key's preceding rows; 0 for the first.
        sum_overall: output columns that sum a value over all of the key's rows.
        previous: output columns that lag a value by one row; null for the key's first row.
    """
    chunk_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    local_exprs = {}
    summary_exprs = {}
    carry_exprs = {}
    output_exprs = {}
    for frame, sum_exprs in ((preceding_frame, sum_before), (full_frame, sum_overall)):
        for name, expr in (sum_exprs or {}).items():
            local_exprs[name] = F.sum(expr).over(chunk_window.rowsBetween(*frame))
            summary_exprs[name] = F.sum(expr)
            current_chunk_sum = F.col(name) if frame == full_frame else 0
            carry_exprs[name] = (
                F.sum(name).over(key_window.rowsBetween(*frame)) - current_chunk_sum
            )
            output_exprs[name] = F.zeroifnull(name) + F.zeroifnull(f"carried_{name}")
    for name, expr in (previous or {}).items():
        local_exprs[name] = F.lag(expr).over(chunk_window)
        summary_exprs[name] = F.max_by(
            expr, order_by[0] if len(order_by) == 1 else F.struct(*order_by)
        )
        carry_exprs[name] = F.lag(name).over(key_window)
        output_exprs[name] = F.when(
            F.col("opens_chunk"), F.col(f"carried_{name}")
        ).otherwise(F.col(name))

    carry_df = (
        df.groupBy(*keys, CHUNK_COLUMN)
        .agg(*(expr.alias(name) for name, expr in summary_exprs.items()))
        .select(
            *keys,
            CHUNK_COLUMN,
            F.count("*").over(key_window.rowsBetween(*full_frame)).alias("n_chunks"),
            *(expr.alias(f"carried_{name}") for name, expr in carry_exprs.items()),
        )
        .filter("n_chunks > 1")
    )
    windowed_df = df.withColumns(
        {**local_exprs, "opens_chunk": F.row_number().over(chunk_window) == 1}
    )
    return windowed_df.join(carry_df, [*keys, CHUNK_COLUMN], "left").select(
        *df.columns, *(expr.alias(name) for name, expr in output_exprs.items())
    )
