"""Exact top-k search by inner product, with block-max pruning (Mallia et al., 2024).

Each dimension of an integer vector is a term. The index splits documents, sorted by id, into small
blocks, and stores each block's forward index and per-term maximum and minimum weights. A query
computes an upper bound per block from the maxima (the minima for negative query weights), scores
blocks in descending bound order, and stops at the first bound below its k-th best score.

Blocks are grouped into segments and queries into batches, both of bounded size. A task searches
several segments for one batch and keeps a running top-k, so it can prune more in later segments.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpath.llm.tasks import configure_executors, partition_count_for_groups
from wattpath.workspace import measured, stage

_SEGMENTS_PER_LANE = 16
_RUN_GROWTH = 4
_HIT_SCHEMA = "batch long, slot long, query_id long, vec_id long, score long"

Batches = Iterator[pa.RecordBatch]
Hit = tuple[int, int]


@dataclass(frozen=True)
class Segment:
    """Consecutive index blocks. Every array has one entry per block; the last block is padded."""

    ids: np.ndarray
    is_document: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> "Segment":
        """Index vectors in input order, padding the last block with copies of the last vector."""
        positions = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        rows = np.minimum(positions, len(ids) - 1)
        forward = vectors[rows].astype(
            np.min_scalar_type(-min(_max_abs_weight(vectors) + 1, 2**63))
        )
        return cls(
            ids[rows],
            positions < len(ids),
            forward,
            forward.max(axis=1),
            forward.min(axis=1),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Segment":
        """Deserialize a segment written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the arrays in NumPy's ``.npz`` format."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def search(
        self,
        query_ids: list[int],
        queries: np.ndarray,
        top_hits: list[list[Hit]],
        k: int,
    ) -> int:
        """Update ``top_hits``, each query's sorted (negated score, id) pairs, in place.

        Blocks are scored in runs of increasing length, with bounds checked before each run. A block
        whose bound equals the k-th score is still scored, since a tie may have a smaller id.

        Returns:
            The number of blocks scored.
        """
        n_terms = min(queries.shape[1], self.forward.shape[2])
        fits_int64 = (
            _max_abs_weight(queries) * _max_abs_weight(self.forward) * n_terms < 2**63
        )
        queries, forward, maxima, minima = (
            weights[..., :n_terms].astype(np.int64 if fits_int64 else object)
            for weights in (queries, self.forward, self.maxima, self.minima)
        )
        upper_bounds = (
            np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
        )
        n_scored = 0
        for query_id, query, bounds, hits in zip(
            query_ids, queries, upper_bounds, top_hits
        ):
            pending = np.argsort(-bounds, kind="stable")
            run_size = 1
            kth_score = -hits[-1][0] if len(hits) == k else -math.inf
            while len(pending := pending[bounds[pending] >= kth_score]):
                blocks = pending[:run_size]
                pending = pending[run_size:]
                run_size = run_size * _RUN_GROWTH
                scores = forward[blocks] @ query
                ids = self.ids[blocks]
                is_candidate = (
                    (scores >= kth_score) & self.is_document[blocks] & (ids != query_id)
                )
                candidates = zip(
                    (-scores[is_candidate]).tolist(), ids[is_candidate].tolist()
                )
                hits[:] = sorted([*hits, *candidates])[:k]
                kth_score = -hits[-1][0] if len(hits) == k else kth_score
                n_scored += len(blocks)
        return n_scored


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame, *, block_size: int = 16, segment_size: int = 4096
) -> DataFrame:
    """Build a storable index table from rows of ``vec_id`` and integer ``vector``.

    Rows with a null id, vector or component are dropped. Rows are not deduplicated.
    """
    configure_executors()
    partitioned = _filter_valid_vectors(vectors).repartitionByRange("vec_id", "vector")
    return partitioned.sortWithinPartitions("vec_id", "vector").mapInArrow(
        partial(_build_segments, block_size, segment_size),
        "first_id long, segment binary",
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, *, batch_size: int = 1024
) -> DataFrame:
    """Return up to ``k`` documents with the highest inner product for each query.

    Ties are broken by ascending id. Documents with the same id as the query are excluded. Terms
    missing from either vector count as 0. Queries are rows of ``vec_id`` and ``vector``; they are
    deduplicated, and those containing a null are dropped. Other columns are ignored. The result is
    empty if either input is. Scores are exact; a hit whose score overflows 64 bits fails the job.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_executors()
    spark = index.sparkSession
    n_rows = F.count("*").alias("n_rows")
    numbered = index.withColumn("no", F.monotonically_increasing_id())
    index, index_metrics = measured(stage, numbered, n_rows)
    queries, query_metrics = measured(
        stage, _filter_valid_vectors(queries).distinct(), n_rows
    )
    n_batches = max(1, math.ceil(query_metrics["n_rows"] / batch_size))
    n_lanes = max(
        index_metrics["n_rows"] // _SEGMENTS_PER_LANE,
        spark.sparkContext.defaultParallelism,
    )

    batches = (
        queries.groupBy(
            F.pmod(F.xxhash64("vec_id", "vector"), n_batches).alias("batch")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("queries")
        )
        .withColumn("lane", _explode_range(n_lanes))
    )
    segments = index.select("segment", F.pmod(F.xxhash64("no"), n_lanes).alias("lane"))
    segments = segments.withColumn("batch", _explode_range(n_batches))
    join_keys = ["batch", "lane"]
    n_partitions = partition_count_for_groups(spark, n_batches * n_lanes)
    segments, batches = (
        df.repartition(n_partitions, *join_keys) for df in (segments, batches)
    )
    tiles = segments.join(batches.hint("merge"), join_keys).sortWithinPartitions(
        *join_keys
    )

    rank_window = Window.partitionBy("batch", "slot").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.mapInArrow(partial(_search_tiles, k), _HIT_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    return rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1)))


def _build_segments(block_size: int, segment_size: int, batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), segment_size):
            rows = batch.slice(start, segment_size)
            segment = Segment.of(
                rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), block_size
            )
            yield pa.record_batch(
                {"first_id": rows["vec_id"][:1], "segment": [segment.to_bytes()]}
            )


def _search_tiles(k: int, batches: Batches) -> Batches:
    tiles = (
        tile for b in batches for tile in zip(b["batch"], b["queries"], b["segment"])
    )
    for batch_id, batch_tiles in groupby(tiles, lambda tile: tile[0].as_py()):
        top_hits = None
        for _, query_batch, segment_bytes in batch_tiles:
            if top_hits is None:
                query_ids = query_batch.values.field("vec_id").to_pylist()
                queries, top_hits = _to_padded_matrix(
                    query_batch.values.field("vector")
                ), [[] for _ in query_ids]
            Segment.from_bytes(segment_bytes.as_py()).search(
                query_ids, queries, top_hits, k
            )
        rows = [
            (batch_id, slot, query_ids[slot], vec_id, -neg_score)
            for slot, hits in enumerate(top_hits)
            for neg_score, vec_id in hits
        ]
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        yield pa.record_batch(
            list(columns), ["batch", "slot", "query_id", "vec_id", "score"]
        )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
