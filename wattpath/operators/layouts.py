"""Assign edges to graph partitions and compute partition quality metrics.

The metrics take edges with partition assignments: ``layout``, ``part_id``, ``from_id`` and
``to_id``. A vertex belongs to every partition that contains one of its incident edges.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.functions.hashing import HASH_LAYOUTS
from wattpath.functions.numeric import is_finite
from wattpath.operators.clustering import (
    DEFAULT_SEED,
    ORIGIN,
    gmm_clusters,
    kmeans_clusters,
)
from wattpath.operators.graph import explode_endpoints
from wattpath.sources.tables import COORDINATE_COLUMNS

CLUSTER_LAYOUTS = {
    "kmeans": (kmeans_clusters, COORDINATE_COLUMNS),
    "gmm": (gmm_clusters, ORIGIN),
}
LAYOUT_KINDS = (*CLUSTER_LAYOUTS, *HASH_LAYOUTS)

# 2^14 HyperLogLog registers give a standard error of 0.8% using 8 KB per partition.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Layout:
    """A strategy for splitting edges into ``n_parts`` partitions, by ``kind`` (``LAYOUT_KINDS``)."""

    kind: str
    n_parts: int
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.kind not in LAYOUT_KINDS:
            raise ValueError(
                f"unknown layout {self.kind!r}; choose from {LAYOUT_KINDS}"
            )
        if self.n_parts < 1:
            raise ValueError("a layout needs at least one part")

    def assign(self, edges: DataFrame) -> DataFrame:
        """Add a zero-based ``part_id``. Cluster layouts assign 0 if coordinates are not finite."""
        if self.n_parts == 1:
            return edges.withColumn("part_id", F.lit(0))
        if self.kind in HASH_LAYOUTS:
            return edges.withColumn("part_id", HASH_LAYOUTS[self.kind](self.n_parts))
        cluster_fn, coordinate_cols = CLUSTER_LAYOUTS[self.kind]
        clustered = cluster_fn(edges, self.n_parts, self.seed)
        unclustered = edges.filter(~is_finite(*coordinate_cols)).withColumn(
            "part_id", F.lit(0)
        )
        return clustered.select(
            *edges.columns, F.col("cluster").alias("part_id")
        ).union(unclustered)


def place(edges: DataFrame, part_exprs: Mapping[str, Column]) -> DataFrame:
    """Repeat each edge once per named ``layout``, with its ``part_id`` in that layout."""
    assignments = (
        F.struct(F.lit(name).alias("layout"), expr.alias("part_id"))
        for name, expr in part_exprs.items()
    )
    return edges.select("*", F.inline(F.array(*assignments)))


def part_sizes(edges: DataFrame, n_parts: int) -> Column:
    """Return the edge counts of partitions 0 to ``n_parts - 1`` as an array scalar subquery."""
    counts = edges.groupBy("part_id").count()
    size_map = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("*"))).alias("sizes")
    )
    sizes = (F.zeroifnull(F.col("sizes")[part_id]) for part_id in range(n_parts))
    return size_map.select(F.array(*sizes)).scalar()


def partition_stats(assigned_edges: DataFrame) -> DataFrame:
    """Count ``n_edges``, ``n_vertices`` and ``n_cut_vertices`` (shared vertices) per partition.

    ``n_first_vertices`` and ``n_first_cut_vertices`` count a vertex only in its lowest-numbered
    partition, so they sum to the totals for the layout.
    """
    memberships = (
        explode_endpoints(assigned_edges, "layout", "part_id")
        .groupBy("layout", "id", "part_id")
        .agg(F.count_if("leaves").alias("n_edges"))
    )
    vertices = memberships.groupBy("layout", "id").agg(
        F.sort_array(F.collect_list(F.struct("part_id", "n_edges"))).alias("parts")
    )
    is_cut = F.col("is_cut")
    is_first = F.col("index") == 0
    replicas = vertices.select(
        "layout",
        (F.size("parts") > 1).alias("is_cut"),
        F.posexplode("parts").alias("index", "part"),
    )
    return replicas.groupBy("layout", F.col("part.part_id").alias("part_id")).agg(
        F.sum("part.n_edges").alias("n_edges"),
        F.count("*").alias("n_vertices"),
        F.count_if(is_cut).alias("n_cut_vertices"),
        F.count_if(is_first).alias("n_first_vertices"),
        F.count_if(is_first & is_cut).alias("n_first_cut_vertices"),
    )


def layout_report(assigned_edges: DataFrame) -> DataFrame:
    """Report ``balance`` (max / mean partition size), cut vertices and replication per layout."""
    return (
        partition_stats(assigned_edges)
        .groupBy("layout")
        .agg(
            F.count("*").cast("int").alias("n_parts"),
            (F.max("n_edges") / F.avg("n_edges")).alias("balance"),
            F.sum("n_first_cut_vertices").alias("n_cut_vertices"),
            (F.sum("n_vertices") / F.sum("n_first_vertices")).alias("replication"),
        )
    )


def shared_vertices(assigned_edges: DataFrame) -> DataFrame:
    """Count junctions with an incoming edge in ``from_part`` and an outgoing one in ``to_part``."""
    is_outgoing = F.col("leaves")
    part_id = F.col("part_id")
    junctions = (
        explode_endpoints(assigned_edges, "layout", "part_id")
        .distinct()
        .groupBy("layout", "id")
        .agg(
            F.sort_array(F.collect_list(F.when(~is_outgoing, part_id))).alias(
                "entering"
            ),
            F.sort_array(F.collect_list(F.when(is_outgoing, part_id))).alias("leaving"),
        )
    )
    # Most junctions share a few partition sets, so pre-aggregate before exploding into pairs.
    return (
        junctions.groupBy("layout", "entering", "leaving")
        .count()
        .withColumn("from_part", F.explode("entering"))
        .withColumn("to_part", F.explode("leaving"))
        .filter("from_part <> to_part")
        .groupBy("layout", "from_part", "to_part")
        .agg(F.sum("count").alias("n_junctions"))
    )


def estimate_part_vertices(assigned_edges: DataFrame) -> DataFrame:
    """Compute ``n_edges`` and ``approx_vertices`` per partition, shuffling only sketches."""
    sketch = F.hll_sketch_agg("id", SKETCH_BITS)
    return (
        explode_endpoints(assigned_edges, "layout", "part_id")
        .groupBy("layout", "part_id")
        .agg(
            F.count_if("leaves").alias("n_edges"),
            F.hll_sketch_estimate(sketch).alias("approx_vertices"),
        )
    )
