"""Connected and strongly connected components.

Both use the block search for label propagation: with zero-weight edges, a junction's nearest
source is the minimum label that reaches it. Labels are hashes of the ids, because in random
order a junction is relabelled only about ``log n`` times. ``xxhash64`` of one 64-bit value is
invertible, so the labels of two junctions never collide.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattpath.operators.blocks import BlockNetwork
from wattpath.operators.graph import explode_endpoints
from wattpath.operators.search import nearest_sources
from wattpath.skew import skew_aware_join
from wattpath.sources.tables import ENDPOINT_ID_COLUMNS
from wattpath.workspace import measured, stage

_EDGE = ["block", "segment_id", "from_id", "to_id"]
_PIECE = ["scenario", "piece"]
_SWAP_ENDS = {"from_id": "to_id", "to_id": "from_id"}


def connected_components(network: BlockNetwork) -> DataFrame:
    """Return each junction's ``scenario``, ``id`` and weakly connected component ``label``.

    Each block is first contracted to its local components. Only the links between those and their
    boundary junctions are searched, so no task has to index a whole block in both directions.
    """
    local_components = stage(_local_components(network.edges))
    boundary = local_components.join(
        network.junctions.where("size(blocks) > 1"), "id", "left_semi"
    )
    link_exprs = [
        "xxhash64(id, block) AS segment_id",
        "id AS from_id",
        "piece AS to_id",
    ]
    links = stage(boundary.selectExpr("scenario", "block", *link_exprs))
    labels = _propagate_min_labels(network, links.unionByName(_reverse_edges(links)))
    labelled = skew_aware_join(
        local_components, labels.toDF("scenario", "piece", "label"), _PIECE, "left"
    )
    label = F.coalesce("label", F.xxhash64("piece"))
    return labelled.groupBy("scenario", "id").agg(F.min(label).alias("label"))


def strongly_connected_components(network: BlockNetwork) -> DataFrame:
    """Group mutually reachable junctions into components.

    All members of a component share the same minimum upstream and minimum downstream label. A
    component is resolved when those two are equal, and edges whose endpoints have different labels
    cannot lie on a cycle. Each iteration removes both and relabels the remaining graph.

    Returns:
        ``id``, ``component_id`` (the component's minimum id) and ``component_size``.
    """
    edges = network.edges.select(_EDGE)
    n_edges = network.n_edges
    assignments = [
        network.junctions.select("id", F.lit(None).cast("long").alias("label"))
    ]
    while n_edges:
        colours = _colour_vertices(network, edges)
        is_resolved = F.col("colour.upstream") == F.col("colour.downstream")
        assignments.append(colours.where(is_resolved).select("id", "colour.upstream"))
        unresolved = colours.where(~is_resolved)
        out_edges = edges.join(unresolved.withColumnRenamed("id", "from_id"), "from_id")
        remaining = out_edges.join(
            unresolved.withColumnRenamed("id", "to_id"), ["to_id", "colour"]
        )
        edges, stats = measured(
            stage, remaining.select(_EDGE), F.count("*").alias("n_edges")
        )
        n_edges = stats["n_edges"]

    # An unresolved junction whose edges were all pruned is a singleton component.
    label = F.coalesce(F.max("label"), F.xxhash64("id")).alias("label")
    members = reduce(DataFrame.union, assignments).groupBy("id").agg(label)
    components = members.groupBy("label").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_aware_join(members, components, "label").drop("label")


def _local_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its component's minimum id (``piece``) per ``scenario`` and ``block``."""

    def union_find(key: tuple, block: pa.Table) -> pa.Table:
        endpoints = np.stack([block[name].to_numpy() for name in ENDPOINT_ID_COLUMNS])
        ids, (src, dst) = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(ids))
        while (needs_merge := src != dst).any():
            src, dst = src[needs_merge], dst[needs_merge]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root[root] != root).any():
                root = root[root]
            src, dst = root[src], root[dst]
        columns = [*(pa.repeat(value, len(ids)) for value in key), ids, ids[root]]
        return pa.table(columns, names=["scenario", "block", "id", "piece"]).cast(
            schema
        )

    schema = pa.schema(
        {"scenario": "string", "block": "int32", "id": "int64", "piece": "int64"}
    )
    blocks = edges.select("block", "scenario", *ENDPOINT_ID_COLUMNS).groupBy(
        "scenario", "block"
    )
    return blocks.applyInArrow(union_find, from_arrow_schema(schema))


def _colour_vertices(network: BlockNetwork, edges: DataFrame) -> DataFrame:
    """Compute each junction's ``colour``: its minimum ``upstream`` and ``downstream`` labels."""
    directions = {"upstream": edges, "downstream": _reverse_edges(edges)}
    scenario_edges = [
        df.withColumn("scenario", F.lit(name)) for name, df in directions.items()
    ]
    labels = _propagate_min_labels(
        network, reduce(DataFrame.unionByName, scenario_edges)
    )
    pivoted = labels.groupBy("id").pivot("scenario", list(directions)).min("label")
    return stage(pivoted.select("id", F.struct(*directions).alias("colour")))


def _propagate_min_labels(network: BlockNetwork, edges: DataFrame) -> DataFrame:
    """Assign each junction the minimum ``label`` of itself and all junctions that reach it."""
    # A label propagates only if no direct predecessor has a smaller one, so seed only those labels.
    seeds = (
        explode_endpoints(edges, "scenario", "from_id")
        .groupBy("scenario", "id")
        .agg(F.min(F.xxhash64("from_id")).alias("least_nearby"))
        .withColumn("source_id", F.xxhash64("id"))
        .where("source_id <= least_nearby")
    )
    reached = nearest_sources(
        network.with_edges(edges.withColumn("weight", F.lit(0.0))), seeds
    )
    return reached.select("scenario", "id", F.col("source_id").alias("label"))


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {name: F.col(opposite) for name, opposite in _SWAP_ENDS.items()}
    )
