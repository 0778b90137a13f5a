"""Compute a locality-preserving edge order for networks without coordinates.

The graph is coarsened as in multilevel graph partitioning: junctions merge with their neighbours
until no edge connects different clusters. Each level roughly halves the number of clusters.
Sorting by cluster, from coarse to fine, then acts as a space-filling curve.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.skew import skew_aware_join
from wattpath.sources.tables import COORDINATE_COLUMNS, ENDPOINT_ID_COLUMNS
from wattpath.workspace import measured, stage


def with_locality_keys(edges: DataFrame) -> DataFrame:
    """Add the ``place`` sort key for splitting edges into blocks, unless they have coordinates."""
    if set(COORDINATE_COLUMNS) <= set(edges.columns):
        return edges
    links, n_links = _aggregate_neighbour_pairs(
        edges.select(*ENDPOINT_ID_COLUMNS, F.lit(1).alias("n_edges"))
    )
    levels = []
    while n_links:
        levels.append(parents := _choose_parents(links, seed=len(levels)))
        for id_col in ENDPOINT_ID_COLUMNS:
            links = links.join(parents.toDF(id_col, "parent"), id_col).drop(id_col)
            links = links.withColumnRenamed("parent", id_col)
        links, n_links = _aggregate_neighbour_pairs(links)

    cluster_paths = edges.sparkSession.range(0).select(
        "id", F.array("id").alias("place")
    )
    for parents in reversed(levels):
        joined = skew_aware_join(
            parents, cluster_paths.toDF("parent", "place"), "parent", "left"
        )
        cluster_paths = joined.selectExpr(
            "id", "array_append(nvl(place, array(parent)), id) AS place"
        )
    # Ranks sort junctions in the same order as their cluster paths, so edges only need the rank.
    ranks = (
        stage(cluster_paths)
        .orderBy("place")
        .select("id", F.monotonically_increasing_id())
    )
    return skew_aware_join(
        edges, stage(ranks.toDF("from_id", "place")), "from_id", "left"
    )


def _aggregate_neighbour_pairs(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return ``n_edges`` per undirected pair, excluding self-loops, and the number of pairs."""
    endpoints = F.least(*ENDPOINT_ID_COLUMNS).alias("from_id"), F.greatest(
        *ENDPOINT_ID_COLUMNS
    ).alias("to_id")
    pairs = (
        edges.filter("from_id <> to_id")
        .groupBy(*endpoints)
        .agg(F.sum("n_edges").alias("n_edges"))
    )
    links, metrics = measured(stage, pairs, F.count("*").alias("n_links"))
    return links, metrics["n_links"]


def _choose_parents(links: DataFrame, seed: int) -> DataFrame:
    """Choose an endpoint of each ``id``'s heaviest link as its parent; a seeded hash breaks ties.

    A vertex chosen by another becomes its own parent, so that every cluster is connected.
    """
    sort_keys = (
        f"struct(-n_edges AS n, xxhash64({seed}, {c}) AS draw, {c} AS id)"
        for c in ENDPOINT_ID_COLUMNS
    )
    min_key = F.least(*map(F.expr, sort_keys))
    endpoints = links.select(
        F.explode(F.array(*ENDPOINT_ID_COLUMNS)).alias("id"), min_key.alias("first")
    )
    candidates = endpoints.groupBy("id").agg(F.min("first")["id"].alias("parent"))
    members = candidates.selectExpr("explode(array(id, parent)) AS id", "parent")
    return stage(
        members.groupBy("id").agg(F.expr("max_by(parent, parent = id) AS parent"))
    )
