"""Directed multigraph operations on an edge table. Self-loops and parallel edges always count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.sources.tables import ENDPOINT_ID_COLUMNS

NO_DISTRICT = -1


def explode_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per edge endpoint, with its ``id`` and whether the edge ``leaves`` it."""
    endpoints = edges.select(
        *extra_cols, F.posexplode(F.array(*ENDPOINT_ID_COLUMNS)).alias("end", "id")
    )
    return endpoints.select(*extra_cols, "id", (F.col("end") == 0).alias("leaves"))


def graph_vertices(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct endpoint ``id`` with its ``out_degree`` and ``in_degree``."""
    is_outgoing = F.col("leaves")
    return (
        explode_endpoints(edges, *group_cols)
        .groupBy(*group_cols, "id")
        .agg(
            F.count_if(is_outgoing).alias("out_degree"),
            F.count_if(~is_outgoing).alias("in_degree"),
        )
    )


def graph_size(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``n_edges``, ``n_vertices`` and ``n_pairs`` (distinct ordered id pairs) in one scan."""
    pairs = edges.groupBy(*group_cols, *ENDPOINT_ID_COLUMNS).agg(
        F.count("*").alias("n_parallel")
    )
    is_outgoing = F.col("leaves")
    vertices = (
        explode_endpoints(pairs, *group_cols, "n_parallel")
        .groupBy(*group_cols, "id")
        .agg(
            F.sum(F.when(is_outgoing, F.col("n_parallel"))).alias("n_edges"),
            F.count_if(is_outgoing).alias("n_pairs"),
        )
    )
    return vertices.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("n_edges")).alias("n_edges"),
        F.count("*").alias("n_vertices"),
        F.zeroifnull(F.sum("n_pairs")).alias("n_pairs"),
    )


def edge_triplets(
    edges: DataFrame,
    junctions: DataFrame,
    attributes: Sequence[str],
    ends: Sequence[str] = ("from", "to"),
) -> DataFrame:
    """Add ``from_<attribute>`` and ``to_<attribute>``; null where the junction is unknown."""
    for end in ends:
        lookup = junctions.select(
            F.col("junction_id").alias(f"{end}_id"),
            *(F.col(name).alias(f"{end}_{name}") for name in attributes),
        )
        edges = edges.join(lookup, f"{end}_id", "left").select(
            *edges.columns, *lookup.columns[1:]
        )
    return edges


def with_district(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Add the ``district`` of each edge's origin, or ``NO_DISTRICT`` if it has none."""
    origins = edge_triplets(edges, junctions, ["district"], ends=["from"])
    district = F.coalesce("from_district", F.lit(NO_DISTRICT))
    return origins.select(*edges.columns, district.alias("district"))
