"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join that adaptive query execution can split, so node degree is
not limited. The edge count never grows, and a chain of n nodes converges in about log n
iterations. Each iteration is staged to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.skew import skew_aware_join
from wattpath.workspace import measured, stage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the smallest node in its component as ``root``.

    Args:
        edges: ``high`` and ``low`` endpoints, with ``high > low``. Duplicates are allowed.
    """
    while True:
        edges = stage(edges.distinct())
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), F.count("*").alias("degree")
        )
        n_unconverged = F.count_if(F.expr("root < node AND degree > 1")).alias(
            "n_unsettled"
        )
        nodes, metrics = measured(stage, nodes, n_unconverged)
        if not metrics["n_unsettled"]:
            return nodes.select("node", "root")
        large_stars = edges.join(nodes, F.col("low") == F.col("node")).select(
            "high", "root"
        )
        edges = _small_star_step(large_stars.withColumnRenamed("root", "low"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return skew_aware_join(edges, min_neighbours, "high").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )
