"""Find a cycle of negative total cost, and name its segments.

Every such cycle can be entered at a junction from which all its partial sums are negative. So
Bellman-Ford may start at zero everywhere and follow negative sums only. It then stays next to the
descents, and takes as many steps as the longest such stretch has edges, on a network of any size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.operators.blocks import BlockNetwork
from wattpath.operators.search import nearest_sources
from wattpath.workspace import cached, checkpoint, measured, stage

# Add a per-edge tolerance just above the rounding error, so zero-cost cycles are never reported.
_NEXT_SCORE = "score + weight + 1e-11 + 1e-15 * (abs(score) + abs(weight))"
_OFFER = f"struct({_NEXT_SCORE} AS score, true AS news, legs) AS label"
_LEG = "struct(segment_id, from_id, weight)"
_KEY = ["scenario", "id"]
# Including the block in the join key spreads high-degree junctions across many tasks.
_ORIGIN = ["from_id", "block", "scenario"]
# Only newly improved labels are propagated, so previous labels keep their score but drop the path.
_OLDER = "struct(score, false AS news, slice(legs, 1, 0) AS legs) AS label"


def find_negative_cycles(network: BlockNetwork, sources: DataFrame) -> DataFrame:
    """Find one simple cycle of negative ``weight`` per scenario, if reachable from its sources.

    Returns:
        ``scenario``, the cycle's ``segment_ids`` in path order, and their total ``cycle_cost``.
    """
    zero_weight_network = network.with_edges(
        network.edges.withColumn("weight", F.lit(0.0))
    )
    reachable = nearest_sources(zero_weight_network, sources).selectExpr(
        "scenario", "id AS from_id"
    )
    edges = network.edges.join(reachable, ["scenario", "from_id"], "left_semi")
    by_origin = edges.select(*_ORIGIN, "segment_id", "to_id", "weight").repartition(
        *_ORIGIN
    )
    with cached(by_origin.sortWithinPartitions(_ORIGIN)) as partitioned_edges:
        return _find_cycles_by_relaxation(partitioned_edges, network.junctions)


def _find_cycles_by_relaxation(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Find negative cycles in pre-partitioned edges, shuffling only labels in each iteration."""
    paths = edges.filter("weight < 0").selectExpr(
        "*", "0d AS score", f"array({_LEG}) AS legs"
    )
    previous_labels, cycles = [], []
    while True:
        candidates = paths.selectExpr("scenario", "to_id AS id", _OFFER)
        merged = reduce(
            DataFrame.union, previous_labels, candidates.filter("label.score < 0")
        )
        labels = (
            merged.groupBy(_KEY)
            .agg(F.min("label").alias("label"))
            .select(*_KEY, "label.*")
        )
        # A path that improves the score of a junction it already visited contains a negative cycle.
        labels, metrics = measured(
            checkpoint,
            labels.withColumn("loop", F.expr("int(array_position(legs.from_id, id))")),
            F.count_if("news").alias("n_news"),
            F.expr("count_if(loop > 0) AS n_loops"),
        )
        if metrics["n_loops"] or not cycles:
            cycles.append(stage(_select_shortest_cycles(labels)))
            labels = labels.join(cycles[-1], "scenario", "left_anti")
        if not metrics["n_news"]:
            return reduce(DataFrame.union, cycles)
        previous_labels = [labels.selectExpr(*_KEY, _OLDER)]
        frontier = (
            labels.filter("news")
            .join(junctions, "id")
            .withColumnRenamed("id", "from_id")
        )
        paths = edges.join(frontier.withColumn("block", F.explode("blocks")), _ORIGIN)
        paths = paths.withColumn("legs", F.expr(f"array_append(legs, {_LEG})"))


def _select_shortest_cycles(labels: DataFrame) -> DataFrame:
    cycles = labels.filter("loop > 0").withColumn(
        "legs", F.expr("slice(legs, loop, size(legs))")
    )
    shortest = cycles.groupBy("scenario").agg(
        F.expr("min(struct(size(legs), legs)).legs AS legs")
    )
    return shortest.selectExpr(
        "scenario",
        "legs.segment_id AS segment_ids",
        "aggregate(legs, 0d, (total, leg) -> total + leg.weight) AS cycle_cost",
    )
