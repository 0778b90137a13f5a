"""Routing queries that combine multiple shortest-path searches."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.operators.blocks import BlockNetwork, split_into_blocks
from wattpath.operators.policies import thompson_draw, weight_at
from wattpath.operators.regions import crop_to_regions
from wattpath.operators.search import pair_costs, shortest_costs, shortest_routes
from wattpath.skew import skew_aware_join, deduplicate_by_id, salted_join
from wattpath.workspace import stage

PAIR_KEYS = ["source_id", "target_id"]
_OUTBOUND, _INBOUND = ">", "<"
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9
# The first detour search is limited to routes within this multiple of the optimal cost.
_EXPECTED_DETOUR_FACTOR = 1.2


def create_pair_df(spark: SparkSession, source_id: int, target_id: int) -> DataFrame:
    """Create a single-row DataFrame with ``source_id`` and ``target_id``."""
    params = {"source": source_id, "target": target_id}
    return spark.sql(
        "VALUES (bigint(:source), bigint(:target)) AS (source_id, target_id)", params
    )


def with_region_scenarios(network: BlockNetwork, regions: DataFrame) -> BlockNetwork:
    """Create a scenario named after each region, with only the edges starting in its bounding box."""
    cropped = crop_to_regions(network.edges, regions)
    return network.with_edges(cropped.withColumn("scenario", F.col("region_name")))


def region_pairs(regions: DataFrame) -> DataFrame:
    """Return each region's study route endpoints, for the scenarios of :func:`with_region_scenarios`."""
    return regions.select(F.col("region_name").alias("scenario"), *PAIR_KEYS)


def pivot_scenarios(
    search_results: DataFrame, keys: Sequence[str], **columns: tuple[str, str]
) -> DataFrame:
    """Pivot scenarios into one row per key, with output columns given as ``name=(scenario, column)``."""
    return search_results.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("scenario") == scenario, F.col(column))).alias(name)
            for name, (scenario, column) in columns.items()
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``source_id`` and ``target_id``, deduplicated by ``request_id``."""
    return deduplicate_by_id(requests.select("request_id", *PAIR_KEYS), "request_id")


def join_routes_to_requests(
    requests: DataFrame, routes: DataFrame, on: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Left join requests to their routes and flag whether each target is ``reachable``."""
    joined = skew_aware_join(
        requests, routes.withColumn("reachable", F.lit(True)), on, "left"
    )
    return joined.fillna(False, ["reachable"])


def forward_and_backward_costs(
    network: BlockNetwork, sources: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Search forward from ``sources`` and backward from ``targets`` in a single run.

    Returns:
        (``scenario``, ``source_id``, ``id``, ``out_cost``) from a source to node ``id``, and
        (``scenario``, ``target_id``, ``id``, ``back_cost``) from node ``id`` to a target.
    """

    def tag_direction(df: DataFrame, direction: str) -> DataFrame:
        scenario = F.concat(F.lit(direction), "scenario")
        return network.in_each_scenario(df).withColumn("scenario", scenario)

    reversed_edges = network.edges.withColumns(
        {"from_id": F.col("to_id"), "to_id": F.col("from_id")}
    )
    edges = tag_direction(network.edges, _OUTBOUND).unionByName(
        tag_direction(reversed_edges, _INBOUND)
    )
    start_nodes = tag_direction(sources, _OUTBOUND).unionByName(
        tag_direction(targets.withColumnRenamed("target_id", "source_id"), _INBOUND)
    )
    costs = shortest_costs(network.with_edges(edges), start_nodes)

    def select_costs(direction: str, endpoint_col: str, cost_col: str) -> DataFrame:
        return costs.filter(F.col("scenario").startswith(direction)).selectExpr(
            "substring(scenario, 2) AS scenario",
            f"source_id AS {endpoint_col}",
            "id",
            f"cost AS {cost_col}",
        )

    return select_costs(_OUTBOUND, "source_id", "out_cost"), select_costs(
        _INBOUND, "target_id", "back_cost"
    )


def round_trip_costs(network: BlockNetwork, sources: DataFrame) -> DataFrame:
    """Return ``out_cost`` and ``back_cost`` between each source and node ``id``, null if unreachable."""
    targets = sources.withColumnRenamed("source_id", "target_id")
    forward, backward = forward_and_backward_costs(network, sources, targets)
    backward = backward.withColumnRenamed("target_id", "source_id")
    return forward.join(backward, ["scenario", "source_id", "id"], "full")


def find_corridor_edges(
    network: BlockNetwork, pairs: DataFrame, max_stretch: float
) -> DataFrame:
    """Return the edges on routes that cost at most ``max_stretch`` times the optimal cost.

    Args:
        pairs: one ``source_id`` and ``target_id`` per scenario.

    Returns:
        ``scenario``, ``segment_id``, ``via_cost`` (best route cost through the edge), ``best_cost``.
    """
    pairs = network.in_each_scenario(pairs)
    forward, backward = forward_and_backward_costs(
        network, pairs.drop("target_id"), pairs.drop("source_id")
    )
    target_costs = forward.join(
        pairs.selectExpr("scenario", "target_id AS id"), ["scenario", "id"]
    )
    via_cost = F.col("out_cost") + F.col("weight") + F.col("back_cost")
    edge_costs = (
        network.edges.select("scenario", "segment_id", "from_id", "to_id", "weight")
        .join(forward.withColumnRenamed("id", "from_id"), ["scenario", "from_id"])
        .join(backward.withColumnRenamed("id", "to_id"), ["scenario", "to_id"])
        .select("scenario", "segment_id", via_cost.alias("via_cost"))
    )
    best_costs = target_costs.selectExpr("scenario", "out_cost AS best_cost")
    joined = salted_join(edge_costs, best_costs, ["scenario"], ["segment_id"])
    return joined.filter(F.col("via_cost") <= max_stretch * F.col("best_cost"))


def prune_network(
    network: BlockNetwork, source_id: int, target_id: int
) -> BlockNetwork:
    """Return a subgraph that contains the shortest route for *any* weights within the bounds.

    A node is pruned if the best route through it under the ``low`` edge weights costs more than the
    best overall route under the ``high`` weights. One search of the full network thus reduces the
    input of many later searches. All edges between the remaining nodes are kept.
    """
    edges = stage(network.edges)
    pair = create_pair_df(edges.sparkSession, source_id, target_id)
    forward, backward = forward_and_backward_costs(
        network.with_edges(edges).weighted(low=F.col("low"), high=F.col("high")),
        pair.select("source_id"),
        pair.selectExpr("target_id", "'low' AS scenario"),
    )
    upper_bound = (
        forward.filter("scenario = 'high'")
        .filter(F.col("id") == target_id)
        .select("out_cost")
    )
    within_bound = (
        F.col("out_cost") + F.col("back_cost")
        <= upper_bound.scalar() * ROUNDING_TOLERANCE_FACTOR
    )
    nodes = stage(
        forward.join(backward, ["scenario", "id"]).filter(within_bound).select("id")
    )
    for endpoint_col in ("from_id", "to_id"):
        edges = edges.join(nodes.toDF(endpoint_col), endpoint_col, "left_semi")
    return split_into_blocks(edges.drop("low", "high"))


def closure_detours(
    network: BlockNetwork, cost: Column, source_id: int, target_id: int
) -> DataFrame:
    """For each edge of the shortest route, compute the cost of the best route that avoids it.

    The forward and backward shortest-path trees give the minimum route cost through each edge, so a
    cost-bounded detour search needs only the edges within that bound. Detours that exceed the initial
    bound get a second pass, bounded by the first-pass detour cost if one was found.

    Returns:
        ``position`` (1-based), ``segment_id``, ``route_cost`` and ``detour_cost`` (null if none).
    """
    pair = create_pair_df(network.edges.sparkSession, source_id, target_id)
    baseline = network.weighted(open=cost)
    closures = (
        shortest_routes(baseline, pair)
        .select(F.posexplode("segment_ids"), "cost")
        .selectExpr(
            "string(pos + 1) AS scenario",
            "col AS closed_id",
            "cost AS route_cost",
            f"cost * {_EXPECTED_DETOUR_FACTOR}d AS max_cost",
            "double(NULL) AS detour_cost",
        )
    )
    corridor_edges = baseline.edges.join(
        find_corridor_edges(baseline, pair, math.inf), ["scenario", "segment_id"]
    )
    network = network.with_edges(stage(corridor_edges.drop("scenario")))

    first_pass = _bounded_detour_costs(network, closures, pair)
    is_final = F.expr("(detour_cost <= max_cost) IS TRUE")
    unresolved = first_pass.filter(~is_final).withColumn(
        "max_cost", F.nvl("detour_cost", F.lit(math.inf))
    )
    detour_costs = first_pass.filter(is_final).unionByName(
        _bounded_detour_costs(network, unresolved, pair)
    )
    return detour_costs.selectExpr(
        "int(scenario) AS position",
        "closed_id AS segment_id",
        "route_cost",
        "detour_cost",
    )


def _bounded_detour_costs(
    network: BlockNetwork, closures: DataFrame, pair: DataFrame
) -> DataFrame:
    """Compute each closure's ``detour_cost`` over the edges with ``via_cost`` within its ``max_cost``."""
    scenarios, max_cost = closures.agg(
        F.collect_list("scenario"), F.max("max_cost")
    ).first()
    if not scenarios:
        return closures
    via_cost = F.col("via_cost") / ROUNDING_TOLERANCE_FACTOR
    is_usable = (via_cost <= F.col("max_cost")) & (
        F.col("segment_id") != F.col("closed_id")
    )
    batch_costs = []
    for batch in network.with_edges(network.edges.filter(via_cost <= max_cost)).waves(
        scenarios
    ):
        edges = salted_join(batch.edges, closures, ["scenario"], ["segment_id"])
        batch_costs.append(pair_costs(batch.with_edges(edges.filter(is_usable)), pair))
    detour_costs = reduce(DataFrame.union, batch_costs).selectExpr(
        "scenario", "cost AS detour_cost"
    )
    return stage(closures.drop("detour_cost").join(detour_costs, "scenario", "left"))


def route_shares(
    network: BlockNetwork, source_id: int, target_id: int, n_draws: int
) -> DataFrame:
    """Estimate each edge's ``share`` of shortest routes over ``n_draws`` Thompson posterior samples.

    The standard error is at most ``0.5 / sqrt(n_draws)``. Edges not on any route are omitted.
    """
    draws = F.transform(
        F.sequence(F.lit(1), F.lit(n_draws)), lambda seed: thompson_draw(seed, 1)
    )
    bounds = {
        "low": weight_at(F.array_max("draws")),
        "high": weight_at(F.array_min("draws")),
    }
    bounded_edges = (
        network.edges.withColumn("draws", draws).withColumns(bounds).drop("draws")
    )
    network = prune_network(network.with_edges(bounded_edges), source_id, target_id)

    pair = create_pair_df(network.edges.sparkSession, source_id, target_id)
    weight = weight_at(thompson_draw(seed=F.col("scenario"), round_no=1))
    routes = [
        shortest_routes(
            batch.with_edges(batch.edges.withColumn("weight", weight)), pair
        )
        for batch in network.waves([str(seed) for seed in range(1, n_draws + 1)])
    ]
    shares = (
        reduce(DataFrame.union, routes)
        .select(F.explode("segment_ids").alias("segment_id"))
        .groupBy("segment_id")
        .agg((F.count("*") / n_draws).alias("share"))
    )
    return network.edges.select("segment_id", "from_id", "to_id").join(
        shares, "segment_id"
    )


def landmark_bounds(
    network: BlockNetwork, landmarks: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Bound the cost from ``from_id`` to ``to_id`` for any number of pairs using landmark searches.

    Routing via a landmark gives ``upper_cost`` (null if no landmark lies on a route), and the
    triangle inequality gives ``lower_cost`` (Goldberg and Harrelson, SODA 2005).

    Args:
        network: a single-scenario network with non-negative weights.
        landmarks: landmark nodes, in a ``source_id`` column.
    """
    costs = round_trip_costs(network, landmarks).drop("scenario")
    origin_costs = costs.toDF("source_id", "from_id", "to_origin", "from_origin")
    destination_costs = costs.toDF(
        "source_id", "to_id", "to_destination", "from_destination"
    )
    endpoint_cols = ["from_id", "to_id"]
    with_origin_costs = skew_aware_join(
        pairs.select(endpoint_cols).distinct(), origin_costs, "from_id"
    )
    bounds = (
        skew_aware_join(with_origin_costs, destination_costs, ["source_id", "to_id"])
        .groupBy(endpoint_cols)
        .agg(
            F.expr("max(to_destination - to_origin) AS gap_ahead"),
            F.expr("max(from_origin - from_destination) AS gap_behind"),
            F.expr("min(from_origin + to_destination) AS via_landmark"),
        )
    )
    return skew_aware_join(pairs, bounds, endpoint_cols, "left").selectExpr(
        *pairs.columns,
        "greatest(0d, gap_ahead, gap_behind) AS lower_cost",
        "if(from_id = to_id, 0d, via_landmark) AS upper_cost",
    )


def segment_load(routes: DataFrame, demand: DataFrame) -> DataFrame:
    """Count the requests (``n_requests``) and distinct targets (``n_targets``) per ``segment_id``.

    Args:
        demand: ``n_requests`` pre-aggregated to one row per pair, so frequent pairs add no extra work.
    """
    route_segments = routes.join(demand, PAIR_KEYS).withColumn(
        "segment_id", F.explode("segment_ids")
    )
    return route_segments.groupBy("segment_id").agg(
        F.sum("n_requests").alias("n_requests"),
        F.count_distinct("target_id").alias("n_targets"),
    )
