"""Shortest-path queries over estimated edge costs.

Unless a query says otherwise, an edge costs its ``mean_consumption`` floored at zero. True costs
keep their sign, and a query that uses them fails if a source reaches a negative cycle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.functions.numeric import floored, is_finite
from wattpath.operators import routing, search
from wattpath.operators.blocks import BlockNetwork, split_into_blocks
from wattpath.operators.cycles import find_negative_cycles
from wattpath.operators.observations import mean_observed_costs
from wattpath.operators.regions import crop_to_regions, find_region
from wattpath.operators.routing import PAIR_KEYS
from wattpath.operators.segments import costed, filter_bbox, with_true_costs
from wattpath.operators.units import TIE_BREAK
from wattpath.skew import assign_range_chunks, compute_chunked_windows, salted_join
from wattpath.sources.tables import COORDINATE_COLUMNS, read_table, read_tables

CORRIDOR_STRETCH = 1.05

_TREE_KEY = ["source_id", "id"]
_THREE_COSTS = {
    "planned_cost": ("planned", "cost"),
    "actual_cost": ("planned", "true_cost"),
    "best_cost": ("truth", "cost"),
}


def shortest_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum energy from each depot to every junction, with the shortest-path tree."""
    trees = search.shortest_costs(
        _load_energy_network(spark, data_dir), _load_depots(spark, data_dir)
    )
    return trees.drop("scenario")


def shortest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's cheapest source-to-target route, using only that region's segments."""
    regions = read_table(spark, data_dir, "map_regions")
    pairs = routing.region_pairs(regions)
    network = routing.with_region_scenarios(
        _load_energy_network(spark, data_dir, *COORDINATE_COLUMNS), regions
    )
    results = routing.join_routes_to_requests(
        pairs, search.shortest_routes(network, pairs), search.PAIR
    )
    return results.selectExpr(
        "scenario AS region_name", "reachable", "path", "segment_ids", "hops", "cost"
    )


def carried_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum time and distance along the minimum-energy route from each depot to every junction."""
    carry_columns = ["mean_time", "length"]
    network = _load_energy_network(spark, data_dir, *carry_columns)
    trees = search.shortest_costs(network, _load_depots(spark, data_dir), carry_columns)
    return trees.selectExpr(
        *_TREE_KEY, "cost", "mean_time AS carried_time", "length AS carried_length"
    )


def dual_shortest_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planned, actual and optimal route cost from each depot to every junction."""
    network = _load_planned_and_true_network(spark, data_dir)
    trees = search.shortest_costs(
        network, _load_depots(spark, data_dir), carry=["true_cost"]
    )
    return routing.pivot_scenarios(trees, _TREE_KEY, **_THREE_COSTS)


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's cheapest route with its planned, actual and optimal cost."""
    requests = _load_requests(spark, data_dir)
    network = _load_planned_and_true_network(spark, data_dir)
    routes = search.shortest_routes(network, requests, carry=["true_cost"])
    summaries = routing.pivot_scenarios(
        routes, PAIR_KEYS, path=("planned", "path"), **_THREE_COSTS
    )
    results = routing.join_routes_to_requests(requests, summaries)
    return results.select("request_id", "reachable", "path", *_THREE_COSTS)


def signed_shortest_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum energy from each depot with and without energy recovery on descents."""
    network = split_into_blocks(_edges(spark, data_dir), ["mean_consumption"]).weighted(
        signed=F.col("mean_consumption"), floored=_energy_weight()
    )
    trees = search.shortest_costs(network, _load_depots(spark, data_dir))
    return routing.pivot_scenarios(
        trees, _TREE_KEY, cost=("signed", "cost"), floored_cost=("floored", "cost")
    )


def nearest_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depot with the cheapest route to each junction; null if it is unreachable."""
    network = _load_energy_network(spark, data_dir)
    nearest = search.nearest_sources(network, _load_depots(spark, data_dir))
    return network.junctions.join(nearest, "id", "full").select(
        "id", "source_id", "cost"
    )


def round_trip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the junctions whose round-trip cost from each depot is within its energy budget."""
    depots = read_table(spark, data_dir, "depots").filter(is_finite("energy_budget"))
    budgets = depots.selectExpr("junction_id AS source_id", "energy_budget AS max_cost")
    costs = routing.round_trip_costs(_load_energy_network(spark, data_dir), budgets)
    costs_with_budgets = salted_join(costs, budgets, ["source_id"], ["id"])
    in_range = costs_with_budgets.filter("out_cost + back_cost <= max_cost")
    return in_range.select(*_TREE_KEY, "out_cost", "back_cost")


def cheapest_versus_fastest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the energy and time of the cheapest and fastest routes for each requested pair."""
    timed_edges = _edges(spark, data_dir).filter(is_finite("mean_time"))
    energy = _energy_weight()
    duration = floored("mean_time")
    blocks = split_into_blocks(timed_edges, ["mean_consumption", "mean_time"])
    network = blocks.weighted(cheapest=energy, fastest=duration)
    secondary_weight = F.when(F.col("scenario") == "cheapest", duration).otherwise(
        energy
    )
    network = network.with_edges(network.edges.withColumn(TIE_BREAK, secondary_weight))
    demand = _count_requests_per_pair(spark, data_dir)
    comparison = routing.pivot_scenarios(
        search.pair_costs(network, demand, carry=[TIE_BREAK]),
        PAIR_KEYS,
        cheapest_energy=("cheapest", "cost"),
        cheapest_time=("cheapest", TIE_BREAK),
        fastest_energy=("fastest", TIE_BREAK),
        fastest_time=("fastest", "cost"),
    )
    return demand.join(comparison, PAIR_KEYS)


def segment_route_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests routed over each segment, to show where accurate costs matter most."""
    network = _load_energy_network(spark, data_dir)
    demand = _count_requests_per_pair(spark, data_dir)
    load = routing.segment_load(search.shortest_routes(network, demand), demand)
    return load.join(network.edges, "segment_id").selectExpr(
        *load.columns, "n_requests * weight AS total_cost"
    )


def near_optimal_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's exploration candidates: segments on routes within 5% of the cheapest."""
    regions = read_table(spark, data_dir, "map_regions")
    network = routing.with_region_scenarios(
        _load_energy_network(spark, data_dir, *COORDINATE_COLUMNS), regions
    )
    corridor_edges = routing.find_corridor_edges(
        network, routing.region_pairs(regions), CORRIDOR_STRETCH
    )
    return corridor_edges.withColumnRenamed("scenario", "region_name")


def route_closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum detour cost for each segment closure on the metro region's route."""
    metro = find_region(read_table(spark, data_dir, "map_regions"), "metro")
    network = split_into_blocks(filter_bbox(_edges(spark, data_dir), metro.box))
    return routing.closure_detours(
        network, _energy_weight(), metro.source_id, metro.target_id
    )


def negative_cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each region for a reachable negative cycle under true and under measured costs."""
    regions, true_costs, observations = read_tables(
        spark, data_dir, "map_regions", "true_costs", "observations"
    )
    edges = with_true_costs(_edges(spark, data_dir), true_costs)
    edges = edges.join(mean_observed_costs(observations), "segment_id", "left")
    network = split_into_blocks(edges).weighted(
        true=F.col("true_cost"),
        measured=F.coalesce("observed_mean", "mean_consumption"),
    )
    scenario_columns = {
        "basis": F.col("scenario"),
        "scenario": F.concat_ws(" ", "scenario", "region_name"),
    }
    scenarios = network.in_each_scenario(regions).withColumns(scenario_columns)
    cropped = network.with_edges(
        crop_to_regions(network.edges, regions).withColumns(scenario_columns)
    )
    return scenarios.join(
        find_negative_cycles(cropped, scenarios), "scenario", "left"
    ).selectExpr(
        "region_name",
        "basis",
        "segment_ids IS NOT NULL AS found",
        "segment_ids",
        "cycle_cost",
    )


def approx_route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on the route cost between the targets of each depot's consecutive requests.

    There are too many such pairs to search individually, so the depots serve as landmarks.
    """
    partition_keys = ["source_id"]
    order_by = ["request_id"]
    lagged_requests = compute_chunked_windows(
        assign_range_chunks(
            _load_requests(spark, data_dir).dropna(), partition_keys, order_by
        ),
        partition_keys,
        order_by,
        previous={
            "earlier_request_id": F.col("request_id"),
            "from_id": F.col("target_id"),
        },
    )
    target_pairs = lagged_requests.filter("from_id IS NOT NULL").selectExpr(
        "earlier_request_id AS request_id", "from_id", "target_id AS to_id"
    )
    network = _load_energy_network(spark, data_dir)
    return routing.landmark_bounds(network, _load_depots(spark, data_dir), target_pairs)


def _energy_weight() -> Column:
    return floored("mean_consumption")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return costed(read_table(spark, data_dir, "road_segments"))


def _load_energy_network(
    spark: SparkSession, data_dir: str, *keep: str
) -> BlockNetwork:
    network = split_into_blocks(_edges(spark, data_dir), ["mean_consumption", *keep])
    return network.weighted(energy=_energy_weight())


def _load_planned_and_true_network(spark: SparkSession, data_dir: str) -> BlockNetwork:
    edges = with_true_costs(
        _edges(spark, data_dir), read_table(spark, data_dir, "true_costs")
    )
    network = split_into_blocks(edges, ["mean_consumption", "true_cost"])
    return network.weighted(planned=_energy_weight(), truth=F.col("true_cost"))


def _load_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "depots").select(
        F.col("junction_id").alias("source_id")
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.deduplicate_requests(read_table(spark, data_dir, "route_requests"))


def _count_requests_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_requests(spark, data_dir)
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("n_requests"))
    )
