"""Speculative batching of long single-route learning runs, with hundreds of rounds per search.

A round depends on earlier rounds only through the observations along their routes. Each pass
therefore forecasts the upcoming routes on a small set of candidate edges, derives every round's
weights from that forecast, and searches all those rounds at once in a replicated network. Results
are exact up to and including the first round whose actual route yields different observations than
forecast. Those rounds are recorded, and the next pass resumes after them. The forecast only affects
how far a pass advances and how much it searches: results match :func:`wattpath.jobs.replay.replay`.

Each round's replica contains only the edges that can lie on a route costing no more than the
forecast route.
"""

import heapq
import logging
import math
import time
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from operator import methodcaller

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattpath.functions.gaussian import can_learn
from wattpath.jobs.replay import Journal, scored_routes
from wattpath.operators.beliefs import learn
from wattpath.operators.blocks import BlockNetwork, split_into_blocks
from wattpath.operators.lanes import ReplicatedNetwork
from wattpath.operators.policies import Policy, value_per_scenario, weight_at
from wattpath.operators.routing import ROUNDING_TOLERANCE_FACTOR, find_corridor_edges
from wattpath.operators.search import PAIR
from wattpath.sources.tables import ENDPOINT_ID_COLUMNS
from wattpath.workspace import checkpoint, short_lived_stages, stage

log = logging.getLogger(__name__)

ROUNDS_PER_PASS = 768
# The forecast is restricted to the vertices of this many of the most recent routes,
MAX_KNOWN_ROUTES = 1024
# plus those of this many edges on routes within CANDIDATE_STRETCH_FACTOR times the minimum cost.
MAX_CANDIDATE_EDGES = 2048
CANDIDATE_STRETCH_FACTOR = 1.25
# Bounds loosen as beliefs change, so recompute them when the round number grows by this factor.
RENEWAL_AGE = 8

_ROUTE_COLUMNS = ["path", "segment_ids"]
_EDGE_KEY = ["scenario", "segment_id"]
_ROUND_KEY = ["scenario", "round_no"]
_UPDATE_KEY = [*_ROUND_KEY, "segment_id"]
_FORECAST_SCHEMA = pa.schema(
    {
        "scenario": pa.string(),
        "round_no": pa.int32(),
        **dict.fromkeys(_ROUTE_COLUMNS, pa.list_(pa.int64())),
    }
)


def replay_with_lookahead(
    network: BlockNetwork,
    demand: DataFrame,
    policies: Mapping[str, Policy],
    totals: DataFrame,
    n_rounds: int,
    journal: Journal,
) -> DataFrame:
    """Run the unfinished rounds up to ``n_rounds`` and return all rounds in the journal.

    Args:
        network: edges replicated into one ``scenario`` per policy, with a prior and ``true_cost``.
        demand: a single row with ``source_id``, ``target_id`` and ``best_cost``.
        totals: observation count ``n`` and sum ``total`` per ``segment_id`` and ``round_no``.
    """
    spark = demand.sparkSession
    pending_rounds = range(journal.n_finished() + 1, n_rounds + 1)
    if not pending_rounds:
        return journal.rounds()
    repartitioned = network.edges.repartition(
        max(network.n_blocks, spark.sparkContext.defaultParallelism)
    )
    greatest_z = value_per_scenario(
        policies, methodcaller("greatest_z", pending_rounds)
    )
    network = network.with_edges(
        stage(repartitioned.withColumn("greatest_z", greatest_z))
    )
    demand = stage(network.in_each_scenario(demand).withColumn("n_trips", F.lit(1)))
    known_routes = journal.rounds().select(*_ROUTE_COLUMNS, "round_no").limit(0)
    last_refresh_round = 0
    while rounds := range(journal.n_finished() + 1, n_rounds + 1)[:ROUNDS_PER_PASS]:
        if rounds[0] > RENEWAL_AGE * last_refresh_round:
            priors = _with_bounds(network, demand, journal)
            last_refresh_round = rounds[0]
        pass_totals = totals.where(F.col("round_no").between(rounds[0], rounds[-1]))
        with short_lived_stages(spark):
            beliefs = stage(journal.beliefs(priors, rounds[0] - 1))
            forecast = stage(
                _forecast_routes(
                    _select_candidate_edges(beliefs, known_routes),
                    demand,
                    policies,
                    pass_totals,
                    rounds,
                )
            )
            expected_updates = stage(_get_route_updates(beliefs, forecast, pass_totals))
            belief_history = _with_belief_history(beliefs, expected_updates)
            limits = stage(_limits(belief_history, demand, policies, forecast, rounds))
            if len(rounds) * len(policies) > network.max_copies():
                rounds = _select_rounds_within_budget(
                    beliefs, limits, rounds, network.max_copies() * network.n_edges
                )
            routes = stage(
                _search_routes(belief_history, demand, policies, limits, rounds)
            )
            actual_updates = stage(_get_route_updates(beliefs, routes, pass_totals))
            mismatches = (
                actual_updates.union(expected_updates)
                .groupBy(_UPDATE_KEY)
                .count()
                .where("count = 1")
            )
            last_exact_round = min(
                mismatches.agg(F.min("round_no")).first()[0] or n_rounds, rounds[-1]
            )
            is_exact = F.col("round_no") <= last_exact_round
            posteriors = _compute_running_posteriors(actual_updates.where(is_exact))
            journal.record(
                range(rounds[0], last_exact_round + 1),
                routes.where(is_exact),
                posteriors,
            )
            known_routes = checkpoint(
                _get_latest_routes(
                    known_routes.union(routes.select(known_routes.columns))
                )
            )
        log.info("finished round %d of %d", last_exact_round, n_rounds)
    return journal.rounds()


def _with_bounds(
    network: BlockNetwork, demand: DataFrame, journal: Journal
) -> DataFrame:
    """Return the priors of edges between source and target, with bounds for upcoming rounds.

    ``low`` is a lower bound on an edge's weight until its belief is next updated. Under these
    weights, ``via_cost`` is the cost of the shortest route through the edge and ``least_cost``
    is the cost of the shortest route overall.
    """
    beliefs = journal.beliefs(network.edges, journal.n_finished())
    min_weight_edges = stage(
        beliefs.withColumn("weight", weight_at(F.col("greatest_z")))
    )
    corridor = find_corridor_edges(
        network.with_edges(min_weight_edges), demand.select(PAIR), math.inf
    )
    bounds = corridor.join(
        min_weight_edges.selectExpr(*_EDGE_KEY, "weight AS low"), _EDGE_KEY
    )
    return stage(
        network.edges.join(
            bounds.withColumnRenamed("best_cost", "least_cost"), _EDGE_KEY
        )
    )


def _get_route_updates(
    beliefs: DataFrame, routes: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return updatable edges with both endpoints on a round's ``path``, with its ``n`` and ``total``."""
    observed = totals.join(beliefs.where(can_learn()), "segment_id")
    with_paths = observed.join(routes.select(*_ROUND_KEY, "path"), _ROUND_KEY)
    updates = with_paths.where(
        "array_contains(path, from_id) AND array_contains(path, to_id)"
    )
    return updates.drop("path")


def _compute_running_posteriors(updates: DataFrame) -> DataFrame:
    window = Window.partitionBy("scenario", "segment_id").orderBy("round_no")
    sums = {name: F.sum(name).over(window) for name in ("n", "total")}
    running_totals = updates.withColumns(
        {**sums, "is_latest": F.lead("n").over(window).isNull()}
    )
    return learn(running_totals, F.col("n"), F.col("total"))


def _with_belief_history(beliefs: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``course``: a belief's state after each update, newest first, or null if never updated."""
    states = F.sort_array(
        F.collect_list(F.struct("round_no", "mean", "variance")), asc=False
    )
    history = (
        _compute_running_posteriors(updates)
        .groupBy(_EDGE_KEY)
        .agg(states.alias("course"))
    )
    return beliefs.join(stage(history), _EDGE_KEY, "left")


def _with_weights(
    belief_history: DataFrame, policies: Mapping[str, Policy]
) -> DataFrame:
    """Add ``weight``, computed from the latest belief state before each row's ``round_no``."""
    round_no = F.col("round_no")
    latest_state = F.get(
        F.filter("course", lambda state: state["round_no"] < round_no), 0
    )
    current_state = {
        name: F.coalesce(latest_state[name], name) for name in ("mean", "variance")
    }
    weight = weight_at(value_per_scenario(policies, methodcaller("z", round_no)))
    return belief_history.withColumns(current_state).withColumn("weight", weight)


def _explode_rounds(rounds: range) -> Column:
    return F.explode(F.sequence(F.lit(rounds[0]), F.lit(rounds[-1]))).alias("round_no")


def _limits(
    belief_history: DataFrame,
    demand: DataFrame,
    policies: Mapping[str, Policy],
    forecast: DataFrame,
    rounds: range,
) -> DataFrame:
    """Compute ``max_cost`` per scenario and round, bounding ``via_cost`` on its shortest route.

    The shortest route costs no more than the forecast route, and its cost falls below the sum of
    its ``low`` weights by at most the total shortfall across all edges. A round without a
    forecast is unbounded.
    """

    def may_fall_below_bound(belief: Column) -> Column:
        return belief["mean"] - F.col("greatest_z") * F.sqrt(
            belief["variance"]
        ) < F.col("low")

    may_violate_bound = (weight_at(F.col("greatest_z")) < F.col("low")) | F.exists(
        "course", may_fall_below_bound
    )
    shortfall_edges = _with_weights(
        belief_history.where(may_violate_bound).select("*", _explode_rounds(rounds)),
        policies,
    )
    forecast_edges = forecast.select(
        *_ROUND_KEY, F.explode("segment_ids").alias("segment_id")
    )
    cost_terms = (
        _with_weights(forecast_edges.join(belief_history, _EDGE_KEY), policies)
        .select(*_ROUND_KEY, "weight")
        .union(shortfall_edges.selectExpr(*_ROUND_KEY, "greatest(low - weight, 0d)"))
    )
    missing_forecasts = demand.select("scenario", _explode_rounds(rounds)).join(
        forecast, _ROUND_KEY, "left_anti"
    )
    cost_terms = cost_terms.union(
        missing_forecasts.withColumn("weight", F.lit(math.inf))
    )
    return cost_terms.groupBy(_ROUND_KEY).agg(
        (F.sum("weight") * ROUNDING_TOLERANCE_FACTOR).alias("max_cost")
    )


def _join_within_limits(edges: DataFrame, limits: DataFrame) -> DataFrame:
    """Join each edge to every cost limit in its scenario that it satisfies.

    The limits are broadcast because a pass has few of them, regardless of network size.
    """
    joined = edges.join(F.broadcast(limits), "scenario")
    return joined.where("via_cost <= max_cost").drop("max_cost")


def _filter_by_max_limit(edges: DataFrame, limits: DataFrame) -> DataFrame:
    return _join_within_limits(
        edges, limits.groupBy("scenario").agg(F.max("max_cost").alias("max_cost"))
    )


def _select_rounds_within_budget(
    edges: DataFrame, limits: DataFrame, rounds: range, edge_budget: int
) -> range:
    """Return the leading rounds (at least one) whose replicas together fit in ``edge_budget``."""
    edge_counts = dict(
        _join_within_limits(_filter_by_max_limit(edges, limits), limits)
        .groupBy("round_no")
        .count()
        .collect()
    )
    cumulative_counts = list(
        accumulate(edge_counts.get(round_no, 0) for round_no in rounds)
    )
    log.debug(
        "the next %d rounds can use %d copies of edges",
        len(rounds),
        cumulative_counts[-1],
    )
    return rounds[: max(1, bisect_right(cumulative_counts, edge_budget))]


def _search_routes(
    belief_history: DataFrame,
    demand: DataFrame,
    policies: Mapping[str, Policy],
    limits: DataFrame,
    rounds: range,
) -> DataFrame:
    """Find the route per scenario and round, assuming beliefs follow the history in ``course``."""
    round_no = F.col("round_no")
    limits = limits.where(round_no <= rounds[-1])
    subnetwork = split_into_blocks(_filter_by_max_limit(belief_history, limits))
    replicated = ReplicatedNetwork(subnetwork, demand, len(rounds) * len(policies))
    replica_scenario = F.concat_ws(" ", round_no, "scenario")
    policy_no = F.array_position(F.lit(list(policies)), F.col("scenario")) - 1
    copy_no = (round_no - rounds[0]) * len(policies) + policy_no
    n_partitions = demand.sparkSession.sparkContext.defaultParallelism
    edge_copies = _join_within_limits(
        replicated.numbered(subnetwork.edges).repartition(n_partitions), limits
    )
    weighted_edges = _with_weights(edge_copies, policies).withColumn("copy_no", copy_no)
    pairs = demand.select("*", _explode_rounds(rounds)).withColumn("copy_no", copy_no)
    pairs = pairs.withColumns(
        {"policy": F.col("scenario"), "scenario": replica_scenario}
    )
    start_time = time.perf_counter()
    routes = replicated.routes(weighted_edges, pairs, carry=["true_cost"])
    seconds_per_round = (time.perf_counter() - start_time) / len(rounds)
    return scored_routes(pairs, routes, seconds_per_round).withColumn(
        "scenario", F.col("policy")
    )


def _get_latest_routes(routes: DataFrame) -> DataFrame:
    distinct_routes = (
        routes.dropna().groupBy(_ROUTE_COLUMNS).agg(F.max("round_no").alias("round_no"))
    )
    return distinct_routes.orderBy(F.desc("round_no"), "segment_ids").limit(
        MAX_KNOWN_ROUTES
    )


def _select_candidate_edges(beliefs: DataFrame, known_routes: DataFrame) -> DataFrame:
    """Return the edges whose endpoints both lie on known or near-optimal routes."""
    stretch = F.nvl(F.try_divide("via_cost", "least_cost"), F.col("via_cost") + 1)
    near_optimal = (
        beliefs.where(stretch <= CANDIDATE_STRETCH_FACTOR)
        .orderBy(stretch, *_EDGE_KEY)
        .limit(MAX_CANDIDATE_EDGES)
    )
    paths = known_routes.select("path").union(
        near_optimal.select(F.array(*ENDPOINT_ID_COLUMNS))
    )
    vertices = stage(paths.select(F.explode("path")).distinct())
    for endpoint_col in ENDPOINT_ID_COLUMNS:
        beliefs = beliefs.join(vertices.toDF(endpoint_col), endpoint_col, "left_semi")
    return beliefs


def _forecast_routes(
    beliefs: DataFrame,
    demand: DataFrame,
    policies: Mapping[str, Policy],
    totals: DataFrame,
    rounds: range,
) -> DataFrame:
    """Forecast the route per scenario and round on the candidate edges; no row if unreachable."""

    def find_shortest_path(
        adjacency: dict, weights: list, source: int, target: int
    ) -> list[int] | None:
        visited, queue = set(), [(0.0, 0, (), source)]
        while queue:
            cost, hops, reversed_edges, vertex = heapq.heappop(queue)
            if vertex == target:
                return list(reversed(reversed_edges))
            if vertex not in visited:
                visited.add(vertex)
                for edge, neighbour in adjacency[vertex]:
                    heapq.heappush(
                        queue,
                        (
                            cost + weights[edge],
                            hops + 1,
                            (edge, *reversed_edges),
                            neighbour,
                        ),
                    )
        return None

    def simulate_scenario(edges: pa.Table, pair: pa.Table) -> pa.Table:
        scenario, source, target = (pair[name][0].as_py() for name in PAIR)
        edges = edges.sort_by("segment_id")
        segment_ids, from_ids, to_ids, prior_mean, prior_variance, noise = (
            edges[name].to_numpy()
            for name in (
                "segment_id",
                *ENDPOINT_ID_COLUMNS,
                "mean",
                "variance",
                "noise_variance",
            )
        )
        stats_by_round = np.zeros((len(rounds), 2, len(segment_ids)))
        adjacency = defaultdict(list)
        for edge, observed in enumerate(edges["observed"].to_pylist()):
            adjacency[int(from_ids[edge])].append((edge, int(to_ids[edge])))
            for row in observed or []:
                stats_by_round[row["round_no"] - rounds[0], :, edge] = (
                    row["n"],
                    row["total"],
                )
        z_by_round = np.reshape(
            edges["z"].combine_chunks().flatten(), (len(segment_ids), len(rounds))
        ).T
        mean = prior_mean.copy()
        variance = prior_variance.copy()
        running_stats = np.zeros_like(stats_by_round[0])
        forecast_rows = []
        for round_no, z, round_stats in zip(rounds, z_by_round, stats_by_round):
            weights = np.fmax(mean - z * np.sqrt(variance), 0).tolist()
            if (
                route := find_shortest_path(adjacency, weights, source, target)
            ) is None:
                break
            path = [source, *to_ids[route].tolist()]
            forecast_rows.append(
                (scenario, round_no, path, segment_ids[route].tolist())
            )
            mask = (
                np.isin(from_ids, path) & np.isin(to_ids, path) & (round_stats[0] > 0)
            )
            running_stats[:, mask] += round_stats[:, mask]
            n, total = running_stats[:, mask]
            scale = noise[mask] + n * prior_variance[mask]
            mean[mask] = (
                prior_mean[mask] * noise[mask] + total * prior_variance[mask]
            ) / scale
            variance[mask] = prior_variance[mask] * noise[mask] / scale
        return pa.Table.from_pylist(
            [dict(zip(_FORECAST_SCHEMA.names, row)) for row in forecast_rows],
            _FORECAST_SCHEMA,
        )

    totals_by_round = F.collect_list(F.struct("round_no", "n", "total")).alias(
        "observed"
    )
    observed = (
        totals.join(beliefs, "segment_id", "left_semi")
        .groupBy("segment_id")
        .agg(totals_by_round)
    )
    edges = (
        beliefs.withColumn(
            "z", value_per_scenario(policies, methodcaller("all_z", rounds))
        )
        .join(observed, "segment_id", "left")
        .withColumn("observed", F.when(can_learn(), F.col("observed")))
    )
    cogrouped = edges.groupBy("scenario").cogroup(demand.groupBy("scenario"))
    return cogrouped.applyInArrow(
        simulate_scenario, from_arrow_schema(_FORECAST_SCHEMA)
    )
