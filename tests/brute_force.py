"""Brute-force, single-machine reference implementations of the iterative jobs."""

import hashlib
import math
from collections import defaultdict, deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple


class ReferenceRoute(NamedTuple):
    """A route, ordered by cost, then hop count, then segment ids in reverse path order."""

    cost: float
    hops: int
    backwards: tuple[int, ...]
    path: tuple[int, ...]


def find_shortest_routes(
    edges: Iterable[tuple], source: int
) -> dict[int, ReferenceRoute]:
    """Return the shortest route to each node over ``(segment_id, from_id, to_id, weight)`` edges."""
    out_edges = defaultdict(list)
    for segment_id, from_id, to_id, weight in edges:
        out_edges[from_id].append((segment_id, to_id, weight))
    best_routes = {source: ReferenceRoute(0.0, 0, (), (source,))}
    queue = deque([source])
    while queue:
        from_id = queue.popleft()
        cost, hops, backwards, path = best_routes[from_id]
        for segment_id, to_id, weight in out_edges[from_id]:
            route = ReferenceRoute(
                cost + weight, hops + 1, (segment_id, *backwards), (*path, to_id)
            )
            if to_id not in best_routes or route < best_routes[to_id]:
                if to_id in path:
                    raise ArithmeticError("negative cycle")
                best_routes[to_id] = route
                queue.append(to_id)
    return best_routes


def find_strongly_connected_components(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int, int]]:
    """Return ``(id, min component id, component size)`` using forward-backward reachability."""
    forward = [(n, src, dst, 1.0) for n, (src, dst) in enumerate(pairs)]
    reverse = [(n, dst, src, 1.0) for n, src, dst, _ in forward]
    unassigned, assignments = {id_ for pair in pairs for id_ in pair}, []
    while unassigned:
        min_id = min(unassigned)
        members = (
            find_shortest_routes(forward, min_id).keys()
            & find_shortest_routes(reverse, min_id).keys()
        )
        assignments += [(id_, min_id, len(members)) for id_ in members]
        unassigned -= members
        forward, reverse = (
            [edge for edge in edges if edge[1] in unassigned]
            for edges in (forward, reverse)
        )
    return assignments


def thompson(seed: int) -> Callable[[int, int], float]:
    def sample_z(round_no: int, segment_id: int) -> float:
        digest = hashlib.md5(f"{seed}:ts:{round_no}:{segment_id}".encode()).hexdigest()
        u1, u2 = (
            (int(digits, 16) + 0.5) / 2**32 for digits in (digest[:8], digest[8:16])
        )
        return math.sqrt(-2 * math.log(u1)) * math.cos(2 * math.pi * u2)

    return sample_z


def ucb(round_no: int, _: int) -> float:
    return math.sqrt(2 * math.log(2704 * round_no**2 / math.sqrt(2 * math.pi)))


def greedy(*_: int) -> float:
    return 0.0


@dataclass
class Belief:
    segment_id: int
    from_id: int
    to_id: int
    mean: float
    variance: float
    noise_variance: float | None
    n_obs: int = 0

    def weighed(self, policy: Callable, round_no: int) -> tuple:
        weight = max(
            0.0,
            self.mean - policy(round_no, self.segment_id) * math.sqrt(self.variance),
        )
        return self.segment_id, self.from_id, self.to_id, weight

    def learn(self, costs: list[float]) -> bool:
        """Update the Gaussian posterior one observation at a time by adding precisions."""
        if not (
            costs and self.variance > 0 and 0 < (self.noise_variance or 0) < math.inf
        ):
            return False
        for cost in costs:
            variance = 1 / (1 / self.variance + 1 / self.noise_variance)
            self.mean = variance * (
                self.mean / self.variance + cost / self.noise_variance
            )
            self.variance, self.n_obs = variance, self.n_obs + 1
        return True


class RoundResult(NamedTuple):
    round_no: int
    path: list[int] | None = None
    planned_cost: float | None = None
    actual_cost: float | None = None
    best_cost: float | None = None
    regret: float | None = None
    n_updated: int = 0


class ObservationHistory:
    """The observation log and true costs of a dataset."""

    def __init__(self, dataset, rounds_by_arrival: int | None = None):
        self.costs = defaultdict(list)
        min_ts, max_ts = dataset.rows(
            "SELECT min(received_at), max(received_at) FROM observations"
        )[0]
        valid_rows = dataset.rows(
            "SELECT DISTINCT * FROM observations WHERE isfinite(observed_cost)"
        )
        for row in valid_rows:
            round_no = row.round_no
            if rounds_by_arrival:
                span = max_ts - min_ts + timedelta(microseconds=1)
                round_no = 1 + rounds_by_arrival * (row.received_at - min_ts) // span
            self.costs[row.segment_id, round_no].append(max(0.0, row.observed_cost))
        self.true_costs = dict(
            dataset.rows("FROM true_costs WHERE isfinite(true_cost)")
        )
        max_round = dataset.rows(
            "SELECT coalesce(max(round_no), 0) AS n FROM observations"
        )[0].n
        self.rounds = range(1, (rounds_by_arrival or max_round) + 1)

    def replay(
        self,
        beliefs: list[Belief],
        get_pairs: Callable,
        policy: Callable,
        driven_only: bool = False,
    ) -> list[RoundResult]:
        """Route each round's source-target pairs and update ``beliefs`` in place."""
        true_costs = {
            b.segment_id: self.true_costs.get(b.segment_id, b.mean) for b in beliefs
        }
        true_edges = [
            (b.segment_id, b.from_id, b.to_id, true_costs[b.segment_id])
            for b in beliefs
        ]
        results, optimal_routes = [], {}
        for round_no in self.rounds:
            pairs = get_pairs(round_no)
            edges = [belief.weighed(policy, round_no) for belief in beliefs]
            trees = {
                source: find_shortest_routes(edges, source)
                for source in {pair[0] for pair in pairs}
            }
            for source in trees.keys() - optimal_routes.keys():
                optimal_routes[source] = find_shortest_routes(true_edges, source)
            routes = [trees[source].get(target) for source, target in pairs]
            driven_segments = {
                id_ for route in routes if route for id_ in route.backwards
            }
            visited_nodes = {id_ for route in routes if route for id_ in route.path}
            n_updated = sum(
                b.learn(self.costs.get((b.segment_id, round_no)))
                for b in beliefs
                if (
                    b.segment_id in driven_segments
                    if driven_only
                    else {b.from_id, b.to_id} <= visited_nodes
                )
            )
            for (source, target), route in zip(pairs, routes):
                if route is None:
                    results.append(RoundResult(round_no))
                    continue
                actual_cost = sum(true_costs[id_] for id_ in route.backwards)
                best_cost = optimal_routes[source][target].cost
                costs = (
                    route.cost,
                    float(actual_cost),
                    best_cost,
                    actual_cost - best_cost,
                )
                results.append(
                    RoundResult(round_no, list(route.path), *costs, n_updated)
                )
        return results
