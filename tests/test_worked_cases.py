"""Small test cases with hand-computed expected results."""

import random

import pytest

from tests import brute_force
from tests.odd_tables import START_TIME, write_tables
from tests.support import assert_same_rows, create_dataframe
from tests.test_search import make_network, random_graphs
from wattpath.operators.clustering import gmm_clusters
from wattpath.operators.cycles import find_negative_cycles
from wattpath.plans import beliefs, layouts, network, routes, trips

# Each case lists the edges as "from to assumed_cost true_cost", the target, the expected
# path from junction 1, and the expected planned, actual and optimal costs.
GRAPHS = {
    "regret": ("1 2 1 4, 2 4 1 4, 1 3 2 1, 3 4 2 2", 4, [1, 2, 4], 2.0, 8.0, 3.0),
    "true costs tie": ("1 3 5 2, 1 2 1 1, 2 3 1 1", 3, [1, 2, 3], 2.0, 2.0, 2.0),
    "rival offers": (
        "1 4 1 10, 1 2 1 1, 1 3 1 1, 2 4 5 2, 3 4 5 3",
        4,
        [1, 4],
        1.0,
        10.0,
        3.0,
    ),
    "detour": (
        "1 2 1 1, 2 3 1 1, 2 1 1 1, 1 3 9 9, 2 2 1 1, 3 4 1 1",
        3,
        [1, 2, 3],
        2.0,
        2.0,
        2.0,
    ),
    "unreachable": ("1 2 1 1, 3 2 1 1", 3, None, None, None, None),
    "same junction": ("1 2 1 1", 1, [1], 0.0, 0.0, 0.0),
    "free cycle": ("1 2 0 1, 2 1 0 1, 2 3 1 1", 3, [1, 2, 3], 1.0, 2.0, 2.0),
    "equal routes": (
        "1 2 1 1, 1 2 3 3, 1 3 1 1, 2 4 1 1, 3 4 1 1",
        4,
        [1, 2, 4],
        2.0,
        2.0,
        2.0,
    ),
}


def graph_tables(edges: str, id_offset: int = 0) -> tuple[list, list]:
    """Build segment and true-cost rows with all IDs shifted by ``id_offset``. Junction n is at (n, n)."""
    rows = list(
        enumerate(
            (list(map(int, edge.split())) for edge in edges.split(",")), id_offset
        )
    )
    segments = [
        (n, id_offset + u, id_offset + v, u, u, v, v, 1, 1, cost, 1)
        for n, (u, v, cost, _) in rows
    ]
    return segments, [(n, row[3]) for n, row in rows]


def test_route_summary_returns_expected_paths_and_costs(spark, tmp_path):
    segments = []
    true_costs = []
    requests = []
    expected = []
    for id_offset, (edges, target, path, *costs) in zip(
        range(0, 100, 10), GRAPHS.values()
    ):
        case_segments, case_costs = graph_tables(edges, id_offset)
        segments = segments + case_segments
        true_costs = true_costs + case_costs
        requests.append((id_offset, id_offset + 1, id_offset + target, START_TIME))
        expected.append(
            (id_offset, bool(path), path and [id_offset + id_ for id_ in path], *costs)
        )
    write_tables(
        tmp_path, road_segments=segments, true_costs=true_costs, route_requests=requests
    )
    assert_same_rows(routes.route_summary(spark, str(tmp_path)), expected)


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write the tables for the "detour" graph and return their directory.

    Trip 1 takes 1-2-3 in round 1, and trip 2 takes the more expensive 1-3 in round 2.
    """
    data_dir = tmp_path_factory.mktemp("town")
    segments, true_costs = graph_tables(GRAPHS["detour"][0])
    rows = [
        (1, 0, 1, 90.0),
        (1, 0, 1, 90.0),
        (2, 0, 2, 110.0),
        (3, 3, 2, -5.0),
        (4, 5, 1, 7.0),
    ]
    write_tables(
        data_dir,
        road_segments=segments,
        true_costs=true_costs,
        junctions=[
            (1, 1, 1, 10.0, 7, "a"),
            (2, 2, 2, 20.0, 8, None),
            (9, 2, 2, 0.0, 8, None),
        ],
        stored_beliefs=[
            (0, 1, 2, 100.0, 25.0, 25.0, 0),
            (3, 1, 3, 100.0, 25.0, 25.0, 0),
        ],
        observations=[
            (n, seg_id, None, round_no, cost, START_TIME, START_TIME)
            for n, seg_id, round_no, cost in rows
        ],
        trips=[(1, "ucb", 1, 1, 3, START_TIME), (2, " UCB", 2, 1, 3, START_TIME)],
        trip_points=[(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 1), (2, 2, 3)],
    )
    return str(data_dir)


TOWN_RESULTS = {
    layouts.attach_clusters: (
        "segment_id cluster",
        [(0, 7), (3, 7), (1, 8), (2, 8), (4, 8)],
    ),
    network.edge_triplets: (
        "from_district to_district",
        [(7, 8), (8, None), (8, 7), (7, None), (8, 8), (None, None)],
    ),
    trips.tag_route_vertices: (
        "id n_trips first_position",
        [(1, 2, 1), (2, 1, 2), (3, 2, 2), (4, 0, None)],
    ),
    trips.route_edges: (
        "trip_id segment_id traversed",
        [*((1, n, n < 2) for n in range(5)), (2, 3, True)],
    ),
    trips.route_observations: ("obs_id observed_cost", [(1, 90.0), (3, 0.0)]),
    beliefs.belief_history: (
        "segment_id round_no mean variance",
        [(0, 1, 95.0, 12.5), (0, 2, 100.0, 25 / 3), (3, 2, 50.0, 12.5)],
    ),
    trips.route_regret: ("trip_id actual_cost regret", [(1, 2.0, 0.0), (2, 9.0, 7.0)]),
    trips.regret_curve: (
        "round_no cumulative_regret mean_regret",
        [(1, 0.0, 0.0), (2, 7.0, 3.5)],
    ),
}


@pytest.mark.parametrize("query", TOWN_RESULTS)
def test_join_learning_and_regret_queries_return_expected_rows(spark, town, query):
    columns, expected = TOWN_RESULTS[query]
    assert_same_rows(query(spark, town).select(columns.split()), expected)


def test_high_variance_prior_does_not_mask_other_segment_errors(spark, tmp_path):
    write_tables(
        tmp_path,
        stored_beliefs=[(1, 1, 2, 1e10, 1e20, 1.0, 0), (2, 1, 2, 10.0, 1.0, 1.0, 0)],
        observations=[(1, 1, None, 1, 5.0, START_TIME, START_TIME)],
        true_costs=[(1, 5.0), (2, 20.0)],
    )
    metrics = (
        beliefs.belief_error_by_round(spark, str(tmp_path))
        .filter("round_no = 1")
        .first()
    )
    assert (metrics.mean_abs_error, metrics.rms_error) == pytest.approx((5, 7.0710678))


@pytest.mark.parametrize("n_points, k", [(1, 2), (2, 2), (5, 12), (40, 12)])
def test_gmm_assigns_one_cluster_per_point_on_small_inputs(spark, n_points, k):
    rng = random.Random(n_points)
    rows = [(n, 55 + rng.random(), 13 + rng.random()) for n in range(n_points)]
    clustered_df = gmm_clusters(
        create_dataframe(spark, "segment_id long, from_y double, from_x double", rows),
        k,
    )
    assert [row.probability >= 1 / k for row in clustered_df.collect()] == [
        True
    ] * n_points


def test_audit_reports_only_reachable_negative_cycles(spark, tmp_path):
    segments, true_costs = graph_tables(
        "1 2 1 1, 2 3 5 5, 3 4 5 -9, 4 2 5 3, 2 1 5 5, 8 8 -1 -1"
    )
    observed_costs = [(1, -3.0), (1, -3.0), (2, 1.0)]
    write_tables(
        tmp_path,
        road_segments=segments,
        true_costs=true_costs,
        observations=[
            (n, 4, None, 0, cost, START_TIME, START_TIME) for n, cost in observed_costs
        ],
        map_regions=[("all", 0, 9, 0, 9, 1, 1), ("west", 0, 4, 0, 9, 1, 1)],
    )
    audit = {
        row[:2]: row
        for row in routes.negative_cycle_audit(spark, str(tmp_path)).collect()
    }
    cycle = audit.pop(("all", "true"))
    assert (cycle.found, sorted(cycle.segment_ids), cycle.cycle_cost) == (
        True,
        [1, 2, 3],
        -1,
    )
    assert [row[2:] for row in audit.values()] == [(False, None, None)] * 3


def test_negative_cycle_detection_matches_brute_force(spark):
    graphs = random_graphs([-3.0, -1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 5.0], n_graphs=150)
    sources_df = create_dataframe(
        spark, "scenario string, source_id long", [(scenario, 0) for scenario in graphs]
    )
    cycles = {
        row[0]: row
        for row in find_negative_cycles(
            make_network(spark, graphs), sources_df
        ).collect()
    }
    assert 20 < len(cycles) < 130
    for scenario, edges in graphs.items():
        if scenario not in cycles:
            brute_force.find_shortest_routes([edge[:4] for edge in edges], 0)
            continue
        edges_by_id = {edge[0]: edge[1:4] for edge in edges}
        from_ids, to_ids, costs = zip(
            *map(edges_by_id.get, cycles[scenario].segment_ids)
        )
        assert to_ids == (*from_ids[1:], from_ids[0]) and len(set(from_ids)) == len(
            from_ids
        )
        assert cycles[scenario].cycle_cost == sum(costs) < 0
        assert from_ids[0] in brute_force.find_shortest_routes(
            [(*edge[:3], 1.0) for edge in edges], 0
        )
