"""Plans without an exact expected output satisfy the invariants that their users rely on."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows
from wattpath.plans import beliefs, layouts, live, network, observations, routes
from wattpath.plans.layouts_sql import PLACED_EDGES
from wattpath.plans.network_sql import COMPLETE_LINES
from wattpath.plans.shared_sql import (
    COSTED_CTE,
    IN_BBOX,
    LINKED_CTE,
    REQUESTS_CTE,
    CLEAN_OBSERVATIONS_CTE,
)

FINITE_ORIGIN_FILTER = "isfinite(from_y) AND isfinite(from_x)"
FINITE_ENDPOINTS_FILTER = (
    f"{FINITE_ORIGIN_FILTER} AND isfinite(to_y) AND isfinite(to_x)"
)


def coordinates(segments) -> np.ndarray:
    return np.array([(row.from_y, row.from_x, row.to_y, row.to_x) for row in segments])


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster mean."""
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def assert_nearest_centres(rows) -> float:
    """Assert each row is assigned to its nearest centroid and return the total squared distance."""
    centroids = {row.cluster: row.centre for row in rows}
    assert set(centroids) <= set(range(12))
    assert all(row.centre == centroids[row.cluster] for row in rows)
    points = np.array([row.features for row in rows])
    squared_errors = ((points - np.array([row.centre for row in rows])) ** 2).sum(
        axis=1
    )
    assert squared_errors == pytest.approx(
        squared_distances(points, list(centroids.values())).min(axis=1)
    )
    return squared_errors.sum()


def assert_count_estimate(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(3, 0.05 * exact)


def log_density(points: np.ndarray, mean, covariance) -> np.ndarray:
    offsets = points - mean
    covariance = np.reshape(covariance, (2, 2))
    mahalanobis_sq = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
    return (
        -mahalanobis_sq / 2
        - np.log(2 * np.pi)
        - np.linalg.slogdet(covariance).logabsdet / 2
    )


@pytest.mark.parametrize("plan", [layouts.kmeans_clusters])
def test_kmeans_converges_to_compact_clusters(plan, dataset, outcome):
    segments = dataset.segments_in("metro", FINITE_ENDPOINTS_FILTER)
    rows = sorted(outcome.rows)
    points = coordinates(segments)
    metro = dataset.region("metro")
    assert [row.segment_id for row in rows] == [row.segment_id for row in segments]
    assert [row.features for row in rows] == points.tolist()
    if rows:
        inertia = assert_nearest_centres(rows)
        longitude_bins = (points[:, 1] - metro.min_x) // (
            (metro.max_x - metro.min_x) / 12
        )
        assert 0.95 * inertia < within_cluster_sum_of_squares(
            points, np.array([row.cluster for row in rows])
        )
        assert inertia <= within_cluster_sum_of_squares(points, longitude_bins)


@pytest.mark.parametrize("plan", [layouts.kmeans_part_count_sweep])
def test_partition_count_sweep_matches_nearest_centroid_assignment(
    plan, dataset, outcome
):
    edges = dataset.segments_in(
        "metro", f"{FINITE_ENDPOINTS_FILTER} AND from_id NOTNULL AND to_id NOTNULL"
    )
    assert {row.k for row in outcome.rows} == ({2, 8, 12} if edges else set())
    for k in {row.k for row in outcome.rows}:
        partitions = sorted(row for row in outcome.rows if row.k == k)
        distances = squared_distances(
            coordinates(edges), [partition.centre for partition in partitions]
        )
        labels, vertices = distances.argmin(axis=1), defaultdict(set)
        for edge, index in zip(edges, labels):
            vertices[index] |= {edge.from_id, edge.to_id}
        replica_counts = Counter(id_ for ids in vertices.values() for id_ in ids)
        assert len(partitions) > k / 2
        assert 0.95 * distances.min(axis=1).sum() < within_cluster_sum_of_squares(
            coordinates(edges), labels
        )
        for index, partition in enumerate(partitions):
            squared_errors = distances[labels == index, index]
            n_cut = sum(replica_counts[id_] > 1 for id_ in vertices[index])
            assert partition[3:] == pytest.approx(
                (len(squared_errors), len(vertices[index]), n_cut, squared_errors.sum())
            )


@pytest.mark.parametrize("plan", [layouts.gmm_clusters])
def test_gmm_assigns_most_probable_component(plan, dataset, outcome):
    segments = dataset.segments_in("metro", FINITE_ORIGIN_FILTER)
    rows = sorted(outcome.rows)
    assert [row.segment_id for row in rows] == [row.segment_id for row in segments]
    if rows:
        points = np.array([(row.from_y, row.from_x) for row in segments])
        components = [
            next(row for row in rows if row.cluster == cluster) for cluster in (0, 1)
        ]
        scores = [
            np.log(c.weight) + log_density(points, c.centre, c.covariance)
            for c in components
        ]
        mixture_log_density = np.logaddexp(*scores)
        baseline_log_density = log_density(
            points, points.mean(axis=0), np.cov(points.T, bias=True)
        )
        assert sum(component.weight for component in components) == pytest.approx(1)
        assert [row.cluster for row in rows] == np.argmax(scores, axis=0).tolist()
        posteriors = np.exp(np.maximum(*scores) - mixture_log_density)
        assert [row.probability for row in rows] == pytest.approx(posteriors)
        assert mixture_log_density.mean() >= baseline_log_density.mean() - 0.01


@pytest.mark.parametrize("plan", [live.stream_segment_layout])
def test_streamed_segments_are_assigned_to_nearest_saved_centroid(
    plan, dataset, outcome
):
    expected = dataset.rows(
        f"""
        SELECT line_id, from_id, to_id, [from_y, from_x, to_y, to_x]
        FROM ({COMPLETE_LINES}) JOIN map_regions ON region_name = 'metro' AND {IN_BBOX}"""
    )
    assert_same_rows([row[:4] for row in outcome.rows], expected)
    if expected:
        assert_nearest_centres(outcome.rows)


@pytest.mark.parametrize("plan", [layouts.layout_by_endpoint_hash])
def test_endpoint_hashing_colocates_pairs_and_balances_partitions(
    plan, dataset, outcome
):
    origin_layout_sql = (
        f"SELECT * EXCLUDE (layout) FROM ({PLACED_EDGES}) WHERE layout = 'origin'"
    )
    assert_same_rows([row[:4] for row in outcome.rows], dataset.rows(origin_layout_sql))
    for column, make_key in (("pair_part", tuple), ("canonical_part", frozenset)):
        assignments = {
            (make_key((row.from_id, row.to_id)), row[column]) for row in outcome.rows
        }
        sizes, n_pairs = Counter(part_id for _, part_id in assignments), len(
            dict(assignments)
        )
        assert len(assignments) == n_pairs and set(sizes) <= set(range(8))
        tolerance = 0.01 * n_pairs + 2 * math.sqrt(n_pairs)
        assert all(
            abs(sizes[part_id] - n_pairs / 8) <= tolerance for part_id in range(8)
        )


@pytest.mark.parametrize("plan", [network.strong_components])
def test_strongly_connected_components(plan, dataset, outcome):
    edges = dataset.rows(f"WITH {LINKED_CTE} SELECT from_id, to_id FROM linked")
    assert_same_rows(
        outcome.rows, brute_force.find_strongly_connected_components(edges)
    )


@pytest.mark.parametrize("plan", [layouts.approx_layout_replication])
def test_vertex_estimates(plan, dataset, outcome):
    exact_rows = dataset.rows(f"""
        SELECT layout, part_id, count(*), len(list_distinct(list(from_id) || list(to_id)))
        FROM ({PLACED_EDGES}) WHERE layout <> 'origin' GROUP BY layout, part_id""")
    for row, expected in zip(sorted(outcome.rows), sorted(exact_rows), strict=True):
        assert row[:3] == expected[:3]
        assert_count_estimate(row.approx_vertices, expected[3])


@pytest.mark.parametrize("plan", [observations.approx_observed_segments])
def test_observed_segment_estimates(plan, dataset, outcome):
    exact_rows = dataset.rows(f"""
        WITH {CLEAN_OBSERVATIONS_CTE} SELECT round_no, list(DISTINCT segment_id) AS ids FROM usable
        WHERE round_no > 0 AND segment_id NOTNULL GROUP BY ALL ORDER BY round_no""")
    seen_ids = set()
    for row, expected in zip(sorted(outcome.rows), exact_rows, strict=True):
        seen_ids.update(expected.ids)
        assert row.round_no == expected.round_no
        assert_count_estimate(row.approx_segments, len(expected.ids))
        assert_count_estimate(row.approx_segments_so_far, len(seen_ids))


@pytest.mark.parametrize("plan", [observations.approx_cost_quantiles])
def test_quantiles_are_observed_values_within_rank_tolerance(plan, dataset, outcome):
    exact_rows = dataset.rows(f"""
        WITH {CLEAN_OBSERVATIONS_CTE} SELECT segment_id, list_sort(list(observed_cost)) AS costs FROM usable
        WHERE segment_id NOTNULL GROUP BY segment_id ORDER BY segment_id""")
    for row, (segment_id, costs) in zip(sorted(outcome.rows), exact_rows, strict=True):
        assert row[:2] == (segment_id, len(costs))
        for value, quantile in zip(row[2:], (0.05, 0.5, 0.95), strict=True):
            assert value in costs
            assert bisect_left(costs, value) <= (quantile + 0.01) * len(costs)
            assert bisect_right(costs, value) >= (quantile - 0.01) * len(costs)


@pytest.mark.parametrize("plan", [observations.approx_busy_segments])
def test_heavy_hitter_segments(plan, dataset, outcome):
    counts = Counter(
        row[0] for row in dataset.rows("SELECT segment_id FROM observations")
    )
    del counts[None]
    total = counts.total()
    reported_ids = {row.segment_id for row in outcome.rows}
    assert reported_ids >= {
        id_ for id_, count in counts.items() if count >= 0.001 * total
    }
    for row in outcome.rows:
        assert row.total_rows == total and counts[row.segment_id] >= 0.0005 * total
        assert abs(row.approx_rows - counts[row.segment_id]) <= 0.0005 * total


@pytest.mark.parametrize("plan", [routes.approx_route_costs])
def test_route_cost_bounds_match_tightest_landmark_bounds(plan, dataset, outcome):
    edges = dataset.rows(
        f"WITH {COSTED_CTE} SELECT segment_id, from_id, to_id, weight FROM costed"
    )
    reversed_edges = [
        (id_, to_id, from_id, weight) for id_, from_id, to_id, weight in edges
    ]
    landmark_costs = [
        [
            defaultdict(
                lambda: math.nan, {id_: route.cost for id_, route in tree.items()}
            )
            for tree in (
                brute_force.find_shortest_routes(graph, depot)
                for graph in (edges, reversed_edges)
            )
        ]
        for (depot,) in dataset.rows("SELECT junction_id FROM depots")
    ]
    expected = []
    for request_id, a, b in dataset.rows(
        f"""
        WITH {REQUESTS_CTE}
        SELECT request_id, target_id,
               lead(target_id) OVER (PARTITION BY source_id ORDER BY request_id) AS b
        FROM requests WHERE source_id NOTNULL AND target_id NOTNULL QUALIFY b NOTNULL"""
    ):
        lower_bounds = [
            bound
            for fwd, bwd in landmark_costs
            for bound in (fwd[b] - fwd[a], bwd[a] - bwd[b])
        ]
        upper_bounds = (
            [0.0] if a == b else [bwd[a] + fwd[b] for fwd, bwd in landmark_costs]
        )
        lower = max([0.0, *filter(math.isfinite, lower_bounds)])
        upper = min(filter(math.isfinite, upper_bounds), default=None)
        expected.append((request_id, a, b, lower, upper))
    assert_same_rows(outcome.rows, expected)


@pytest.mark.parametrize("plan", [beliefs.fit_consumption_prior])
def test_consumption_model_beats_constant_rate_baseline_on_held_out_segments(
    plan, dataset, outcome
):
    roads = dataset.rows(
        """
        SELECT segment_id,
               if(isfinite(mean_consumption),
                  if(segment_id % 5 = 0, 'test', 'train'), 'fill') AS split,
               b.elevation - a.elevation AS climb, length, mean_consumption AS cost
        FROM road_segments
        JOIN junctions a ON a.junction_id = from_id JOIN junctions b ON b.junction_id = to_id
        WHERE isfinite(length) AND length > 0 AND isfinite(speed) AND isfinite(climb)"""
    )
    assert_same_rows([row[:3] for row in outcome.rows], [road[:3] for road in roads])
    predicted = {row.segment_id: row.predicted for row in outcome.rows}
    assert all(map(math.isfinite, predicted.values()))
    train, test = (
        [road for road in roads if road.split == split] for split in ("train", "test")
    )
    if test:
        baseline_rate = sum(road.cost for road in train) / sum(
            road.length for road in train
        )
        model_error = median(
            abs(predicted[road.segment_id] - road.cost) for road in test
        )
        assert model_error < median(
            abs(baseline_rate * road.length - road.cost) for road in test
        )
