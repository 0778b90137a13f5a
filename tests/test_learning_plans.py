"""Learning runs and backtests match a pure-Python replay of the same observation log."""

import random
from collections import Counter
from dataclasses import astuple
from datetime import timedelta
from statistics import fmean
from unittest.mock import Mock

import pytest

from tests import brute_force
from tests.brute_force import Belief, ObservationHistory, greedy, thompson, ucb
from tests.support import assert_same_rows
from wattpath.jobs import runs
from wattpath.operators.policies import Policy
from wattpath.plans import layouts, learning, live
from wattpath.plans.layouts_sql import LAYOUT_BY_GRID_HASH
from wattpath.plans.network_sql import COMPLETE_LINES
from wattpath.plans.shared_sql import CAN_LEARN, CAN_ROUTE, IN_BBOX
from wattpath.sources.tables import read_tables

# Learning runs are slow, so by default they are tested only on the edge-case dataset.
DATASETS = ["quirks"]
VALID_EDGE_FILTER = (
    "from_id IS NOT NULL AND to_id IS NOT NULL AND isfinite(mean_consumption)"
)


def priors(segments, spread=0.05) -> list[Belief]:
    return [
        Belief(
            *row[:3], row.mean_consumption, *[(spread * row.mean_consumption) ** 2] * 2
        )
        for row in segments
    ]


def stored(dataset, condition) -> list[Belief]:
    return [
        Belief(*row) for row in dataset.rows(f"FROM stored_beliefs WHERE {condition}")
    ]


def make_region_endpoints_getter(dataset, region_name):
    region = dataset.region(region_name)
    return lambda _: [(region.source_id, region.target_id)]


def clean_segments(dataset, region_name) -> list:
    finite_rows = dataset.segments_in(region_name, "isfinite(COLUMNS(*)::DOUBLE)")
    return list(
        {
            (*row[1:8], row.mean_consumption): row for row in reversed(finite_rows)
        }.values()
    )


@pytest.mark.parametrize("plan", [layouts.layout_timing_comparison])
def test_all_benchmarked_layouts_return_same_route_cost(plan, dataset, outcome):
    history = ObservationHistory(dataset)
    expected = []
    for name in ("centre", "metro", "province"):
        beliefs = {
            belief.segment_id: belief
            for belief in priors(clean_segments(dataset, name))
        }
        for (segment_id, _), costs in history.costs.items():
            if segment_id in beliefs:
                beliefs[segment_id].learn(costs)
        region = dataset.region(name)
        edges = [
            b.weighed(thompson(42), len(history.rounds) + 1) for b in beliefs.values()
        ]
        route = brute_force.find_shortest_routes(edges, region.source_id).get(
            region.target_id
        )
        expected += [
            (name, kind, n_parts, len(edges), route and route.cost)
            for kind in ("kmeans", "gmm", "grid")
            for n_parts in (2, 8, 12)
        ]
    assert_same_rows([(*row[:4], row.planned_cost) for row in outcome.rows], expected)
    assert all(
        row.search_seconds > 0 and len(row.round_seconds) == 2 for row in outcome.rows
    )


@pytest.mark.parametrize("plan", [layouts.fitted_layout_report])
def test_fitted_layouts_have_lower_vertex_replication_than_grid(plan, dataset, outcome):
    valid_ids = {row.segment_id for row in clean_segments(dataset, "metro")}
    edges = [
        row for row in dataset.rows(LAYOUT_BY_GRID_HASH) if row.segment_id in valid_ids
    ]
    replica_counts = Counter(
        id_
        for id_, _ in {(vertex, row.part_id) for row in edges for vertex in row[1:3]}
    )
    report = {row.layout: row for row in outcome.rows}
    assert set(report) == ({"kmeans", "gmm", "grid"} if edges else set())
    if edges:
        assert report["grid"].replication == pytest.approx(
            fmean(replica_counts.values())
        )
        assert report["grid"].n_cut_vertices == sum(
            n_parts > 1 for n_parts in replica_counts.values()
        )
        assert (
            report["gmm"].replication
            < report["kmeans"].replication
            < report["grid"].replication
        )


@pytest.mark.parametrize(
    "plan, n_parts",
    [
        (learning.grid_layout_run, 8),
        (learning.kmeans_layout_run, 12),
        (learning.gmm_layout_run, 2),
    ],
)
def test_routes_do_not_depend_on_the_layout(plan, n_parts, dataset, outcome):
    segments = clean_segments(dataset, "metro")
    drives = ObservationHistory(dataset).replay(
        priors(segments), make_region_endpoints_getter(dataset, "metro"), thompson(42)
    )
    assert_same_rows([row[:3] for row in outcome.rows], [drive[:3] for drive in drives])

    partition_by_segment = {
        row.segment_id: row.part_id for row in dataset.rows(LAYOUT_BY_GRID_HASH)
    }
    grid_sizes = Counter(partition_by_segment[row.segment_id] for row in segments)
    for row in outcome.rows:
        assert len(row.part_sizes) == n_parts and sum(row.part_sizes) == len(segments)
        if plan is learning.grid_layout_run:
            assert row.part_sizes == [grid_sizes[part_id] for part_id in range(n_parts)]


@pytest.mark.parametrize(
    "plan, z",
    [(learning.thompson_regret_run, thompson(42)), (learning.ucb_regret_run, ucb)],
)
def test_regret_run(plan, z, dataset, outcome):
    beliefs = priors(dataset.segments_in("centre", VALID_EDGE_FILTER))
    drives = ObservationHistory(dataset).replay(
        beliefs, make_region_endpoints_getter(dataset, "centre"), z
    )
    columns = outcome.table.column_names
    assert_same_rows(
        outcome.rows, [[getattr(drive, name) for name in columns] for drive in drives]
    )


def test_graph_pruning_in_long_run_preserves_routes_and_beliefs(
    spark, open_dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(runs, "ROUNDS_PER_NARROWING", 3)
    monkeypatch.setattr(runs, "replay", replay_spy := Mock(wraps=runs.replay))
    dataset = open_dataset("sf0.001")
    centre = dataset.region("centre")
    segments_df, observations_df = read_tables(
        spark, dataset.folder, "road_segments", "observations"
    )
    settings = runs.RunSettings(
        source_id=centre.source_id,
        target_id=centre.target_id,
        policy=Policy("thompson", seed=9),
    )
    run = runs.LearningRun.from_segments(segments_df, settings, str(tmp_path))
    rounds_df = run.advance(observations_df, 5).select(
        "round_no", "path", "planned_cost"
    )

    beliefs = priors(dataset.rows(f"FROM road_segments WHERE {VALID_EDGE_FILTER}"))
    drives = ObservationHistory(dataset).replay(
        beliefs, make_region_endpoints_getter(dataset, "centre"), thompson(9)
    )
    assert_same_rows(rounds_df, [drive[:3] for drive in drives])
    assert_same_rows(run.beliefs(), map(astuple, beliefs))
    searched_edge_counts = [call.args[0].n_edges for call in replay_spy.call_args_list]
    assert (
        len(searched_edge_counts) == 2 and max(searched_edge_counts) < len(beliefs) / 2
    )
    assert all(call.args[0].n_blocks > 1 for call in replay_spy.call_args_list)


@pytest.mark.parametrize("plan", [learning.long_regret_run])
def test_lookahead_matches_reference_over_1501_rounds(plan, dataset, outcome):
    history = ObservationHistory(dataset, rounds_by_arrival=1501)
    expected = []
    segments = dataset.segments_in("centre", VALID_EDGE_FILTER)
    get_endpoints = make_region_endpoints_getter(dataset, "centre")
    for name, z in {"ucb": ucb, "thompson": thompson(42)}.items():
        cumulative_regret = 0.0
        for drive in history.replay(priors(segments), get_endpoints, z):
            cumulative_regret = drive.path and cumulative_regret + drive.regret
            expected.append(
                (name, drive.round_no, drive.path, drive.regret, cumulative_regret)
            )
    assert_same_rows(outcome.rows, expected)


@pytest.mark.parametrize("plan", [learning.survey_route_learning])
def test_survey_upserts_segments_and_learns_from_existing_observations(
    plan, dataset, outcome
):
    segments = dataset.rows(f"""
        WITH winners AS (
            FROM ({COMPLETE_LINES})
            QUALIFY line_id = max(line_id) OVER (PARTITION BY from_id, to_id)),
        known AS (SELECT from_id, to_id, min(segment_id) AS id FROM road_segments GROUP BY ALL),
        merged AS (
            FROM road_segments ANTI JOIN winners USING (from_id, to_id)
            UNION ALL
            SELECT coalesce(id, -line_id), winners.* EXCLUDE (line_id)
            FROM winners LEFT JOIN known USING (from_id, to_id))
        SELECT s.* FROM (FROM merged WHERE isfinite(COLUMNS(*)::DOUBLE)) s
        JOIN map_regions ON region_name = 'metro' AND {IN_BBOX}""")
    drives = ObservationHistory(dataset).replay(
        priors(segments), make_region_endpoints_getter(dataset, "metro"), thompson(42)
    )
    expected = [
        (d.round_no, len(segments), d.path, d.planned_cost, d.n_updated) for d in drives
    ]
    assert_same_rows(outcome.rows, expected)


@pytest.mark.parametrize("plan", [learning.resume_policy_run])
def test_resumed_run_matches_uninterrupted_run(plan, dataset, outcome):
    beliefs = stored(dataset, CAN_ROUTE)
    ObservationHistory(dataset).replay(
        beliefs, make_region_endpoints_getter(dataset, "province"), ucb
    )
    beliefs += stored(dataset, f"({CAN_ROUTE}) IS NOT TRUE")
    assert_same_rows(
        outcome.rows, [(b.segment_id, b.mean, b.variance, b.n_obs) for b in beliefs]
    )


@pytest.mark.parametrize("plan", [learning.replay_policies])
def test_policies_learn_independently(plan, dataset, outcome):
    history = ObservationHistory(dataset)
    get_endpoints = make_region_endpoints_getter(dataset, "province")
    expected = [
        (name, drive.round_no, drive.path, drive.regret)
        for name, z in {"greedy": greedy, "ucb": ucb, "thompson": thompson(42)}.items()
        for drive in history.replay(stored(dataset, CAN_LEARN), get_endpoints, z)
    ]
    assert_same_rows(outcome.rows, expected)


@pytest.mark.parametrize("plan", [learning.thompson_regret_bands])
def test_regret_bands(plan, dataset, outcome):
    history = ObservationHistory(dataset)
    segments = dataset.segments_in("centre", VALID_EDGE_FILTER)
    get_endpoints = make_region_endpoints_getter(dataset, "centre")
    seeded_runs = [
        history.replay(priors(segments), get_endpoints, thompson(seed))
        for seed in range(1, 6)
    ]
    expected = []
    for drives in zip(*seeded_runs):
        regrets = [drive.regret for drive in drives if drive.path]
        band = [
            aggregate(regrets) if regrets else None for aggregate in (fmean, min, max)
        ]
        expected.append((drives[0].round_no, *band))
    assert_same_rows(outcome.rows, expected)


@pytest.mark.parametrize("plan", [learning.ucb_parameter_sweep])
def test_parameter_sweep_over_regions_and_spreads(plan, dataset, outcome):
    history = ObservationHistory(dataset)
    expected = []
    for (name,) in dataset.rows("SELECT region_name FROM map_regions"):
        for spread in (0.025, 0.05, 0.1):
            beliefs = priors(dataset.segments_in(name, VALID_EDGE_FILTER), spread)
            drives = history.replay(
                beliefs, make_region_endpoints_getter(dataset, name), ucb
            )
            regrets = [drive.regret for drive in drives if drive.path]
            total_regret, final_regret = (
                (sum(regrets), regrets[-1]) if regrets else (None, None)
            )
            expected.append((name, spread, total_regret, final_regret))
    assert_same_rows(outcome.rows, expected)


@pytest.mark.parametrize("plan", [learning.replay_fleet_policy])
def test_fleet_updates_beliefs_only_for_driven_segments(plan, dataset, outcome):
    def get_trip_endpoints(round_no):
        condition = f"round_no = {round_no} AND source_id <> target_id"
        return dataset.rows(f"SELECT source_id, target_id FROM trips WHERE {condition}")

    history = ObservationHistory(dataset)
    beliefs = priors(dataset.rows(f"FROM road_segments WHERE {VALID_EDGE_FILTER}"))
    drives = history.replay(beliefs, get_trip_endpoints, ucb, driven_only=True)
    expected = []
    for round_no in history.rounds:
        routed = [
            drive for drive in drives if drive.round_no == round_no and drive.path
        ]
        costs = [float(sum(drive[column] for drive in routed)) for column in (3, 4, 5)]
        expected.append(
            (round_no, len(routed), routed[0].n_updated if routed else 0, *costs)
        )
    assert_same_rows(outcome.rows, expected)


@pytest.mark.parametrize("plan", [learning.thompson_route_shares])
def test_route_shares_conserve_flow_and_match_monte_carlo_estimate(
    plan, dataset, outcome
):
    centre = dataset.region("centre")
    rng = random.Random(1)
    n_samples = 400
    centre_ids = {row.segment_id for row in dataset.segments_in("centre")}
    beliefs = [
        belief
        for belief in stored(dataset, CAN_ROUTE)
        if belief.segment_id in centre_ids
    ]
    usage_counts = Counter()
    for _ in range(n_samples):
        edges = [belief.weighed(lambda *_: rng.gauss(), 1) for belief in beliefs]
        route = brute_force.find_shortest_routes(edges, centre.source_id).get(
            centre.target_id
        )
        usage_counts.update(route.backwards if route else ())

    shares = {row.segment_id: row.share for row in outcome.rows}
    net_flow = Counter()
    for segment_id in shares.keys() | usage_counts.keys():
        assert shares.get(segment_id, 0) == pytest.approx(
            usage_counts[segment_id] / n_samples, abs=0.2
        )
    for row in outcome.rows:
        net_flow[row.from_id] -= row.share
        net_flow[row.to_id] += row.share
    expected_net_flow = (
        {centre.source_id: -1, centre.target_id: 1} if usage_counts else {}
    )
    assert {id_: flow for id_, flow in net_flow.items() if flow} == expected_net_flow


def two_hourly_route_learning(spark, data_dir):
    return live.online_route_learning(spark, data_dir, timedelta(hours=2))


@pytest.mark.parametrize(
    "plan, hours", [(live.online_route_learning, 12), (two_hourly_route_learning, 2)]
)
def test_online_rounds_follow_request_time_and_use_only_earlier_observations(
    plan, hours, dataset, outcome
):
    request_times = dict(
        dataset.rows("SELECT request_id, requested_at FROM route_requests")
    )
    assert sorted(row.request_id for row in outcome.rows) == sorted(request_times)
    bucket_expr = f"time_bucket(INTERVAL {hours} HOUR, requested_at) AS start"
    bucket_by_request = dict(
        dataset.rows(f"SELECT request_id, {bucket_expr} FROM route_requests")
    )
    bucket_starts = sorted(set(bucket_by_request.values()) - {None})
    for row in outcome.rows:
        assert bucket_starts[row.round_no - 1] == (
            bucket_by_request[row.request_id] or bucket_starts[0]
        )
    for round_no in {row.round_no for row in outcome.rows}:
        beliefs = {belief.segment_id: belief for belief in stored(dataset, CAN_ROUTE)}
        if round_no > 1:
            arrival_filter = f"isfinite(observed_cost) AND received_at < '{bucket_starts[round_no - 1]}'"
            for row in dataset.rows(
                f"SELECT DISTINCT * FROM observations WHERE {arrival_filter}"
            ):
                if row.segment_id in beliefs:
                    beliefs[row.segment_id].learn([max(0.0, row.observed_cost)])
        edges = [belief.weighed(thompson(42), round_no) for belief in beliefs.values()]
        responses = [row for row in outcome.rows if row.round_no == round_no]
        sources = {row.source_id for row in responses} - {None}
        routes_by_source = {
            source: brute_force.find_shortest_routes(edges, source)
            for source in sources
        }
        for row in responses:
            route = routes_by_source.get(row.source_id, {}).get(row.target_id)
            assert row.reachable == (route is not None)
            assert row.path == (route and list(route.path))
            assert row.planned_cost == pytest.approx(route and route.cost)
