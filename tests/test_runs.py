"""Tests for starting, interrupting and resuming runs through the Python API and the CLI.

The network is a diamond graph. Its upper path has the lower prior cost (20 vs. 24), but its true
cost is 40.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from tests.odd_tables import START_TIME, write_tables
from tests.support import assert_same_rows
from wattpath import cli
from wattpath.functions.geo import Box
from wattpath.jobs.network import UnmatchedIdsError
from wattpath.jobs.runs import LearningRun, RunSettings, SettingsMismatchError
from wattpath.operators.layouts import Layout
from wattpath.operators.policies import Policy
from wattpath.plans import learning, live, routes, trips
from wattpath.sources.tables import SEGMENT_COLUMNS, read_tables
from wattpath.sources.versioned import VersionedTable

LINKS = [(1, 2, 10.0), (2, 4, 10.0), (1, 3, 12.0), (3, 4, 12.0), (2, 1, 10.0)]
ROADS = [
    (segment_id, from_id, to_id, 55.5, 13.0, 55.5, 13.0, 100.0, 50.0, cost, 7.0)
    for segment_id, (from_id, to_id, cost) in enumerate(LINKS)
]
TRUE_COSTS = [(0, 20.0), (1, 20.0), (2, 12.0), (3, 12.0), (4, 20.0)]
SETTINGS = RunSettings(source_id=1, target_id=4, policy=Policy("greedy"))
BOX_ARGS = ["--box", "12", "14", "55", "56"]
ENDPOINT_ARGS = ["--source", "1", "--target", "4"]
RESULT_COLUMNS = ["round_no", "path", "planned_cost", "regret", "n_updated"]
GREEDY_ROUNDS = [(1, [1, 2, 4], 20.0, 16.0, 3), (2, [1, 3, 4], 24.0, 0.0, 2)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("diamond")
    observations = [
        (
            10 * round_no + segment_id,
            segment_id,
            None,
            round_no,
            cost,
            START_TIME,
            START_TIME,
        )
        for round_no in (1, 2)
        for segment_id, cost in TRUE_COSTS
    ]
    write_tables(
        dataset_dir,
        road_segments=ROADS,
        true_costs=TRUE_COSTS,
        observations=observations,
    )
    return dataset_dir


@pytest.fixture
def tables(spark, data_dir):
    return read_tables(
        spark, str(data_dir), "road_segments", "true_costs", "observations"
    )


def test_partially_committed_round_is_not_applied_twice(
    spark, tables, tmp_path, monkeypatch
):
    segments_df, true_costs_df, observations_df = tables
    run = LearningRun.from_segments(segments_df, SETTINGS, str(tmp_path), true_costs_df)
    original_add = VersionedTable.add

    def fail_on_second_round(table, df, tag=""):
        if tag == "round-2":
            raise InterruptedError
        return original_add(table, df, tag)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "add", fail_on_second_round)
        run.advance(observations_df, 2)
    assert run.rounds().count() == 1

    resumed_run = LearningRun(spark, str(tmp_path))
    assert_same_rows(
        resumed_run.advance(observations_df, 2).select(RESULT_COLUMNS), GREEDY_ROUNDS
    )
    expected_beliefs = [
        (0, 15.0, 1),
        (1, 15.0, 1),
        (2, 12.0, 1),
        (3, 12.0, 1),
        (4, 15.0, 1),
    ]
    assert_same_rows(
        resumed_run.beliefs().select("segment_id", "mean", "n_obs"), expected_beliefs
    )


def test_rejects_mismatched_settings(tables, tmp_path):
    LearningRun.from_segments(tables[0], SETTINGS, str(tmp_path))
    assert (
        LearningRun.from_segments(tables[0], SETTINGS, str(tmp_path)).rounds().isEmpty()
    )
    with pytest.raises(SettingsMismatchError):
        LearningRun.from_segments(
            tables[0], replace(SETTINGS, spread=0.1), str(tmp_path)
        )


def test_settings_json_round_trip():
    box = Box(min_x=0.1, max_x=float("inf"), min_y=2, max_y=3)
    settings = replace(SETTINGS, source_id=2**63 - 1, box=box, layout=Layout("gmm", 3))
    assert RunSettings.from_json(settings.to_json()) == settings


def test_signed_cost_plans_fail_on_reachable_negative_cycle(spark, tmp_path):
    region_names = ("centre", "province")
    write_tables(
        tmp_path,
        road_segments=[*ROADS, (5, 1, 1, *ROADS[0][3:9], -1.0, 7.0)],
        stored_beliefs=[(5, 1, 1, -1.0, 1.0, 1.0, 0)],
        observations=[(1, 0, None, 1, 1.0, START_TIME, START_TIME)],
        map_regions=[(name, 12.0, 14.0, 55.0, 56.0, 1, 4) for name in region_names],
        depots=[(1, "depot", 9.0)],
        route_requests=[(1, 1, 2, START_TIME)],
        trips=[(1, "ucb", 1, 1, 2, START_TIME)],
        trip_points=[(1, 1, 1), (1, 2, 2)],
    )
    plans = [
        *(
            routes.signed_shortest_costs,
            routes.dual_shortest_costs,
            routes.route_summary,
        ),
        *(trips.route_regret, trips.regret_curve, live.stream_policy_regret),
        *(
            learning.thompson_regret_run,
            learning.ucb_regret_run,
            learning.thompson_regret_bands,
        ),
        *(
            learning.replay_policies,
            learning.replay_fleet_policy,
            learning.ucb_parameter_sweep,
        ),
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            plan.__name__: pool.submit(plan, spark, str(tmp_path)) for plan in plans
        }
    for name, future in futures.items():
        assert "cycle of negative total cost" in str(future.exception()), name


def write_csv(path, rows):
    path.write_text("\n".join(",".join(map(str, row)) for row in rows))
    return str(path)


def table_options(data_dir, **options):
    return [
        f"--{option}={data_dir}/{table}.parquet" for option, table in options.items()
    ]


def test_learn_from_csv_with_layout_and_resume(spark, data_dir, tmp_path, caplog):
    csv_path = write_csv(tmp_path / "roads.csv", [road[1:] for road in ROADS])
    run_dir = f"{tmp_path}/run"
    observation_args = table_options(data_dir, observations="observations")
    run_args = [
        *ENDPOINT_ARGS,
        *"--policy ucb --layout grid --parts 2 --rounds 1".split(),
        "--output",
        run_dir,
    ]
    learn_args = [
        "learn",
        "--network",
        csv_path,
        "--csv",
        "positional",
        *BOX_ARGS,
        *observation_args,
        *run_args,
    ]
    with pytest.raises(UnmatchedIdsError):
        cli.main(learn_args)
    cli.main([*learn_args, *table_options(data_dir, known="road_segments")])
    cli.main(["resume", run_dir, *observation_args])
    assert (
        "5 edges and 4 vertices" in caplog.text
        and "round 2 of 2: searched in" in caplog.text
    )
    rounds_df = (
        LearningRun(spark, run_dir).rounds().select("round_no", "path", "regret")
    )
    assert_same_rows(rounds_df, [(1, [1, 2, 4], None), (2, [1, 3, 4], None)])


def test_learning_from_loaded_export_matches_source_table(
    spark, data_dir, tmp_path, caplog
):
    (export_dir := tmp_path / "export").mkdir()
    write_csv(
        export_dir / "a.csv", [("", *SEGMENT_COLUMNS), *ROADS, (9, 7, 8, *ROADS[0][3:])]
    )
    write_csv(export_dir / "b.csv", [("", "from_id", "to_id")])
    load_args = [
        "--network",
        str(export_dir),
        "--csv",
        "header",
        "--output",
        f"{tmp_path}/network",
        *BOX_ARGS,
    ]
    cli.main(["load", *load_args, *table_options(data_dir, known="road_segments")])
    assert (
        "1 files lack required columns" in caplog.text
        and "1 lines match no" in caplog.text
    )

    input_args = table_options(
        data_dir, **{"observations": "observations", "true-costs": "true_costs"}
    )
    run_args = [
        *ENDPOINT_ARGS,
        *"--policy greedy --layout kmeans --parts 2".split(),
        *BOX_ARGS,
        *input_args,
    ]
    cli.main(
        [
            "learn",
            "--network",
            load_args[5],
            "--loaded",
            *run_args,
            "--output",
            f"{tmp_path}/run",
        ]
    )
    assert_same_rows(
        LearningRun(spark, f"{tmp_path}/run").rounds().select(RESULT_COLUMNS),
        GREEDY_ROUNDS,
    )


def test_load_survey_learn_costs_and_compare_commands(spark, data_dir, tmp_path):
    known_args = table_options(data_dir, known="road_segments")
    observation_args = table_options(data_dir, observations="observations")
    survey_path = write_csv(
        tmp_path / "survey.csv", [ROADS[1][1:], (7, 8, *ROADS[0][3:])]
    )
    cli.main(
        [
            "load-survey",
            "--network",
            survey_path,
            *BOX_ARGS,
            *known_args,
            "--output",
            str(tmp_path),
        ]
    )
    edges_df = spark.read.parquet(f"{tmp_path}/edges").select("segment_id")
    assert_same_rows(edges_df, [(segment_id,) for segment_id in (-2, 0, 1, 2, 3, 4)])

    export_path = write_csv(tmp_path / "export.csv", [("", *SEGMENT_COLUMNS), ROADS[1]])
    cli.main(
        [
            "learn-costs",
            "--network",
            export_path,
            *known_args,
            *observation_args,
            "--output",
            str(tmp_path),
        ]
    )
    beliefs_df = spark.read.parquet(f"{tmp_path}/beliefs").select(
        "segment_id", "mean", "n_obs"
    )
    assert_same_rows(beliefs_df, [(1, 50 / 3, 2)])

    input_args = table_options(
        data_dir, **{"network": "road_segments", "true-costs": "true_costs"}
    )
    cli.main(
        [
            "compare",
            *input_args,
            *observation_args,
            *BOX_ARGS,
            *ENDPOINT_ARGS,
            "--rounds",
            "2",
            "--output",
            str(tmp_path),
        ]
    )
    rounds_df = spark.read.parquet(f"{tmp_path}/rounds").select("round_no", "regret")
    assert_same_rows(rounds_df, [(1, 16.0), (2, 0.0)] * 2)


def test_load_query_and_list_commands(spark, data_dir, tmp_path, capsys):
    csv_path = tmp_path / "roads.csv"
    csv_path.write_text(
        "\n".join(",".join(map(str, row)) for row in [("", *SEGMENT_COLUMNS), *ROADS])
    )
    cli.main(
        [
            "load",
            "--network",
            str(csv_path),
            "--csv",
            "header",
            "--output",
            str(tmp_path),
            *BOX_ARGS,
        ]
    )
    assert VersionedTable(spark, f"{tmp_path}/edges").read().count() == 5
    cli.main(
        [
            "query",
            "graph_vertices",
            "--data",
            str(data_dir),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
    cli.main(["list"])
    assert "shortest_route" in capsys.readouterr().out
