"""Physical plans avoid unscalable operators and apply predicate pushdown and column pruning."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import create_dataframe, physical_plan
from wattpath import workspace
from wattpath.jobs import runs
from wattpath.jobs.runs import LearningRun, RunSettings
from wattpath.operators import search
from wattpath.operators.blocks import split_into_blocks
from wattpath.operators.layouts import Layout
from wattpath.operators.policies import Policy
from wattpath.operators.routing import create_pair_df
from wattpath.plans import beliefs, layouts, learning, network
from wattpath.plans.catalog import all_plans
from wattpath.sources.tables import COORDINATE_COLUMNS, SCHEMAS

DATASETS = ["quirks"]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("plan", list(all_plans().values()))
def test_plan_has_no_cartesian_join_or_row_wise_python_udf(plan, dataset, outcome):
    for operator in UNSCALABLE_OPERATORS:
        assert operator not in outcome.physical_plan


@pytest.mark.parametrize("plan", [learning.thompson_regret_run])
def test_staged_plans_have_no_unscalable_operators(
    plan, dataset, outcome, staged_plans
):
    assert any(
        "FlatMapCoGroupsInArrow" in staged_plan for staged_plan in staged_plans.values()
    )
    for columns, staged_plan in staged_plans.items():
        assert not any(
            operator in staged_plan for operator in UNSCALABLE_OPERATORS
        ), columns


def test_search_step_shuffles_labels_but_not_edges(spark, monkeypatch):
    step_plans = []

    def record_plan_and_checkpoint(df):
        step_plans.append(physical_plan(df))
        return workspace.checkpoint(df)

    monkeypatch.setattr(search, "checkpoint", record_plan_and_checkpoint)
    chain_df = spark.range(9).selectExpr(
        "id AS segment_id", "id AS from_id", "id + 1 AS to_id"
    )
    search.pair_costs(
        split_into_blocks(chain_df).weighted(unit=F.lit(1)), create_pair_df(spark, 0, 9)
    )
    plan_above_cached_edges, _ = step_plans[-1].split("InMemoryTableScan")
    assert plan_above_cached_edges.count("Exchange") == 2


def test_filters_and_projections_are_pushed_down(spark, configure, open_dataset):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    data_dir = open_dataset("sf0.001").folder
    assert "GreaterThan(from_x,12.8)" in physical_plan(
        layouts.kmeans_clusters(spark, data_dir)
    )
    assert "GreaterThan(from_x," in physical_plan(network.filter_bbox(spark, data_dir))
    pruned_schema = (
        "ReadSchema: struct<obs_id:bigint,segment_id:bigint,observed_cost:double>"
    )
    assert pruned_schema in physical_plan(beliefs.update_beliefs(spark, data_dir))


def test_layout_run_drops_map_columns_before_building_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        runs, "blocks_of_layout", blocks_spy := Mock(wraps=runs.blocks_of_layout)
    )
    segment = (1, 5, 6, 55.5, 13.0, 55.6, 13.1, 100.0, 50.0, 10.0, 7.0)
    segments_df = create_dataframe(spark, SCHEMAS["road_segments"], [segment])
    observations_df = create_dataframe(
        spark, SCHEMAS["observations"], [(1, 1, None, 1, 9.0, None, None)]
    )
    settings = RunSettings(
        source_id=5, target_id=6, policy=Policy("ucb"), layout=Layout("gmm", 1)
    )
    run = LearningRun.from_segments(segments_df, settings, str(tmp_path))
    assert run.advance(observations_df, 1).first().path == [5, 6]
    map_columns = {*COORDINATE_COLUMNS, "length", "mean_consumption"}
    assert map_columns <= set(run.priors().columns)
    assert map_columns.isdisjoint(blocks_spy.call_args.args[0].columns)
