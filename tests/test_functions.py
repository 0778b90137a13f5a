"""Test column expressions against hand-computed values and plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_dataframe
from wattpath.functions.geo import Box, z_order
from wattpath.operators.beliefs import init_beliefs, update_beliefs
from wattpath.operators.layouts import Layout
from wattpath.operators.observations import observation_totals
from wattpath.operators.policies import Policy, confidence_width, weight_at


def test_box_excludes_boundary_null_and_non_finite_points(spark):
    points = [
        (0.5, 0.5),
        (0.0, 0.5),
        (0.5, 1.0),
        (math.nan, 0.5),
        (None, 0.5),
        (math.inf, 0.5),
    ]
    is_inside = Box(min_x=0, max_x=math.inf, min_y=0, max_y=1).contains("x", "y")
    assert_same_rows(
        create_dataframe(spark, "x double, y double", points).filter(is_inside),
        [(0.5, 0.5)],
    )


def test_z_order_interleaves_coordinate_bits(spark):
    cell_size = 2.0**-15
    cells = [(0, 0), (1, 0), (0, 1), (3, 2), (256, 0)]
    corners = [(-180 + x * cell_size, -90 + y * cell_size) for x, y in cells]
    points = create_dataframe(
        spark, "x double, y double", [*corners, (math.nan, 0.0), (0.0, 91.0)]
    )
    z_values = [row[0] for row in points.select(z_order("x", "y")).collect()]
    assert z_values == [0, 1, 2, 13, 65536, None, None]


@pytest.mark.parametrize(
    "assumed, observed, expected",
    [
        (100.0, [90.0], (95.0, 12.5, 1)),
        (100.0, [90.0, 110.0], (100.0, 25 / 3, 2)),
        (100.0, [-5.0], (50.0, 12.5, 1)),
        (100.0, [math.nan, None, math.inf], (100.0, 25.0, 0)),
        (0.0, [7.0], (0.0, 0.0, 0)),
    ],
)
def test_belief_updates_match_hand_computed_values(spark, assumed, observed, expected):
    schema = "segment_id long, from_id long, to_id long, cost double"
    segments = create_dataframe(spark, schema, [(1, 1, 2, assumed)])
    obs_df = create_dataframe(
        spark, "obs_id long, observed_cost double", list(enumerate(observed))
    )
    totals = observation_totals(
        obs_df.union(obs_df).withColumn("segment_id", F.lit(1)), "segment_id"
    )
    updated = update_beliefs(init_beliefs(segments, cost_col="cost"), totals)
    assert_same_rows(updated.select("mean", "variance", "n_obs"), [expected])


def test_policy_weights_match_hand_computed_values(spark):
    widths = spark.range(1).select(*map(confidence_width, (1, 2, 1501))).first()
    assert widths == pytest.approx([3.737258, 4.091416, 6.574393])
    assert spark.range(1).select(confidence_width(1, n_arms=1)).first() == (0,)
    belief = create_dataframe(spark, "mean double, variance double", [(100.0, 25.0)])
    weights = [weight_at(F.lit(z)) for z in (1, 25)]
    weights += [Policy("ucb").weight(1), Policy("greedy").weight(9)]
    assert list(belief.select(weights).first()) == pytest.approx(
        [95, 0, 81.313710, 100]
    )


def test_thompson_samples_are_standard_normal_and_independent_of_partitioning(spark):
    def draw_samples(n_partitions: int):
        segments = spark.range(0, 50_000, 1, n_partitions).toDF("segment_id")
        return segments.withColumn("z", Policy("thompson").z(1))

    first_samples = [row.z for row in draw_samples(1).head(3)]
    assert first_samples == pytest.approx([-0.8663, 1.063641, 0.218928], abs=1e-6)
    assert list(
        draw_samples(1).agg(F.avg("z"), F.stddev("z")).first()
    ) == pytest.approx([0, 1], abs=0.02)
    assert draw_samples(1).exceptAll(draw_samples(7)).isEmpty()


@pytest.mark.parametrize(
    "make",
    [lambda: Policy("lucky"), lambda: Layout("hex", 2), lambda: Layout("grid", 0)],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
