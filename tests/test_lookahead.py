"""Lookahead prunes each round's search space in a long run without changing the route found."""

import pytest

from tests.brute_force import thompson, ucb
from tests.support import assert_same_rows, create_dataframe
from wattpath.functions.gaussian import EXTREME_DRAW_THRESHOLD
from wattpath.jobs import lookahead
from wattpath.operators.beliefs import init_beliefs
from wattpath.operators.policies import Policy

SOURCE, TARGET, BRIDGE = 0, 4, 5
TOWN_EDGES = [
    (1, 0, 1, 10.0),
    (2, 1, 3, 10.0),
    (3, 0, 2, 10.0),
    (4, 2, 3, 10.5),
    (BRIDGE, 3, 4, 100.0),
]
BYPASS_EDGES = [(6, 0, 5, 300.0), (7, 5, 4, 300.0)]
POLICY_SHIFTS = {"ucb": ucb, "thompson": thompson(42)}
# Synthetic data: the bridge's observed costs are far below its prior, except for one outlier.
OBSERVED_COSTS = {
    **{(BRIDGE, round_no): [20.0] for round_no in range(1, 41)},
    **{(round_no % 4 + 1, round_no): [11.0, 12.0] for round_no in range(1, 41)},
    (BRIDGE, 30): [1000.0],
}


@pytest.mark.parametrize(("room", "last"), [(0, 1), (5, 2), (6, 3)])
def test_selects_max_rounds_within_budget(spark, room, last):
    edges_df = create_dataframe(
        spark, "scenario string, via_cost double", [("a", 1.0), ("a", 2.0), ("a", 3.0)]
    )
    limits_df = edges_df.selectExpr(
        "scenario", "int(via_cost) AS round_no", "via_cost AS max_cost"
    )
    assert lookahead._select_rounds_within_budget(
        edges_df, limits_df, range(1, 4), room
    ) == range(1, last + 1)


@pytest.mark.parametrize(
    ("kind", "at_least"), [("ucb", 0.0), ("thompson", EXTREME_DRAW_THRESHOLD)]
)
def test_greatest_z_is_upper_bound_for_all_rounds(spark, kind, at_least):
    rounds = range(7, 500)
    segments_df = spark.range(100).toDF("segment_id")
    expected = [
        (id_, max(at_least, *(POLICY_SHIFTS[kind](t, id_) for t in rounds)))
        for id_ in range(100)
    ]
    assert_same_rows(segments_df.select("*", Policy(kind).greatest_z(rounds)), expected)
