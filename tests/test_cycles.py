"""Test that negative-cycle detection shuffles only labels, not edges."""

from tests.support import create_dataframe, physical_plan
from tests.test_search import make_network
from wattpath import workspace
from wattpath.operators import cycles


def test_relaxation_step_does_not_shuffle_edges(spark, configure, monkeypatch):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return workspace.checkpoint(df)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(cycles, "checkpoint", record_plan_and_checkpoint)
    network = make_network(spark, {"g": [(1, 0, 1, -2.0, 0), (2, 1, 0, 1.0, 1)]})
    source = create_dataframe(spark, "scenario string, source_id long", [("g", 0)])
    assert cycles.find_negative_cycles(network, source).first().cycle_cost == -1
    plan_above_scan, edge_scan, _ = plans[-1].partition("InMemoryTableScan")
    assert edge_scan and "Exchange" not in plan_above_scan.rpartition("Join")[2]
