"""Test that connected components are exact and only block boundaries are searched."""

from unittest.mock import Mock

from tests import brute_force
from tests.support import assert_same_rows
from tests.test_search import make_network, random_graphs
from wattpath.operators import components


def test_component_labels_match_brute_force(spark):
    graphs = random_graphs([1.0], n_graphs=16, size=25)
    expected = set()
    for name, edges in graphs.items():
        undirected_edges = [pair for _, a, b, *_ in edges for pair in ((a, b), (b, a))]
        expected |= {
            (name, *member[:2])
            for member in brute_force.find_strongly_connected_components(
                undirected_edges
            )
        }
    actual = components.connected_components(make_network(spark, graphs))
    min_id_expr = "min(id) OVER (PARTITION BY scenario, label)"
    assert_same_rows(actual.selectExpr("scenario", "id", min_id_expr), expected)


def test_search_size_scales_with_boundary_vertices_not_edges(spark, monkeypatch):
    search_spy = Mock(wraps=components.nearest_sources)
    monkeypatch.setattr(components, "nearest_sources", search_spy)
    network = make_network(
        spark, {"g": [(n, n, n + 1, 1.0, n // 500) for n in range(1000)]}
    )
    sizes = components.connected_components(network).groupBy("label").count()
    assert_same_rows(sizes.select("count"), [(1001,)])
    assert search_spy.call_args.args[0].edges.count() == 2 * network.n_gates
