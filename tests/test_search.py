"""Tests that the distributed search returns exact shortest paths for any graph partitioning."""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, create_dataframe
from wattpath import workspace
from wattpath.operators import parcels, search
from wattpath.operators.blocks import (
    MAX_BLOCK_EDGES_SETTING,
    blocks_of_layout,
    split_into_blocks,
)
from wattpath.operators.components import strongly_connected_components
from wattpath.operators.places import with_locality_keys
from wattpath.operators.relaxation import LEGS
from wattpath.operators.routing import create_pair_df
from wattpath.operators.search import NegativeCycleError
from wattpath.operators.units import Units

EDGE_SCHEMA = "scenario string, segment_id long, from_id long, to_id long, weight double, part_id int"
PAIR_SCHEMA = "scenario string, source_id long, target_id long"


def make_network(spark, graphs: dict[str, list[tuple]]):
    """Build a network with one scenario per list of ``(segment_id, from_id, to_id, weight, part_id)`` edges."""
    rows = [(scenario, *edge) for scenario, edges in graphs.items() for edge in edges]
    return blocks_of_layout(create_dataframe(spark, EDGE_SCHEMA, rows))


def random_graphs(
    weights: list[float], n_graphs: int, size: int = 9
) -> dict[str, list[tuple]]:
    rng = random.Random(len(weights))
    return {
        f"graph {n}": [
            (
                id_,
                *rng.choices(range(size), k=2),
                rng.choice(weights),
                rng.randrange(1 + n % 4),
            )
            for id_ in rng.sample(range(-9, 99), rng.randrange(1, 4 * size))
        ]
        for n in range(n_graphs)
    }


def best_routes(graphs: dict[str, list[tuple]], pairs: list[tuple]) -> dict:
    routes = (
        brute_force.find_shortest_routes(
            [edge[:4] for edge in graphs[scenario]], source
        ).get(target)
        for scenario, source, target in pairs
    )
    return {pair: route for pair, route in zip(pairs, routes) if route}


def test_matches_brute_force_with_ties_self_loops_and_zero_cost_cycles(spark):
    graphs = random_graphs([0.0, 1.0, 1.0, 2.0], n_graphs=120)
    pairs = [
        (scenario, source, target)
        for scenario in graphs
        for source in (0, 1)
        for target in range(10)
    ]
    network = make_network(spark, graphs)
    result_df = search.shortest_routes(
        network, create_dataframe(spark, PAIR_SCHEMA, pairs), carry=["segment_id"]
    )
    expected = [
        (
            *pair,
            cost,
            float(sum(reversed_ids)),
            hops,
            list(path),
            list(reversed(reversed_ids)),
        )
        for pair, (cost, hops, reversed_ids, path) in best_routes(graphs, pairs).items()
    ]
    assert_same_rows(result_df, expected)


def test_routes_stay_connected_when_costs_differ_only_by_rounding(spark):
    graphs = random_graphs([0.1, 0.2, 0.3, 0.7, 1e6], n_graphs=80)
    pairs = [(scenario, 0, target) for scenario in graphs for target in range(9)]
    rows = search.shortest_routes(
        make_network(spark, graphs), create_dataframe(spark, PAIR_SCHEMA, pairs)
    ).collect()
    expected = best_routes(graphs, pairs)
    assert {row[:3]: row.cost for row in rows} == {
        pair: expected[pair].cost for pair in expected
    }
    for row in rows:
        endpoints = {edge[0]: edge[1:3] for edge in graphs[row.scenario]}
        assert [endpoints[id_] for id_ in row.segment_ids] == list(
            zip(row.path, row.path[1:])
        )
        assert (row.path[0], row.path[-1], len(row.segment_ids)) == (
            0,
            row.target_id,
            row.hops,
        )


def test_canceling_elevation_costs_are_not_a_negative_cycle(spark):
    elevation = [0.1 * n * n for n in range(9)]
    graphs = {
        scenario: [
            (id_, u, v, cost + elevation[v] - elevation[u], part_id)
            for id_, u, v, cost, part_id in edges
        ]
        for scenario, edges in random_graphs([0.0, 0.0, 0.3], n_graphs=60).items()
    }
    pairs = [(scenario, 4, target) for scenario in graphs for target in range(9)]
    base_routes = best_routes(random_graphs([0.0, 0.0, 0.3], n_graphs=60), pairs)
    result_df = search.pair_costs(
        make_network(spark, graphs), create_dataframe(spark, PAIR_SCHEMA, pairs)
    )
    expected = [
        (*pair, route.cost + elevation[pair[2]] - elevation[4])
        for pair, route in base_routes.items()
    ]
    assert_same_rows(result_df.drop("hops"), expected)


@pytest.mark.parametrize(
    "cycle",
    [
        [(2, 2, 2, -0.001, 0)],
        [(2, 2, 3, 5.0, 1), (3, 3, 2, -5.001, 1)],
        [(2, 2, 3, 5.0, 0), (3, 3, 4, 1.0, 1), (4, 4, 2, -6.001, 2)],
        [(2, 2, 1, -1001.0, 1)],
        [(2, 2, 1, -1000.0000005, 1)],
    ],
    ids=[
        "loop",
        "inside a block",
        "across blocks",
        "through the source",
        "very slight",
    ],
)
def test_reachable_negative_cycle_raises(spark, cycle):
    network = make_network(
        spark, {"g": [(1, 1, 2, 1000.0, 0), (9, 1, 9, 1.0, 0), *cycle]}
    )
    with pytest.raises(NegativeCycleError):
        search.pair_costs(network, create_dataframe(spark, PAIR_SCHEMA, [("g", 1, 9)]))


def test_ignores_unreachable_negative_cycles_and_null_weight_edges(spark):
    edges = [
        (1, 1, 2, 3.0, 0),
        (2, 3, 3, -1.0, 0),
        (3, 3, 2, 1.0, 1),
        (4, 2, 3, None, 1),
    ]
    source_df = create_dataframe(spark, "scenario string, source_id long", [("g", 1)])
    result_df = search.shortest_costs(make_network(spark, {"g": edges}), source_df)
    assert_same_rows(
        result_df.select("id", "cost", "prev_id"), [(1, 0.0, None), (2, 3.0, 1)]
    )


def test_superstep_count_scales_with_blocks_not_edges(spark, configure, caplog):
    configure({MAX_BLOCK_EDGES_SETTING: 1000})
    chain_df = spark.range(3000).selectExpr(
        "id AS segment_id", "id AS from_id", "id + 1 AS to_id"
    )
    network = split_into_blocks(chain_df).weighted(unit=F.lit(1))
    with caplog.at_level("DEBUG", search.__name__):
        (route,) = search.shortest_routes(
            network, create_pair_df(spark, 0, 3000)
        ).collect()
    assert route.path == list(range(3001))
    assert "took 3 steps" in caplog.text


def test_search_tolerates_cache_eviction(spark, monkeypatch):
    def checkpoint_and_clear_cache(df):
        checkpointed_df = workspace.checkpoint(df)
        spark.catalog.clearCache()
        return checkpointed_df

    monkeypatch.setattr(search, "checkpoint", checkpoint_and_clear_cache)
    network = make_network(spark, {"g": [(n, n, n + 1, 1.0, n) for n in range(3)]})
    route = search.shortest_routes(
        network, create_dataframe(spark, PAIR_SCHEMA, [("g", 0, 3)])
    ).first()
    assert route.path == [0, 1, 2, 3]


def test_pruning_terminates_early_without_changing_result(spark, monkeypatch, caplog):
    monkeypatch.setattr(search, "STEPS_PER_PRUNING", 1)
    network = make_network(
        spark, {"g": [(n, n, n + 1, 1.0, n // 2) for n in range(60)]}
    )
    pair_df = create_dataframe(spark, PAIR_SCHEMA, [("g", 0, 3)])
    with caplog.at_level("DEBUG", search.__name__):
        assert search.shortest_routes(network, pair_df).first().path == [0, 1, 2, 3]
        reachable_df = search.shortest_costs(
            network, pair_df.withColumn("max_cost", F.lit(5.0))
        )
    assert_same_rows(reachable_df.select("id"), [(n,) for n in range(6)])
    assert caplog.text.count("took 3 steps") == 2


def test_negative_weights_disable_pruning(spark, monkeypatch):
    monkeypatch.setattr(search, "STEPS_PER_PRUNING", 1)
    edges = [
        (1, 0, 9, 1.0, 0),
        (2, 0, 1, 5.0, 0),
        (3, 1, 2, 5.0, 1),
        (4, 2, 9, -9.5, 2),
    ]
    costs_df = search.pair_costs(
        make_network(spark, {"g": edges}),
        create_dataframe(spark, PAIR_SCHEMA, [("g", 0, 9)]),
    )
    assert costs_df.first().cost == 0.5


@pytest.mark.parametrize("cut", [split_into_blocks, blocks_of_layout])
def test_high_degree_vertex_is_split_across_bounded_blocks(spark, configure, cut):
    configure({MAX_BLOCK_EDGES_SETTING: 500})
    star_df = spark.range(4000).selectExpr(
        "id AS segment_id",
        "if(id < 2000, -1, id - 2000) AS from_id",
        "if(id < 2000, id, -1) AS to_id",
        "int(id >= 3900) AS part_id",
        *(f"13d AS {end}_{axis}" for end in ("from", "to") for axis in "xy"),
    )
    network = cut(star_df).weighted(unit=F.lit(1))
    block_stats = (
        network.edges.groupBy("block")
        .agg(F.count("*"), F.count_distinct("part_id"))
        .collect()
    )
    assert max(size for _, size, _ in block_stats) < 1000
    assert cut is split_into_blocks or all(
        n_partitions == 1 for *_, n_partitions in block_stats
    )
    cost_counts_df = (
        search.shortest_costs(network, create_pair_df(spark, 7, 7))
        .groupBy("cost")
        .count()
    )
    assert_same_rows(cost_counts_df, [(0.0, 1), (1.0, 1), (2.0, 1999)])


def test_small_layout_has_one_block_per_non_empty_partition(spark):
    edges_df = create_dataframe(
        spark, EDGE_SCHEMA, [("g", n, n, n + 1, 1.0, n % 4 * 2) for n in range(12)]
    )
    blocks_df = blocks_of_layout(edges_df).edges.select("part_id", "block")
    assert_same_rows(blocks_df.distinct(), [(0, 0), (2, 2), (4, 4), (6, 6)])


def test_many_sources_are_batched_without_replicating_edges(spark, monkeypatch):
    monkeypatch.setattr(search, "LABELS_PER_BLOCK", 400)
    original_settle = search.Search._settle
    adjacency_counts = []

    def settle_spy(self, adjacency_df, endpoints):
        adjacency_counts.append(adjacency_df.count())
        return original_settle(self, adjacency_df, endpoints)

    monkeypatch.setattr(search.Search, "_settle", settle_spy)
    network = make_network(
        spark, {"g": [(n, n, n + 1, 1.0, n // 500) for n in range(1000)]}
    )
    result_df = search.pair_costs(
        network,
        create_dataframe(spark, PAIR_SCHEMA, [("g", n, 1000) for n in range(1000)]),
    )
    assert_same_rows(
        result_df.select("source_id", "cost"), [(n, 1000.0 - n) for n in range(1000)]
    )
    assert adjacency_counts == [2, 2, 2]


def test_checkpoint_rows_per_block_stay_bounded_with_many_targets(spark, monkeypatch):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(workspace.checkpoint(df))
        return checkpoints[-1]

    network = make_network(
        spark, {"g": [(n, n // 2, n, 1.0, n // 1024) for n in range(2, 2048)]}
    )
    pairs_df = create_dataframe(
        spark, PAIR_SCHEMA, [("g", 1, n) for n in range(1, 2048)]
    )
    route_search = search.Search.between(network, pairs_df)
    monkeypatch.setattr(search, "checkpoint", checkpoint_spy)
    result_df = route_search.routes(network.edges).select("target_id", "path")
    expected = [
        (n, [n >> shift for shift in reversed(range(n.bit_length()))])
        for n in range(1, 2048)
    ]
    assert_same_rows(result_df, expected)
    assert max(df.count() for df in checkpoints) <= 3 * network.n_blocks


def test_identical_candidate_labels_from_two_blocks_are_deduplicated(spark):
    network = make_network(
        spark, {"g": [(1, 0, 1, 1.0, 0), (1, 0, 1, 1.0, 1), (2, 1, 2, 1.0, 2)]}
    )
    result_df = search.shortest_costs(
        network, create_dataframe(spark, PAIR_SCHEMA, [("g", 0, 0)])
    )
    assert_same_rows(result_df.select("id", "cost"), [(0, 0.0), (1, 1.0), (2, 2.0)])


def test_rows_split_across_messages_round_trip_grouped_by_unit(monkeypatch):
    monkeypatch.setattr(parcels, "PARCEL_BYTES", 80)
    ids = np.arange(75)
    messages = parcels.pack_messages("ids", pa.table({"id": ids}), ids % 3)
    assert messages["unit"].to_pylist() == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    unpacked_ids = pa.concat_tables(parcels.unpack_messages(messages, "ids"))[
        "id"
    ].to_pylist()
    assert unpacked_ids == sorted(range(75), key=lambda id_: id_ % 3)


def test_blocks_preserve_locality_with_hashed_ids_and_no_coordinates(spark, configure):
    configure({MAX_BLOCK_EDGES_SETTING: 2000})
    grid_df = spark.range(3600).selectExpr(
        "id", "explode(array(id + 1, id + 60)) AS next"
    )
    edges_df = grid_df.filter(
        "next < 3600 AND (next - id = 60 OR next % 60 > 0)"
    ).selectExpr(
        "xxhash64(id, next) AS segment_id",
        "xxhash64(id) AS from_id",
        "xxhash64(next) AS to_id",
    )
    network = split_into_blocks(with_locality_keys(edges_df))
    assert (network.n_blocks, network.n_edges) == (4, 7080)
    assert network.n_gates < split_into_blocks(edges_df).n_gates / 10


def test_scenario_batches_cover_every_scenario_once(spark, configure):
    network = make_network(spark, {"g": [(n, n, n + 1, 1.0, 0) for n in range(16)]})
    configure({MAX_BLOCK_EDGES_SETTING: 1})
    assert [batch.scenarios for batch in network.waves("abcde")] == [
        ("a", "b"),
        ("c", "d"),
        ("e",),
    ]


def test_strongly_connected_components_match_brute_force_on_sparse_graph(spark):
    rng = random.Random(3)
    pairs = [(u, u + rng.randint(-3, 3)) for u in rng.choices(range(150), k=330)]
    edges = [(n, *pair) for n, pair in enumerate(sorted(pairs))]
    network = split_into_blocks(
        create_dataframe(spark, "segment_id long, from_id long, to_id long", edges)
    )
    assert_same_rows(
        strongly_connected_components(network),
        brute_force.find_strongly_connected_components(pairs),
    )


def test_supersteps_share_checkpoints_when_layout_has_poor_locality(
    spark, monkeypatch, caplog
):
    network = make_network(spark, {"g": [(n, n, n + 1, 1.0, n % 3) for n in range(14)]})
    route_search = search.Search.between(
        network, create_dataframe(spark, PAIR_SCHEMA, [("g", 0, 14)])
    )
    monkeypatch.setattr(
        search, "checkpoint", checkpoint_spy := Mock(wraps=workspace.checkpoint)
    )
    with caplog.at_level("DEBUG", search.__name__):
        assert route_search.routes(network.edges).first().path == list(range(15))
    assert "took 14 steps" in caplog.text
    assert checkpoint_spy.call_count == 3


def test_unpacks_only_legs_on_the_shortest_route(spark, monkeypatch):
    original_unpack = Units.unpacked
    unpacked_by_kind = {}

    def unpack_spy(partitioner, messages_df, kind, **kwargs):
        unpacked_by_kind[kind] = original_unpack(
            partitioner, messages_df, kind, **kwargs
        )
        return unpacked_by_kind[kind]

    monkeypatch.setattr(Units, "unpacked", unpack_spy)
    edges_to_boundary = [(n, 0, n, float(n), 0) for n in range(1, 200)]
    edges_from_boundary = [(200 + n, n, 200, 1.0, 1) for n in range(1, 200)]
    network = make_network(spark, {"g": edges_to_boundary + edges_from_boundary})
    route = search.shortest_routes(
        network, create_dataframe(spark, PAIR_SCHEMA, [("g", 0, 200)])
    ).first()
    assert route.path == [0, 1, 200]
    assert_same_rows(unpacked_by_kind[LEGS].select("id"), [(1,), (200,)])
