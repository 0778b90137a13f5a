"""Test that batching several weightings in one search gives the same routes as separate searches."""

import random

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_dataframe
from wattpath.operators.blocks import MAX_BLOCK_EDGES_SETTING, blocks_of_layout
from wattpath.operators.lanes import ReplicatedNetwork
from wattpath.operators.routing import create_pair_df

N_COPIES = 45
LEAST, GREATEST, UNKNOWN = -(2**63), 2**63 - 1, 99
JUNCTIONS = [LEAST, -1, 0, 1, 2, 3, 2**40, GREATEST]
# Each junction has a self-loop and bidirectional edges to the next two junctions.
ROADS = [
    (len(JUNCTIONS) * i + j, from_id, to_id, (i + j) % 3)
    for i, from_id in enumerate(JUNCTIONS)
    for j, to_id in enumerate(JUNCTIONS)
    if abs(i - j) <= 2
]


@pytest.fixture(scope="module")
def network(spark):
    schema = "segment_id long, from_id long, to_id long, part_id int"
    return blocks_of_layout(create_dataframe(spark, schema, ROADS))


@pytest.mark.parametrize(
    "ends", [(LEAST, GREATEST), (LEAST, UNKNOWN), (UNKNOWN, UNKNOWN)]
)
def test_shortest_route_per_replica_matches_brute_force(spark, network, ends):
    rng, weights, expected = random.Random(1), [], []
    for copy_no in range(N_COPIES):
        edges = [(*road[:3], rng.choice([0.0, 1.0, 1.0, 2.0])) for road in ROADS]
        weights += [(copy_no, edge[0], edge[3]) for edge in edges]
        if route := brute_force.find_shortest_routes(edges, ends[0]).get(ends[1]):
            path_fields = list(route.path), list(reversed(route.backwards))
            expected.append((str(copy_no), *ends, route.cost, route.hops, *path_fields))

    pair = create_pair_df(spark, *ends)
    replicas = ReplicatedNetwork(network, pair, N_COPIES)
    weighted_edges = replicas.numbered(network.edges).join(
        create_dataframe(
            spark, "copy_no long, segment_id long, weight double", weights
        ),
        "segment_id",
    )
    pairs = pair.selectExpr("*", f"explode(sequence(0, {N_COPIES - 1})) AS copy_no")
    actual = replicas.routes(
        weighted_edges, pairs.selectExpr("*", "string(copy_no) AS scenario")
    )
    assert_same_rows(actual, expected)


def test_copies_per_task_respects_block_size_limit(network, configure):
    configure({MAX_BLOCK_EDGES_SETTING: 2 * len(ROADS)})
    assert network.copies_per_task(10_000) == 2 * network.n_blocks
    assert network.copies_per_task(1) == 1
