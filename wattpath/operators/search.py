"""Exact shortest-path searches over a :class:`BlockNetwork`.

Relaxing one edge per Spark job takes as many jobs as the longest route has edges, and road
networks have a large diameter. These searches traverse a whole block per superstep instead (Tian
et al., "From 'Think Like a Vertex' to 'Think Like a Graph'", PVLDB 2013). Each superstep

1. cogroups the labels, incoming updates and cached edges of each active block,
2. keeps the minimum label per search and vertex, and extends the routes across the block,
3. sends improved labels to the blocks that share the same boundary vertices, and checkpoints.

A block is active if it has pending updates. While most blocks are active, as is always the case in
a hash layout, several supersteps share one query and one checkpoint. Each costs a single shuffle.

Labels are packed into messages, so Spark handles a few rows per block regardless of the number of
boundary vertices and targets. All blocks that share a boundary vertex receive the same updates,
and so agree on its label.

Edges are shuffled and indexed once per search, or once for many searches with different weights.
After that only the labels of boundary vertices, sources and targets in active blocks are shuffled.
Large sets of sources run in batches on the same index. A search ends only when no label improves.

Ties in cost are broken by the smallest sum of the optional, non-negative edge column
``tie_break``, then by the fewest edges, then by the smallest segment ids, compared from the last
edge backwards. Weights may be negative; an edge with a null weight is not traversable.
"""

import logging
import math
import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from typing import NamedTuple, Self

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.functions.numeric import finite_or_null, is_present
from wattpath.operators.blocks import BlockNetwork
from wattpath.operators.parcels import PARCEL_BYTES
from wattpath.operators.relaxation import CYCLE, LABELS, LEGS, LIMITS, NEWS, Relaxation
from wattpath.operators.units import Units
from wattpath.workspace import checkpoint, measured, stage

log = logging.getLogger(__name__)

# Pruning runs two extra small jobs, an overhead that short searches should avoid.
STEPS_PER_PRUNING = 12
# Supersteps per checkpoint when most units are active, and when most vertices are on a boundary.
BUSY_STRIDE, SCATTERED_STRIDE = 3, 6
# Source batches are sized so that an average block holds at most this many labels.
LABELS_PER_BLOCK = 2_000_000
# Active unit ids are tracked modulo this number to keep the query plan small.
UNIT_CLASSES = 1024

PAIR = ["scenario", "source_id", "target_id"]
_SEARCH = ["scenario", "search_id"]
_LABEL_KEY = [*_SEARCH, "id"]
_PROGRESS = (
    f"collect_set(if(kind = '{NEWS}', unit % {UNIT_CLASSES}, NULL)) AS due",
    f"any(kind = '{CYCLE}') AS looped",
    "nvl(sum(length(content)), 0) AS n_bytes",
    "max(step) AS step",
)


class NegativeCycleError(ValueError):
    """A source reaches a cycle of negative total cost, so no route is cheapest."""


class TimedSearchResult(NamedTuple):
    """The result of :meth:`Search.costs`, with the duration and number of its supersteps."""

    costs: DataFrame
    seconds: float
    n_steps: int


def shortest_costs(
    network: BlockNetwork, sources: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute the shortest-path tree from each source to every reachable vertex.

    Args:
        sources: ``source_id``; optionally ``scenario``, and ``max_cost`` to exclude vertices
            that cost more to reach.
        carry: edge columns to sum along the selected routes. A sum is null if any edge of the
            route has no finite value.

    Returns:
        ``scenario``, ``source_id``, ``id``, ``cost``, the ``carry`` columns, ``hops``, ``prev_id``
        and ``prev_segment_id``. A source reaches itself at zero cost.
    """
    return Search.around(network, sources, carry).trees(network.edges)


def nearest_sources(network: BlockNetwork, sources: DataFrame) -> DataFrame:
    """Like :func:`shortest_costs`, but keep only the lowest-cost source for each vertex.

    Ties go to the smallest ``source_id``. All sources share a single search. If ``sources`` has
    an ``id`` column, it is the start vertex and ``source_id`` is only an identifier.
    """
    return Search.around(network, sources, together=True).trees(network.edges)


def pair_costs(
    network: BlockNetwork, pairs: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute the shortest-path cost for each distinct pair whose target is reachable.

    Args:
        pairs: ``source_id`` and ``target_id``; optionally ``scenario``.

    Returns:
        ``scenario``, ``source_id``, ``target_id``, ``cost``, the ``carry`` columns and ``hops``.
    """
    return Search.between(network, pairs, carry).costs(network.edges)


def shortest_routes(
    network: BlockNetwork, pairs: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`pair_costs`, but also return each route's vertex ``path`` and ``segment_ids``."""
    return Search.between(network, pairs, carry).routes(network.edges)


class Search:
    """A search whose sources and targets are mapped to blocks once and reused with any weights.

    Create one with :meth:`around` or :meth:`between`. :meth:`trees`, :meth:`costs` and
    :meth:`routes` then take the network's edges with the ``scenario`` and ``weight`` to use.
    """

    def __init__(self, network: BlockNetwork, ends: DataFrame, carry: Sequence[str]):
        self._network = network
        self._amounts = ["weight", *carry]
        self._n_steps = 0
        self._ends, stats = measured(
            checkpoint,
            self._first_labels(network, ends),
            F.expr("sort_array(collect_set(scenario)) AS scenarios"),
            F.expr("approx_count_distinct(search_id) AS n_sources"),
            F.expr("any(is_target OR max_cost IS NOT NULL) AS bounded"),
            F.expr("any(NOT settled AND blocks IS NOT NULL) AS can_start"),
        )
        self._can_start = stats["can_start"]
        self._bounded = stats["bounded"]
        self._n_sources = stats["n_sources"]
        self._units = Units(network, stats["scenarios"])

    @classmethod
    def around(
        cls,
        network: BlockNetwork,
        sources: DataFrame,
        carry: Sequence[str] = (),
        together: bool = False,
    ) -> Self:
        """Create one search per ``source_id``, or a single multi-source search if ``together``."""
        endpoints = network.in_each_scenario(
            sources.filter(is_present("source_id"))
        ).selectExpr(
            "scenario",
            "source_id",
            "0L AS search_id" if together else "source_id AS search_id",
            "id" if together and "id" in sources.columns else "source_id AS id",
            "max_cost" if "max_cost" in sources.columns else "double(NULL) AS max_cost",
            "false AS is_target",
        )
        return cls(network, endpoints, carry)

    @classmethod
    def between(
        cls,
        network: BlockNetwork,
        pairs: DataFrame,
        carry: Sequence[str] = (),
        together: bool = False,
    ) -> Self:
        """Create one search per ``source_id`` in ``pairs``, covering all of that source's targets.

        Set ``together`` to share one search between sources whose reachable vertices are disjoint.
        """
        endpoints = network.in_each_scenario(
            pairs.filter(is_present(*PAIR[1:]))
        ).selectExpr(
            "scenario",
            "source_id",
            "0L AS search_id" if together else "source_id AS search_id",
            "stack(2, source_id, false, target_id, true) AS (id, is_target)",
            "double(NULL) AS max_cost",
        )
        return cls(network, endpoints, carry)

    def with_pairs(self, pairs: DataFrame) -> Self:
        """Create a search for a subset of the pairs that reuses the same :meth:`laid_out` edges."""
        search = self.between(self._network, pairs, self._amounts[1:])
        search._units = self._units
        return search

    def laid_out(self, edges: DataFrame) -> AbstractContextManager[DataFrame]:
        """Partition and index edges once, so searches with new weights need not shuffle them.

        Callers must add a ``weight`` column to the result and preserve all its rows and columns.
        """
        return self._units.laid_out(edges, self._amounts)

    def trees(self, edges: DataFrame) -> DataFrame:
        """Converge the boundary labels, then label all interior vertices in one more pass."""
        return self._in_waves(edges, self._network.n_vertices, self._trees)

    def costs(self, edges: DataFrame) -> DataFrame:
        """Converge the boundary and target labels, then return the cost of each target."""
        return self._in_waves(edges, self._network.n_gates, self._costs)

    def routes(self, edges: DataFrame) -> DataFrame:
        """Converge the boundary and target labels, then reconstruct each route from its legs."""
        return self._in_waves(edges, self._network.n_gates, self._routes)

    def timed(self, edges: DataFrame) -> TimedSearchResult:
        """Like :meth:`costs` for a few sources, but timed, excluding indexing and staging."""
        with self._units.indexed(edges, self._amounts) as adjacency:
            start_time = time.perf_counter()
            costs = self._costs(adjacency, self._ends)
            return TimedSearchResult(
                costs, time.perf_counter() - start_time, self._n_steps
            )

    def _in_waves(
        self,
        edges: DataFrame,
        n_labels: int,
        search_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Run sources in bounded batches on one index, with up to ``n_labels`` labels per source."""
        batch_size = max(
            1, LABELS_PER_BLOCK * self._network.n_blocks // max(1, n_labels)
        )
        n_batches = max(1, math.ceil(self._n_sources / batch_size))
        batch_id = F.pmod(F.hash("search_id"), n_batches)
        batches = (self._ends.filter(batch_id == i) for i in range(n_batches))
        with self._units.indexed(edges, self._amounts) as adjacency:
            return reduce(
                DataFrame.union,
                [stage(search_fn(adjacency, batch)) for batch in batches],
            )

    def _trees(self, adjacency: DataFrame, ends: DataFrame) -> DataFrame:
        labels = self._settle(adjacency, ends)[-1]
        reached = self._units.trees(labels, adjacency)
        if self._bounded:
            limits = stage(self._limits(ends, labels))
            reached = reached.join(limits, _SEARCH).filter("score <= max_cost")
        columns = ["scenario", "source_id", "id", *self._sums(), "hops"]
        return reached.select(*columns, "prev_id", "prev_segment_id")

    def _costs(self, adjacency: DataFrame, ends: DataFrame) -> DataFrame:
        labels = self._settle(adjacency, ends)[-1]
        return self._arrivals(labels).select(*PAIR, *self._sums(), "hops")

    def _routes(self, adjacency: DataFrame, ends: DataFrame) -> DataFrame:
        history = self._settle(adjacency, ends, with_legs=True)
        # Skip the first ``trail`` entry: it is the source, which has no incoming leg.
        waypoints = self._arrivals(history[-1]).selectExpr(
            *PAIR,
            "search_id",
            "totals",
            "hops",
            "inline_outer(slice(trail, 2, size(trail)))",
        )
        # Every boundary update stored a leg, so unpack only the few that the final routes need.
        waypoint_ids = waypoints.groupBy(F.col("owner").alias("unit"), "step").agg(
            F.collect_set("id").alias("ids")
        )
        messages = reduce(DataFrame.union, history).join(waypoint_ids, ["unit", "step"])
        legs = self._units.unpacked(messages, LEGS)
        routes = (
            waypoints.join(legs, [*_LABEL_KEY, "step", "owner"], "left")
            .withColumn("leg", F.expr("coalesce(leg, array())"))
            .groupBy(*PAIR, "totals", "hops")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(step, leg))).leg) AS driven"
                )
            )
        )
        path = F.expr("array_prepend(driven.id, source_id) AS path")
        segment_ids = F.expr("driven.segment_id AS segment_ids")
        return routes.select(*PAIR, *self._sums(), "hops", path, segment_ids)

    def _first_labels(self, network: BlockNetwork, ends: DataFrame) -> DataFrame:
        """Initialize labels: sources are active at zero cost, targets inactive at infinite cost."""
        unique_endpoints = ends.groupBy(_LABEL_KEY).agg(
            F.expr("min(if(is_target, double('inf'), 0d)) AS score"),
            F.expr("min(source_id) AS source_id"),
            F.expr("max(max_cost) AS max_cost"),
            F.expr("any(is_target) AS is_target"),
        )
        return unique_endpoints.join(network.junctions, "id", "left").selectExpr(
            *unique_endpoints.columns,
            "blocks",
            "score > 0 AS settled",
            "0d AS tie_score",
            "0 AS hops",
            "bigint(NULL) AS prev_segment_id",
            "bigint(NULL) AS prev_id",
            f"array_repeat(0d, {len(self._amounts)}) AS totals",
            "array(struct(0 AS step, 0L AS owner, id)) AS trail",
        )

    def _settle(
        self, adjacency: DataFrame, ends: DataFrame, with_legs: bool = False
    ) -> list[DataFrame]:
        """Iterate until no unit is active. Return the last checkpoint, or all if ``with_legs``."""
        # Endpoints with no incident edge are assigned to block 0.
        replicas = ends.selectExpr("*", "explode(coalesce(blocks, array(0))) AS block")
        owner = F.expr("unit - block + nvl(blocks[0], 0)")
        with_owner = self._units.addressed(replicas).withColumn("owner", owner)
        labels = self._units.packed(with_owner, LABELS)
        metrics = list(map(F.expr, _PROGRESS))

        history = []
        limits = []
        active_units = self._can_start
        active_filter = "true"
        step = 0
        n_bytes = 0
        while active_units:
            if self._bounded and (step + 1) % STEPS_PER_PRUNING == 0:
                limits = [self._pruning(ends, labels, adjacency)]
            steps = self._stride(step + 1, len(active_units) if step else 0)
            # When several supersteps share a checkpoint, any unit may become active.
            active_filter = active_filter if len(steps) == 1 else "true"
            messages = reduce(DataFrame.union, limits, labels).filter(active_filter)
            edges = adjacency.filter(active_filter)
            for step_no in steps:
                messages = self._units.relax(
                    messages, edges, Relaxation(step_no, with_legs)
                )
            # Labels of inactive units bypass the shuffles. Coalesce them to avoid small files.
            inactive_labels = labels.filter(f"NOT ({active_filter})").coalesce(
                n_bytes // PARCEL_BYTES + 1
            )
            updates = messages.filter(f"kind <> '{LIMITS}'").hint(
                "rebalance", "unit", "kind"
            )

            state, stats = measured(
                checkpoint, updates.union(inactive_labels), *metrics
            )
            if stats["looped"]:
                raise NegativeCycleError(
                    "a source reaches a cycle of negative total cost"
                )
            history = [*history, state] if with_legs else [state]
            labels = state.filter(f"kind <> '{LEGS}'")
            active_units = stats["due"]
            n_bytes = stats["n_bytes"]
            step = stats["step"]
            active_filter = f"unit % {UNIT_CLASSES} IN ({', '.join(map(str, sorted(active_units)))})"
        log.debug("the search took %d steps", step)
        self._n_steps = step
        return history or [labels]

    def _stride(self, first_step: int, n_active: int) -> range:
        """Return the supersteps to run before the next checkpoint, given the active unit count."""
        if self._network.n_gates > self._network.n_vertices:
            stride = SCATTERED_STRIDE
        else:
            stride = BUSY_STRIDE if 2 * n_active > self._units.n_units else 1
        return range(
            first_step,
            first_step
            + min(stride, STEPS_PER_PRUNING - first_step % STEPS_PER_PRUNING),
        )

    def _pruning(
        self, ends: DataFrame, labels: DataFrame, adjacency: DataFrame
    ) -> DataFrame:
        """Build the messages that send each search's cost limit to every unit.

        Scenarios with negative weights are skipped: a route over the limit may drop below it later.
        """
        has_negative_weights = F.col("scenario").isin(
            self._units.signed_scenarios(adjacency)
        )
        block_ids = F.expr(f"explode(sequence(0, {self._network.n_blocks - 1}))")
        limits = (
            self._limits(ends, labels)
            .filter(~has_negative_weights)
            .withColumn("block", block_ids)
        )
        return stage(self._units.packed(self._units.addressed(limits), LIMITS))

    def _limits(self, ends: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each search's cost limit: its ``max_cost``, or its highest current target cost."""
        return (
            ends.select(*_SEARCH, "max_cost")
            .union(self._at_targets(labels).select(*_SEARCH, "score"))
            .groupBy(_SEARCH)
            .agg(F.expr("nvl(max(max_cost), double('inf')) AS max_cost"))
        )

    def _at_targets(self, labels: DataFrame) -> DataFrame:
        is_owner = pc.field("owner") == pc.field("unit")
        return self._units.unpacked(
            labels, LABELS, only=pc.field("is_target") & is_owner
        )

    def _arrivals(self, labels: DataFrame) -> DataFrame:
        reached = self._at_targets(labels).filter("score < double('inf')")
        return reached.withColumnRenamed("id", "target_id")

    def _sums(self) -> list[Column]:
        names = ["cost", *self._amounts[1:]]
        return [
            finite_or_null(F.col("totals")[i]).alias(name)
            for i, name in enumerate(names)
        ]
