"""Task-level logic for one shortest-path search step: relax the edges of a single block.

A task receives a block's edges and the current labels of its gates (boundary nodes), sources and
targets. Tasks are stateless between steps, so Spark can retry them on any executor.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattpath.operators.parcels import (
    PARCEL_SCHEMA,
    from_bytes,
    pack_messages,
    take_rows,
    to_bytes,
    unpack_messages,
)

# Penalty added to each negative edge weight when ranking routes. It stops rounding errors from making
# a zero-cost cycle look negative, for route costs up to 1e6. Reported costs use the exact weights.
DESCENT_LOSS = 1e-9
SWEEPS_PER_CYCLE_CHECK = 64

# Message kinds: a unit's labels, candidate labels from its neighbours, the edges traversed by its
# own candidates, the cost limits for pruning candidates, and negative cycle reports.
LABELS = "labels"
NEWS = "news"
LEGS = "legs"
LIMITS = "limits"
CYCLE = "cycle"

_MAX_HOPS = 2**28
_LEG = pa.list_(pa.struct([("segment_id", pa.int64()), ("id", pa.int64())]))
_TRAIL = pa.list_(
    pa.struct([("step", pa.int32()), ("owner", pa.int64()), ("id", pa.int64())])
)
_KEY = [("search_id", pa.int64()), ("id", pa.int64())]
_ROUTE = [
    ("score", pa.float64()),  # cost used to rank routes
    ("source_id", pa.int64()),
    ("hops", pa.int32()),
    ("prev_segment_id", pa.int64()),
    ("prev_id", pa.int64()),
    (
        "totals",
        pa.list_(pa.float64()),
    ),  # exact cost, followed by the sums of the carried columns
]
_DRIVEN = [("step", pa.int32()), ("leg", _LEG)]

# A label describes a search's best known route to node ``id``.
LABEL_SCHEMA = pa.schema(
    [
        *_KEY,
        *_ROUTE,
        ("tie_score", pa.float64()),
        ("owner", pa.int64()),  # unit that created the label; no other unit reports it
        ("settled", pa.bool_()),  # whether the unit holding the label has expanded it
        ("is_target", pa.bool_()),
        (
            "trail",
            _TRAIL,
        ),  # endpoints of the route's legs; once settled, kept only for targets
    ]
)
# Labels are compared lexicographically. On a tie, a candidate replaces the settled label, because
# it signals that a tie earlier on the same route has been re-resolved.
_RANK = (
    "score",
    "tie_score",
    "source_id",
    "hops",
    "prev_segment_id",
    "owner",
    "settled",
)
_OFFER_SCHEMA = pa.schema(
    [*LABEL_SCHEMA, *_DRIVEN, ("neighbours", pa.list_(pa.int32()))]
)

CONTENTS = {
    LABELS: LABEL_SCHEMA,
    LEGS: pa.schema([*_KEY, LABEL_SCHEMA.field("owner"), *_DRIVEN]),
    LIMITS: pa.schema([("search_id", pa.int64()), ("max_cost", pa.float64())]),
}
TREE_SCHEMA = pa.schema([*_KEY, *_ROUTE, ("unit", pa.int64())])

# One row per block and scenario.
ADJACENCY_SCHEMA = pa.schema(
    [
        ("unit", pa.int64()),
        ("signed", pa.bool_()),
        ("index", pa.binary()),  # serialized weight-independent arrays
        ("weights", pa.list_(pa.float64())),  # sorted by segment id and origin
    ]
)


def adjacency(edges: pa.Table, gates: pa.Table) -> pa.Table:
    """Build the adjacency index of a block's edges and gates, reused by every step.

    Args:
        gates: ``id`` and ``neighbours``, the gate's other block numbers as offsets from this one.
    """
    if not edges.num_rows:
        return ADJACENCY_SCHEMA.empty_table()
    order = np.argsort(edges["from_id"].to_numpy())

    def get_sorted_column(name: str) -> np.ndarray:
        return edges[name].to_numpy()[order]

    ids, ends = np.unique(
        np.stack([get_sorted_column("from_id"), get_sorted_column("to_id")]),
        return_inverse=True,
    )
    gate_indices, in_block = _lookup_indices(ids, gates)
    weights, *carried = (
        get_sorted_column(name)
        for name in edges.column_names
        if name.startswith("amount")
    )
    by_id = np.argsort(get_sorted_column("segment_id"), kind="stable")
    # Nodes are indexed by their position in ``ids``, and edges in order of origin node.
    arrays = {
        "ids": ids,
        "gates": gate_indices[in_block].astype(np.int32),
        "neighbours": gates["neighbours"].filter(in_block).combine_chunks(),
        "by_id": by_id.astype(np.int32),
        "tail": ends[0].astype(np.int32),
        "head": ends[1].astype(np.int32),
        "segment_id": get_sorted_column("segment_id"),
        "tie_break": get_sorted_column("tie_break").astype(np.float64),
        **{f"carried_{i}": amounts for i, amounts in enumerate(carried)},
    }
    index = to_bytes(
        pa.table({name: _to_single_row_list(array) for name, array in arrays.items()})
    )
    row = [
        edges["unit"][:1],
        [bool((weights < 0).any())],
        [index],
        _to_single_row_list(weights[by_id]),
    ]
    return pa.table(row, schema=ADJACENCY_SCHEMA)


class _NegativeCycle(Exception):
    """Raised when a negative-weight cycle is detected."""


class _ShortestPathForest(NamedTuple):
    """The best routes inside a block, as arrays by junction number."""

    score: np.ndarray
    tie_score: np.ndarray
    hops: np.ndarray
    edge: np.ndarray  # predecessor edge, or -1 for entry nodes and unreached nodes
    entry: np.ndarray  # row index of the label where the route enters the block
    totals: np.ndarray


class _BlockAdjacency:
    """Deserialized arrays of one adjacency row."""

    def __init__(self, row: pa.Table):
        index = from_bytes(row["index"][0])
        arrays = {name: index[name][0].values for name in index.column_names}
        self.ids, gates, by_id, self.tail, self.head, self.segment_id = (
            np.asarray(arrays[name], dtype=np.int64)
            for name in ("ids", "gates", "by_id", "tail", "head", "segment_id")
        )
        self.tie_break = np.asarray(arrays["tie_break"])
        weights = np.empty(len(by_id))
        weights[by_id] = np.asarray(row["weights"][0].values)
        carried = (
            np.asarray(arrays[name]) for name in arrays if name.startswith("carried")
        )
        self.amounts = np.stack([weights, *carried], axis=1)
        self.score = weights + DESCENT_LOSS * (weights < 0)
        self.gate_no = np.zeros(len(self.ids), dtype=np.int64)
        self.gate_no[gates] = np.arange(1, len(gates) + 1)
        neighbours = arrays["neighbours"]
        self.neighbours_of_gate = pa.concat_arrays(
            [pa.array([[]], neighbours.type), neighbours]
        )

    def watched(self, at: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that receive candidate labels: gates and labelled nodes."""
        is_watched = self.gate_no > 0
        is_watched[at] = True
        return is_watched

    def affected(
        self, labels: pa.Table, at: np.ndarray, is_updated: np.ndarray
    ) -> np.ndarray | None:
        """Return the edges that propagate updates to watched nodes, stopping at better labels.

        Returns ``None`` if an update ties with an existing label, which requires a full block search.
        """
        initial_score = np.full(len(self.ids), np.inf)
        initial_score[at] = labels["score"].to_numpy()
        score = initial_score.copy()
        _relax_edges(score, at[is_updated], self.tail, self.head, self.score)
        improved = score < initial_score
        improved[at[is_updated]] = True
        edges = np.flatnonzero(improved[self.tail])
        edges = edges[
            score[self.tail[edges]] + self.score[edges] == score[self.head[edges]]
        ]
        if not improved[self.head[edges]].all():
            return None
        is_end = improved & self.watched(at)
        by_head = edges[np.argsort(self.head[edges])]
        dist_to_end = np.where(is_end, 0, np.inf)
        _relax_edges(
            dist_to_end,
            np.flatnonzero(is_end),
            self.head[by_head],
            self.tail[by_head],
            np.zeros(len(by_head)),
        )
        return edges[dist_to_end[self.head[edges]] == 0]

    def grow(
        self, labels: pa.Table, at: np.ndarray, edges: np.ndarray | None
    ) -> _ShortestPathForest:
        """Build a shortest-path forest from the labels at nodes ``at`` over ``edges`` (all if ``None``)."""
        n_nodes = len(self.ids)
        _, source_order = np.unique(labels["source_id"].to_numpy(), return_inverse=True)
        criteria = (
            (labels["score"].to_numpy(), self.score),
            (labels["tie_score"].to_numpy(), self.tie_break),
            (
                source_order * _MAX_HOPS + labels["hops"].to_numpy(),
                np.ones(len(self.tail)),
            ),
        )
        # Each criterion applies only to the edges and labels that tie on all previous criteria.
        tight_edges = np.arange(len(self.tail)) if edges is None else edges
        is_optimal = labels["score"].to_numpy() < np.inf
        minima = []
        for label_values, weights in criteria:
            values = np.full(n_nodes, np.inf)
            tail = self.tail[tight_edges]
            head = self.head[tight_edges]
            values[at[is_optimal]] = label_values[is_optimal]
            _relax_edges(values, at[is_optimal], tail, head, weights[tight_edges])
            tight_edges = tight_edges[
                (values[tail] + weights[tight_edges] == values[head])
                & (values[head] < np.inf)
            ]
            is_optimal &= values[at] == label_values
            minima.append(values)
        score, tie_score, rank = minima
        if (np.isinf(rank) != np.isinf(score)).any():
            raise _NegativeCycle

        prev_segment = np.full(n_nodes, np.iinfo(np.int64).max)
        prev_segment[at[is_optimal]] = (
            labels["prev_segment_id"].fill_null(0).to_numpy()[is_optimal]
        )
        np.minimum.at(
            prev_segment, self.head[tight_edges], self.segment_id[tight_edges]
        )
        tree_edges = tight_edges[
            self.segment_id[tight_edges] == prev_segment[self.head[tight_edges]]
        ]

        hops = np.nan_to_num(rank, posinf=0).astype(np.int64) % _MAX_HOPS
        edge = np.full(n_nodes, -1)
        entry = np.full(n_nodes, -1)
        totals = np.zeros((n_nodes, self.amounts.shape[1]))
        entry[at] = np.arange(len(at))
        totals[at] = np.reshape(
            labels["totals"].combine_chunks().flatten(), (len(at), -1)
        )
        tree_edges = tree_edges[np.argsort(hops[self.head[tree_edges]])]
        for level in np.split(
            tree_edges, np.flatnonzero(np.diff(hops[self.head[tree_edges]])) + 1
        ):
            tail, head = self.tail[level], self.head[level]
            edge[head], entry[head] = level, entry[tail]
            totals[head] = totals[tail] + self.amounts[level]
        return _ShortestPathForest(score, tie_score, hops, edge, entry, totals)

    def described(self, forest: _ShortestPathForest, ends: np.ndarray) -> dict:
        """Return the label fields of each end node that differ from its route's entry label."""
        prev_edge = forest.edge[ends]
        totals = forest.totals[ends]
        return {
            "id": self.ids[ends],
            "score": forest.score[ends],
            "tie_score": forest.tie_score[ends],
            "hops": forest.hops[ends],
            "prev_segment_id": self.segment_id[prev_edge],
            "prev_id": self.ids[self.tail[prev_edge]],
            "totals": pa.FixedSizeListArray.from_arrays(
                totals.ravel(), totals.shape[1]
            ),
        }

    def legs(
        self, forest: _ShortestPathForest, ends: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Return the last ``lengths`` edges of the route to each end node, in traversal order."""
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        edges = np.empty(offsets[-1], dtype=np.int64)
        position = offsets[1:] - 1
        edge = forest.edge[ends]
        while edge.size:
            edges[position] = edge
            edge = forest.edge[self.tail[edge]]
            position = position[edge >= 0] - 1
            edge = edge[edge >= 0]
        segments = pa.StructArray.from_arrays(
            [self.segment_id[edges], self.ids[self.head[edges]]],
            fields=list(_LEG.value_type),
        )
        return pa.ListArray.from_arrays(offsets, segments)


class Relaxation(NamedTuple):
    """A single relaxation step on a block.

    Attributes:
        step: step number recorded on new legs and messages.
        with_legs: whether to record the edges each candidate route traverses within the block.
    """

    step: int
    with_legs: bool = False

    def run(self, inbox: pa.Table, adjacency_row: pa.Table) -> pa.Table:
        """Apply incoming updates to a unit's labels and emit candidate labels to its neighbours.

        Other messages pass through without deserialization, as do the labels of a unit with no updates.
        """
        inbox = inbox.select(PARCEL_SCHEMA.names).cast(PARCEL_SCHEMA)
        if (NEWS if self.step > 1 else LABELS) not in inbox["kind"].to_pylist():
            return inbox
        passthrough = inbox.filter(
            pc.invert(pc.is_in(inbox["kind"], pa.array([LABELS, NEWS])))
        )
        return pa.concat_tables(
            [self._relaxed(inbox, adjacency_row), passthrough]
        ).combine_chunks()

    def _relaxed(self, inbox: pa.Table, adjacency_row: pa.Table) -> pa.Table:
        unit = inbox["unit"][0].as_py()
        labels = _select_best_labels(*unpack_messages(inbox, LABELS, NEWS))
        limit_rows = (
            row for table in unpack_messages(inbox, LIMITS) for row in table.to_pylist()
        )
        cost_limits = {row["search_id"]: row["max_cost"] for row in limit_rows}
        active_searches = _iter_active_searches(
            labels, adjacency_row, ~labels["settled"].to_numpy()
        )
        try:
            candidate_tables = [
                self._offers(*search, unit, cost_limits) for search in active_searches
            ]
        except _NegativeCycle:
            return pack_messages(CYCLE, labels.slice(0, 1), unit, self.step)
        candidates = pa.concat_tables(
            [_OFFER_SCHEMA.empty_table(), *candidate_tables]
        ).combine_chunks()
        updates = candidates.select(LABEL_SCHEMA.names)
        neighbours = candidates["neighbours"].combine_chunks()

        merged = _select_best_labels(
            _replace_fields(labels, LABEL_SCHEMA, settled=True), updates
        )
        target_indices = pa.array(
            np.arange(merged.num_rows), mask=~merged["is_target"].to_numpy()
        )
        merged = _replace_fields(
            merged,
            LABEL_SCHEMA,
            settled=True,
            trail=merged["trail"].take(target_indices),
        )
        recipients = unit + np.asarray(neighbours.flatten(), dtype=np.int64)
        messages = [
            pack_messages(LABELS, merged, unit, self.step),
            pack_messages(
                NEWS,
                updates.take(neighbours.value_parent_indices()),
                recipients,
                self.step,
            ),
        ]
        if self.with_legs:
            messages.append(
                pack_messages(
                    LEGS, candidates.select(CONTENTS[LEGS].names), unit, self.step
                )
            )
        return pa.concat_tables(messages)

    def _offers(
        self,
        block: _BlockAdjacency,
        labels: pa.Table,
        at: np.ndarray,
        unit: int,
        cost_limits: dict[int, float],
    ) -> pa.Table:
        """Return one search's candidate labels for the watched nodes reached by its updates."""
        is_updated = ~labels["settled"].to_numpy()
        forest = block.grow(labels, at, block.affected(labels, at, is_updated))
        within_limit = ~(
            forest.score > cost_limits.get(labels["search_id"][0].as_py(), np.inf)
        )
        reached = is_updated[forest.entry] & (forest.edge >= 0)
        ends = np.flatnonzero(block.watched(at) & reached & within_limit)
        if np.isneginf(forest.score[ends]).any():
            raise _NegativeCycle
        entry_labels = labels.take(forest.entry[ends])
        if self.with_legs:
            lengths = forest.hops[ends] - entry_labels["hops"].to_numpy()
            entry_labels = entry_labels.append_column(
                "leg", block.legs(forest, ends, lengths)
            )
        return _replace_fields(
            entry_labels,
            _OFFER_SCHEMA,
            **block.described(forest, ends),
            owner=unit,
            is_target=np.isin(ends, at[labels["is_target"].to_numpy()]),
            trail=_extend_trails(
                entry_labels["trail"].combine_chunks(), self.step, unit, block.ids[ends]
            ),
            step=self.step,
            neighbours=block.neighbours_of_gate.take(block.gate_no[ends]),
        )


def tree(inbox: pa.Table, adjacency_row: pa.Table) -> pa.Table:
    """Finalize a search for a unit: return the labels it owns and new labels for its interior nodes."""
    if not inbox.num_rows:
        return TREE_SCHEMA.empty_table()
    unit = inbox["unit"][0].as_py()
    labels = _select_best_labels(*unpack_messages(inbox, LABELS))
    results = [
        _replace_fields(
            labels.filter(labels["owner"].to_numpy() == unit), TREE_SCHEMA, unit=unit
        )
    ]
    for block, search_labels, at in _iter_active_searches(
        labels, adjacency_row, np.ones(labels.num_rows, dtype=bool)
    ):
        forest = block.grow(search_labels, at, None)
        ends = np.flatnonzero(~block.watched(at) & (forest.edge >= 0))
        entry_labels = search_labels.select(["search_id", "source_id"]).take(
            forest.entry[ends]
        )
        results.append(
            _replace_fields(
                entry_labels, TREE_SCHEMA, **block.described(forest, ends), unit=unit
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _select_best_labels(*tables: pa.Table) -> pa.Table:
    """Return the best label per (``search_id``, ``id``), sorted by that key."""
    labels = pa.concat_tables([LABEL_SCHEMA.empty_table(), *tables]).combine_chunks()
    order = np.lexsort([labels["id"].to_numpy(), labels["search_id"].to_numpy()])
    search_ids = labels["search_id"].to_numpy()[order]
    ids = labels["id"].to_numpy()[order]
    is_first = np.ones(len(order), dtype=bool)
    is_first[1:] = (search_ids[1:] != search_ids[:-1]) | (ids[1:] != ids[:-1])
    # Most keys are unique within a step, so only rank the labels with duplicate keys.
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    sort_keys = ["search_id", "id", *_RANK]
    duplicates = labels.select(sort_keys).take(order[is_duplicate])
    rank_order = pc.sort_indices(
        duplicates, [(name, "ascending") for name in sort_keys]
    )
    order[is_duplicate] = order[is_duplicate][rank_order.to_numpy()]
    return labels.take(order[is_first])


def _iter_active_searches(
    labels: pa.Table, adjacency_row: pa.Table, is_active: np.ndarray
) -> Iterator[tuple[_BlockAdjacency, pa.Table, np.ndarray]]:
    """Yield (block, labels, node indices) for each search with an active label in the block."""
    if is_active.any() and adjacency_row.num_rows:
        block = _BlockAdjacency(adjacency_row)
        node_indices, in_block = _lookup_indices(block.ids, labels)
        search_ids = labels["search_id"].to_numpy()[in_block]
        for row_indices in np.split(
            np.flatnonzero(in_block), np.flatnonzero(np.diff(search_ids)) + 1
        ):
            if is_active[row_indices].any():
                yield block, take_rows(labels, row_indices), node_indices[row_indices]


def _extend_trails(
    trails: pa.ListArray, step: int, owner: int, ids: np.ndarray
) -> pa.ListArray:
    """Append a leg endpoint to each trail."""
    visited = trails.flatten()
    lengths = trails.value_lengths().to_numpy()
    # A route that revisits a gate and still ranks best there must contain a negative cycle.
    if (visited.field("id").to_numpy() == np.repeat(ids, lengths)).any():
        raise _NegativeCycle
    columns = [
        np.insert(visited.field(name).to_numpy(), np.cumsum(lengths), values)
        for name, values in (("step", step), ("owner", owner), ("id", ids))
    ]
    ends = pa.StructArray.from_arrays(columns, fields=list(_TRAIL.value_type))
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths + 1)]), ends)


def _relax_edges(
    distances: np.ndarray,
    frontier: np.ndarray,
    tail: np.ndarray,
    head: np.ndarray,
    step: np.ndarray,
) -> None:
    """Relax edges until convergence, updating ``distances`` in place. Edges must be sorted by ``tail``."""
    n_nodes = len(distances)
    out_degree = np.bincount(tail, minlength=n_nodes)
    end_offsets = np.cumsum(out_degree)
    prev_edge = np.full(n_nodes, -1)
    for sweep in itertools.count(1):
        fan_out = out_degree[frontier]
        edge = np.repeat(
            end_offsets[frontier] - np.cumsum(fan_out), fan_out
        ) + np.arange(fan_out.sum())
        candidate = np.repeat(distances[frontier], fan_out) + step[edge]
        improved = candidate < distances[head[edge]]
        if not improved.any():
            return
        edge, candidate, dst = edge[improved], candidate[improved], head[edge[improved]]
        np.minimum.at(distances, dst, candidate)
        is_best = candidate == distances[dst]
        prev_edge[dst[is_best]] = edge[is_best]
        frontier = dst[prev_edge[dst] == edge]
        if sweep % SWEEPS_PER_CYCLE_CHECK == 0 and (step < 0).any():
            # Predecessor edges lead back to a start node unless they form a negative cycle.
            ancestor = np.append(
                np.where(prev_edge < 0, n_nodes, tail[prev_edge]), n_nodes
            )
            for _ in range(n_nodes.bit_length()):
                ancestor = ancestor[ancestor]
            if (ancestor != n_nodes).any():
                raise _NegativeCycle


def _lookup_indices(ids: np.ndarray, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's ``id`` in the sorted ``ids`` and a mask of the rows that match."""
    indices = np.searchsorted(ids[:-1], table["id"].to_numpy())
    return indices, ids[indices] == table["id"].to_numpy()


def _to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _replace_fields(labels: pa.Table, schema: pa.Schema, **overrides) -> pa.Table:
    """Apply scalar or per-row ``overrides`` and cast to ``schema``, filling missing fields with null."""
    columns = dict(zip(labels.column_names, labels.columns))
    for name, values in overrides.items():
        columns[name] = (
            np.full(labels.num_rows, values) if np.isscalar(values) else values
        )
    null_column = pa.nulls(labels.num_rows)
    return pa.table(
        {name: columns.get(name, null_column) for name in schema.names}
    ).cast(schema)
