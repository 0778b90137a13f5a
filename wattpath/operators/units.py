"""Co-partition the edges and labels of a search.

A *unit* of work is one block in one scenario. Its edges are cached as a single row, regardless of
the number of sources; each superstep shuffles only the label messages to that row's partition.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattpath.operators import parcels, relaxation
from wattpath.operators.blocks import BlockNetwork
from wattpath.operators.parcels import from_bytes, pack_messages
from wattpath.workspace import cached

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(parcels)
cloudpickle.register_pickle_by_value(relaxation)
# Cached because pickling takes as long as planning a superstep, and searches repeat the same steps.
_serialize_cached = lru_cache(maxsize=256)(cloudpickle.dumps)

TIE_BREAK = "tie_break"
_MESSAGE_TYPE = from_arrow_schema(parcels.PARCEL_SCHEMA)
_TREE_TYPE = from_arrow_schema(relaxation.TREE_SCHEMA)
_ADJACENCY_TYPE = from_arrow_schema(relaxation.ADJACENCY_SCHEMA)
_UNIT_INDEX_COLUMN = "unit_index"


class Units:
    """Numbers units and assigns them to partitions round-robin; hashing would leave tasks idle."""

    def __init__(self, network: BlockNetwork, scenarios: Sequence[str]):
        self._network = network
        self._scenarios = scenarios
        self.n_units = network.n_blocks * max(1, len(scenarios))

        scenario_names = F.lit(list(scenarios)).cast("array<string>")
        scenario_index = F.array_position(scenario_names, F.col("scenario")) - 1
        self._unit = scenario_index * network.n_blocks + F.col("block")
        self._scenario = F.get(
            scenario_names, F.expr(f"int(unit DIV {network.n_blocks})")
        )

        spark = network.edges.sparkSession
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # A task holds the new weights of all its units in memory, so limit it to a few full blocks.
        tasks_per_core = max(1, math.ceil(len(scenarios) / network.max_copies()))
        n_tasks = max(n_tasks, tasks_per_core * spark.sparkContext.defaultParallelism)
        self._n_shards = min(self.n_units, n_tasks)
        # A block tends to be active in many scenarios at once, so give its units consecutive shards.
        n_blocks = network.n_blocks
        n_scenarios = len(scenarios)
        block_major_index = f"unit % {n_blocks} * {n_scenarios} + unit DIV {n_blocks}"
        self._shard_of_unit = F.expr(f"int(({block_major_index}) % {self._n_shards})")
        self._group = [F.col("shard"), F.col("unit")]

    def indexed(
        self, edges: DataFrame, sum_cols: Sequence[str]
    ) -> AbstractContextManager:
        """Cache one adjacency row per unit, partitioned and sorted so no superstep shuffles it.

        Args:
            sum_cols: the edge columns to sum along routes. The first is the weight to minimize.
        """
        if _UNIT_INDEX_COLUMN in edges.columns:
            adjacency = self._reweighed(edges, sum_cols[0])
        else:
            adjacency = self._sharded(self._adjacency(edges, sum_cols))
        return cached(adjacency.sortWithinPartitions(*self._group))

    @contextmanager
    def laid_out(
        self, edges: DataFrame, sum_cols: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Cache edges partitioned by unit, with one extra row per unit holding its index."""
        adjacency = self._adjacency(edges.withColumn(sum_cols[0], F.lit(0.0)), sum_cols)
        indexes = adjacency.selectExpr("unit", f"index AS {_UNIT_INDEX_COLUMN}")
        indexed_edges = self.addressed(edges).unionByName(
            indexes, allowMissingColumns=True
        )
        # Sort once up front, so each search only has to verify the order of the weights.
        with cached(
            self._sharded(indexed_edges).sortWithinPartitions("segment_id")
        ) as partitioned_edges:
            yield partitioned_edges

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add the ``unit`` for each row's ``scenario`` and ``block``; drop unknown scenarios."""
        return df.withColumn("unit", self._unit).where("unit >= 0")

    def packed(self, df: DataFrame, kind: str) -> DataFrame:
        """Serialize rows into messages of the given kind, keyed by ``unit``."""
        schema = relaxation.CONTENTS[kind]

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = pa.table(batch).select(schema.names).cast(schema)
                yield from pack_messages(
                    kind, table, batch["unit"].to_numpy()
                ).to_batches()

        return df.select("unit", *schema.names).mapInArrow(pack_batches, _MESSAGE_TYPE)

    def unpacked(
        self, messages: DataFrame, kind: str, only: pc.Expression | None = None
    ) -> DataFrame:
        """Deserialize messages of the given kind into rows, adding ``unit`` and ``scenario``.

        Rows are filtered by the optional predicate ``only``. If ``messages`` has an ``ids``
        column, each message yields only the rows for those vertices.
        """

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, unit in enumerate(batch["unit"]):
                    table = from_bytes(batch["content"][i])
                    if "ids" in batch.schema.names:
                        table = table.filter(
                            pc.is_in(table["id"], batch["ids"][i].values)
                        )
                    table = table.append_column("unit", pa.repeat(unit, table.num_rows))
                    yield from (
                        table if only is None else table.filter(only)
                    ).to_batches()

        schema = from_arrow_schema(relaxation.CONTENTS[kind]).add("unit", "long")
        filtered = messages.where(f"kind = '{kind}'").coalesce(self._n_shards)
        return filtered.mapInArrow(unpack_batches, schema).withColumn(
            "scenario", self._scenario
        )

    def relax(
        self,
        messages: DataFrame,
        adjacency: DataFrame,
        superstep: relaxation.Relaxation,
    ) -> DataFrame:
        """Run ``superstep`` on each unit's incoming messages and return the resulting messages."""
        serialized_step = _serialize_cached(superstep)
        return self._cogroup(self._sharded(messages), adjacency).applyInArrow(
            lambda unit_messages, edges: pickle.loads(serialized_step).run(
                unit_messages, edges
            ),
            _MESSAGE_TYPE,
        )

    def trees(self, labels: DataFrame, adjacency: DataFrame) -> DataFrame:
        """Expand converged labels into one row per ``scenario``, search and reachable vertex."""
        cogrouped = self._cogroup(self._sharded(labels), adjacency)
        reached = cogrouped.applyInArrow(relaxation.tree, _TREE_TYPE)
        return reached.withColumn("scenario", self._scenario)

    def signed_scenarios(self, adjacency: DataFrame) -> list[str]:
        """Return the scenarios that have at least one negative edge weight."""
        scenario_indexes = adjacency.where("signed").selectExpr(
            f"unit DIV {self._network.n_blocks}"
        )
        return [
            self._scenarios[index] for (index,) in scenario_indexes.distinct().collect()
        ]

    def _adjacency(self, edges: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        unit_edges = self.addressed(edges).selectExpr(
            "unit",
            "from_id",
            "to_id",
            "segment_id",
            TIE_BREAK if TIE_BREAK in edges.columns else f"0d AS {TIE_BREAK}",
            *(
                f"double(`{name}`) AS amount_{index}"
                for index, name in enumerate(sum_cols)
            ),
        )
        block_units = f"sequence(block, {self.n_units - 1}L, {self._network.n_blocks})"
        neighbour_offsets = "transform(array_remove(blocks, block), other -> other - block) AS neighbours"
        boundary_vertices = (
            self._network.junctions.where("size(blocks) > 1")
            .selectExpr("id", "blocks", "explode(blocks) AS block")
            .selectExpr("id", neighbour_offsets, f"explode({block_units}) AS unit")
        )
        cogrouped = self._cogroup(
            self._sharded(unit_edges), self._sharded(boundary_vertices)
        )
        return cogrouped.applyInArrow(relaxation.adjacency, _ADJACENCY_TYPE)

    def _reweighed(self, partitioned_edges: DataFrame, weight_col: str) -> DataFrame:
        """Combine each unit's existing index with the new weights of its pre-partitioned edges."""
        edge_expr = f"if({_UNIT_INDEX_COLUMN} IS NULL, struct(segment_id, from_id, double({weight_col}) AS cost), NULL)"
        projected = partitioned_edges.selectExpr(
            "shard", "unit", _UNIT_INDEX_COLUMN, f"{edge_expr} AS edge"
        )
        adjacency = projected.groupBy(self._group).agg(
            F.any_value(_UNIT_INDEX_COLUMN, True).alias("index"),
            F.expr("sort_array(collect_list(edge)).cost AS weights"),
        )
        return adjacency.withColumn("signed", F.expr("array_min(weights) < 0"))

    def _sharded(self, df: DataFrame) -> DataFrame:
        with_shard = df.withColumn("shard", self._shard_of_unit)
        return with_shard.repartitionById(self._n_shards, self._group[0])

    def _cogroup(self, left: DataFrame, right: DataFrame):
        return left.groupBy(self._group).cogroup(right.groupBy(self._group))
