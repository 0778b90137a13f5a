"""Route one pair of junctions under hundreds of weightings of the same network.

When weightings are searched separately, Spark-to-Python call overhead dominates on small blocks.
This module batches several weightings into one scenario as disconnected replicas (*lanes*), each
with its own junction indices, so one search traverses a block in all of them. Segment ids are
preserved, so tie-breaking is unchanged.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.operators.blocks import BlockNetwork
from wattpath.operators.routing import PAIR_KEYS
from wattpath.operators.search import PAIR, Search
from wattpath.sources.tables import ENDPOINT_ID_COLUMNS
from wattpath.workspace import stage


class ReplicatedNetwork:
    """A network whose junctions are indexed once to search ``n_copies`` weightings at a time."""

    def __init__(self, network: BlockNetwork, pair: DataFrame, n_copies: int):
        self._width = network.copies_per_task(n_copies)
        endpoints = pair.select(F.explode(F.array(*PAIR_KEYS)).alias("id")).distinct()
        base_index = F.monotonically_increasing_id() * self._width
        junctions = stage(
            network.junctions.join(endpoints, "id", "full").withColumn(
                "number", base_index
            )
        )
        replica_ids = f"explode(sequence(number, number + {self._width - 1})) AS id"
        self._numbers = junctions.select("id", "number")
        self._network = replace(
            network, junctions=junctions.selectExpr(replica_ids, "blocks")
        )

    def numbered(
        self, df: DataFrame, id_cols: Sequence[str] = ENDPOINT_ID_COLUMNS
    ) -> DataFrame:
        """Replace junction ids with their indices in the first replica."""
        for id_col in id_cols:
            joined = df.join(self._numbers.toDF(id_col, "number"), id_col)
            df = joined.drop(id_col).withColumnRenamed("number", id_col)
        return df

    def routes(
        self, edges: DataFrame, pairs: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows of :func:`wattpath.operators.search.shortest_routes` for all weightings.

        Args:
            edges: copies of the :meth:`numbered` edges, with zero-based ``copy_no`` and ``weight``.
            pairs: the pair once per ``copy_no``, with a ``scenario`` that identifies that copy.
        """
        keyed = pairs.select(*PAIR_KEYS, "copy_no", F.struct(*PAIR).alias("pair"))
        queries = self._in_lanes(self.numbered(keyed, PAIR_KEYS), PAIR_KEYS).select(
            *PAIR, "pair"
        )
        search = Search.between(self._network, queries, carry, together=True)
        routes = search.routes(self._in_lanes(edges, ENDPOINT_ID_COLUMNS)).join(
            queries, PAIR
        )
        path_vertices = routes.select("*", F.posexplode("path")).withColumn(
            "number", F.col("col") - F.col("col") % self._width
        )
        metric_cols = ["cost", *carry, "hops"]
        return (
            path_vertices.join(self._numbers, "number")
            .groupBy("pair", *metric_cols, "segment_ids")
            .agg(F.expr("sort_array(collect_list(struct(pos, id))).id AS path"))
            .select("pair.*", *metric_cols, "path", "segment_ids")
        )

    def _in_lanes(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        offset_ids = {
            id_col: F.col(id_col) + F.col("copy_no") % self._width for id_col in id_cols
        }
        scenario = F.expr(f"string(copy_no DIV {self._width})")
        return df.withColumns({**offset_ids, "scenario": scenario})
