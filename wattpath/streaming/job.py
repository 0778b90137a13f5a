"""Restartable streaming queries with exactly-once output."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattpath.sources.versioned import VersionedTable
from wattpath.workspace import measured, generate_unique_path, short_lived_stages, stage

STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def format_batch_tag(batch_id: int) -> str:
    """Return the commit tag that makes a micro-batch's writes idempotent on retry."""
    return f"batch-{batch_id}"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and output reader.

    Attributes:
        folder: parent of the job's ``checkpoint`` folder, and usually of its output tables.
        handle: called with each micro-batch and its id. It may read the batch multiple times.
        result: reads the job's current output.
    """

    stream: DataFrame
    folder: str
    handle: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query; ``trigger`` is passed to ``DataStreamWriter.trigger``.

        Uses the RocksDB state store unless the session configures a provider.
        """
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        conf = self.stream.sparkSession.conf
        if conf.get(STATE_STORE_CONFIG_KEY, None):
            return writer.start()
        conf.set(STATE_STORE_CONFIG_KEY, ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            conf.unset(STATE_STORE_CONFIG_KEY)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must run exactly once per batch, even if its output is already committed.
        # Read the staged copy with the job's session, because the batch's session disables AQE.
        spark = self.stream.sparkSession
        with short_lived_stages(spark):
            staging_dir = generate_unique_path(spark, "batch")
            batch_df.write.parquet(staging_dir)
            self.handle(
                spark.read.schema(batch_df.schema).parquet(staging_dir), batch_id
            )


def create_upsert_job(
    updates_df: DataFrame, output_dir: str, table_name: str, keys: Sequence[str]
) -> StreamJob:
    """Create a job that upserts streaming aggregate updates into ``<output_dir>/<table_name>``."""
    target_table = VersionedTable(
        updates_df.sparkSession, f"{output_dir}/{table_name}", keys=keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_table.add(batch_df, format_batch_tag(batch_id))

    return StreamJob(
        updates_df, output_dir, upsert_batch, target_table.read, output_mode="update"
    )


def upsert_running_aggregates(
    table: VersionedTable,
    batch_df: DataFrame,
    agg_exprs: Sequence[Column],
    batch_id: int,
    max_upserts: float = math.inf,
) -> None:
    """Idempotently merge a micro-batch into a keyed table of running aggregates.

    Args:
        agg_exprs: mergeable aggregates such as sum or max, each aliased to its input column name.
        max_upserts: if the batch has more keys than this, rewrite the table instead of upserting
            to avoid repeated merge-on-read costs.
    """
    keys = list(table.keys)
    totals_df = batch_df.groupBy(keys).agg(*agg_exprs)
    if table.tags():
        totals_df, metrics = measured(stage, totals_df, F.count("*").alias("n_keys"))
        if metrics["n_keys"] > max_upserts:
            merged_df = (
                table.read().unionByName(totals_df).groupBy(keys).agg(*agg_exprs)
            )
            table.replace(merged_df, format_batch_tag(batch_id))
            return
        existing_df = table.read().join(totals_df, keys, "left_semi")
        totals_df = existing_df.unionByName(totals_df).groupBy(keys).agg(*agg_exprs)
    table.add(totals_df, format_batch_tag(batch_id))
