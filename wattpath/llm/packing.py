"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into cohorts of bounded size, each representative of the corpus's length
distribution. Several islands evolve packings of the same cohort, each in its own Spark group.
Between epochs, a shuffle migrates each island's elite to the next island in a ring topology. The
search concentrates a cohort's unused capacity in one sequence, and a second pass repacks those
sequences together. Only lengths are shuffled. Random generators are seeded by cohort, island and
epoch, so task retries are deterministic.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wattpath.llm.genetic import Island
from wattpath.llm.rows import add_row_keys
from wattpath.llm.tasks import configure_executors, partition_count_for_groups
from wattpath.llm.word_tokens import ID_TYPE, token_ids
from wattpath.workspace import measured, stage

_INDIVIDUAL_SCHEMA = (
    "cohort long, island int, sizes array<int>, bins array<int>, "
    "n_bins long, evenness double, elite boolean"
)


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm settings. Time per piece grows with every count except ``cohort_size``."""

    cohort_size: int = 2048
    n_islands: int = 3
    population: int = 4
    n_epochs: int = 3
    children_per_epoch: int = 24
    seed: int = 0


@dataclass(frozen=True)
class PackedCorpus:
    """Document pieces and their sequence assignments, with ``item`` as the unique join key.

    Attributes:
        pieces: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
            ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
        places: ``sequence_id`` and ``offset`` (token offset in the sequence, contiguous from 0).
    """

    pieces: DataFrame
    places: DataFrame

    def placed(self, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from the pieces, then join each piece to its sequence assignment."""
        return (
            self.pieces.select("item", *columns).join(self.places, "item").drop("item")
        )

    def sequences(self) -> DataFrame:
        """Return each ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        grouped = self.placed("doc_id", "ids").groupBy("sequence_id").agg(parts)
        return grouped.select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    evolution: EvolutionSettings = EvolutionSettings(),
) -> PackedCorpus:
    """Tokenize each ``text`` in full, append ``end_id``, and bin-pack the ids into sequences.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. A null or
    empty text yields only ``end_id``. Rows with a null or duplicate ``doc_id`` are all packed,
    other columns are ignored, and empty input produces no sequences.
    """
    ids = token_ids(F.col("row.text"), tokenizer_file, end_id)
    tokenized = add_row_keys(documents, "doc_id").select("key", ids.alias("ids"))
    chunk_bytes = capacity * ID_TYPE.itemsize
    chunks = F.transform(
        F.sequence(F.lit(1), F.length("ids"), F.lit(chunk_bytes)),
        lambda pos: F.substring("ids", pos, chunk_bytes),
    )
    pieces = stage(
        tokenized.select("key", F.posexplode(chunks).alias("piece", "part")).select(
            F.struct("key", "piece").alias("item"),
            F.col("key.id").alias("doc_id"),
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            F.expr(f"length(part) div {ID_TYPE.itemsize}").alias("length"),
            F.col("part").alias("ids"),
        )
    )
    return PackedCorpus(pieces, pack_items(pieces, capacity, evolution))


def pack_items(
    items: DataFrame, capacity: int, evolution: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each unique ``item``.

    Each ``length`` must be between 1 and ``capacity``. The result is deterministic for the given
    items and seed, regardless of partitioning.
    """
    configure_executors()
    first_pass = stage(
        _pack_cohorts(items.select("item", "length"), capacity, evolution)
    )
    second_pass = _pack_cohorts(
        first_pass.filter("in_emptiest").select("item", "length"), capacity, evolution
    )
    packed = first_pass.filter("NOT in_emptiest").withColumn(
        "sequence_id", F.col("bin") * 2
    )
    repacked = second_pass.withColumn("sequence_id", F.col("bin") * 2 + 1)
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("item")
    )
    return packed.unionByName(repacked).select(
        "item", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )


def _pack_cohorts(
    items: DataFrame, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Assign globally unique ``bin`` ids and flag each cohort's last bin with ``in_emptiest``."""
    items, metrics = measured(stage, items, F.count("*").alias("n_items"))
    n_cohorts = max(1, math.ceil(metrics["n_items"] / evolution.cohort_size))
    members = F.sort_array(F.collect_list(F.struct("length", "item"))).alias("members")
    cohort = F.pmod(F.xxhash64("item"), n_cohorts).alias("cohort")
    cohorts = stage(items.groupBy(cohort).agg(members))

    individuals = cohorts.select(
        "cohort",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.n_islands - 1))).alias("island"),
        F.col("members.length").cast("array<int>").alias("sizes"),
        F.lit(None).cast("array<int>").alias("bins"),
    )
    n_partitions = partition_count_for_groups(
        items.sparkSession, n_cohorts * evolution.n_islands
    )
    for epoch in range(evolution.n_epochs):
        population = (
            _migrate_elites(individuals, evolution.n_islands) if epoch else individuals
        )
        islands = population.repartition(n_partitions, "cohort", "island").groupBy(
            "cohort", "island"
        )
        individuals = _run_epoch(islands, capacity, evolution, epoch)

    best = F.min(F.struct("n_bins", "evenness", "bins")).alias("best")
    best_packings = (
        individuals.filter("elite")
        .groupBy("cohort")
        .agg(best)
        .select("cohort", "best.*")
    )
    assignments = best_packings.join(cohorts, "cohort").select(
        "cohort", "n_bins", F.inline(F.arrays_zip("members", "bins"))
    )
    return assignments.select(
        "members.*",
        (F.shiftleft("cohort", 24) + F.col("bins")).alias("bin"),
        (F.col("bins") == F.col("n_bins") - 1).alias("in_emptiest"),
    )


def _run_epoch(
    islands: GroupedData, capacity: int, evolution: EvolutionSettings, epoch: int
) -> DataFrame:
    def evolve_group(individuals: pa.Table) -> pa.Table:
        return _evolve_island(individuals, capacity, evolution, epoch)

    return islands.applyInArrow(evolve_group, _INDIVIDUAL_SCHEMA)


def _migrate_elites(individuals: DataFrame, n_islands: int) -> DataFrame:
    """Copy each elite to the next island in its cohort, keeping all existing individuals."""
    island = F.col("island")
    destinations = F.when(
        F.col("elite"), F.array(island, (island + 1) % n_islands)
    ).otherwise(F.array(island))
    return individuals.select(
        "cohort", F.explode(destinations).alias("island"), "sizes", "bins"
    )


def _evolve_island(
    individuals: pa.Table, capacity: int, evolution: EvolutionSettings, epoch: int
) -> pa.Table:
    """Run one epoch on one island. The survivors' bins are numbered from fullest to emptiest."""
    cohort, island_id, sizes = (
        individuals[name][0].as_py() for name in ("cohort", "island", "sizes")
    )
    if not 0 < min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    rng = np.random.default_rng([evolution.seed, cohort, island_id, epoch])
    island = Island(np.array(sizes), capacity, rng)
    parents = [
        np.array(bins) for bins in sorted(individuals["bins"].drop_null().to_pylist())
    ]
    survivors = island.evolve(
        parents or island.founders(evolution.population),
        evolution.population,
        evolution.children_per_epoch,
    )
    renumbered = [
        np.argsort(np.argsort(-np.bincount(b, sizes), kind="stable"))[b]
        for b in survivors
    ]
    n_bins, evenness = zip(*map(island.cost, survivors))
    group_columns = individuals.take([0] * len(survivors))
    return pa.table(
        {
            **{name: group_columns[name] for name in ("cohort", "island", "sizes")},
            "bins": pa.array([bins.astype(np.int32) for bins in renumbered]),
            "n_bins": n_bins,
            "evenness": evenness,
            "elite": [rank == 0 for rank in range(len(survivors))],
        }
    )
