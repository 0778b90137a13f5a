"""Resumable single-route learning runs, started from a network or from existing beliefs.

A run's folder contains all the state needed to resume it in a later session: ``settings.json``,
the ``priors``, the journal of completed rounds and the final ``beliefs``.
"""

import json
import logging
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath import files
from wattpath.functions.gaussian import can_route
from wattpath.functions.geo import Box
from wattpath.jobs.replay import Journal, replay, summed_log, with_best_costs
from wattpath.operators.beliefs import (
    BELIEF_COLUMNS,
    DEFAULT_RELATIVE_STDDEV,
    STATE_COLUMNS,
    init_beliefs,
    with_weight_bounds,
)
from wattpath.operators.blocks import (
    BlockNetwork,
    blocks_of_layout,
    with_partition_key,
    split_into_blocks,
)
from wattpath.operators.layouts import Layout
from wattpath.operators.places import with_locality_keys
from wattpath.operators.policies import Policy
from wattpath.operators.routing import prune_network, create_pair_df
from wattpath.operators.segments import clean_edges, filter_bbox, with_true_costs
from wattpath.sources.versioned import VersionedTable
from wattpath.workspace import short_lived_stages

log = logging.getLogger(__name__)

# A run without a layout searches the full network only once per batch of this many rounds, to
# prune it to the edges that the batch can use.
ROUNDS_PER_NARROWING = 64

_SETTINGS_FILE = "settings.json"


class SettingsMismatchError(ValueError):
    """Raised when a run is resumed with settings that differ from its saved settings."""


@dataclass(frozen=True, kw_only=True)
class RunSettings:
    """The configuration that, together with the input tables, determines a run's results.

    Attributes:
        box: the bounding box to filter the network to; ``None`` keeps the full network.
        spread: the prior standard deviation as a fraction of the assumed cost.
        layout: how to partition edges for storage and search; ``None`` lets the search decide.
        feedback: which edges a route updates, ``induced`` or ``traversed``.
    """

    source_id: int
    target_id: int
    policy: Policy
    box: Box | None = None
    spread: float = DEFAULT_RELATIVE_STDDEV
    layout: Layout | None = None
    feedback: str = "induced"

    def to_json(self) -> str:
        """Serialize the settings to a JSON string."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize settings produced by :meth:`to_json`."""
        values = json.loads(text)
        for name, field_type in (("policy", Policy), ("box", Box), ("layout", Layout)):
            values[name] = values[name] and field_type(**values[name])
        return cls(**values)


class LearningRun:
    """A run persisted in ``folder``. Create one with :meth:`from_segments` or :meth:`from_beliefs`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.settings = RunSettings.from_json(
            files.read_text(spark, f"{folder}/{_SETTINGS_FILE}")
        )
        self._spark = spark
        partition_columns = ["part_id"] if self.settings.layout else []
        self._priors = VersionedTable(
            spark, f"{folder}/priors", partition_by=partition_columns
        )
        self._beliefs = VersionedTable(spark, f"{folder}/beliefs")
        self._journal = Journal(spark, folder)

    @classmethod
    def from_segments(
        cls,
        segments: DataFrame,
        settings: RunSettings,
        folder: str,
        true_costs: DataFrame | None = None,
    ) -> Self:
        """Start a run from the segments' assumed costs.

        Segments are first filtered if a bounding box is set, and cleaned if a layout is set.
        """
        if settings.box:
            segments = filter_bbox(segments, settings.box)
        if settings.layout:
            segments = clean_edges(segments)
        priors = init_beliefs(segments, settings.spread)
        return cls.from_beliefs(priors, settings, folder, true_costs)

    @classmethod
    def from_beliefs(
        cls,
        beliefs: DataFrame,
        settings: RunSettings,
        folder: str,
        true_costs: DataFrame | None = None,
    ) -> Self:
        """Start a run from existing beliefs. Routes are scored only if ``true_costs`` is given.

        If the folder already contains a run with the same settings, it is returned unchanged.
        """
        spark = beliefs.sparkSession
        if _SETTINGS_FILE not in files.list_names(spark, folder):
            files.write_text(spark, f"{folder}/{_SETTINGS_FILE}", settings.to_json())
        run = cls(spark, folder)
        if run.settings != settings:
            raise SettingsMismatchError(
                f"{folder} was started with {run.settings}, not {settings}"
            )
        if run._priors.tags():
            return run
        beliefs = (
            settings.layout.assign(beliefs)
            if settings.layout
            else with_locality_keys(beliefs)
        )
        if true_costs is not None:
            beliefs = with_true_costs(beliefs, true_costs, assumed_col="mean")
        run._priors.replace(beliefs, "start")
        return run

    def advance(self, observations: DataFrame, n_rounds: int) -> DataFrame:
        """Run the unfinished rounds up to ``n_rounds`` and return all completed rounds."""
        priors = self.priors()
        if pending_rounds := range(self._journal.n_finished() + 1, n_rounds + 1):
            with short_lived_stages(self._spark):
                self._run(priors.filter(can_route()), observations, pending_rounds)
        final_beliefs = self._current(priors).select(*BELIEF_COLUMNS)
        self._beliefs.replace(final_beliefs, f"round-{self._journal.n_finished()}")
        return self.rounds()

    def priors(self) -> DataFrame:
        """Return the initial edges and beliefs, including ``part_id`` if the run has a layout."""
        return self._priors.read()

    def rounds(self) -> DataFrame:
        """Return one row per completed round: its route, costs, regret, updates and search time."""
        return self._journal.rounds()

    def beliefs(self) -> DataFrame:
        """Return the beliefs saved by the last call to :meth:`advance`."""
        return self._beliefs.read()

    def _run(
        self, edges: DataFrame, observations: DataFrame, pending_rounds: range
    ) -> None:
        settings = self.settings
        scoring_columns = ["true_cost"] if "true_cost" in edges.columns else []
        if settings.layout:
            network = blocks_of_layout(
                with_partition_key(edges, [*STATE_COLUMNS, *scoring_columns, "part_id"])
            )
        else:
            network = split_into_blocks(edges, [*STATE_COLUMNS, *scoring_columns])
        log.info(
            "the network has %d edges and %d vertices",
            network.n_edges,
            network.n_vertices,
        )
        demand = create_pair_df(self._spark, settings.source_id, settings.target_id)
        if scoring_columns:
            demand = with_best_costs(network, demand)
        totals = summed_log(observations, network.edges, pending_rounds)

        # Runs with a layout are meant to benchmark it, so they always search the full network.
        if settings.layout:
            self._replay(network, demand, totals, pending_rounds[-1])
            return
        for start in range(0, len(pending_rounds), ROUNDS_PER_NARROWING):
            rounds = pending_rounds[start : start + ROUNDS_PER_NARROWING]
            beliefs = self._current(network.edges)
            bounded_edges = with_weight_bounds(
                beliefs, totals, [settings.policy], rounds
            )
            with short_lived_stages(self._spark):
                subnetwork = prune_network(
                    network.with_edges(bounded_edges),
                    settings.source_id,
                    settings.target_id,
                )
                self._replay(subnetwork, demand, totals, rounds[-1])

    def _replay(
        self, network: BlockNetwork, demand: DataFrame, totals: DataFrame, n_rounds: int
    ) -> None:
        policy = self.settings.policy
        feedback = self.settings.feedback
        scenario_network = network.copied([policy.kind])
        replay(
            scenario_network, demand, policy, totals, n_rounds, self._journal, feedback
        )

    def _current(self, priors: DataFrame) -> DataFrame:
        scenario_priors = priors.withColumn(
            "scenario", F.lit(self.settings.policy.kind)
        )
        return self._journal.beliefs(scenario_priors, self._journal.n_finished()).drop(
            "scenario"
        )
