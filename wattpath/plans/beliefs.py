"""Initialize, update and evaluate segment cost beliefs, and derive routing weights from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.functions.gaussian import can_route
from wattpath.functions.numeric import is_finite
from wattpath.jobs import upkeep
from wattpath.operators import beliefs as belief_ops
from wattpath.operators import calibration
from wattpath.operators.beliefs import BELIEF_COLUMNS, STATE_COLUMNS
from wattpath.operators.observations import observation_totals
from wattpath.operators.policies import Policy, confidence_width, weight_at
from wattpath.sources.tables import read_table, read_tables
from wattpath.sources.versioned import VersionedTable
from wattpath.workspace import generate_unique_path

# The first, second and last round of a full run.
SHOWN_ROUNDS = (1, 2, 1501)
# Hold out one in every N segments as the consumption model's test set.
TEST_EVERY = 5


def init_beliefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a Gaussian prior for each edge, centred on its assumed consumption."""
    roads = read_table(spark, data_dir, "road_segments")
    return belief_ops.init_beliefs(roads).select(*BELIEF_COLUMNS)


def thompson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible first-round routing weight from each stored belief."""
    beliefs = read_table(spark, data_dir, "stored_beliefs").filter(can_route())
    samples = beliefs.withColumn("z", Policy("thompson").z(round_no=1))
    return samples.select("segment_id", "z", weight_at(F.col("z")).alias("weight"))


def ucb_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored belief's UCB weight for the first, second and last round of a run."""
    beliefs = read_table(spark, data_dir, "stored_beliefs").filter(can_route())
    widths = (
        F.struct(
            F.lit(round_no).alias("round_no"),
            F.lit(confidence_width(round_no)).alias("beta"),
        )
        for round_no in SHOWN_ROUNDS
    )
    per_round = beliefs.select("*", F.inline(F.array(*widths)))
    weight = weight_at(F.col("beta")).alias("weight")
    return per_round.select("segment_id", "round_no", "beta", weight)


def update_beliefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored beliefs, updated with the full observation log in one pass."""
    beliefs, observations = read_tables(
        spark, data_dir, "stored_beliefs", "observations"
    )
    updated = belief_ops.update_beliefs(
        beliefs, observation_totals(observations, "segment_id")
    )
    return updated.select("segment_id", *STATE_COLUMNS)


def belief_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's posterior after every round in which it was observed."""
    beliefs, observations = read_tables(
        spark, data_dir, "stored_beliefs", "observations"
    )
    history = belief_ops.belief_history(beliefs, observations)
    return history.select(
        "segment_id", "round_no", "n_round", "n_obs", "mean", "variance"
    )


def belief_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert beliefs from the log round by round and return each row with its change type."""
    stored, observations = read_tables(
        spark, data_dir, "stored_beliefs", "observations"
    )
    table = VersionedTable(
        spark, generate_unique_path(spark, "beliefs"), keys=["segment_id"]
    )
    table.replace(stored)
    upkeep.merge_rounds(table, observations, init_beliefs(spark, data_dir))

    initial_counts = stored.select("segment_id", F.col("n_obs").alias("n_before"))
    change_type = (
        F.when(F.isnull("n_before"), "inserted")
        .when(F.col("n_obs") > F.col("n_before"), "updated")
        .otherwise("unchanged")
    )
    merged = table.read().join(initial_counts, "segment_id", "left")
    return merged.select(*BELIEF_COLUMNS, change_type.alias("change"))


def reconcile_beliefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile beliefs with the current network: keep valid, reset invalid, add missing ones."""
    stored = read_table(spark, data_dir, "stored_beliefs")
    return upkeep.reconcile(
        init_beliefs(spark, data_dir), stored, generate_unique_path(spark, "reconciled")
    )


def belief_error_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute belief error and credible interval coverage per round, against the true costs."""
    tables = read_tables(
        spark, data_dir, "stored_beliefs", "observations", "true_costs"
    )
    return belief_ops.belief_errors(*tables)


def surprising_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier observations over three standard deviations from the preceding belief."""
    tables = read_tables(spark, data_dir, "stored_beliefs", "observations")
    return belief_ops.find_outlier_observations(*tables)


def fit_noise_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate observation noise relative to assumed cost per district; priors assume 0.05."""
    tables = read_tables(spark, data_dir, "observations", "road_segments", "junctions")
    return calibration.noise_scale(*tables)


def fit_consumption_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict consumption from length, speed and climb, as a prior for segments missing a cost.

    ``split`` marks each row as ``train``, ``test`` (held out) or ``fill`` (to be imputed).
    """
    roads = calibration.with_climb(
        *read_tables(spark, data_dir, "road_segments", "junctions")
    )
    split = (
        F.when(~is_finite("mean_consumption"), "fill")
        .when(F.col("segment_id") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    predicted = calibration.fit_consumption(roads.filter(split == "train"))
    return roads.select(
        "segment_id", split.alias("split"), "climb", predicted.alias("predicted")
    )
