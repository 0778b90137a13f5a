"""Learning runs, backtests and route recommendations under uncertain costs.

Runs cover every round in the observation log, up to ``MAX_ROUNDS``. Regret is a route's true cost
minus that of the optimal route. Queries that report regret fail if a cycle with negative true cost
is reachable from the source.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattpath.functions.gaussian import can_learn, can_route
from wattpath.functions.numeric import floored, is_finite
from wattpath.jobs import backtests
from wattpath.jobs.network import load_survey
from wattpath.jobs.runs import LearningRun, RunSettings
from wattpath.operators import routing
from wattpath.operators.beliefs import init_beliefs, update_beliefs
from wattpath.operators.blocks import split_into_blocks
from wattpath.operators.layouts import Layout, part_sizes
from wattpath.operators.observations import (
    last_round,
    observation_totals,
    assign_rounds_by_arrival,
)
from wattpath.operators.places import with_locality_keys
from wattpath.operators.policies import POLICY_KINDS, Policy
from wattpath.operators.regions import Region, find_region
from wattpath.operators.search import PAIR, pair_costs, shortest_routes
from wattpath.operators.segments import costed, filter_bbox, with_true_costs
from wattpath.plans.layouts import GRID_LAYOUT, KMEANS_LAYOUT, MIXTURE_LAYOUT
from wattpath.sources.tables import COORDINATE_COLUMNS, read_table, read_tables
from wattpath.workspace import generate_unique_path

MAX_ROUNDS = 1501
MIXTURE_RUN_ROUNDS = 11
STOP_AFTER_ROUND = 2
BAND_SEEDS = (1, 2, 3, 4, 5)
SWEPT_SPREADS = (0.025, 0.05, 0.1)
# At this sample size, an error of 0.2 in a share is at least 4.5 standard errors.
SHARE_DRAWS = 128
# Replan a route only if the saving exceeds floating-point rounding error.
REPLAN_MARGIN = 1e-6

_GAUSSIAN = ("mean", "variance")
_REGRET_COLUMNS = (
    "round_no",
    "path",
    "planned_cost",
    "actual_cost",
    "best_cost",
    "regret",
)


def thompson_regret_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Thompson sampling on the centre region and report regret per round."""
    return _run_regret_backtest(spark, data_dir, Policy("thompson")).select(
        *_REGRET_COLUMNS
    )


def ucb_regret_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the UCB policy on the centre region and report regret per round."""
    return _run_regret_backtest(spark, data_dir, Policy("ucb")).select(
        *_REGRET_COLUMNS, "n_updated"
    )


def long_regret_run(
    spark: SparkSession, data_dir: str, n_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Compute UCB and Thompson regret curves over ``n_rounds`` rounds, split by arrival time."""
    centre = _load_region(spark, data_dir, "centre")
    rounds = backtests.compare_policies(
        init_beliefs(
            filter_bbox(_load_edges_with_true_costs(spark, data_dir), centre.box)
        ),
        centre.source_id,
        centre.target_id,
        {kind: Policy(kind) for kind in ("ucb", "thompson")},
        assign_rounds_by_arrival(read_table(spark, data_dir, "observations"), n_rounds),
        n_rounds,
        generate_unique_path(spark, "long-run"),
        look_ahead=True,
    )
    cumulative_regret = F.sum("regret").over(
        Window.partitionBy("scenario").orderBy("round_no")
    )
    return rounds.withColumn("cumulative_regret", cumulative_regret).selectExpr(
        "scenario AS policy", "round_no", "path", "regret", "cumulative_regret"
    )


def survey_route_learning(
    spark: SparkSession, data_dir: str, layout: Layout | None = None
) -> DataFrame:
    """Merge a new survey into the metro network, store it and learn its route from the old log."""
    lines, roads, observations = read_tables(
        spark, data_dir, "segment_lines", "road_segments", "observations"
    )
    metro = _load_region(spark, data_dir, "metro")
    work_dir = generate_unique_path(spark, "survey")
    load_result = load_survey(lines, roads, metro.box, work_dir)
    settings = _build_run_settings(metro, Policy("thompson"), layout)
    run = LearningRun.from_beliefs(load_result.edges, settings, f"{work_dir}/run")
    return run.advance(observations, _capped_round_count(observations)).selectExpr(
        "round_no",
        f"{load_result.n_edges}L AS n_edges",
        "path",
        "planned_cost",
        "n_updated",
    )


def kmeans_layout_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Thompson sampling on the metro region, partitioned into twelve k-means clusters."""
    return _run_layout_backtest(spark, data_dir, KMEANS_LAYOUT)


def gmm_layout_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Thompson sampling on the metro region, partitioned by a two-component GMM."""
    return _run_layout_backtest(spark, data_dir, MIXTURE_LAYOUT, MIXTURE_RUN_ROUNDS)


def grid_layout_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Thompson sampling on the metro region with eight grid hash partitions."""
    return _run_layout_backtest(spark, data_dir, GRID_LAYOUT)


def resume_policy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a UCB run after round 2, resume it and return the final beliefs."""
    beliefs, observations = read_tables(
        spark, data_dir, "stored_beliefs", "observations"
    )
    province = _load_region(spark, data_dir, "province")
    settings = RunSettings(
        source_id=province.source_id, target_id=province.target_id, policy=Policy("ucb")
    )
    n_rounds = _capped_round_count(observations)
    work_dir = generate_unique_path(spark, "run")
    initial_run = LearningRun.from_beliefs(beliefs, settings, work_dir)
    initial_run.advance(observations, min(n_rounds, STOP_AFTER_ROUND))

    resumed_run = LearningRun(spark, work_dir)
    resumed_run.advance(observations, n_rounds)
    return resumed_run.beliefs().select("segment_id", "mean", "variance", "n_obs")


def replay_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare greedy, UCB and Thompson routing, starting from the stored beliefs."""
    stored, true_costs = read_tables(spark, data_dir, "stored_beliefs", "true_costs")
    beliefs = with_true_costs(
        stored.filter(can_learn()), true_costs, assumed_col="mean"
    )
    policies = {kind: Policy(kind) for kind in POLICY_KINDS}
    rounds = _run_policy_comparison(
        spark, data_dir, beliefs, _load_region(spark, data_dir, "province"), policies
    )
    return rounds.selectExpr("scenario AS policy", "round_no", "path", "regret")


def thompson_regret_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of Thompson sampling regret per round across five seeds."""
    centre = _load_region(spark, data_dir, "centre")
    beliefs = init_beliefs(
        filter_bbox(_load_edges_with_true_costs(spark, data_dir), centre.box)
    )
    policies = {f"seed-{seed}": Policy("thompson", seed) for seed in BAND_SEEDS}
    return (
        _run_policy_comparison(spark, data_dir, beliefs, centre, policies)
        .groupBy("round_no")
        .agg(
            F.avg("regret").alias("mean_regret"),
            F.min("regret").alias("min_regret"),
            F.max("regret").alias("max_regret"),
        )
    )


def ucb_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and final-round UCB regret for each region and prior spread."""
    regions, observations = read_tables(spark, data_dir, "map_regions", "observations")
    rounds = backtests.sweep_spreads(
        _load_edges_with_true_costs(spark, data_dir),
        regions,
        SWEPT_SPREADS,
        Policy("ucb"),
        observations,
        _capped_round_count(observations),
        generate_unique_path(spark, "sweep"),
    )
    return rounds.groupBy("region_name", "spread").agg(
        F.sum("regret").alias("total_regret"),
        F.max_by("regret", "round_no").alias("last_regret"),
    )


def replay_fleet_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regret per round for a fleet with shared beliefs, updated only on driven segments."""
    trips, observations = read_tables(spark, data_dir, "trips", "observations")
    beliefs = init_beliefs(_load_edges_with_true_costs(spark, data_dir))
    n_rounds = _capped_round_count(observations)
    rounds = backtests.replay_fleet(
        beliefs,
        trips,
        Policy("ucb"),
        observations,
        n_rounds,
        generate_unique_path(spark, "fleet"),
    )
    cost_columns = ("actual_cost", "best_cost", "regret")
    totals = (
        rounds.filter("path IS NOT NULL")
        .groupBy("round_no")
        .agg(
            F.sum("n_trips").alias("n_routed"),
            F.max("n_updated").alias("n_updated"),
            *(
                F.sum(F.col("n_trips") * F.col(name)).alias(name)
                for name in cost_columns
            ),
        )
    )
    all_rounds = spark.range(1, n_rounds + 1).select(
        F.col("id").cast("int").alias("round_no")
    )
    return all_rounds.join(totals, "round_no", "left").fillna(0)


def recommend_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a UCB route and a Thompson route for each request, using the stored beliefs."""
    beliefs, raw_requests = read_tables(
        spark, data_dir, "stored_beliefs", "route_requests"
    )
    weights = {kind: Policy(kind).weight(round_no=1) for kind in ("ucb", "thompson")}
    blocks = split_into_blocks(
        with_locality_keys(beliefs.filter(can_route())), _GAUSSIAN
    )
    network = blocks.weighted(**weights)
    routes = shortest_routes(network, raw_requests, carry=["mean"])
    requests = network.in_each_scenario(routing.deduplicate_requests(raw_requests))
    return routing.join_routes_to_requests(requests, routes, PAIR).selectExpr(
        "scenario AS policy",
        "request_id",
        "segment_ids",
        "cost AS planned_cost",
        "mean AS expected_cost",
    )


def routes_after_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested route costs before and after learning the full log, and flag replans."""
    stored, observations, requests = read_tables(
        spark, data_dir, "stored_beliefs", "observations", "route_requests"
    )
    priors = stored.filter(is_finite("mean")).withColumn("old_weight", floored("mean"))
    posteriors = update_beliefs(priors, observation_totals(observations, "segment_id"))
    edges = posteriors.withColumn("new_weight", floored("mean"))
    network = split_into_blocks(with_locality_keys(edges), ["old_weight", "new_weight"])
    costs = pair_costs(
        network.weighted(old=F.col("old_weight"), new=F.col("new_weight")),
        requests.filter("source_id <> target_id"),
        carry=["new_weight"],
    )
    comparison = routing.pivot_scenarios(
        costs,
        routing.PAIR_KEYS,
        old_cost=("old", "cost"),
        old_route_cost_now=("old", "new_weight"),
        new_cost=("new", "cost"),
    )
    saving = F.col("old_route_cost_now") - F.col("new_cost")
    return comparison.withColumn("replan", saving > REPLAN_MARGIN)


def thompson_route_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's probability of being on the centre region's next Thompson route."""
    beliefs, roads = read_tables(spark, data_dir, "stored_beliefs", "road_segments")
    centre = _load_region(spark, data_dir, "centre")
    centre_roads = filter_bbox(roads, centre.box).select(
        "segment_id", *COORDINATE_COLUMNS
    )
    network = split_into_blocks(
        beliefs.filter(can_route()).join(centre_roads, "segment_id"), _GAUSSIAN
    )
    return routing.route_shares(
        network, centre.source_id, centre.target_id, SHARE_DRAWS
    )


def _capped_round_count(observations: DataFrame, limit: int = MAX_ROUNDS) -> int:
    return min(limit, last_round(observations))


def _load_region(spark: SparkSession, data_dir: str, name: str) -> Region:
    return find_region(read_table(spark, data_dir, "map_regions"), name)


def _load_edges_with_true_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    roads, true_costs = read_tables(spark, data_dir, "road_segments", "true_costs")
    return with_true_costs(costed(roads), true_costs)


def _build_run_settings(
    region: Region, policy: Policy, layout: Layout | None = None
) -> RunSettings:
    return RunSettings(
        source_id=region.source_id,
        target_id=region.target_id,
        box=region.box,
        policy=policy,
        layout=layout,
    )


def _run_regret_backtest(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    roads, true_costs, observations = read_tables(
        spark, data_dir, "road_segments", "true_costs", "observations"
    )
    settings = _build_run_settings(_load_region(spark, data_dir, "centre"), policy)
    run = LearningRun.from_segments(
        roads, settings, generate_unique_path(spark, "run"), true_costs
    )
    return run.advance(observations, _capped_round_count(observations))


def _run_layout_backtest(
    spark: SparkSession, data_dir: str, layout: Layout, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    roads, observations = read_tables(spark, data_dir, "road_segments", "observations")
    settings = _build_run_settings(
        _load_region(spark, data_dir, "metro"), Policy("thompson"), layout
    )
    run = LearningRun.from_segments(roads, settings, generate_unique_path(spark, "run"))
    rounds = run.advance(observations, _capped_round_count(observations, max_rounds))
    sizes = part_sizes(run.priors(), layout.n_parts).alias("part_sizes")
    return rounds.select("round_no", "path", "planned_cost", sizes)


def _run_policy_comparison(
    spark: SparkSession,
    data_dir: str,
    beliefs: DataFrame,
    region: Region,
    policies: dict[str, Policy],
) -> DataFrame:
    observations = read_table(spark, data_dir, "observations")
    n_rounds = _capped_round_count(observations)
    work_dir = generate_unique_path(spark, "backtest")
    return backtests.compare_policies(
        beliefs,
        region.source_id,
        region.target_id,
        policies,
        observations,
        n_rounds,
        work_dir,
    )
