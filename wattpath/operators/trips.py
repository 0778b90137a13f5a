"""Reconstruct the paths of logged trips, and derive their revealed segments and costs.

A trip's path is its non-null junctions in ``point_no`` order, with duplicate rows removed. Paths
are stored as one row per visit and processed in chunks, so long trips stay spread across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpath.functions.numeric import floored
from wattpath.functions.text import normalize_policy_name
from wattpath.operators.graph import with_district
from wattpath.skew import CHUNK_COLUMN, skew_aware_join, compute_chunked_windows
from wattpath.sources.tables import ENDPOINT_ID_COLUMNS

# ``point_no`` has 32 bits, so neither a chunk nor a trip's list of chunks exceeds 65,536 rows.
POINT_CHUNK_BITS = 16

_TRIP, _ORDER = ["trip_id"], ["point_no"]


def normalize_trip_policies(trips: DataFrame) -> DataFrame:
    """Normalize each trip's ``policy`` to its canonical name."""
    return trips.withColumn("policy", normalize_policy_name("policy"))


def trip_visits(trip_points: DataFrame) -> DataFrame:
    """Return one row per visit: junction ``to_id``, 1-based ``position`` and prior ``from_id``."""
    visits = compute_chunked_windows(
        _distinct_path_points(trip_points).withColumn(
            CHUNK_COLUMN, F.shiftright("point_no", POINT_CHUNK_BITS)
        ),
        _TRIP,
        _ORDER,
        sum_before={"n_before": F.lit(1)},
        previous={"from_id": F.col("junction_id")},
    )
    return visits.selectExpr(
        "trip_id",
        CHUNK_COLUMN,
        "point_no",
        "n_before + 1 AS position",
        "from_id",
        "junction_id AS to_id",
    )


def trip_steps(trip_points: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive junctions in a path, even if no edge connects them."""
    return trip_visits(trip_points).filter("from_id IS NOT NULL")


def trip_paths(trip_points: DataFrame) -> DataFrame:
    """Collect each trip's ``path`` into an array for export, omitting trips with no junctions."""
    points = F.sort_array(F.collect_list(F.struct("point_no", "junction_id")))
    return (
        _distinct_path_points(trip_points)
        .groupBy("trip_id")
        .agg(points["junction_id"].alias("path"))
    )


def tag_route_vertices(vertices: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Add an ``on_route`` flag, a distinct trip count and the earliest position to each vertex."""
    visit_stats = (
        trip_visits(trip_points)
        .groupBy(F.col("to_id").alias("id"))
        .agg(
            F.count_distinct("trip_id").alias("n_trips"),
            F.min("position").cast("int").alias("first_position"),
        )
    )
    return vertices.join(visit_stats, "id", "left").select(
        *vertices.columns,
        F.isnotnull("n_trips").alias("on_route"),
        F.zeroifnull("n_trips").alias("n_trips"),
        "first_position",
    )


def revealed_links(edges: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Return ``trip_id``, ``from_id`` and ``to_id`` for each link with both endpoints on a trip.

    Links are joined on their less visited endpoint to limit fan-out. Joining on the origin would
    pair every trip through a hub with every outgoing edge of that hub.
    """
    visits = trip_points.select("trip_id", "junction_id").dropna().distinct()
    trip_counts = visits.groupBy("junction_id").count()
    links = edges.select(*ENDPOINT_ID_COLUMNS).distinct()
    for endpoint in ("from", "to"):
        links = skew_aware_join(
            links,
            trip_counts.toDF(f"{endpoint}_id", f"{endpoint}_traffic"),
            f"{endpoint}_id",
        )
    oriented_links = links.selectExpr(
        *ENDPOINT_ID_COLUMNS,
        "if(from_traffic <= to_traffic, from_id, to_id) AS quiet_id",
        "if(from_traffic <= to_traffic, to_id, from_id) AS busy_id",
    )
    candidates = visits.toDF("trip_id", "quiet_id").join(oriented_links, "quiet_id")
    matched_links = skew_aware_join(
        candidates,
        visits.toDF("trip_id", "busy_id"),
        ["trip_id", "busy_id"],
        "left_semi",
    )
    return matched_links.select("trip_id", *ENDPOINT_ID_COLUMNS)


def route_edges(edges: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Return the segments with both endpoints on each trip's path, with a ``traversed`` flag."""
    join_keys = ["trip_id", *ENDPOINT_ID_COLUMNS]
    traversed = (
        trip_steps(trip_points)
        .select(join_keys)
        .distinct()
        .withColumn("traversed", F.lit(True))
    )
    links = (
        revealed_links(edges, trip_points)
        .join(traversed, join_keys, "left")
        .fillna(False, "traversed")
    )
    return links.join(edges, list(ENDPOINT_ID_COLUMNS)).select(
        "trip_id", "segment_id", "traversed"
    )


def revealed_segments(
    edges: DataFrame, trips: DataFrame, trip_points: DataFrame
) -> DataFrame:
    """Count the trips that visit both segment endpoints, per ``segment_id`` and ``round_no``."""
    link_counts = (
        revealed_links(edges, trip_points)
        .join(trips.select("trip_id", "round_no").dropna(), "trip_id")
        .groupBy(*ENDPOINT_ID_COLUMNS, "round_no")
        .agg(F.count("*").alias("n_trips"))
    )
    return edges.join(link_counts, list(ENDPOINT_ID_COLUMNS)).select(
        "segment_id", "round_no", "n_trips"
    )


def summarize_paths(
    trip_points: DataFrame, edges: DataFrame, cost: Column | None = None
) -> DataFrame:
    """Summarize each trip's path, matching every step to the edge with the lowest ``cost``.

    Returns:
        ``trip_id``, ``n_points``, ``first_id``, ``last_id``, ``n_gaps`` (steps with no matching
        edge) and ``path_cost`` (the total cost of the matched steps).
    """
    min_cost = F.min(F.lit(0.0) if cost is None else cost).alias("cost")
    steps = skew_aware_join(
        trip_visits(trip_points),
        edges.groupBy(*ENDPOINT_ID_COLUMNS).agg(min_cost),
        ENDPOINT_ID_COLUMNS,
        "left",
    )
    return steps.groupBy("trip_id").agg(
        F.count("*").alias("n_points"),
        F.min_by("to_id", "point_no").alias("first_id"),
        F.max_by("to_id", "point_no").alias("last_id"),
        F.count_if(F.isnotnull("from_id") & F.isnull("cost")).alias("n_gaps"),
        F.zeroifnull(F.sum("cost")).alias("path_cost"),
    )


def validate_trips(trips: DataFrame, path_summaries: DataFrame) -> DataFrame:
    """Return the ``status`` of each trip in either input: its first failed check, or ``valid``.

    Args:
        path_summaries: output of :func:`summarize_paths`; rows with only a ``trip_id`` represent
            empty paths.
    """
    dispatched = trips.withColumn("dispatched", F.lit(True))
    joined = dispatched.join(path_summaries, "trip_id", "full").fillna(
        0, ["n_points", "n_gaps"]
    )
    status = F.when(F.isnull("dispatched"), "unknown_trip").otherwise(_path_status())
    return joined.select("trip_id", "n_points", "n_gaps", status.alias("status"))


def with_actual_costs(trips: DataFrame, path_summaries: DataFrame) -> DataFrame:
    """Add ``scored``, true for valid trips, and ``actual_cost``, null for invalid ones."""
    is_valid = _path_status() == "valid"
    return trips.join(path_summaries, "trip_id", "left").select(
        *trips.columns,
        is_valid.alias("scored"),
        F.when(is_valid, F.col("path_cost")).alias("actual_cost"),
    )


def with_regret(trip_costs: DataFrame, best_costs: DataFrame) -> DataFrame:
    """Add ``best_cost`` and ``regret`` to scored trips, using the optimal ``cost`` of each pair."""
    cost_lookup = best_costs.select("source_id", "target_id", "cost")
    joined = trip_costs.join(cost_lookup, ["source_id", "target_id"], "left")
    with_best_cost = joined.withColumn(
        "best_cost", F.when(F.col("scored"), F.col("cost"))
    ).drop("cost")
    return with_best_cost.withColumn("regret", regret())


def regret() -> Column:
    """Return ``actual_cost - best_cost``, clamped at zero to guard against rounding errors."""
    excess_cost = F.col("actual_cost") - F.col("best_cost")
    return F.when(excess_cost.isNotNull(), floored(excess_cost))


def regret_curve(
    scored_trips: DataFrame, group_cols: Sequence[str] = ("policy",)
) -> DataFrame:
    """Sum ``regret`` per group and ``round_no``, with the cumulative total and mean per trip."""
    per_round = (
        scored_trips.dropna(subset=["round_no", "regret"])
        .groupBy(*group_cols, "round_no")
        .agg(F.count("*").alias("n_trips"), F.sum("regret").alias("regret"))
    )
    window = Window.partitionBy(*group_cols).orderBy("round_no")
    cumulative = F.sum("regret").over(window)
    return per_round.withColumns(
        {
            "cumulative_regret": cumulative,
            "mean_regret": cumulative / F.sum("n_trips").over(window),
        }
    )


def cost_uncertainty(trip_points: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Estimate each path's ``expected_cost`` and ``cost_sd``; null if any step has no belief.

    All k traversals of a segment share the same unknown cost, so its variance is scaled by k^2.
    """
    min_cost_belief = F.min(F.struct("mean", "segment_id", "variance")).alias("belief")
    link_beliefs = beliefs.groupBy(*ENDPOINT_ID_COLUMNS).agg(min_cost_belief)
    traversal_counts = (
        trip_steps(trip_points)
        .groupBy("trip_id", *ENDPOINT_ID_COLUMNS)
        .agg(F.count("*").alias("k"))
    )
    trip_totals = (
        skew_aware_join(traversal_counts, link_beliefs, ENDPOINT_ID_COLUMNS, "left")
        .groupBy("trip_id")
        .agg(
            F.expr("sum(k) AS n_steps"),
            F.expr("sum(if(belief IS NULL, k, 0)) AS n_unknown"),
            F.expr("sum(k * belief.mean) AS expected_cost"),
            F.expr("sqrt(sum(double(k) * k * belief.variance)) AS cost_sd"),
        )
    )
    has_all_beliefs = F.col("n_unknown") == 0
    estimate_cols = ("expected_cost", "cost_sd")
    return trip_totals.withColumns(
        {name: F.when(has_all_beliefs, F.col(name)) for name in estimate_cols}
    )


def exploration_stats(trips: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Count trips, distinct paths, distinct links and newly explored links per policy and round.

    Paths are identified by a 128-bit fingerprint, aggregated without collecting the path.
    """
    group_cols = ["policy", "round_no"]
    trip_rounds = normalize_trip_policies(trips).select("trip_id", *group_cols).dropna()
    visits = trip_visits(trip_points)
    path_hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "position", "to_id")) for salt in range(2)
    )
    path_stats = (
        visits.groupBy("trip_id")
        .agg(F.array(*path_hashes).alias("fingerprint"))
        .join(trip_rounds, "trip_id")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("fingerprint").alias("n_paths"),
        )
    )
    first_round = F.min("round_no").over(
        Window.partitionBy("policy", *ENDPOINT_ID_COLUMNS)
    )
    link_stats = (
        visits.filter("from_id IS NOT NULL")
        .join(trip_rounds, "trip_id")
        .select(*group_cols, *ENDPOINT_ID_COLUMNS)
        .distinct()
        .withColumn("is_new", F.col("round_no") == first_round)
        .groupBy(group_cols)
        .agg(F.count("*").alias("n_links"), F.count_if("is_new").alias("n_new_links"))
    )
    return path_stats.join(link_stats, group_cols, "left").fillna(0)


def layout_crossings(
    trip_points: DataFrame, junctions: DataFrame, partition_exprs: Mapping[str, Column]
) -> DataFrame:
    """Count trips and their total steps by layout and number of partition crossings.

    Args:
        partition_exprs: each layout's partition expression over a step's ``from_id``, ``to_id``
            and ``district``.
    """
    is_step = F.isnotnull("from_id")
    with_partitions = with_district(trip_visits(trip_points), junctions).withColumns(
        {name: F.when(is_step, expr) for name, expr in partition_exprs.items()}
    )
    with_previous = compute_chunked_windows(
        with_partitions,
        _TRIP,
        _ORDER,
        previous={f"last_{name}": F.col(name) for name in partition_exprs},
    )
    per_trip = with_previous.groupBy("trip_id").agg(
        F.count_if(is_step).alias("n_steps"),
        *(
            F.count_if(F.col(name) != F.col(f"last_{name}")).alias(name)
            for name in partition_exprs
        ),
    )
    return (
        per_trip.unpivot("n_steps", list(partition_exprs), "layout", "n_crossings")
        .groupBy("layout", "n_crossings")
        .agg(F.count("*").alias("n_trips"), F.sum("n_steps").alias("n_steps"))
    )


def _distinct_path_points(trip_points: DataFrame) -> DataFrame:
    valid_points = trip_points.filter("junction_id IS NOT NULL")
    return valid_points.select("trip_id", "point_no", "junction_id").distinct()


def _path_status() -> Column:
    return (
        F.when(F.isnull("first_id"), "no_points")
        .when(~F.col("first_id").eqNullSafe(F.col("source_id")), "wrong_start")
        .when(~F.col("last_id").eqNullSafe(F.col("target_id")), "wrong_end")
        .when(F.col("n_gaps") > 0, "broken")
        .otherwise("valid")
    )
