"""Clean, filter, key and merge tables of directed road segments."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.functions.geo import Box
from wattpath.functions.numeric import any_of, is_finite, is_missing, is_present
from wattpath.skew import assign_range_chunks, skew_aware_join, compute_chunked_windows
from wattpath.sources.tables import (
    COORDINATE_COLUMNS,
    ENDPOINT_ID_COLUMNS,
    MEASURE_COLUMNS,
    SEGMENT_COLUMNS,
)
from wattpath.workspace import stage

# Rows that match on these columns are duplicates, regardless of their speed and time.
DEDUP_KEYS = (*ENDPOINT_ID_COLUMNS, "length", "mean_consumption", *COORDINATE_COLUMNS)


def drop_incomplete(segments: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Infinite values do not count as missing."""
    return segments.dropna()


def linked(segments: DataFrame) -> DataFrame:
    """Keep segments that have both endpoint ids and therefore form graph edges."""
    return segments.filter(is_present(*ENDPOINT_ID_COLUMNS))


def costed(segments: DataFrame, cost_col: str = "mean_consumption") -> DataFrame:
    """Keep routable edges: those with a finite cost, which may be negative."""
    return linked(segments).filter(is_finite(cost_col))


def filter_bbox(segments: DataFrame, bbox: Box) -> DataFrame:
    """Keep segments that start strictly inside the bounding box. They may end outside it."""
    return segments.filter(bbox.contains("from_x", "from_y"))


def deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate on ``DEDUP_KEYS``, keeping the minimum ``segment_id`` and counting ``n_rows``."""
    return segments.groupBy(*DEDUP_KEYS).agg(
        F.min("segment_id").alias("segment_id"), F.count("*").alias("n_rows")
    )


def clean_edges(segments: DataFrame) -> DataFrame:
    """Deduplicate edges with all-finite measures, and stage them for reuse in layout fitting."""
    finite_edges = linked(segments).filter(is_finite(*MEASURE_COLUMNS))
    return stage(deduplicate_segments(finite_edges).drop("n_rows"))


def with_edge_ids(edges: DataFrame, order: str = "segment_id") -> DataFrame:
    """Add ``n_parallel`` and an ``edge_id`` of the form ``<from_id>-<to_id>-<n>``.

    ``n`` numbers parallel edges from 1, sorted by the unique column ``order``.
    """
    numbered = compute_chunked_windows(
        assign_range_chunks(edges, ENDPOINT_ID_COLUMNS, [order]),
        ENDPOINT_ID_COLUMNS,
        [order],
        sum_before={"n_before": F.lit(1)},
        sum_overall={"n_parallel": F.lit(1)},
    )
    edge_id = F.concat_ws("-", *ENDPOINT_ID_COLUMNS, F.col("n_before") + 1).alias(
        "edge_id"
    )
    return numbered.select(*edges.columns, edge_id, "n_parallel")


def to_edges(segments: DataFrame, cost_col: str = "mean_consumption") -> DataFrame:
    """Build the list of routable edges, each with its ``edge_id`` and ``cost``."""
    edges = costed(segments, cost_col).select(
        "segment_id", *ENDPOINT_ID_COLUMNS, F.col(cost_col).alias("cost")
    )
    return with_edge_ids(edges).select(
        "segment_id", "edge_id", *ENDPOINT_ID_COLUMNS, "cost", "n_parallel"
    )


def with_segment_ids(
    records: DataFrame, known_segments: DataFrame | None = None
) -> DataFrame:
    """Add a ``segment_id`` and an ``is_known`` flag to CSV records that have both endpoint ids.

    An endpoint pair's k-th record by ``line_id`` takes that pair's k-th smallest id in
    ``known_segments``, so logs keyed by those ids still match. Any other record gets a new id,
    ``xxhash64(edge_id)``, which is independent of file splits and of other roads.
    """
    numbered = with_edge_ids(linked(records), order="line_id")
    new_id = F.xxhash64("edge_id")
    if known_segments is None:
        numbered = numbered.withColumn("known_id", F.lit(None).cast("long"))
    else:
        id_lookup = with_edge_ids(
            linked(known_segments).select("segment_id", *ENDPOINT_ID_COLUMNS)
        )
        id_lookup = id_lookup.selectExpr("edge_id", "segment_id AS known_id")
        numbered = numbered.join(id_lookup, "edge_id", "left")
    return numbered.select(
        F.coalesce("known_id", new_id).alias("segment_id"),
        F.isnotnull("known_id").alias("is_known"),
        *records.columns,
    )


def overlay_survey(network: DataFrame, survey: DataFrame) -> DataFrame:
    """Replace all segments of each surveyed endpoint pair with its latest record by ``line_id``.

    The record takes their minimum ``segment_id``. New pairs (``is_new``) use ``-line_id`` instead.
    """
    latest_records = survey.groupBy(*ENDPOINT_ID_COLUMNS).agg(
        F.max(F.struct("line_id", *MEASURE_COLUMNS)).alias("last")
    )
    known_ids = network.groupBy(*ENDPOINT_ID_COLUMNS).agg(
        F.min("segment_id").alias("known_id")
    )
    surveyed = latest_records.join(
        known_ids, list(ENDPOINT_ID_COLUMNS), "left"
    ).selectExpr(
        "nvl(known_id, -last.line_id) AS segment_id",
        "isnull(known_id) AS is_new",
        "*",
        "last.*",
    )
    unchanged = skew_aware_join(
        network, latest_records, ENDPOINT_ID_COLUMNS, "left_anti"
    ).withColumn("is_new", F.lit(False))
    columns = ["segment_id", *SEGMENT_COLUMNS, "is_new"]
    return surveyed.select(columns).union(unchanged.select(columns))


def with_true_costs(
    edges: DataFrame, true_costs: DataFrame, assumed_col: str = "mean_consumption"
) -> DataFrame:
    """Add ``true_cost``: the finite measured cost if there is one, else the assumed cost."""
    measured_costs = true_costs.filter(is_finite("true_cost")).select(
        "segment_id", "true_cost"
    )
    joined = edges.join(measured_costs, "segment_id", "left")
    return joined.withColumn("true_cost", F.coalesce("true_cost", assumed_col))


def quality_report(
    segments: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Count each column's null, NaN, infinite, negative and zero values in a single pass.

    ``n_only_fault`` counts the rows in which this is the only column with a missing value.
    """
    value = F.col("value")
    conditions = {
        "n_null": value.isNull(),
        "n_nan": F.isnan(value),
        "n_infinite": F.abs(value) == math.inf,
        "n_negative": (value < 0) & (value > -math.inf),
        "n_zero": value == 0,
        "n_only_fault": is_missing(value) & (F.col("n_faults") == 1),
    }
    unpivoted = segments.select(
        sum(is_missing(name).cast("int") for name in columns).alias("n_faults"),
        F.posexplode(F.array(*columns).cast("array<double>")).alias("pos", "value"),
    )
    counts = (
        unpivoted.filter(any_of(conditions.values()))
        .groupBy("pos")
        .agg(
            *(
                F.count(F.when(condition, True)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    column_names = segments.sparkSession.tvf.posexplode(F.lit(list(columns))).toDF(
        "pos", "column_name"
    )
    return column_names.join(counts, "pos", "left").fillna(0).drop("pos")


def upsert_segments(network: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert segments by endpoint ids, using each pair's latest update by ``line_id``.

    ``change`` marks each row as ``updated`` (including all parallel segments), ``inserted``
    (with a null ``segment_id``) or ``kept``.
    """
    latest_measures = F.max_by(F.struct(*MEASURE_COLUMNS), "line_id").alias("delivered")
    latest_updates = updates.groupBy(*ENDPOINT_ID_COLUMNS).agg(latest_measures)
    new_measures = F.col("delivered")
    existing = skew_aware_join(
        network, latest_updates, ENDPOINT_ID_COLUMNS, "left"
    ).select(
        "segment_id",
        *ENDPOINT_ID_COLUMNS,
        F.coalesce(new_measures, F.struct(*MEASURE_COLUMNS)).alias("delivered"),
        F.when(new_measures.isNull(), "kept").otherwise("updated").alias("change"),
    )
    inserts = latest_updates.join(
        network.select(*ENDPOINT_ID_COLUMNS).distinct(),
        list(ENDPOINT_ID_COLUMNS),
        "left_anti",
    )
    merged = existing.unionByName(
        inserts.withColumn("change", F.lit("inserted")), allowMissingColumns=True
    )
    return merged.select("segment_id", *ENDPOINT_ID_COLUMNS, "delivered.*", "change")
