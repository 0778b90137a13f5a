"""Load CSV deliveries into edge tables and apply updates to a stored network.

The jobs take a DataFrame of raw lines; use :func:`wattpath.sources.segment_csv.read_lines` to
read one from a folder.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.functions.geo import Box
from wattpath.functions.numeric import is_finite, is_present
from wattpath.operators.beliefs import (
    BELIEF_COLUMNS,
    DEFAULT_RELATIVE_STDDEV,
    init_beliefs,
    update_beliefs,
)
from wattpath.operators.graph import graph_size
from wattpath.operators.observations import observation_totals
from wattpath.operators.segments import (
    deduplicate_segments,
    filter_bbox,
    upsert_segments,
    overlay_survey,
    with_segment_ids,
)
from wattpath.sources import segment_csv
from wattpath.sources.segment_csv import REQUIRED_COLUMNS
from wattpath.sources.tables import (
    ENDPOINT_ID_COLUMNS,
    MEASURE_COLUMNS,
    SEGMENT_COLUMNS,
)
from wattpath.sources.versioned import VersionedTable
from wattpath.workspace import measured, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedNetwork:
    """The edges and their prior beliefs, read back from storage, together with load metrics.

    ``all_ids`` holds the ``segment_id`` of every record, before cleaning and bounding box filtering.
    """

    edges: DataFrame
    all_ids: DataFrame
    n_edges: int
    n_vertices: int
    n_rejected_lines: int


class UnmatchedIdsError(ValueError):
    """Raised when no ``segment_id`` in a table matches a segment in the network."""


def load_positional_network(
    lines: DataFrame,
    box: Box,
    folder: str,
    spread: float = DEFAULT_RELATIVE_STDDEV,
    known: DataFrame | None = None,
) -> LoadedNetwork:
    """Clean, filter to ``box`` and deduplicate positional CSV lines; overwrite ``<folder>/edges``.

    Args:
        known: existing segments whose ids are reused; see :func:`assign_segment_ids`.
    """
    is_complete = is_present(*SEGMENT_COLUMNS)
    parsed, counts = measured(
        stage,
        segment_csv.parse_positional(lines),
        F.count_if(~is_complete).alias("n_rejected"),
    )
    records = assign_segment_ids(parsed, known, folder)
    segments = deduplicate_segments(filter_bbox(records, box).filter(is_complete)).drop(
        "n_rows"
    )
    return _store_edges(
        init_beliefs(segments, spread), records, folder, counts["n_rejected"]
    )


def load_header_network(
    lines: DataFrame,
    box: Box,
    folder: str,
    spread: float = DEFAULT_RELATIVE_STDDEV,
    known: DataFrame | None = None,
) -> LoadedNetwork:
    """Validate CSV files with headers, filter to ``box`` and overwrite ``<folder>/edges``.

    Invalid input is written to ``<folder>/rejected_files`` and ``<folder>/rejected_lines`` with
    a rejection reason. Duplicate records are kept as parallel edges.

    Args:
        known: existing segments whose ids are reused; see :func:`assign_segment_ids`.
    """
    parsed, n_rejected = _parse_and_validate_records(lines, REQUIRED_COLUMNS, folder)
    records = assign_segment_ids(parsed, known, folder)
    segments = filter_bbox(records, box).select(
        "segment_id", "line_id", *SEGMENT_COLUMNS
    )
    return _store_edges(init_beliefs(segments, spread), records, folder, n_rejected)


def load_survey(
    lines: DataFrame,
    network: DataFrame,
    box: Box,
    folder: str,
    spread: float = DEFAULT_RELATIVE_STDDEV,
) -> LoadedNetwork:
    """Merge a survey's positional CSV lines into a network and overwrite ``<folder>/edges``.

    Surveyed segments keep their ids, so the existing observation log stays valid. Segments,
    surveyed or not, are stored if all their measures are finite and they start inside ``box``.
    """
    is_complete = is_present(*SEGMENT_COLUMNS)
    parsed, counts = measured(
        stage,
        segment_csv.parse_positional(lines),
        F.count_if(~is_complete).alias("n_rejected"),
    )
    merged, pair_counts = measured(
        stage,
        overlay_survey(network, parsed.filter(is_complete)),
        F.count_if("is_new").alias("n_new"),
    )
    log.info("the survey has %d new pairs of junctions", pair_counts["n_new"])
    segments = filter_bbox(merged, box).filter(is_finite(*MEASURE_COLUMNS))
    return _store_edges(
        init_beliefs(segments, spread), merged, folder, counts["n_rejected"]
    )


def learn_survey_costs(
    lines: DataFrame,
    known: DataFrame,
    observations: DataFrame,
    folder: str,
    spread: float = DEFAULT_RELATIVE_STDDEV,
) -> DataFrame:
    """Update costs from CSV files with headers using all observations; overwrite ``<folder>/beliefs``.

    Only endpoint ids and a cost are required. Records that match no ``known`` segment get a null
    ``segment_id`` and keep their prior. Rejected input is stored as in :func:`load_header_network`.
    """
    parsed, n_rejected = _parse_and_validate_records(
        lines, (*ENDPOINT_ID_COLUMNS, "mean_consumption"), folder
    )
    priors = init_beliefs(assign_segment_ids(parsed, known, folder), spread).withColumn(
        "segment_id", F.when(F.col("is_known"), F.col("segment_id"))
    )
    totals = stage(observation_totals(observations, "segment_id"))
    # Unmatched records bypass the join to avoid skew on their shared null key.
    beliefs = update_beliefs(priors.filter("is_known"), totals).union(
        priors.filter("NOT is_known")
    )
    table = VersionedTable(lines.sparkSession, f"{folder}/beliefs")
    table.replace(beliefs.select("line_id", *BELIEF_COLUMNS))
    unmatched_totals = totals.join(
        table.read().dropna(subset="segment_id"), "segment_id", "left_anti"
    )
    (n_unmatched,) = unmatched_totals.agg(F.zeroifnull(F.sum("n"))).first()
    log.info(
        "%d lines rejected; %d observations have no record", n_rejected, n_unmatched
    )
    return table.read()


def assign_segment_ids(
    records: DataFrame, known: DataFrame | None, folder: str
) -> DataFrame:
    """Assign ids to records, before any cleaning, by matching ``known`` segments on endpoints.

    Unmatched records get new ids and are listed in ``<folder>/unmatched_lines``. If ``known`` is
    ``None``, all ids are new.
    """
    if known is None:
        return with_segment_ids(records)
    is_unmatched = ~F.col("is_known")
    records, counts = measured(
        stage,
        with_segment_ids(records, known),
        F.count_if(is_unmatched).alias("n_unmatched"),
    )
    report = VersionedTable(records.sparkSession, f"{folder}/unmatched_lines")
    report.replace(
        records.filter(is_unmatched).select(
            "line_id", "segment_id", *ENDPOINT_ID_COLUMNS
        )
    )
    if counts["n_unmatched"]:
        log.warning(
            "%d lines match no known segment, see %s",
            counts["n_unmatched"],
            report.path,
        )
    return records


def require_matching_ids(df: DataFrame, table_name: str, segments: DataFrame) -> None:
    """Raise if ``df`` has rows but none match ``segments``, as a run would silently learn nothing."""
    if not df.isEmpty() and df.join(segments, "segment_id", "left_semi").isEmpty():
        raise UnmatchedIdsError(
            f"no segment_id of the {table_name} occurs in the network"
        )


def validate_headers(
    lines: DataFrame,
    report_path: str,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Each file's header. Files that lack required columns are listed in a table of their own."""
    headers, counts = measured(
        stage,
        segment_csv.parse_file_headers(lines, required_columns),
        F.count_if(F.size("missing_columns") > 0).alias("n_rejected"),
    )
    reason = F.concat(F.lit("missing: "), F.array_join("missing_columns", ", "))
    rejected = segment_csv.rejected_files(headers).withColumn("reason", reason)
    VersionedTable(lines.sparkSession, report_path).replace(rejected)
    if counts["n_rejected"]:
        log.warning(
            "%d files lack required columns, see %s", counts["n_rejected"], report_path
        )
    return headers


def merge_network_delivery(network: VersionedTable, lines: DataFrame) -> int:
    """Upsert positional CSV lines into a stored network and return the number of rejected lines.

    The merge is idempotent: reapplying a delivery leaves the segments unchanged.
    """
    is_complete = is_present(*SEGMENT_COLUMNS)
    parsed, counts = measured(
        stage,
        segment_csv.parse_positional(lines),
        F.count_if(~is_complete).alias("n_rejected"),
    )
    network.replace(upsert_segments(network.read(), parsed.filter(is_complete)))
    log.info(
        "merged a delivery into %s; %d lines rejected",
        network.path,
        counts["n_rejected"],
    )
    return counts["n_rejected"]


def write_partitioned_edges(edges: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, partitioned by ``part_id``, and read it back.

    This enables partition pruning for filters on ``part_id``.
    """
    table = VersionedTable(edges.sparkSession, path, partition_by=["part_id"])
    table.replace(edges)
    return table.read()


def _parse_and_validate_records(
    lines: DataFrame, required_columns: Sequence[str], folder: str
) -> tuple[DataFrame, int]:
    """Parse files with headers; return all records and the incomplete line count of accepted files.

    Incomplete records are kept because they affect record numbering within an endpoint pair.
    """
    headers = validate_headers(lines, f"{folder}/rejected_files", required_columns)
    passthrough_columns = [*lines.columns, "missing_columns"]
    records = segment_csv.parse_by_header(
        lines, headers, passthrough_columns, with_rejected=True
    )
    is_rejected = ~is_present(*required_columns) & (F.size("missing_columns") == 0)
    parsed, counts = measured(
        stage,
        records.withColumn("line", F.when(is_rejected, F.col("line"))),
        F.count_if(is_rejected).alias("n_rejected"),
    )
    invalid_columns = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in required_columns)
    )
    reason = F.concat(F.lit("unreadable: "), invalid_columns).alias("reason")
    quarantine = VersionedTable(lines.sparkSession, f"{folder}/rejected_lines")
    quarantine.replace(parsed.filter(is_rejected).select(*lines.columns, reason))
    return parsed.select("line_id", *SEGMENT_COLUMNS), counts["n_rejected"]


def _store_edges(
    edges: DataFrame, records: DataFrame, folder: str, n_rejected: int
) -> LoadedNetwork:
    table = VersionedTable(edges.sparkSession, f"{folder}/edges")
    table.replace(edges)
    stored_edges = table.read()
    n_edges, n_vertices, _ = graph_size(stored_edges).first()
    log.info(
        "loaded %d edges and %d vertices; %d lines rejected",
        n_edges,
        n_vertices,
        n_rejected,
    )
    return LoadedNetwork(
        stored_edges, records.select("segment_id"), n_edges, n_vertices, n_rejected
    )
