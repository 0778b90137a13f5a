"""Read, clean, filter and profile the road network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.jobs import network as jobs
from wattpath.operators import components, graph, segments
from wattpath.operators.blocks import split_into_blocks
from wattpath.operators.regions import crop_to_regions, find_region
from wattpath.operators.routing import with_region_scenarios, region_pairs
from wattpath.skew import salted_join
from wattpath.sources import segment_csv
from wattpath.sources.tables import (
    COORDINATE_COLUMNS,
    ENDPOINT_ID_COLUMNS,
    read_table,
    read_tables,
)
from wattpath.sources.versioned import VersionedTable
from wattpath.workspace import generate_unique_path

_PRIOR = ("mean", "variance", "noise_variance")


def read_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse segment lines by position into ten typed columns; malformed fields become null."""
    return segment_csv.parse_positional(read_table(spark, data_dir, "segment_lines"))


def read_header_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported file using its own header and report files missing a required column."""
    lines = read_table(spark, data_dir, "export_lines")
    headers = jobs.validate_headers(
        lines, generate_unique_path(spark, "rejected-files")
    )
    return segment_csv.parse_by_header(lines, headers)


def load_typed_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the distinct, complete segment lines of the metro area as edges with priors."""
    lines, regions = read_tables(spark, data_dir, "segment_lines", "map_regions")
    bbox = find_region(regions, "metro").box
    network = jobs.load_positional_network(
        lines, bbox, generate_unique_path(spark, "network")
    )
    return network.edges.select(
        *ENDPOINT_ID_COLUMNS, *COORDINATE_COLUMNS, "length", *_PRIOR
    )


def load_header_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the centre's valid exported lines as edges with priors; quarantine rejected lines."""
    lines, regions = read_tables(spark, data_dir, "export_lines", "map_regions")
    bbox = find_region(regions, "centre").box
    network = jobs.load_header_network(
        lines, bbox, generate_unique_path(spark, "network")
    )
    return network.edges.select("line_id", *ENDPOINT_ID_COLUMNS, *_PRIOR)


def learn_survey_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match exported lines to known segment ids and estimate their costs from the observations."""
    tables = read_tables(
        spark, data_dir, "export_lines", "road_segments", "observations"
    )
    return jobs.learn_survey_costs(*tables, generate_unique_path(spark, "survey"))


def merge_network_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the network, upsert the delivered segment lines into it, and read it back."""
    roads, lines = read_tables(spark, data_dir, "road_segments", "segment_lines")
    network = VersionedTable(spark, generate_unique_path(spark, "network"))
    network.replace(roads)
    jobs.merge_network_delivery(network, lines)
    return network.read()


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop segments with a null or NaN in any column."""
    return segments.drop_incomplete(read_table(spark, data_dir, "road_segments"))


def segment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per column that would drop segments or break a search."""
    return segments.quality_report(read_table(spark, data_dir, "road_segments"))


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's segments, flagging those that end outside its bounding box."""
    cropped = crop_to_regions(
        *read_tables(spark, data_dir, "road_segments", "map_regions")
    )
    return cropped.select(
        "region_name", "segment_id", *ENDPOINT_ID_COLUMNS, "leaves_box"
    )


def to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed edge list, with a readable key that distinguishes parallel edges."""
    return segments.to_edges(read_table(spark, data_dir, "road_segments"))


def distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete segments and deduplicate the rest."""
    roads = segments.deduplicate_segments(drop_incomplete(spark, data_dir))
    return roads.select("segment_id", *segments.DEDUP_KEYS, "n_rows")


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with its in- and out-degree, to identify dead ends and interchanges."""
    return graph.graph_vertices(_edges(spark, data_dir))


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges, vertices and distinct endpoint pairs per region, to size a run."""
    regions = read_table(spark, data_dir, "map_regions")
    sizes = graph.graph_size(
        crop_to_regions(_edges(spark, data_dir), regions), ["region_name"]
    )
    return regions.select("region_name").join(sizes, "region_name", "left").fillna(0)


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each edge with the elevation, district and label of both of its junctions."""
    edges = _edges(spark, data_dir).select("segment_id", *ENDPOINT_ID_COLUMNS)
    junctions = read_table(spark, data_dir, "junctions")
    return graph.edge_triplets(edges, junctions, ["elevation", "district", "label"])


def region_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's connected components and flag those containing its source or target."""
    regions = read_table(spark, data_dir, "map_regions")
    network = with_region_scenarios(
        split_into_blocks(_edges(spark, data_dir), keep=COORDINATE_COLUMNS), regions
    )
    labels = components.connected_components(network)
    vertices = labels.join(
        graph.graph_vertices(network.edges, ["scenario"]), ["scenario", "id"]
    )
    return (
        salted_join(vertices, region_pairs(regions), ["scenario"], ["id"])
        .groupBy(F.col("scenario").alias("region_name"), "label")
        .agg(
            F.min("id").alias("component_id"),
            F.count("*").alias("n_vertices"),
            F.sum("out_degree").alias("n_edges"),
            F.bool_or(F.col("id") == F.col("source_id")).alias("has_source"),
            F.bool_or(F.col("id") == F.col("target_id")).alias("has_target"),
        )
        .drop("label")
    )


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, to detect one-way roads with no return route."""
    return components.strongly_connected_components(
        split_into_blocks(_edges(spark, data_dir), keep=[])
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.linked(read_table(spark, data_dir, "road_segments"))
