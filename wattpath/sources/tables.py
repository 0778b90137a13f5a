"""Input table schemas and readers. Costs are energy in Wh; x is longitude and y is latitude."""

from pyspark.sql import DataFrame, SparkSession

ENDPOINT_ID_COLUMNS = ("from_id", "to_id")
COORDINATE_COLUMNS = ("from_y", "from_x", "to_y", "to_x")
MEASURE_COLUMNS = (
    *COORDINATE_COLUMNS,
    "length",
    "speed",
    "mean_consumption",
    "mean_time",
)
SEGMENT_COLUMNS = (*ENDPOINT_ID_COLUMNS, *MEASURE_COLUMNS)

_LINES_SCHEMA = "line_id long, file_name string, line string"

SCHEMAS = {
    "road_segments": "segment_id long, from_id long, to_id long, "
    + ", ".join(f"{name} double" for name in MEASURE_COLUMNS),
    "segment_lines": _LINES_SCHEMA,
    "export_lines": _LINES_SCHEMA,
    "junctions": (
        "junction_id long, y double, x double, elevation double, district int, label string"
    ),
    "true_costs": "segment_id long, true_cost double",
    "stored_beliefs": (
        "segment_id long, from_id long, to_id long, "
        "mean double, variance double, noise_variance double, n_obs long"
    ),
    "observations": (
        "obs_id long, segment_id long, trip_id long, round_no int, observed_cost double, "
        "ts timestamp_ntz, received_at timestamp_ntz"
    ),
    "trips": (
        "trip_id long, policy string, round_no int, source_id long, target_id long, "
        "started_at timestamp_ntz"
    ),
    "trip_points": "trip_id long, point_no int, junction_id long",
    "route_requests": "request_id long, source_id long, target_id long, requested_at timestamp_ntz",
    "map_regions": (
        "region_name string, min_x double, max_x double, min_y double, max_y double, "
        "source_id long, target_id long"
    ),
    "depots": "junction_id long, depot_name string, energy_budget double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir`` and return them in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
