"""Helpers to read test tables without Spark and to compare rows."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from wattpath.sources.tables import SCHEMAS

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<long>": pa.list_(pa.int64()),
}


class Dataset:
    """A directory of the standard Parquet tables, each exposed as a DuckDB view."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._duck = duckdb.connect()
        for name in SCHEMAS:
            table_path = folder / f"{name}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self._duck.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")

    def table(self, sql: str) -> pa.Table:
        return self._duck.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[Row]:
        return as_rows(self.table(sql))

    def region(self, name: str) -> Row:
        return self.rows(f"FROM map_regions WHERE region_name = '{name}'")[0]

    def segments_in(self, region: str, condition: str = "true") -> list[Row]:
        return self.rows(f"""
            SELECT s.* FROM (FROM road_segments WHERE {condition}) s, map_regions
            WHERE region_name = '{region}'
              AND from_x > min_x AND from_x < max_x AND from_y > min_y AND from_y < max_y
            ORDER BY segment_id""")


@dataclass(frozen=True)
class PlanResult:
    """A query's result table and its Spark physical plan."""

    table: pa.Table
    physical_plan: str

    @property
    def rows(self) -> list[Row]:
        return as_rows(self.table)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    column_defs = map(str.split, schema.split(","))
    fields = pa.schema(
        (name, ARROW_TYPES[type_name]) for name, type_name in column_defs
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def as_rows(table: pa.Table) -> list[Row]:
    return [Row(**values) for values in table.to_pylist()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: Iterable | DataFrame, expected: Iterable | DataFrame
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 6) + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
