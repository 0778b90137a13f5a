"""Read road segments from CSV files, mapping columns by position or by each file's header.

The parsers take a DataFrame of ``line_id``, ``file_name`` and ``line``. A malformed field becomes
null without affecting the other fields, so every rejected record can be traced to its source line.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.functions.numeric import finite_or_null
from wattpath.functions.text import (
    split_csv_fields,
    field_decimal,
    field_integer,
    field_text,
    is_plain_numeric,
    is_blank,
)
from wattpath.skew import assign_range_chunks, skew_aware_join, compute_chunked_windows
from wattpath.sources.tables import ENDPOINT_ID_COLUMNS, SEGMENT_COLUMNS
from wattpath.workspace import stage

REQUIRED_COLUMNS = ("from_id", "to_id", "from_y", "from_x", "mean_consumption")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or folder, numbered from 1 in file name and line order.

    Line ids are independent of file sizes and of how Spark splits files into partitions.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_no"),
        F.col("value").alias("line"),
    )
    sizes_df = lines_df.groupBy(split_keys).agg(
        F.min("read_no").alias("first_no"), F.count("*").alias("size")
    )
    offsets_df = compute_chunked_windows(
        assign_range_chunks(sizes_df, [], split_keys),
        [],
        split_keys,
        sum_before={"before": F.col("size")},
    )
    return lines_df.join(stage(offsets_df), split_keys).selectExpr(
        "before + read_no - first_no + 1 AS line_id", "file_name", "line"
    )


def parse_positional(
    lines_df: DataFrame, passthrough_cols: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse each non-blank line as the ten segment columns in their standard order.

    Headers and unparseable lines produce rows of nulls. Also supports streaming DataFrames.
    """
    records_df = lines_df.filter(~is_blank("line"))
    return _cast_segment_columns(
        records_df,
        {name: F.lit(i) for i, name in enumerate(SEGMENT_COLUMNS)},
        passthrough_cols,
    )


def parse_file_headers(
    lines_df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the ``header``, column ``positions`` and ``missing_columns`` per ``file_name``.

    The first column is a row index and is ignored regardless of its name.
    """
    fields = split_csv_fields("header")
    column_names = F.transform(F.slice(fields, 2, F.size(fields)), field_text)
    positions = {
        name: F.nullif(F.array_position("names", name), F.lit(0))
        .cast("int")
        .alias(name)
        for name in SEGMENT_COLUMNS
    }
    return (
        lines_df.groupBy("file_name")
        .agg(F.min_by("line", "line_id").alias("header"))
        .withColumn("names", column_names)
        .select(
            "file_name",
            "header",
            F.struct(*positions.values()).alias("positions"),
            F.array_except(F.lit(list(required_cols)), "names").alias(
                "missing_columns"
            ),
        )
    )


def rejected_files(headers_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``missing_columns`` for files that lack a required column."""
    return headers_df.filter(F.size("missing_columns") > 0).select(
        "file_name", "missing_columns"
    )


def parse_by_header(
    lines_df: DataFrame,
    headers_df: DataFrame,
    passthrough_cols: Sequence[str] = ("line_id", "file_name"),
    with_rejected: bool = False,
) -> DataFrame:
    """Parse each accepted file by its header, skipping blank lines and repeated headers.

    Args:
        with_rejected: also parse rejected files, filling their missing columns with nulls.
    """
    accepted_df = (
        headers_df
        if with_rejected
        else headers_df.filter(F.size("missing_columns") == 0)
    )
    records_df = skew_aware_join(
        lines_df.filter(~is_blank("line")), accepted_df, "file_name"
    ).filter("line <> header")
    return _cast_segment_columns(
        records_df,
        {name: F.col("positions")[name] for name in SEGMENT_COLUMNS},
        passthrough_cols,
    )


def _cast_segment_columns(
    records_df: DataFrame,
    positions: Mapping[str, Column],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    fields = F.col("fields")
    plain_numeric = F.col("bare")
    parse_exprs = {
        name: (field_integer if name in ENDPOINT_ID_COLUMNS else field_decimal)(
            F.get(fields, position), plain_numeric
        )
        for name, position in positions.items()
    }
    output_cols = [
        name if name in ENDPOINT_ID_COLUMNS else finite_or_null(name).alias(name)
        for name in positions
    ]
    split_df = records_df.withColumns(
        {"fields": split_csv_fields("line"), "bare": is_plain_numeric("line")}
    )
    parsed_df = split_df.withColumns(parse_exprs)
    # The generator blocks predicate pushdown. Without it, the optimizer would rewrite each
    # downstream filter to split and parse the line again.
    return parsed_df.select(
        *passthrough_cols, F.inline(F.array(F.struct(*output_cols)))
    )
