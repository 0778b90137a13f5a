"""Unique row keys for tables with null or duplicate ids and arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.workspace import measured, stage


def add_row_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Return two struct columns: a unique ``key`` and the original ``row``.

    The key contains the ``id`` and a ``copy`` number, and is stable across scans of the result.
    Rows with a unique id get copy 0 and are not staged. Only rows with duplicate ids are numbered
    and staged. They are not grouped by id, so arbitrarily skewed ids are safe.
    """
    packed = df.select(df[id_col].alias("id"), F.struct("*").alias("row"))
    duplicate_ids = (
        packed.groupBy(F.col("id").alias("shared_id")).count().filter("count > 1")
    )
    duplicate_ids, metrics = measured(stage, duplicate_ids, F.count("*").alias("n_ids"))

    numbered = packed.withColumn("copy", F.lit(0).cast("long"))
    if metrics["n_ids"]:
        joined = numbered.join(
            duplicate_ids, F.col("id").eqNullSafe(F.col("shared_id")), "left"
        )
        duplicates = joined.filter("count > 1").withColumn(
            "copy", F.monotonically_increasing_id()
        )
        numbered = joined.filter("count IS NULL").unionByName(stage(duplicates))
    return numbered.select(F.struct("id", "copy").alias("key"), "row")


def unpacked(table: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_cols``, replacing columns of the same name."""
    row = F.col("row")
    for name, value in extra_cols.items():
        row = row.withField(name, value)
    return table.select(row.alias("row")).select("row.*")


def drop_rows_by_key(table: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the original rows of an :func:`add_row_keys` result, excluding ``keys_to_drop``."""
    # Avoid an anti join, which the Spark 4.1 optimizer can fail to push through a union.
    drop_flags = stage(keys_to_drop.select("key", F.lit(True).alias("dropped")))
    return unpacked(table.join(drop_flags, "key", "left").filter("dropped IS NULL"))
