"""Parquet or CSV storage for route records, partitioned by policy and round."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.sources.versioned import VersionedTable

PATH_SEPARATOR = " "


class RouteStore:
    """A store for records with a ``policy``, a ``round_no`` and a ``path`` of junction ids.

    Both formats round-trip losslessly. In CSV, ``path`` is serialized as a string of
    space-separated ids.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._as_text = file_format == "csv"
        self._table = VersionedTable(
            spark,
            path,
            keys=["round_no"],
            partition_by=["policy", "round_no"],
            file_format=file_format,
            compact_after=None,
        )

    def write(self, routes_df: DataFrame) -> None:
        """Overwrite each ``round_no`` in ``routes_df`` across all policies; keep other rounds."""
        # Policies become partition folder names, and some file systems reject certain characters.
        encoded_df = routes_df.withColumn("policy", F.url_encode("policy"))
        if self._as_text:
            junction_ids = F.col("path").cast("array<string>")
            encoded_df = encoded_df.withColumn(
                "path", F.array_join(junction_ids, PATH_SEPARATOR)
            )
        self._table.add(encoded_df)

    def read(self) -> DataFrame:
        """Return all current records with their original schema."""
        routes_df = self._table.read().withColumn("policy", F.url_decode("policy"))
        if self._as_text:
            junction_ids = F.split("path", PATH_SEPARATOR)
            routes_df = routes_df.withColumn("path", junction_ids.cast("array<long>"))
        return routes_df
