"""Versioned output tables with atomic commits and idempotent tagged writes.

Each commit is a regular Spark write to a new subfolder, followed by an empty marker file.
Readers see only committed folders, so a job that fails mid-write leaves the table unchanged.

Fully superseded folders are then archived in the table's ``_retired`` folder, which Spark's
built-in readers ignore. A table can therefore be read without this module after a full replace,
or if its keys are partition columns. Files are never overwritten or deleted: the table's owner is
responsible for cleaning up ``_retired``. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattpath import files
from wattpath.functions.numeric import all_of
from wattpath.workspace import cluster_for_write

_COMMIT_COLUMN = "table_commit"
_FULL, _CHANGES = "full", "changes"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class _CommitMarker(NamedTuple):
    commit: str
    kind: str
    tag: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``. Reads need only the path; other attributes configure writes.

    A write may include a ``tag``, such as a micro-batch id, as an idempotency key. Writing an
    already committed tag is a no-op, which makes retries safe.

    Attributes:
        keys: upsert keys. :meth:`add` replaces all existing rows that match, or appends if empty.
        partition_by: partition columns for each commit.
        file_format: ``parquet`` or ``csv``.
        compact_after: number of incremental commits after which a keyed table is compacted to
            keep reads fast. ``None`` disables compaction.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    compact_after: int | None = 16

    def tags(self) -> list[str]:
        """Return the tag of every commit, oldest first; untagged commits have an empty string."""
        return [marker.tag for marker in self._markers()]

    def replace(self, df: DataFrame, tag: str = "") -> bool:
        """Replace the table's contents with ``df``. Return whether the write was committed."""
        committed = self._write(df, _FULL, tag)
        live_dirs = {f"{_COMMIT_COLUMN}={marker.commit}" for marker in self._live()}
        commit_dirs = {
            f"{_COMMIT_COLUMN}={marker.commit}" for marker in self._markers()
        }
        self._retire(
            (commit_dirs - live_dirs).intersection(
                files.list_names(self.spark, self.path)
            )
        )
        return committed

    def add(self, df: DataFrame, tag: str = "") -> bool:
        """Append ``df``, or upsert it by key. Return whether the write was committed."""
        if self.keys and self.compact_after and len(self._live()) > self.compact_after:
            self._write(self.read(), _FULL, tag="")
        committed = self._write(df, _CHANGES, tag)
        if self.keys and set(self.keys) <= set(self.partition_by):
            *older_partitions, latest_partitions = map(self._partitions, self._live())
            updated_keys = set(latest_partitions.values())
            self._retire(
                folder
                for partitions in older_partitions
                for folder, key in partitions.items()
                if key in updated_keys
            )
        return committed

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest version, or the version tagged ``as_of`` if it has not been retired."""
        live_markers = self._live(as_of)
        if not live_markers:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        commit_dirs = [self._folder(marker.commit) for marker in live_markers]
        metadata = json.loads(
            files.read_text(self.spark, f"{commit_dirs[-1]}/_table.json")
        )
        schema = StructType.fromJson(metadata["schema"])
        file_format = metadata["format"]
        read_schema = StructType([*schema]).add(_COMMIT_COLUMN, "string")
        df = self.spark.read.load(
            commit_dirs,
            file_format,
            read_schema,
            basePath=self.path,
            **_FORMAT_OPTIONS[file_format],
        )
        if metadata["keys"] and len(live_markers) > 1:
            df = _get_latest_records(df, metadata["keys"], live_markers[0].commit)
        return df.select(schema.names)

    def _write(self, df: DataFrame, kind: str, tag: str) -> bool:
        if "/" in tag or ":" in tag:
            raise ValueError(f"a tag must be usable in a file name: {tag!r}")
        committed_tags = self.tags()
        if tag and tag in committed_tags:
            return False
        commit_id = f"v{len(committed_tags):09d}-{uuid.uuid4().hex}"
        commit_dir = self._folder(commit_id)
        writer = cluster_for_write(df, self.partition_by).write.partitionBy(
            *self.partition_by
        )
        writer.save(commit_dir, self.file_format, **_FORMAT_OPTIONS[self.file_format])
        metadata = {
            "schema": df.schema.jsonValue(),
            "keys": self.keys,
            "format": self.file_format,
        }
        files.write_text(self.spark, f"{commit_dir}/_table.json", json.dumps(metadata))
        files.write_text(
            self.spark, f"{self.path}/_commits/{commit_id}.{kind}.{tag}", ""
        )
        return True

    def _partitions(self, marker: _CommitMarker) -> dict[str, tuple[str, ...]]:
        """Map each leaf partition folder of a commit to the path components of its key columns."""
        partitions = {f"{_COMMIT_COLUMN}={marker.commit}": ()}
        for column in self.partition_by:
            partitions = {
                f"{folder}/{name}": (*key, name) if column in self.keys else key
                for folder, key in partitions.items()
                for name in files.list_names(self.spark, f"{self.path}/{folder}")
                if name.startswith(f"{column}=")
            }
        return partitions

    def _retire(self, folders: Iterable[str]) -> None:
        for folder in folders:
            retired_path = f"{self.path}/_retired/{uuid.uuid4().hex}/{folder}"
            files.move(self.spark, f"{self.path}/{folder}", retired_path)

    def _markers(self) -> list[_CommitMarker]:
        file_names = files.list_names(self.spark, f"{self.path}/_commits")
        return [_CommitMarker(*name.split(".", 2)) for name in file_names]

    def _live(self, as_of: str | None = None) -> list[_CommitMarker]:
        """Return the markers of the latest full snapshot and all later incremental commits."""
        markers = self._markers()
        if as_of is not None:
            markers = markers[: [marker.tag for marker in markers].index(as_of) + 1]
        snapshot_indices = [
            index for index, marker in enumerate(markers) if marker.kind == _FULL
        ]
        return markers[max(snapshot_indices, default=0) :]

    def _folder(self, commit_id: str) -> str:
        return f"{self.path}/{_COMMIT_COLUMN}={commit_id}"


def _get_latest_records(
    df: DataFrame, keys: Sequence[str], base_commit_id: str
) -> DataFrame:
    """Return the rows from each key's latest commit, without aggregating the large base commit."""
    latest_commits_df = (
        df.filter(F.col(_COMMIT_COLUMN) > base_commit_id)
        .groupBy(*(F.col(key).alias(f"changed_{key}") for key in keys))
        .agg(F.max(_COMMIT_COLUMN).alias("last_commit"))
    )
    keys_match = all_of(F.col(key).eqNullSafe(F.col(f"changed_{key}")) for key in keys)
    return df.join(
        latest_commits_df,
        keys_match & (F.col(_COMMIT_COLUMN) < F.col("last_commit")),
        "left_anti",
    )
