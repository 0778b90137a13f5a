"""Tests that table writes are atomic and maintenance jobs are idempotent."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_dataframe
from wattpath import workspace
from wattpath.jobs import upkeep
from wattpath.jobs.network import write_partitioned_edges
from wattpath.operators.observations import estimate_observed_segments
from wattpath.sources.route_store import RouteStore
from wattpath.sources.tables import SCHEMAS
from wattpath.sources.versioned import VersionedTable

KEY_VALUE_SCHEMA = "key long, value string"
BELIEF_SCHEMA = SCHEMAS["stored_beliefs"]
OBSERVATION_SCHEMA = "obs_id long, segment_id long, round_no int, observed_cost double"


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    table = VersionedTable(
        spark, f"{tmp_path}/a table, renamed", keys=["key"], compact_after=2
    )
    expected = {}
    for n, keys in enumerate([(1, 2, None), (2,), (), (None, 3), (2,), (4,)]):
        updates = dict.fromkeys(keys, f"write {n}")
        assert table.add(
            create_dataframe(spark, KEY_VALUE_SCHEMA, list(updates.items())),
            f"batch-{n}",
        )
        expected |= updates
        assert_same_rows(VersionedTable(spark, table.path).read(), expected.items())
    assert not table.add(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a retry")]), "batch-0"
    )
    assert_same_rows(
        table.read("batch-1"), [(1, "write 0"), (2, "write 1"), (None, "write 0")]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(spark.range(2))
    with pytest.raises(Exception, match="lost a disk"):
        table.replace(
            spark.range(9).filter("id < 8 OR raise_error('lost a disk') IS NULL"), "x"
        )
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("id"), spark.range(2))
    assert table.add(spark.range(2, 3), "x")
    assert_same_rows(table.read(), spark.range(3))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rewriting_round_overwrites_it_for_all_policies(spark, tmp_path, file_format):
    schema = "policy string, round_no int, path array<long>, cost double"
    unchanged_rows = [("ucb", 1, [2**63 - 1, -5], 0.1 + 0.2), ("a/b", None, None, None)]
    replacement_rows = [("thompson", 2, [3], 1e-300)]
    store = RouteStore(spark, str(tmp_path), file_format)
    store.write(
        create_dataframe(
            spark,
            schema,
            [*unchanged_rows, ("ucb", 2, [1], 1.0), ("thompson", 2, [2], 2.0)],
        )
    )
    store.write(create_dataframe(spark, schema, replacement_rows))
    assert_same_rows(store.read(), [*unchanged_rows, *replacement_rows])
    raw_df = spark.read.load(str(tmp_path), file_format, header=True)
    assert_same_rows(raw_df.select("round_no"), [(1,), (None,), (2,)])
    assert list(tmp_path.glob(f"*/policy=ucb/round_no=1/*.{file_format}"))


def test_partition_filter_prunes_other_partitions(spark, tmp_path):
    write_partitioned_edges(
        spark.range(5).withColumn("part_id", F.lit(9)), str(tmp_path)
    )
    edges_df = spark.range(6).selectExpr("id", "int(id % 3) - 1 AS part_id")
    stored_df = write_partitioned_edges(edges_df, str(tmp_path))
    assert stored_df.count() == spark.read.parquet(str(tmp_path)).count() == 6
    assert list(tmp_path.glob("_retired/*/*/part_id=9/*.parquet"))
    for file in tmp_path.glob("*/part_id=[019]/*.parquet"):
        file.write_text("deliberately corrupted for this test")
    assert_same_rows(stored_df.filter("part_id = -1"), [(0, -1), (3, -1)])


def test_merge_rounds_is_idempotent_and_order_independent(spark, tmp_path, caplog):
    table = VersionedTable(spark, str(tmp_path), keys=["segment_id"])
    priors_df = create_dataframe(
        spark, BELIEF_SCHEMA, [(n, 1, 2, 100.0, 25.0, 25.0, 0) for n in (1, 2, 3)]
    )
    observations = [(1, 1, 1, 90.0), (2, 1, 2, 110.0), (3, 2, 2, 90.0), (4, 9, 1, 5.0)]
    observations_df = create_dataframe(spark, OBSERVATION_SCHEMA, observations)
    table.replace(priors_df.filter("segment_id = 1"))
    assert upkeep.merge_rounds(
        table, observations_df.filter("round_no = 2"), priors_df
    ) == [2]
    assert upkeep.merge_rounds(table, observations_df, priors_df) == [1]
    assert upkeep.merge_rounds(table, observations_df, priors_df) == []
    assert "round 2 is already merged; skipped 2 observations" in caplog.text
    merged_df = table.read().select("segment_id", "mean", "n_obs")
    assert_same_rows(merged_df, [(1, 100.0, 2), (2, 95.0, 1)])


def test_reconcile_archives_reset_and_dropped_beliefs(spark, tmp_path):
    priors = [(n, 1, 2, 10.0, 1.0, 1.0, 0) for n in (1, 2, 3)]
    stored = [(*key, 11.0, 0.5, 1.0, 4) for key in [(1, 1, 2), (2, 2, 1), (4, 1, 2)]]
    input_dfs = (
        create_dataframe(spark, BELIEF_SCHEMA, rows) for rows in (priors, stored)
    )
    beliefs_df = upkeep.reconcile(*input_dfs, str(tmp_path))
    assert_same_rows(
        beliefs_df, [(*stored[0], "kept"), (*priors[1], "reset"), (*priors[2], "new")]
    )
    archive_df = VersionedTable(spark, f"{tmp_path}/archive").read()
    assert_same_rows(archive_df, [(*stored[1], "reset"), (*stored[2], "dropped")])


def test_round_summaries_update_incrementally(spark, tmp_path):
    first_batch = [(n, n, 1, 1.0) for n in range(5)]
    upkeep.summarise_rounds(
        create_dataframe(spark, OBSERVATION_SCHEMA, first_batch), str(tmp_path)
    )
    second_batch = [(10, 4, 2, 1.0), (11, 7, 2, 1.0), (4, 4, 1, 1.0), (12, 8, 1, 1.0)]
    sketches_df = upkeep.summarise_rounds(
        create_dataframe(spark, OBSERVATION_SCHEMA, second_batch), str(tmp_path)
    )
    assert_same_rows(estimate_observed_segments(sketches_df), [(1, 6, 6), (2, 2, 7)])


def test_invalid_trips_are_quarantined(spark, tmp_path):
    trips_df = create_dataframe(
        spark, "trip_id long, source_id long, target_id long", [(1, 5, 6), (2, 6, 5)]
    )
    points = [(1, 1, 5), (1, 2, 6), (2, 1, 6), (2, 2, 5), (3, 1, None)]
    points_df = create_dataframe(spark, SCHEMAS["trip_points"], points)
    edges_df = create_dataframe(spark, "from_id long, to_id long", [(5, 6)])
    upkeep.validate_trips(trips_df, points_df, edges_df, str(tmp_path))
    quarantine_df = VersionedTable(spark, str(tmp_path)).read()
    assert_same_rows(
        quarantine_df.select("trip_id", "status"), [(2, "broken"), (3, "unknown_trip")]
    )


def test_cleanup_removes_only_temporary_staging_files(spark):
    retained_df = workspace.stage(spark.range(3))
    with workspace.short_lived_stages(spark):
        temp_file = Path(urlparse(workspace.stage(retained_df).inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists() and retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
