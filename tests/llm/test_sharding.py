import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.support import data_dir
from wattpath.llm.queries import interleaved_shards, read_table
from wattpath.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(spark):
    source_expr = (
        "if(id < 2000, 'hot', if(id < 2800, 'mid', if(id < 2880, 'rare', NULL)))"
    )
    documents = spark.range(3200).selectExpr("id AS doc_id", f"{source_expr} AS source")
    assignments = assign_shards(documents, 8).collect()
    assert_balanced_and_contiguous(assignments, 8)
    total_counts = Counter((row.shard, row.source) for row in assignments)
    first_half_counts = Counter(
        (row.shard, row.source) for row in assignments if row.slot < 200
    )
    for shard in range(8):
        for source, expected_count in {
            "hot": 250,
            "mid": 100,
            "rare": 10,
            None: 40,
        }.items():
            assert abs(total_counts[shard, source] - expected_count) <= 1
            assert abs(first_half_counts[shard, source] - expected_count / 2) <= 1

    assert set(assign_shards(documents.repartition(5), 8).collect()) == set(assignments)
    assert (
        len(set(assign_shards(documents, 8, seed=1).collect()) & set(assignments)) < 50
    )


def test_edge_case_rows_are_assigned_slots_and_preserve_columns(odd, tmp_path):
    sharded = assign_shards(odd.withColumn("shard", F.lit("old")), 4)
    stored = write_shards(sharded, str(tmp_path / "shards"))
    assert_balanced_and_contiguous(stored.collect(), 4)
    assert Counter(stored.drop("shard", "slot").collect()) == Counter(odd.collect())
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4


def test_empty_input_produces_empty_shards(empty, tmp_path):
    assert (
        write_shards(assign_shards(empty, 4), str(tmp_path / "shards")).collect() == []
    )


def test_query_returns_length_and_checksum_for_every_document(spark):
    rows = interleaved_shards(spark, data_dir("sf0.001")).collect()
    assert_balanced_and_contiguous(rows, 16)
    documents = read_table(spark, data_dir("sf0.001"), "documents").collect()
    texts = [(row.doc_id, row.text.encode()) for row in documents]
    assert sorted(row[:3] for row in rows) == [
        (i, len(t) + 1, zlib.crc32(t)) for i, t in texts
    ]
