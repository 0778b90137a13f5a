"""Test loading CSV files from disk. All content, including corrupted fields, is synthetic."""

import pytest

from tests.support import assert_same_rows, create_dataframe
from wattpath.functions.geo import Box
from wattpath.jobs import network
from wattpath.sources import segment_csv
from wattpath.sources.segment_csv import read_lines
from wattpath.sources.tables import SCHEMAS, SEGMENT_COLUMNS
from wattpath.sources.versioned import VersionedTable

BOX = Box(min_x=12, max_x=14, min_y=55, max_y=56)


@pytest.fixture
def delivery(spark, tmp_path_factory):
    def create_delivery(**files: list[str]):
        folder = tmp_path_factory.mktemp("delivery")
        for name, lines in files.items():
            (folder / f"{name}.csv").write_text("\r\n".join(lines), encoding="utf-8")
        return read_lines(spark, str(folder))

    return create_delivery


def test_invalid_numeric_fields_parse_as_null(delivery):
    expected_by_field = {
        "12": (12, 12.0),
        ' " -12 " ': (-12, -12.0),
        "+007": (7, 7.0),
        "12.0": (None, 12.0),
        "1.5e2": (None, 150.0),
        str(2**63): (None, 2.0**63),
        "5.": (None, 5.0),
        **dict.fromkeys(["", "-", ".", "1-2", "1.2.3", "+-1", "9" * 400], (None, None)),
        **dict.fromkeys(
            ["NaN", "Inf", "1e999", '"1,5"', "12d", "0x1p3", "١٢"], (None, None)
        ),
    }
    lines = delivery(fields=[f"{field},1,{field},2" for field in expected_by_field])
    rows = sorted(segment_csv.parse_positional(lines).collect())
    assert [(row.from_id, row.from_y) for row in rows] == list(
        expected_by_field.values()
    )
    assert {(row.to_id, row.from_x, row.mean_time) for row in rows} == {(1, 2.0, None)}


def test_very_long_malformed_fields_parse_as_null(delivery):
    lines = delivery(junk=['"' + 'a,""' * 100_000 + '",5', "9" * 200_000 + "x,5"])
    endpoints = segment_csv.parse_positional(lines).select("from_id", "to_id")
    assert_same_rows(endpoints, [(None, 5)] * 2)


def test_detects_header_in_files_with_multiple_splits(configure, delivery):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    lines = delivery(
        a=[",from_id,to_id,from_y,from_x,mean_consumption"]
        + [f"0,{n},1,55.5,13,9" for n in range(200)],
        b=[",mean_consumption,from_x,from_y,to_id,from_id"]
        + [f"0,9,13,55.5,1,{n}" for n in range(90)],
    )
    segments = segment_csv.parse_by_header(lines, segment_csv.parse_file_headers(lines))
    expected = [(n, 1, 9.0) for n in [*range(200), *range(90)]]
    assert_same_rows(segments.select("from_id", "to_id", "mean_consumption"), expected)


def test_line_ids_follow_file_name_order_regardless_of_file_size(configure, delivery):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    for split_index in (2, 500):
        numbers = list(map(str, range(1, 504)))
        lines = delivery(a=numbers[:split_index], b=numbers[split_index:]).select(
            "line_id", "line"
        )
        assert_same_rows(lines, enumerate(numbers, 1))


def test_positional_loading_counts_rejected_lines_and_overwrites_on_rerun(
    delivery, tmp_path
):
    lines = delivery(
        a=[
            ",".join(SEGMENT_COLUMNS),
            "1,2,55.5,13,57,15,90,30,20,9",
            "",
            "1,2,55.5,13,57,15,90,,20,9",
        ],
        b=["1,2,55.5,13,57,15,90,50,20,5", "2,3,55.5,12,55.5,13,90,30,20,9"],
    )
    for relative_stddev in (0.05, 0.1):
        loaded = network.load_positional_network(
            lines, BOX, str(tmp_path), relative_stddev
        )
        assert (loaded.n_edges, loaded.n_vertices, loaded.n_rejected_lines) == (1, 2, 2)
        assert_same_rows(
            loaded.edges.select("mean", "variance"),
            [(20.0, (20 * relative_stddev) ** 2)],
        )
        assert lines.sparkSession.read.parquet(f"{tmp_path}/edges").count() == 1


def test_header_loading_quarantines_files_and_lines_with_a_reason(
    spark, delivery, tmp_path
):
    header = ",to_id,from_id,from_y,from_x,mean_consumption"
    lines = delivery(
        good=[header, "0,2,1,55.5,13,20", header, "1,2.0,1,55.5,13,n/a"],
        bad=[",from_id,to_id,from_y", "0,1,2,55.5"],
    )
    loaded = network.load_header_network(lines, BOX, str(tmp_path))
    assert_same_rows(loaded.edges.select("from_id", "to_id"), [(1, 2)])
    (file,) = VersionedTable(spark, f"{tmp_path}/rejected_files").read().collect()
    assert (
        file.file_name.endswith("bad.csv")
        and file.reason == "missing: from_x, mean_consumption"
    )
    (line,) = VersionedTable(spark, f"{tmp_path}/rejected_lines").read().collect()
    assert line.line == "1,2.0,1,55.5,13,n/a"
    assert line.reason == "unreadable: to_id, mean_consumption"


def test_merge_network_delivery_is_idempotent(spark, delivery, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        create_dataframe(spark, SCHEMAS["road_segments"], [(5, 1, 2, *[1.0] * 8)])
    )
    lines = delivery(a=["1,2" + ",2" * 8, "1,2" + ",3" * 8, "2,1" + ",4" * 8, "junk"])
    for _ in range(2):
        assert network.merge_network_delivery(table, lines) == 1
        merged = table.read().drop("change")
        assert_same_rows(merged, [(5, 1, 2, *[3.0] * 8), (None, 2, 1, *[4.0] * 8)])
