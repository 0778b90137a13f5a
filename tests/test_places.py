"""Locality keys order edges by graph connectivity when coordinates are unavailable."""

from wattpath.operators.places import with_locality_keys


def test_locality_key_is_bigint_and_separates_connected_components(spark):
    cycles_df = spark.range(16).selectExpr("id AS from_id", "(id + 2) % 16 AS to_id")
    keyed_df = with_locality_keys(cycles_df)
    assert dict(keyed_df.dtypes)["place"] == "bigint"
    component_ids = [row.from_id % 2 for row in keyed_df.orderBy("place").collect()]
    assert component_ids in ([0] * 8 + [1] * 8, [1] * 8 + [0] * 8)
