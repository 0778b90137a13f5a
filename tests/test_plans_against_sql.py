"""Every plan with a reference SQL query returns the same columns, types and rows as that query."""

import importlib

import pytest

from tests.support import assert_same_rows
from wattpath.plans.catalog import all_plans


def get_reference_sql(plan) -> str | None:
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def columns(table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@pytest.mark.parametrize(
    "plan", [plan for plan in all_plans().values() if get_reference_sql(plan)]
)
def test_plan_matches_reference_sql(plan, dataset, outcome):
    expected = dataset.table(get_reference_sql(plan))
    assert columns(outcome.table) == columns(expected)
    assert_same_rows(outcome.rows, (row.values() for row in expected.to_pylist()))
