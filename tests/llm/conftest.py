"""Fixtures shared by the LLM operator tests."""

import pytest

from tests.llm.support import make_edge_case_documents
from wattpath.llm.queries import load_byte_vocabulary
from wattpath.workspace import stage


@pytest.fixture(scope="session")
def odd(spark):
    return stage(make_edge_case_documents(spark))


@pytest.fixture(scope="session")
def empty(odd):
    return stage(odd.limit(0))


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_byte_vocabulary(spark)
