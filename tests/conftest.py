"""Shared fixtures. ``TEST_DATA_DIR`` must name the folder that holds the generated data sets."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_tables, write_odd_tables
from tests.support import Dataset, PlanResult, physical_plan
from wattpath.session import local_session

DATASET_WRITERS = {"quirks": write_odd_tables, "empty": write_empty_tables}
DEFAULT_DATASETS = ["sf0.001", "quirks"]
CONCURRENT_PLANS = 6


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="check the plans on this folder of TEST_DATA_DIR, or on 'quirks' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        default = getattr(metafunc.module, "DATASETS", DEFAULT_DATASETS)
        names = metafunc.config.getoption("dataset", None) or default
        metafunc.parametrize("dataset", names, indirect=True)


def pytest_make_parametrize_id(val):
    return getattr(val, "__name__", None)


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def open_dataset(tmp_path_factory):
    @cache
    def load_dataset(name: str) -> Dataset:
        if name not in DATASET_WRITERS:
            if "TEST_DATA_DIR" not in os.environ:
                pytest.skip("TEST_DATA_DIR does not name the generated data sets")
            return Dataset(Path(os.environ["TEST_DATA_DIR"], name))
        dataset_dir = tmp_path_factory.mktemp(name)
        DATASET_WRITERS[name](dataset_dir)
        return Dataset(dataset_dir)

    return load_dataset


@pytest.fixture
def dataset(request, open_dataset):
    return open_dataset(request.param)


@pytest.fixture(scope="session")
def staged_plans():
    """Physical plans of written or checkpointed intermediate DataFrames, keyed by column names."""
    return {}


@pytest.fixture(scope="session")
def outcomes(request, spark, open_dataset, staged_plans):
    """Run each selected plan once, concurrently, since jobs on small tables are mostly idle."""

    def with_plan_capture(method):
        def wrapper(df, *args):
            if (columns := tuple(df.columns)) not in staged_plans:
                staged_plans[columns] = physical_plan(df)
            return method(df, *args)

        return wrapper

    def run_plan(plan, dataset_dir: str) -> PlanResult:
        df = plan(spark, dataset_dir)
        query_plan = physical_plan(df)
        return PlanResult(df.toArrow(), query_plan)

    selected_runs = {
        (item.callspec.params["plan"], item.callspec.params["dataset"]): None
        for item in request.session.items
        if "outcome" in item.fixturenames
        and (
            item.callspec.params["dataset"] in DATASET_WRITERS
            or "TEST_DATA_DIR" in os.environ
        )
    }
    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        CONCURRENT_PLANS
    ) as pool:
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        return {
            (plan, name): pool.submit(run_plan, plan, open_dataset(name).folder)
            for plan, name in selected_runs
        }


@pytest.fixture
def outcome(request, outcomes, plan, dataset):
    """Return the result of running the test's ``plan`` on its ``dataset``."""
    return outcomes[plan, request.node.callspec.params["dataset"]].result()
