import os
from contextlib import ExitStack
from functools import partial

import pytest

from tablewash.session import RUN_DATE_ENV_VAR, build_session, configured
from tests import support
from tests.awkward import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def delivery_day():
    """Pin the default run date to the one assumed by the jobs' SQL statements."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_ENV_VAR, "2026-08-19")
        yield


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return partial(support.frame, spark)


@pytest.fixture(scope="session")
def small_delivery():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_delivery():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def deliver(tmp_path_factory):
    """Return a factory that writes input tables from row dicts. Omitted columns are null and omitted tables empty."""
    return lambda **tables: support.write_delivery(
        tmp_path_factory.mktemp("delivery"), tables
    )


@pytest.fixture(scope="session")
def awkward_delivery(deliver):
    return deliver(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_delivery(deliver):
    return deliver()


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))
