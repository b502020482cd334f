import os

import pytest

from relaylens.session import build_session, scoped_settings
from tests.awkward import generate_edge_case_tables
from tests.settings import LARGE_DATA_CONF, NEW_YORK_TZ_CONF
from tests.tables import write_tables


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        # Disable the JVM's optimizing (C2) compiler: it doesn't pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("local[*]", conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_folder(tmp_path_factory):
    """Return a factory that writes a data directory from lists of dicts.

    Omitted columns are null and omitted tables are empty.
    """
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture
def as_if_large(spark):
    with scoped_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def in_new_york(spark):
    with scoped_settings(spark, NEW_YORK_TZ_CONF):
        yield
