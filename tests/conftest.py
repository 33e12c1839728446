"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starmart.session import build_session, temporary_settings
from starmart.sinks.tables import Store
from tests.messy_shop import generate_messy_shop
from tests.support import LARGE_TABLE_SETTINGS, write_input_tables
from tests.tiny_shop import TINY_SHOP


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a daylight saving time zone, to expose time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_table_plans(spark):
    """Force joins to shuffle and salt as they would on large, skewed tables."""
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def full_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("messy"), generate_messy_shop(seed=1)
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("tiny"), TINY_SHOP)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "messy", "empty"])
def any_dir(request):
    """Parametrize over the shop datasets. The messy one runs with large-table query plans."""
    if request.param == "messy":
        request.getfixturevalue("large_table_plans")
    return request.getfixturevalue(f"{request.param}_dir")
