import os
from pathlib import Path

import pytest

from tests.odd_store import EdgeCaseStoreGenerator
from tests.small_log import SMALL_LOG
from tests.support import create_df, write_tables
from tillwright import Store, build_session
from tillwright.operators.skew import MAX_GROUP_ROWS
from tillwright.plans.migration.migrate import migrate
from tillwright.schema import WIDE_LOG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with daylight saving time to check that results are independent of the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark):
    """A session that simulates large tables: no auto-broadcast, no partition coalescing and a low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MAX_GROUP_ROWS, "6")
    return session


@pytest.fixture(params=["spark", "crowded"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_data():
    """The folder that holds the sample stores sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_store(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_store(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseStoreGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_store", "odd_store", "empty_store"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_store(spark, tmp_path_factory):
    """A shared store migrated from ``SMALL_LOG``. Tests that modify the store must use ``small_copy``."""
    return migrate(
        create_df(spark, WIDE_LOG.ddl, SMALL_LOG),
        Store.create(spark, tmp_path_factory.mktemp("small")),
    )


@pytest.fixture
def small_copy(small_store, tmp_path):
    return small_store.copy_to(tmp_path / "copy")
