import os

import pytest

from shelfline.operators.hot_keys import BROADCAST_LIMIT_SETTING
from shelfline.session import build_session
from shelfline.sources.stores import Stores
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # On inputs this small the JVM's optimizing compiler costs more time than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def folder_from_environment(env_var: str) -> str:
    """Return the directory set in ``env_var``, or skip the test if it is unset."""
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")


@pytest.fixture(scope="session")
def data_dir():
    return folder_from_environment("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def stores(spark):
    return Stores.scratch(spark)


@pytest.fixture
def setting(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, setting):
    """Run a test with broadcast joins, then with the salted joins used for large lookups."""
    if request.param == "salted":
        setting(BROADCAST_LIMIT_SETTING, "-1")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return request.param
