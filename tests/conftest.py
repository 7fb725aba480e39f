import os
from pathlib import Path

import pytest

from tests import samples
from tests.support import CLUSTER_LIKE_CONF, settings
from tillkeeper.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return samples.write_tables(
        spark, tmp_path_factory.mktemp("odd"), **samples.edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return samples.write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(spark, tmp_path_factory):
    """Factory that writes input tables and returns their directory. Omitted tables are empty."""
    return lambda **tables: samples.write_tables(
        spark, tmp_path_factory.mktemp("shop"), **tables
    )
