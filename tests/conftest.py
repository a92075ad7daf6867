import os
from pathlib import Path

import pytest

from salesift.session import build_local_session
from salesift.sources.store import Store
from tests.awkward_tables import make_edge_case_tables, make_skewed_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "Europe/Warsaw",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_local_session(8, "3g", spark_conf)


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that simulates large tables: no broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def input_folders(data_root, tmp_path_factory):
    """Return the input table directories, keyed by dataset name."""
    datasets = {
        "awkward": make_edge_case_tables(),
        "skewed": make_skewed_tables(),
        "empty": {},
    }
    return {
        "sample": str(data_root / "sf0.001"),
        "larger sample": str(data_root / "sf0.01"),
        **{
            name: write_inputs(tmp_path_factory.mktemp(name), **datasets[name])
            for name in datasets
        },
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
