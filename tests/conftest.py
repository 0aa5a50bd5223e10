import os
from pathlib import Path

import pytest

from orgatlas.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample data at all three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "orgatlas-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # As on a cluster, tasks cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the sample, edge-case and empty datasets."""
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that plans small data as if it were large, in a time zone far from UTC.

    Partition coalescing and automatic broadcast joins are disabled, so groups span partitions.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session
