from __future__ import annotations

import os

import pytest

from prepspark import build_session, settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry a failed task once to mimic cluster behaviour.
    session = build_session("local[*,2]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def tight_limits(spark):
    """Lower the size limits so that a few hundred rows exercise the code paths for very large tables."""
    limits = {
        settings.HOT_KEY_ROWS: 20,
        settings.TRACKED_HOT_KEYS: 6,
        settings.BROADCAST_BYTES: 0,
        settings.QUANTILE_BUCKETS: 64,
        settings.NEIGHBOUR_CELL_ROWS: 8,
    }
    overrides = {limit.key: value for limit, value in limits.items()}
    overrides |= {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the sample tables with default limits and the edge-case tables with tight limits."""
    if request.param == "odd":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def job_dir(tmp_path) -> str:
    return str(tmp_path / "job")
