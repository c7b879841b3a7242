"""Shared pytest fixtures."""

import itertools
import os
from pathlib import Path

import pytest
from forecourt.session import build_session, session_settings
from forecourt.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def spread_out(spark):
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_root():
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample extracts",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return made_up.write_extract(
        tmp_path_factory.mktemp("messy"), made_up.generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "messy", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, dirty and empty extracts."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def data_dirs(sample_dir, messy_dir, empty_dir):
    """Return the directories of the sample, dirty and empty extracts."""
    return [sample_dir, messy_dir, empty_dir]
