import os
from pathlib import Path

import pytest

from encore.session import build_session
from encore.sources.workspace import Workspace
from tests.venues import write_edge_case_extracts

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", options)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the smallest set of sample extracts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to synthetic extracts that consist almost entirely of edge cases."""
    return write_edge_case_extracts(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))
