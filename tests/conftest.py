import os
from pathlib import Path

import pytest

from porchlight.session import create_session
from porchlight.sources.store import Store
from tests.awkward_data import generate_edge_case_tables
from tests.providers import DeliverySpy
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once and uses a DST time zone, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = create_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return a source table directory, parametrized over realistic, edge-case and empty datasets."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    rows_by_table = (
        generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    )
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def witness(tmp_path) -> DeliverySpy:
    return DeliverySpy(tmp_path)
