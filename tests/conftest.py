import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_snapshot import generate_edge_case_tables
from tests.support import write_snapshot
from tremorlake.lake import Lake
from tremorlake.session import build_session
from tremorlake.sources.snapshot import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with a large half-hour UTC offset and DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"), database=f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))
