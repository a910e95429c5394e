import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pactmill import settings
from pactmill.session import build_session
from pactmill.sources.schemas import INPUT_SCHEMAS
from pactmill.sources.warehouse import Warehouse
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import write_table

# Thresholds low enough for a few dozen rows to exercise every large-data code path.
TINY_LIMITS = {
    settings.BROADCAST_ROWS: 1,
    settings.BROADCAST_BYTES: -1,
    settings.INLINE_RULES: 2,
    settings.HOT_KEY_ROWS: 1,
    settings.TILE_ROWS: 7,
    settings.FINISHING_LINKS: 2,
}


def get_generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        4,
        **{
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session's time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write edge-case tables containing nulls, duplicates, ties and boundary values."""
    folder = tmp_path_factory.mktemp("odd")
    for table_name, rows in EDGE_CASE_ROWS.items():
        write_table(folder, table_name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_SCHEMAS:
        write_table(folder, table_name, [])
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    """Disable broadcasts, salt every key and limit tiles to a few rows."""
    options = {setting.key: value for setting, value in TINY_LIMITS.items()}
    options["spark.sql.autoBroadcastJoinThreshold"] = -1
    options["spark.sql.execution.arrow.maxRecordsPerBatch"] = 5
    for key, value in options.items():
        spark.conf.set(key, value)
    yield
    for key in options:
        spark.conf.unset(key)
