import os
from pathlib import Path

import pytest

from tests.support import reopen_lakehouse
from tierhouse import Lakehouse, build_session


@pytest.fixture(scope="module")
def spark_settings() -> dict[str, str]:
    """Extra Spark session settings. Override this fixture in a test module to supply them."""
    return {}


@pytest.fixture(scope="module")
def spark(tmp_path_factory, spark_settings):
    """A local Spark session that retries failed tasks, as a cluster would."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            **spark_settings,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    java_system = session._jvm.java.lang.System
    yield session
    session.stop()
    # The JVM outlives the session, so these settings would otherwise leak into the next session.
    for key in spark_settings:
        java_system.clearProperty(key)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def open_lake(spark, tmp_path):
    """A factory that reopens the test's lakehouse on each call."""
    return lambda: reopen_lakehouse(spark, tmp_path / "lake")


@pytest.fixture
def lake(open_lake) -> Lakehouse:
    return open_lake()
