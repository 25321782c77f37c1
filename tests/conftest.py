import os
from pathlib import Path

import pytest

from aforo.session import build_session, temporary_settings
from aforo.sources.tables import READINGS
from tests.awkward_tables import build_all_tables
from tests.support import write_large_readings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short jobs, so the optimizing JIT compiler (C2) only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a half-hour UTC offset with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split(",")
)
def data_dir(request):
    """Return a sample data directory. Set TEST_DATA_SETS (e.g. 'sf0.001,sf0.1') to test other datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {request.param}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_all_tables())


@pytest.fixture(scope="session")
def bulky_dir(spark, tmp_path_factory):
    """Write about 44 MB of readings, enough for more than one small task on each of the session's three cores."""
    return write_large_readings(tmp_path_factory.mktemp("bulky"), READINGS)


@pytest.fixture(scope="module", params=["awkward", "sample"])
def tables(request, awkward_dir, data_dir):
    """Parametrize tests over the edge-case and sample data directories."""
    return awkward_dir if request.param == "awkward" else data_dir


@pytest.fixture
def out(tmp_path):
    """Return an output directory path that contains a space and does not exist yet."""
    return str(tmp_path / "out put")


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
