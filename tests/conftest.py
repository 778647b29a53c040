import os
import time
from pathlib import Path

import pytest

from quotelake.session import build_session
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables

# Without its native library, Hadoop starts a process for each local file, checksum and rename.
FAST_LOCAL_FS_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session", autouse=True)
def collect_times_in_utc():
    """Set the process time zone to UTC, because PySpark collects timestamps in local time."""
    os.environ["TZ"] = "UTC"
    time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with an unusual time zone, to expose time-zone-dependent results."""
    session = build_session(
        "quotelake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            **FAST_LOCAL_FS_CONF,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the generated sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables that consist mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path):
    """An output root that doesn't exist yet."""
    return str(tmp_path / "root")
