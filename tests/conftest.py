import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 sample folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from ledgerkpi.session import RECOMMENDED_CONF

    builder = (SparkSession.builder.master("local[*]").appName("ledgerkpi-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkpi-tests-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ledgerkpi-test-")
