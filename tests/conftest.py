import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="larder-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("larder-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
