import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerlake.session import configure


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlake-tests-")
    builder = configure(SparkSession.builder.master("local[8]")
                        .appName("ledgerlake-tests")
                        .config("spark.ui.enabled", "false")
                        .config("spark.sql.shuffle.partitions", "8")
                        .config("spark.driver.memory", "6g")
                        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
                        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
