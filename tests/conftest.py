import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rsvpflow.session import CHECKPOINT_CONF


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rsvpflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rsvpflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(CHECKPOINT_CONF, scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="rsvpflow-test-")
