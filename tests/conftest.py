import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"   # collected timestamps come in local time
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[4]").appName("fleetcycles-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="fleetcycles-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
