import os
import tempfile

import pytest
from pyspark.sql import SparkSession

FEEDS = [
    "user_behavior",
    "access_log",
    "ad_clicks",
    "marketing_events",
    "login_events",
    "order_events",
    "receipts",
]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("eventlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="eventlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
