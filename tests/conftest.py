import datetime as dt
import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from lanewise.schema import RAW_READINGS_COLUMNS, RAW_READINGS_SCHEMA


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("lanewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.lanewise.output.dir", f"{scratch}/out")
    )
    # Tests name their own shared folder only where Spark's defaults have none.
    if not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.lanewise.output.dir", f"{scratch}/out")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


BASE_TIME = dt.datetime(2023, 11, 16, 8, 0, 0)


def reading(record_id, **kw):
    """A raw reading row with plausible defaults; keyword arguments override
    columns.  The values are made up for the tests."""
    cst = kw.pop("cst_time", BASE_TIME)
    row = {
        "record_id": record_id,
        "device_id": "TQ-1-N",
        "detector_id": "D1",
        "lane_id": 1,
        "link_direction": "N",
        "date_raw": None if cst is None else cst.year * 10000 + cst.month * 100 + cst.day,
        "time_raw": None if cst is None else cst.hour * 10000 + cst.minute * 100,
        "start_time": None if cst is None else cst.hour * 10000 + cst.minute * 100,
        "end_time": None if cst is None else cst.hour * 10000 + cst.minute * 100 + 500,
        "cst_time": cst,
        "month": None if cst is None else cst.month,
        "day": None if cst is None else cst.day,
        "status": "OK",
        "lane_count": 10,
        "lane_occupancy": 5.0,
        "lane_speed": 60,
        "small_class_count": 8,
        "medium_class_count": 1,
        "large_class_count": 1,
        "received_time": (cst or BASE_TIME) + dt.timedelta(minutes=6),
    }
    row.update(kw)
    return tuple(row[c] for c in RAW_READINGS_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_READINGS_SCHEMA)
