import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from edgemate import settings
from edgemate.session import build_session
from tests.datasets import Dataset, write_awkward_tables, write_empty_tables

BUILT_DATASETS = {"awkward": write_awkward_tables, "empty": write_empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="run the query tests on this folder under TEST_DATA_DIR, or on awkward or empty",
    )
    parser.addoption(
        "--conf", action="append", default=[], help="a session setting, as key=value"
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        names = metafunc.config.getoption("dataset") or ["sf0.001", "awkward"]
        metafunc.parametrize("data", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **dict(entry.split("=", 1) for entry in request.config.getoption("conf")),
    }
    session = build_session("edgemate-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(folder)


@pytest.fixture(scope="session")
def data(request, spark, data_root, tmp_path_factory):
    if request.param not in BUILT_DATASETS:
        return Dataset(spark, data_root / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    BUILT_DATASETS[request.param](folder)
    return Dataset(spark, folder)


@pytest.fixture
def configure(spark):
    """Override a library size threshold or a Spark config key for the duration of one test."""
    original_values = {}

    def set_conf(setting, value):
        key = setting if isinstance(setting, str) else setting.key
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_plans(configure):
    """Force the query plans used for large inputs: shuffle joins and salting."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.BROADCAST_ROWS, 0)
    configure(settings.HOT_KEY_ROWS, 1)


@pytest.fixture
def watch_broadcasts(configure, monkeypatch):
    """Return a function that sets the loop broadcast threshold and records broadcast row counts."""
    row_counts, original_broadcast = [], broadcast

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    def start_recording(loop_rows):
        configure("spark.edgemate.loopBroadcastRows", loop_rows)
        monkeypatch.setattr(F, "broadcast", broadcast_spy)
        return row_counts

    return start_recording
