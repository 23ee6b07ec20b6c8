import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tapehouse.operators.timeline import MIN_SLICE_ROWS_SETTING
from tapehouse.session import configured, get_spark_session
from tests import fake_broker
from tests.support import connect_duckdb

cloudpickle.register_pickle_by_value(fake_broker)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving, to verify that results are time zone independent."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = get_spark_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice threshold so that timelines split even keys with only a few rows across tasks."""
    with configured(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_slicing(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
