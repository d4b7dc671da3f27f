import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from patronscope.session import get_spark_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark_session(
        local_cores=8,
        settings={
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Return a context manager that sets Spark config values and unsets them on exit."""

    @contextmanager
    def override_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                spark.conf.unset(key)

    return override_conf


@pytest.fixture
def as_if_huge(settings):
    """Disable broadcasting and bit packing to exercise the code paths for large inputs."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.patronscope.maxBroadcastBytes": 0,
        "spark.patronscope.maxPackedValues": 0,
    }
    with settings(limits):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table written during the test."""
    plans = []

    def with_plan_capture(write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "csv", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans
