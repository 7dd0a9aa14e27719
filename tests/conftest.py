import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from starforge.runtime import build_session
from starforge.schemas import report_frame

pytest.register_assert_rewrite("tests.support")

# Every Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Tests run thousands of tiny jobs, for which the JVM's optimizing compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def frame(spark):
    """Build a small frame from a schema like `"id bigint, name string"` and row tuples."""

    def create_df(schema, *rows):
        column_types = (
            dict(column.split() for column in schema.split(", "))
            if isinstance(schema, str)
            else schema
        )
        return report_frame(spark, rows, column_types)

    return create_df


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
