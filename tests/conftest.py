import os

import pytest
from pyspark.sql import SparkSession

from matchform.session import SESSION_SETTINGS
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.log.level", "ERROR")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark options, by `Setting` or by name, for the duration of one test."""
    original_values = {}

    def set_option(setting, value):
        name = getattr(setting, "name", setting)
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest supplied dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def store_points(spark, tmp_path_factory):
    """Return a function that converts a pandas DataFrame to a Parquet-backed Spark DataFrame."""

    def to_spark_df(points):
        path = tmp_path_factory.mktemp("points") / "points.parquet"
        points.astype({"division": "string"}).to_parquet(path, index=False)
        return spark.read.parquet(str(path))

    return to_spark_df


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties, skew and malformed text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_tables(data_dir, made_up.make_edge_case_tables())
    return str(data_dir)
