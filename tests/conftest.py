"""Shared test fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.execution import create_small_dataframe
from tallyhouse.operators import hot_keys, joins
from tallyhouse.session import build_session
from tests.support.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tallyhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, set_conf):
    """Force small tables through the large-table code paths: hot key splitting and shuffle joins."""
    monkeypatch.setattr(hot_keys, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def passes_over(spark, monkeypatch):
    """Return a function reporting how many count, collect and save actions in the test have scanned a directory."""
    input_files_per_action = []

    def track_action(cls, method_name, get_df):
        original_action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            input_files_per_action.append(get_df(self).inputFiles())
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("count", "collect"):
        track_action(type(spark.range(0)), method_name, lambda df: df)
    track_action(DataFrameWriter, "save", lambda writer: writer._df)
    return lambda directory: sum(
        any(f"{directory}/" in path for path in files)
        for files in input_files_per_action
    )


@pytest.fixture
def schema_name():
    return f"test_{uuid.uuid4().hex[:12]}"


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(tiny_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(tiny_dir, output_dir)
    return output_dir


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, set_conf):
    """Parametrize over all datasets. The edge-case dataset also uses large-table code paths and a non-UTC time zone."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        set_conf("spark.sql.session.timeZone", "America/New_York")
    return request.getfixturevalue(f"{request.param}_dir")
