"""Shared fixtures for the Spark session and test tables."""

import os
import uuid
from pathlib import Path

import pytest

from tablekeep import Warehouse
from tablekeep.jobs.service import WAREHOUSE_CONFIG_KEY
from tablekeep.session import session_builder
from tests.awkward_tables import write_edge_case_tables
from tests.support import make_df_factory


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose any dependence on the session time zone.
    session = (
        session_builder("tablekeep-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Thousands of small queries share this session and can reuse most of the generated code.
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        # Report running tasks immediately so recovery tests can inject faults into short stages too.
        .config("spark.ui.liveUpdate.period", "0")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return make_df_factory(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"t{uuid.uuid4().hex[:8]}_", buckets=2
    )


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lasting_warehouse(spark, set_conf, tmp_path):
    """Configure a shared warehouse for the built-in jobs and drop its tables on teardown."""
    root = tmp_path / "lasting"
    set_conf(WAREHOUSE_CONFIG_KEY, str(root))
    yield Warehouse(spark, str(root))
    for schema in root.glob("[a-z]*"):
        for table in schema.iterdir():
            spark.sql(f"DROP TABLE IF EXISTS {schema.name}.{table.name}")


@pytest.fixture
def no_broadcasts(set_conf):
    """Disable automatic broadcast joins."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")
