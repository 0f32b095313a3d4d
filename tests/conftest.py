import os
import uuid

import pytest

from shoptrail.session import build_session, overriding
from shoptrail.sources.catalog import CatalogTable
from tests.awkward import generate_edge_case_tables
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # Use only the C1 JIT compiler: the tests run thousands of tiny jobs, for which C2 never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def entry(spark):
    """Return a catalog table reference in a database that does not exist yet."""
    return CatalogTable(spark, f"shop_{uuid.uuid4().hex}", "events")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be on large data."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
