import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import connect_duckdb
from tremorgrid.cli import discover_queries
from tremorgrid.session import build_session
from tremorgrid.sources.warehouse import Warehouse

QUERY_THREADS = 4


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="folder of TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, which must not affect any result."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def written(monkeypatch):
    """Capture DataFrames written to Parquet during the test, as tables or intermediate results."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def running_queries(request, spark, data_dir):
    """Submit the selected tests' queries up front; small jobs finish much sooner concurrently."""
    query_names = dict.fromkeys(
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("query")
    )

    def run_query(name):
        return discover_queries()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(QUERY_THREADS)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries):
    """Return the Arrow result of the built-in query named by the test's `query` marker."""
    return running_queries[request.node.get_closest_marker("query").args[0]].result()
