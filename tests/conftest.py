import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pitchledger.cli import JOBS
from pitchledger.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, sql_connection, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        local_cores=4,
        **{
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(data_root) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    with sql_connection(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def finished_jobs(request, spark, data_dir):
    """Run the jobs used by the selected tests concurrently, which is faster on small tables."""

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    tests = [item for item in request.session.items if "job_name" in item.fixturenames]
    job_names = dict.fromkeys(test.callspec.params["job_name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture
def job_result(finished_jobs, job_name):
    """Return the output columns and rows of the job under test."""
    return finished_jobs[job_name].result()


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small inputs span multiple partitions like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
