import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from wattcurve.jobs import JOBS
from wattcurve.operators.skew import HEAVY_ZONE_ROWS_SETTING
from wattcurve.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a non-UTC zone to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the provided sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of the provided tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small synthetic tables with many edge cases and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def heavy_zone_rows(spark):
    """Yield a setter for the row threshold at which a skewed zone is split across tasks."""
    yield lambda threshold: spark.conf.set(HEAVY_ZONE_ROWS_SETTING, str(threshold))
    spark.conf.unset(HEAVY_ZONE_ROWS_SETTING)


@pytest.fixture
def executed_plans(spark):
    """Yield a function that runs a job and returns the physical plan of each executed query."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_plans(job, *args) -> list[str]:
        spark.range(1).collect()
        first_id = get_latest_execution_id() + 1
        job(spark, *args).collect()
        exec_ids = range(first_id, get_latest_execution_id() + 1)
        return [
            status_store.execution(exec_id).get().physicalPlanDescription()
            for exec_id in exec_ids
        ]

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield capture_plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="session")
def finished_jobs() -> dict:
    return {}


@pytest.fixture
def job_result(spark, request, finished_jobs):
    """Return a function that gets a job's result, for tests parametrized by job ``name``.

    Query planning dominates the runtime of small jobs, so the first test case runs the batch jobs
    of all selected cases concurrently. A job's exception is still raised in its own test case.
    """
    cases = [
        item for item in request.session.items if item.function is request.function
    ]
    job_names = [case.callspec.params["name"] for case in cases]

    def run_job(name: str, input_dir: str):
        return JOBS[name](spark, input_dir).toArrow()

    def get_result(name: str, input_dir: str):
        if request.function not in finished_jobs:
            with ThreadPoolExecutor(6) as pool:
                finished_jobs[request.function] = {
                    job_name: pool.submit(run_job, job_name, input_dir)
                    for job_name in job_names
                    if not job_name.startswith("stream_")
                }
        future = finished_jobs[request.function].pop(name, None)
        return future.result() if future else run_job(name, input_dir)

    return get_result
