import os
from pathlib import Path

import pytest

from ledger_metrics.plans.registry import discover_jobs
from ledger_metrics.session import build_session
from ledger_metrics.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables

# Test queries are tiny, so full JIT optimization of their generated code would only add overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a non-UTC time zone to catch timezone-dependent results."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "8",
            "spark.stage.maxConsecutiveAttempts": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Return a function that runs a job on a directory, a dict of tables or a list of ledger rows."""

    def run(name: str, source: str | dict[str, list] | list, **options):
        if not isinstance(source, str):
            tables = source if isinstance(source, dict) else {"ledger": source}
            source = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        return discover_jobs()[name](spark, source, **options)

    return run
