"""Test every job that has an exact SQL definition against the result of that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledger_metrics.plans.registry import discover_jobs
from ledger_metrics.plans.sql import load_sql_definitions
from tests.comparing import assert_matches_sql

SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def compare_job_to_sql(job_name: str, data_dir: str) -> None:
        assert_matches_sql(
            discover_jobs()[job_name](spark.newSession(), data_dir),
            SQL_DEFINITIONS[job_name],
            data_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare_job_to_sql, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
