"""Tests that job results are unchanged when shuffle output is lost, simulating executor loss."""

import pytest

from ledger_metrics.plans.registry import discover_jobs
from ledger_metrics.plans.sql import load_sql_definitions
from tests.comparing import assert_matches_sql
from tests.faults import losing_shuffle_output


@pytest.mark.parametrize("name", ["refund_attribution", "deduplicate_ledger"])
def test_job_recomputes_lost_shuffle_output(spark, awkward_dir, name):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            discover_jobs()[name](spark, awkward_dir),
            load_sql_definitions()[name],
            awkward_dir,
        )
