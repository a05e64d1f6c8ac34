import pytest

from ledger_metrics.scaling.scratch import materialize, create_small_table
from ledger_metrics.session import session_options
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return `EDGE_CASE_ROWS` with extra columns that collide with names the operators use."""
    return materialize(
        with_conflicting_columns(
            create_small_table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
        )
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(create_small_table(spark, [], DOCUMENT_SCHEMA))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that lookups run as they would on large data."""
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
