"""Tests for auditable jobs: load lineage, version history, restatements and regional extracts."""

import hmac
from collections import Counter

import pytest

from ledger_metrics.scaling.scratch import create_small_table
from ledger_metrics.sources.fact_table import get_fact_table
from ledger_metrics.sources.warehouse import Version
from ledger_metrics.warehousing import marts
from ledger_metrics.warehousing.extracts import REGIONAL_EXTRACTS, pseudonymize
from ledger_metrics.warehousing.lineage import LOAD_LOG
from ledger_metrics.warehousing.loading import QUARANTINE
from tests.building import collect_multiset, staged_row, collect_tuples, txn

# Dummy secret for tests only.
SECRET = "not a real secret"


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a runner that interrupts a job just before it publishes the given table version."""

    def run_until_interrupted(table_name: str, version_number: int, job) -> None:
        def publish_or_interrupt(version, original_publish=Version.publish):
            if (
                version.location.path.endswith(table_name)
                and version.number == version_number
            ):
                raise InterruptedError
            original_publish(version)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Version, "publish", publish_or_interrupt)
            job()

    return run_until_interrupted


def test_load_records_lineage_and_is_idempotent(run_job, warehouse, stopped_at):
    rows = [
        staged_row(1, "2024-01-06 09:00:00"),
        staged_row(2, "2025-02-28", amount="none"),
        staged_row(3, "2025-03-01"),
        staged_row(4, "2025-06-01"),
    ]

    def run_load():
        tables = {"ledger_staging": rows}
        return run_job("load_with_lineage", tables, target=warehouse.location.path)

    stopped_at("fact_transactions", 1, run_load)
    for _ in range(2):
        lineage = collect_tuples(
            run_load(), "row_id", "load_id", "loaded_at", "created_at", "is_late"
        )
        assert sorted(lineage) == [
            (1, 1, "2025-03-01 00:00:00", "2024-01-06 09:00:00", False),
            (3, 2, "2025-05-20 00:00:00", "2025-03-01 00:00:00", True),
            (4, 2, "2025-05-20 00:00:00", "2025-06-01 00:00:00", True),
        ]
        quarantine_df = warehouse.table(QUARANTINE).read()
        assert collect_tuples(quarantine_df, "row_id", "load_id", "reject_reason") == [
            (2, 1, "amount")
        ]
        load_log_df = warehouse.table(LOAD_LOG).read().drop("loaded_at")
        assert sorted(collect_tuples(load_log_df)) == [
            (1, 2, 0, 1, 1, 0),
            (2, 4, 2, 2, 0, 2),
        ]
        assert get_fact_table(warehouse).current().number == 2
    assert run_job("check_timestamps", warehouse.location.path).count() == 2


def test_audit_trail_orders_versions_and_lists_changed_columns(run_job):
    failed_status = {"payment_status": "Failed"}
    updated_at = "2024-02-01 00:00:00"
    tables = {
        "ledger": [
            *[txn("2024-01-01", **failed_status)] * 2,
            txn("2024-01-01", updated_at=updated_at),
        ],
        "ledger_updates": [
            *[txn("2024-01-01", 11, region=None, updated_at=updated_at, update_id=8)]
            * 2,
            txn("2024-01-01", updated_at=updated_at, update_id=7),
            txn("2024-01-02", updated_at="2024-01-15", update_id=9, **failed_status),
        ],
    }
    columns = ("version", "update_id", "superseded_at", "is_current", "changed_columns")
    assert sorted(
        collect_tuples(run_job("transaction_audit_trail", tables), *columns)
    ) == [
        (1, None, "2024-01-15 00:00:00", False, None),
        (2, 9, updated_at, False, "timestamp"),
        (3, None, updated_at, False, "timestamp,payment_status"),
        (4, 7, updated_at, False, ""),
        (5, 8, None, True, "amount,region"),
    ]


@pytest.mark.parametrize(
    "stop", [("restated_figures", 1), (marts.CUSTOMER_SEGMENTS, 2)]
)
def test_restatement_is_idempotent_after_interruption(
    run_job, warehouse, stopped_at, stop
):
    tables = {
        "ledger": [
            txn("2024-01-10"),
            txn("2024-03-10", 5, "B", transaction_id="b", region="EU"),
        ],
        "ledger_updates": [txn("2024-02-10", 12, update_id=1, updated_at="2024-06-01")],
    }

    def run_restatement():
        return run_job("restate_derived_tables", tables, target=warehouse.location.path)

    stopped_at(*stop, run_restatement)
    for _ in range(2):
        assert collect_multiset(run_restatement()) == Counter(
            [
                ("monthly_metrics", "2024-01-01", None, None, None, 1, None, 10, None),
                ("monthly_metrics", "2024-02-01", None, None, None, None, 1, None, 12),
                ("cohort_retention", "2024-01-01", 0, None, None, 1, None, None, None),
                ("cohort_retention", "2024-02-01", 0, None, None, None, 1, None, None),
                ("customer_segments", None, None, "SMB", "US", 1, 1, 10, 12),
            ]
        )
    for name, build in marts.MARTS.items():
        assert collect_multiset(warehouse.table(name).read()) == collect_multiset(
            build(get_fact_table(warehouse).read())
        )


@pytest.mark.parametrize("secret", [SECRET, "é" * 40])
def test_pseudonymize_matches_hmac_sha256(spark, secret):
    names_df = create_small_table(spark, [("CUST_1",), ("",), ("顧客",)], "name string")
    for name, token in names_df.select(
        "name", pseudonymize(names_df["name"], secret)
    ).collect():
        assert token == hmac.new(secret.encode(), name.encode(), "sha256").hexdigest()


def test_regional_extracts_are_self_contained_and_overwritten_on_rerun(
    spark, run_job, tmp_path
):
    def publish_extracts(*regions: str | None):
        rows = [txn("2024-01-01", region=region) for region in regions]
        return run_job(
            "publish_regional_extracts", rows, secret=SECRET, target=str(tmp_path)
        )

    extracts_dir = tmp_path / REGIONAL_EXTRACTS
    published_df = publish_extracts("US", "EU", "eu", None)
    assert collect_multiset(published_df, "extract_region") == {
        ("US",): 1,
        ("EU",): 1,
        (None,): 2,
    }
    assert len(collect_multiset(published_df, "customer_token")) == 1
    eu_df = spark.read.parquet(str(extracts_dir / "extract=EU"))
    assert (
        collect_tuples(eu_df, "region") == [("EU",)]
        and "customer_id" not in eu_df.columns
    )
    assert all(field.metadata["classification"] for field in eu_df.schema)

    publish_extracts("US")
    assert [path.name for path in extracts_dir.glob("extract=*")] == ["extract=US"]
    assert publish_extracts().isEmpty()


def test_publishing_extracts_to_target_requires_secret(run_job, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        run_job("publish_regional_extracts", [], target=str(tmp_path))
