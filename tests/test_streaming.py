"""Test that streaming jobs match batch results regardless of micro-batching and restarts."""

import os
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledger_metrics.operators.conform import split_valid, validate
from ledger_metrics.plans import streams
from ledger_metrics.plans.registry import discover_jobs
from ledger_metrics.session import session_options
from ledger_metrics.sources.inputs import read_input
from ledger_metrics.streaming.ingest import CURRENT_VERSIONS
from ledger_metrics.warehousing.loading import QUARANTINE
from tests.building import append_parquet_file, staged_row, collect_tuples, txn

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
SOURCE_TABLES = ("ledger", "ledger_staging", "ledger_updates")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_every_invalid_row_is_quarantined_once(spark, warehouse, awkward_dir):
    for _ in range(2):
        streams.stream_load_transactions(
            spark, awkward_dir, target=warehouse.location.path, files_per_batch=2
        )
    _, rejected_df = split_valid(
        validate(read_input(spark, awkward_dir, "ledger_staging"))
    )
    assert sorted(collect_tuples(warehouse.table(QUARANTINE).read())) == sorted(
        collect_tuples(rejected_df)
    )


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    def run_stream():
        return streams.stream_monthly_metrics(
            spark, str(tmp_path), target=str(tmp_path / "out")
        )

    append_parquet_file(tmp_path, "ledger", [txn("2024-01-10")])
    run_stream()
    os.utime(
        append_parquet_file(tmp_path, "ledger", [txn("2024-01-11", 5, "B")]), (0, 0)
    )
    assert collect_tuples(run_stream()) == [("2024-01-01", 15, 2)]


@pytest.mark.parametrize(
    "name", ["stream_score_failed_payments", "stream_match_retries"]
)
def test_table_restored_without_checkpoint_is_rejected(spark, tmp_path, name):
    append_parquet_file(
        tmp_path, "ledger", [txn("2024-01-10", payment_status="Failed")]
    )
    STREAMING_JOBS[name](spark, str(tmp_path), target=str(tmp_path / "out"))
    restored_dir = shutil.copytree(
        tmp_path / "out",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    append_parquet_file(
        tmp_path, "ledger", [txn("2024-01-11", payment_status="Failed")]
    )
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="checkpoint is not this table's"
        ):
            STREAMING_JOBS[name](spark, str(tmp_path), target=str(restored_dir))


def test_retry_matching_avoids_join_explosion_on_hot_key(run_job):
    failure_fields = {"transaction_id": "REV_1", "payment_status": "Failed"}
    time_suffixes = [f"00:00.{micros:06d}" for micros in range(20_000)]
    rows = [
        *(txn(f"2024-01-10 00:{suffix}", **failure_fields) for suffix in time_suffixes),
        *(
            txn(f"2024-01-10 23:{suffix}", transaction_id="RETRY_1")
            for suffix in time_suffixes
        ),
        txn("2024-01-11 00:00:00.000002", transaction_id="RETRY_1"),
    ]
    start_time = time.monotonic()
    assert run_job("stream_match_retries", rows).count() == 3
    assert time.monotonic() - start_time < 90


def test_update_batch_reads_and_rewrites_only_affected_buckets(
    run_job, tmp_path, warehouse
):
    def apply_updates(*updates: tuple[str, int]) -> set[str]:
        rows = [
            txn(
                "2024-01-10",
                transaction_id=transaction_id,
                update_id=update_id,
                updated_at="2024-02-01",
            )
            for transaction_id, update_id in updates
        ]
        append_parquet_file(tmp_path, "ledger_updates", rows)
        run_job(
            "stream_apply_updates",
            str(tmp_path),
            target=warehouse.location.path,
            buckets=4,
        )
        return set(warehouse.table(CURRENT_VERSIONS).current().folders())

    dirs_before = apply_updates(*((f"REV_{n}", n) for n in range(40)))
    dirs_after = apply_updates(("REV_0", 40))
    assert len(dirs_before) == 4 and len(dirs_before & dirs_after) == 3
    for bucket_dir in dirs_before & dirs_after:
        for path in Path(bucket_dir.removeprefix("file:")).glob("*.parquet"):
            # Corrupt the file so that the batch fails if it is read.
            path.write_text("not parquet")
    assert apply_updates(("REV_0", 40), ("REV_0", 0)) == dirs_after


def test_streaming_load_uses_single_state_store(run_job, tmp_path):
    tables = {"ledger_staging": [staged_row(row_id) for row_id in range(500)]}
    result_df = run_job("stream_load_transactions", tables, target=str(tmp_path))
    assert collect_tuples(result_df, "rows_loaded") == [(1,)]
    assert [path.name for path in tmp_path.glob("*/checkpoint/state/[0-9]*")] == ["0"]
