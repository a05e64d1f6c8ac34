"""Streaming jobs. Each reads an input table's files as they arrive and returns its output table.

A job rerun with the same `target` resumes from its checkpoint. It stops after processing all
available data unless a trigger `interval` is set. `files_per_batch` limits the micro-batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from ledger_metrics.functions.money import total
from ledger_metrics.models.amount_clusters import resolve_centers
from ledger_metrics.plans.defaults import ANOMALY_CENTERS
from ledger_metrics.schema import LEDGER_COLUMNS, MONTH_COLUMN
from ledger_metrics.sources.inputs import read_domains, stream_input
from ledger_metrics.sources.warehouse import Warehouse
from ledger_metrics.streaming import ingest, monitors, recoveries


def stream_load_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load staged rows as they arrive, deduplicating redelivered records; return monthly totals."""
    staging = stream_input(spark, data_dir, "ledger_staging", files_per_batch)
    facts = ingest.run_streaming_load(
        staging, Warehouse(spark, target), interval
    ).read()
    return facts.groupBy(col(MONTH_COLUMN).alias("month")).agg(
        count("*").alias("rows_loaded"),
        count_distinct("customer_id").alias("customer_count"),
        total().alias("amount_loaded"),
    )


def stream_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update recurring revenue and active customers per month."""
    ledger = stream_input(spark, data_dir, "ledger", files_per_batch)
    return ingest.maintain_monthly_metrics(
        ledger, Warehouse(spark, target), interval
    ).read()


def stream_apply_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each changed transaction from the change feed."""
    updates = stream_input(spark, data_dir, "ledger_updates", files_per_batch)
    table = ingest.maintain_current_versions(
        updates, Warehouse(spark, target), interval, buckets
    )
    return table.read().select(*LEDGER_COLUMNS, "update_id")


def stream_match_retries(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Report each recovered payment once its failure and its retry have both arrived."""
    ledger = stream_input(spark, data_dir, "ledger", files_per_batch)
    return recoveries.report_recoveries(
        ledger, Warehouse(spark, target), interval
    ).read()


def stream_failure_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor payment failure rates by region over a one-day sliding window and flag spikes."""
    ledger = stream_input(spark, data_dir, "ledger", files_per_batch)
    return monitors.monitor_failure_rates(
        ledger, Warehouse(spark, target), interval
    ).read()


def stream_score_failed_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    centers: tuple[float, ...] = ANOMALY_CENTERS,
    model: str | None = None,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score failed payments as they arrive, using `centers` or a saved `model`."""
    ledger = stream_input(spark, data_dir, "ledger", files_per_batch)
    centroids = resolve_centers(spark, centers, model)
    return monitors.run_streaming_scoring(
        ledger, centroids, Warehouse(spark, target), interval
    ).read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute data quality scores for incoming transactions by load date."""
    ledger = stream_input(spark, data_dir, "ledger", files_per_batch)
    domains = read_domains(spark, data_dir)
    return monitors.monitor_quality(
        ledger, domains, Warehouse(spark, target), interval
    ).read()
