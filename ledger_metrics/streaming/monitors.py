"""Streaming monitors for payment failures and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from ledger_metrics.functions.money import total_or_zero
from ledger_metrics.functions.predicates import is_failed, is_payment_attempt
from ledger_metrics.operators.anomalies import Centers, score_failed_payments
from ledger_metrics.operators.quality import Domains, daily_quality
from ledger_metrics.schema import CRITICAL_COLUMNS
from ledger_metrics.sources.warehouse import Table, Warehouse
from ledger_metrics.streaming.runner import append_stream, overwrite_from_stream

ALERT_MIN_ATTEMPTS = 10
ALERT_FAILURE_PCT = 20


def failure_rates(
    transactions: DataFrame,
    duration: str = "24 hours",
    slide: str = "6 hours",
    min_attempts: int = ALERT_MIN_ATTEMPTS,
    failure_pct: int = ALERT_FAILURE_PCT,
) -> DataFrame:
    """Aggregate payment attempts by region and sliding window; flag failure spikes in `alert`."""
    attempts = col("attempts")
    failed = col("failed")
    return (
        transactions.filter(is_payment_attempt())
        .groupBy(
            window("timestamp", duration, slide)["start"].alias("period_start"),
            "region",
        )
        .agg(
            count("*").alias("attempts"),
            count_if(is_failed()).alias("failed"),
            total_or_zero(where=is_failed()).alias("failed_amount"),
        )
        .withColumn(
            "alert",
            (attempts >= min_attempts) & (failed * 100 >= attempts * failure_pct),
        )
    )


def monitor_failure_rates(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> Table:
    """Maintain the `failure_rates` table. Streaming state is one row per window and region."""
    table = warehouse.table("failure_rates")
    overwrite_from_stream(failure_rates(transactions), table, interval=interval)
    return table


def run_streaming_scoring(
    transactions: DataFrame,
    centers: Centers,
    warehouse: Warehouse,
    interval: str | None = None,
) -> Table:
    """Append failed payments with anomaly scores to `scored_failures`. The query is stateless."""
    table = warehouse.table("scored_failures")
    scored = score_failed_payments(transactions, centers).select(
        *CRITICAL_COLUMNS, "centroid_id", "distance", "is_anomaly"
    )
    append_stream(scored, table, interval=interval)
    return table


def monitor_quality(
    transactions: DataFrame,
    domains: Domains,
    warehouse: Warehouse,
    interval: str | None = None,
) -> Table:
    """Maintain the `daily_quality` table. Streaming state is one row per day."""
    table = warehouse.table("daily_quality")
    overwrite_from_stream(
        daily_quality(transactions, domains), table, interval=interval
    )
    return table
