"""Reports on failed, duplicate, refunded and unusual payments.

The anomaly jobs load centres from the warehouse directory `model` if set, or else use `centers`.
"""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.models import amount_clusters
from ledger_metrics.operators import anomalies, payments
from ledger_metrics.operators.anomalies import ANOMALOUS_CLUSTER
from ledger_metrics.operators.payments import MAX_RETRY_DAYS
from ledger_metrics.plans.defaults import ANOMALY_CENTERS, DEFAULT_AS_OF
from ledger_metrics.schema import LEDGER_COLUMNS
from ledger_metrics.sources.inputs import read_input, read_ledger
from ledger_metrics.sources.warehouse import Warehouse


def match_retries(
    spark: SparkSession, data_dir: str, *, max_days: int = MAX_RETRY_DAYS
) -> DataFrame:
    """Match each failed payment to its successful retry, if any."""
    return payments.match_retries(read_ledger(spark, data_dir), max_days)


def payment_recovery_rates(
    spark: SparkSession, data_dir: str, *, max_days: int = MAX_RETRY_DAYS
) -> DataFrame:
    """Compute first-attempt failure and retry recovery rates by month and region."""
    return payments.recovery_rates(read_ledger(spark, data_dir), max_days)


def detect_double_charges(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 120
) -> DataFrame:
    """Subscription payments that look like a second charge for the same thing."""
    return payments.find_duplicate_charges(read_ledger(spark, data_dir), gap_seconds)


def flag_unusual_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 365,
    min_payments: int = 3,
    factor: float = 2,
) -> DataFrame:
    """Find payments far above the customer's largest payment in the lookback window."""
    return payments.find_unusual_payments(
        read_ledger(spark, data_dir), days, min_payments, factor
    )


def refund_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the preceding charge and flag whether the customer was charged again."""
    return payments.attribute_refunds(read_ledger(spark, data_dir))


def reconcile_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between collected revenue and the processor's settlement report."""
    settlements = read_input(spark, data_dir, "processor_settlements")
    return payments.reconcile_settlements(read_ledger(spark, data_dir), settlements)


def settlement_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute processor fees and days to payout by month."""
    settlements = read_input(spark, data_dir, "processor_settlements")
    return payments.settlement_costs(read_ledger(spark, data_dir), settlements)


def open_payment_aging(
    spark: SparkSession, data_dir: str, *, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate pending and disputed amounts by region and age."""
    return payments.open_payment_aging(read_ledger(spark, data_dir), as_of)


def payment_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    centers: tuple[float, ...] = ANOMALY_CENTERS,
    model: str | None = None,
    centroid_id: int = ANOMALOUS_CLUSTER,
    match: str = "amount",
) -> DataFrame:
    """Find transactions whose amount matches a failed payment in the anomalous cluster."""
    ledger = read_ledger(spark, data_dir).select(*LEDGER_COLUMNS)
    centroids = amount_clusters.resolve_centers(spark, centers, model)
    return anomalies.payment_anomalies(ledger, centroids, centroid_id, match)


def train_and_flag_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    seed: int = 42,
    train: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Train and save the anomaly model, then score failed payments with the saved model."""
    ledger = read_ledger(spark, data_dir)
    warehouse = Warehouse(spark, target)
    if train:
        amount_clusters.save_model(
            amount_clusters.fit_clusters(ledger, k, seed), warehouse
        )
    return anomalies.score_failed_payments(
        ledger, amount_clusters.load_centers(warehouse)
    ).select("transaction_id", "amount", "centroid_id", "center", "is_anomaly")


def refine_amount_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    centers: tuple[float, ...] = ANOMALY_CENTERS,
    model: str | None = None,
    max_iterations: int = 30,
    target: str | None = None,
) -> DataFrame:
    """Retrain the anomaly model deterministically from the given initial centres and save it."""
    centroids = amount_clusters.resolve_centers(spark, centers, model)
    clusters = amount_clusters.refine_clusters(
        read_ledger(spark, data_dir), centroids, max_iterations
    )
    return amount_clusters.save_model(clusters, Warehouse(spark, target))
