"""Reports on recurring revenue and revenue recognition."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.operators import (
    drill_downs,
    plan_changes,
    recognition,
    recurring,
    yearly_billing,
)
from ledger_metrics.sources.inputs import read_ledger


def mrr_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly recurring revenue (MRR) across its three definitions."""
    return recurring.mrr_by_basis(read_ledger(spark, data_dir))


def arr_and_arpu(
    spark: SparkSession, data_dir: str, *, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute annual run rate (ARR) and average revenue per subscriber (ARPU) by month."""
    return recurring.arr_and_arpu(read_ledger(spark, data_dir), by)


def mrr_by_plan(
    spark: SparkSession, data_dir: str, *, month: str = "2023-05"
) -> DataFrame:
    """Compute MRR by plan for the given month."""
    return recurring.mrr_by_plan(read_ledger(spark, data_dir), month)


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge from opening to closing MRR for each month."""
    return recurring.mrr_movements(read_ledger(spark, data_dir))


def mrr_movements_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the MRR bridge per customer type, region and plan, with transfers between segments."""
    return drill_downs.mrr_movements_by_segment(read_ledger(spark, data_dir))


def mrr_with_yearly_billing(
    spark: SparkSession,
    data_dir: str,
    *,
    plans: tuple[str, ...] = yearly_billing.YEARLY_PLANS
) -> DataFrame:
    """Compute MRR, subscribers and churn, amortising yearly charges over twelve months."""
    return yearly_billing.mrr_with_yearly_billing(read_ledger(spark, data_dir), plans)


def revenue_by_plan_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-subscription revenue by the customer's effective plan at transaction time."""
    return plan_changes.revenue_by_plan_in_force(read_ledger(spark, data_dir))


def paying_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR and subscribers excluding free trials, along with trial conversions."""
    return recurring.paying_mrr(read_ledger(spark, data_dir))


def prorated_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR with each charge prorated by day across the months it covers."""
    return recurring.prorated_mrr(read_ledger(spark, data_dir))


def subscription_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly subscription metrics by customer type, by region and by plan."""
    return recurring.subscription_metrics_by_segment(read_ledger(spark, data_dir))


def plan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's subscriber count and share of MRR by month."""
    return plan_changes.plan_distribution(read_ledger(spark, data_dir))


def recognized_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions net of refunds by month and plan, in any status and completed only."""
    return recognition.recognized_revenue(read_ledger(spark, data_dir))


def recognition_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each collected subscription payment to the months in which it is earned."""
    return recognition.recognition_schedule(read_ledger(spark, data_dir))


def recognition_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by collection month and recognition month."""
    return recognition.recognition_waterfall(read_ledger(spark, data_dir))


def deferred_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's collections into deferred and immediately recognised revenue."""
    return recognition.deferred_revenue(read_ledger(spark, data_dir))


def deferred_revenue_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly deferred revenue roll-forward for the balance sheet."""
    return recognition.deferred_revenue_rollforward(read_ledger(spark, data_dir))
