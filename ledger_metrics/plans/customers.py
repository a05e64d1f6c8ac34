"""Reports on retention, segments and unit economics."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.operators import (
    drill_downs,
    plan_changes,
    retention,
    segments,
    unit_economics,
)
from ledger_metrics.plans.defaults import LAST_FULL_MONTH
from ledger_metrics.sources.inputs import read_input, read_ledger


def cohort_retention_by_first_day(
    spark: SparkSession, data_dir: str, *, max_months: int = 12
) -> DataFrame:
    """Compute retention for daily cohorts based on each customer's first subscription date."""
    return retention.cohort_retention(read_ledger(spark, data_dir), "day", max_months)


def cohort_retention_by_segment(
    spark: SparkSession, data_dir: str, *, max_months: int = 12
) -> DataFrame:
    """Compute monthly cohort retention by initial customer type, region and plan."""
    ledger = read_ledger(spark, data_dir)
    return drill_downs.cohort_retention_by_segment(ledger, max_months=max_months)


def monthly_retention(
    spark: SparkSession, data_dir: str, *, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute retained subscribers as a share of the current and previous month's subscribers."""
    return retention.monthly_retention(read_ledger(spark, data_dir), by)


def churn_rate(
    spark: SparkSession, data_dir: str, *, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute monthly churn using both the finance reports' formula and actual customer losses."""
    return retention.churn_rate(read_ledger(spark, data_dir), by)


def refund_adjusted_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn of paying customers, treating a full refund as churn."""
    return retention.refund_adjusted_churn(read_ledger(spark, data_dir))


def customer_survival(
    spark: SparkSession, data_dir: str, *, month: str = LAST_FULL_MONTH
) -> DataFrame:
    """Compute subscriber survival probability by tenure in months, per yearly cohort."""
    return retention.survival_curves(read_ledger(spark, data_dir), month)


def net_revenue_retention(
    spark: SparkSession, data_dir: str, *, horizon: int = 12, by: tuple[str, ...] = ()
) -> DataFrame:
    """Subscription revenue a year on, among the customers present in both months."""
    return retention.net_revenue_retention(read_ledger(spark, data_dir), horizon, by=by)


def net_revenue_retention_with_churn(
    spark: SparkSession, data_dir: str, *, horizon: int = 12, by: tuple[str, ...] = ()
) -> DataFrame:
    """Subscription revenue a year on, with the customers who left counted as lost."""
    ledger = read_ledger(spark, data_dir)
    return retention.net_revenue_retention(ledger, horizon, include_churned=True, by=by)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer upgrades and downgrades between plans."""
    return plan_changes.plan_transitions(read_ledger(spark, data_dir))


def addon_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each plan's subscribers who buy add-ons, by month."""
    return plan_changes.addon_adoption(read_ledger(spark, data_dir))


def customer_segments_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer counts and gross sales by customer type and region."""
    return segments.customer_segments(read_ledger(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed net revenue and customer counts per customer type."""
    return segments.revenue_by_segment(read_ledger(spark, data_dir))


def segments_in_region(
    spark: SparkSession, data_dir: str, *, region: str = "US"
) -> DataFrame:
    """Compute customer counts and net revenue per customer type within one region."""
    return segments.segments_in_region(read_ledger(spark, data_dir), region)


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and customer counts by type, region and plan, including all subtotals."""
    return segments.revenue_breakdown(read_ledger(spark, data_dir))


def top_customers_by_segment(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the top customers per customer type and year, with their revenue concentration."""
    return segments.top_customers(read_ledger(spark, data_dir), top)


def monthly_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute marketing spend per newly acquired subscriber, by month."""
    return unit_economics.acquisition_cost(read_ledger(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's gross sales and days from first to last purchase."""
    return unit_economics.customer_value(read_ledger(spark, data_dir))


def lifetime_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer lifetime value per customer type."""
    return unit_economics.lifetime_value(read_ledger(spark, data_dir))


def ltv_cac_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LTV/CAC per customer type from account managers' LTV and marketing's CAC inputs."""
    return unit_economics.ltv_cac_ratio(
        read_input(spark, data_dir, "customer_lifetime_values"),
        read_input(spark, data_dir, "customer_acquisition_costs"),
    )


def unit_economics_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LTV/CAC per customer type using only the ledger."""
    return unit_economics.unit_economics(read_ledger(spark, data_dir))


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's cumulative revenue to the marketing spend in its acquisition month."""
    return unit_economics.cohort_payback(read_ledger(spark, data_dir))
