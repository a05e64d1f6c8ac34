"""Jobs that publish derived tables. Each reads back and returns the published table."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.operators import drill_downs, kpis, plan_changes, sketches
from ledger_metrics.sources.inputs import read_domains, read_ledger
from ledger_metrics.sources.warehouse import Warehouse
from ledger_metrics.warehousing import extracts, marts

# This secret is public, so it is only safe for trial runs, whose output is not shared.
_TRIAL_SECRET = "trial run"


def publish_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None
) -> DataFrame:
    """Publish recurring revenue and active customers per month."""
    warehouse = Warehouse(spark, target, namespace)
    return marts.publish_mart(
        read_ledger(spark, data_dir), warehouse, marts.MONTHLY_METRICS
    )


def publish_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None
) -> DataFrame:
    """Publish each monthly cohort's subscriber retention over the following twelve months."""
    warehouse = Warehouse(spark, target, namespace)
    return marts.publish_mart(
        read_ledger(spark, data_dir), warehouse, marts.COHORT_RETENTION
    )


def publish_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None
) -> DataFrame:
    """Publish customer counts and net revenue by customer type and region."""
    warehouse = Warehouse(spark, target, namespace)
    return marts.publish_mart(
        read_ledger(spark, data_dir), warehouse, marts.CUSTOMER_SEGMENTS
    )


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None
) -> DataFrame:
    """Publish the executive summary table of ten KPIs per month."""
    table = Warehouse(spark, target, namespace).table("kpi_summary")
    return table.replace(kpis.kpi_summary(read_ledger(spark, data_dir)))


def kpi_summary_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None
) -> DataFrame:
    """Publish the ten KPIs for each customer type, region and plan."""
    table = Warehouse(spark, target, namespace).table("kpi_summary_by_segment")
    return table.replace(drill_downs.kpis_by_segment(read_ledger(spark, data_dir)))


def publish_regional_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    secret: str | None = None,
    target: str | None = None
) -> DataFrame:
    """Publish transactions to one directory per region, with customers pseudonymised.

    `secret` is required when `target` is set; `--secret @file` reads it from a file.
    """
    secret = _TRIAL_SECRET if secret is None and target is None else secret
    ledger = read_ledger(spark, data_dir)
    domains = read_domains(spark, data_dir)
    return extracts.publish_regional_extracts(
        ledger, Warehouse(spark, target), secret, domains
    )


def customer_plan_history(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None
) -> DataFrame:
    """Publish each customer's effective-dated plan history for point-in-time reporting."""
    table = Warehouse(spark, target, namespace).table("customer_plan_history")
    return table.replace(plan_changes.plan_history(read_ledger(spark, data_dir)))


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None
) -> DataFrame:
    """Publish monthly sketches and estimate distinct subscribers by month, quarter and year."""
    table = Warehouse(spark, target, namespace).table("subscriber_sketches")
    sketches_df = table.replace(
        sketches.subscriber_sketches(read_ledger(spark, data_dir))
    )
    return sketches.estimate_subscribers(sketches_df)
