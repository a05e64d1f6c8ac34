"""Data profiling and quality jobs. Violations are returned as results and never fail the run."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.operators import profiling, quality, sketches
from ledger_metrics.operators.quality import MAX_LAG_HOURS
from ledger_metrics.plans.defaults import DEFAULT_AS_OF
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.schema import CRITICAL_COLUMNS, LEDGER_COLUMNS, MONTH_COLUMN
from ledger_metrics.sources.fact_table import write_transactions
from ledger_metrics.sources.inputs import read_domains, read_input, read_ledger
from ledger_metrics.sources.warehouse import Warehouse
from ledger_metrics.warehousing.loading import warn_of_nulls


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = DEFAULT_AS_OF,
    max_lag_hours: float = MAX_LAG_HOURS,
) -> DataFrame:
    """Count checked rows and violations per rule, taking allowed values from `field_domains`."""
    domains = read_domains(spark, data_dir)
    return quality.quality_report(
        read_ledger(spark, data_dir), as_of, domains, max_lag_hours
    )


def list_rule_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = DEFAULT_AS_OF,
    max_lag_hours: float = MAX_LAG_HOURS,
) -> DataFrame:
    """List the quality report's violations, one row per transaction and failed rule."""
    domains = read_domains(spark, data_dir)
    return quality.rule_violations(
        read_ledger(spark, data_dir), as_of, domains, max_lag_hours
    )


def score_transaction_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = DEFAULT_AS_OF,
    max_lag_hours: float = MAX_LAG_HOURS,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Write each transaction with a pass flag per quality dimension and an overall score."""
    ledger = read_ledger(spark, data_dir).select(*LEDGER_COLUMNS)
    domains = read_domains(spark, data_dir)
    scored_df = quality.with_quality_scores(ledger, as_of, domains, max_lag_hours)
    table = Warehouse(spark, target, namespace).table(
        "scored_transactions", MONTH_COLUMN
    )
    written_df = write_transactions(scored_df, table)
    return written_df.select(*CRITICAL_COLUMNS, *quality.QUALITY_FLAGS, "quality_score")


def critical_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows missing a field required for loading, and warn if there are any."""
    staging = read_input(spark, data_dir, "ledger_staging")
    counts = materialize(profiling.critical_null_counts(staging))
    warn_of_nulls(counts.first())
    return counts


def label_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = ("customer_type", "subscription_plan"),
) -> DataFrame:
    """Compute value counts for the given categorical columns of the ledger."""
    return profiling.value_counts(read_ledger(spark, data_dir), columns)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by category and status as a baseline for outlier detection."""
    return sketches.amount_percentiles(read_ledger(spark, data_dir))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required fields in staged rows and whether each blocks the row's load."""
    return quality.check_completeness(read_input(spark, data_dir, "ledger_staging"))


def check_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged amounts that are unparseable, zero, or have fractional cents or a wrong sign."""
    return quality.check_amounts(read_input(spark, data_dir, "ledger_staging"))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categorical values not allowed by `field_domains`, with counts and when they occur."""
    domains = read_domains(spark, data_dir)
    return quality.check_domains(read_ledger(spark, data_dir), domains)


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, whether exact duplicates or conflicting versions."""
    return quality.check_unique_ids(read_ledger(spark, data_dir))


def check_id_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with a malformed ID or an ID prefix that does not match their category."""
    return quality.check_id_formats(read_ledger(spark, data_dir))


def check_plan_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription charges that carry no valid plan."""
    domains = read_domains(spark, data_dir)
    return quality.check_plan_consistency(read_ledger(spark, data_dir), domains)


def check_timestamps(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = DEFAULT_AS_OF,
    max_lag_hours: float = MAX_LAG_HOURS,
) -> DataFrame:
    """Find transactions that are future-dated or exceed the maximum load lag."""
    return quality.check_timestamps(read_ledger(spark, data_dir), as_of, max_lag_hours)
