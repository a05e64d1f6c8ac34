"""Jobs that correct, extend and remodel warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, zeroifnull

from ledger_metrics.errors import check_control_total
from ledger_metrics.functions.money import coalesce_zero, total
from ledger_metrics.functions.periods import Instant, as_utc, is_in_dates
from ledger_metrics.operators.conform import with_reporting_columns
from ledger_metrics.operators.recurring import monthly_metrics
from ledger_metrics.operators.timeline import filter_months
from ledger_metrics.operators.versions import audit_trail
from ledger_metrics.schema import CORE_COLUMNS, LEDGER_COLUMNS, MONTH_COLUMN
from ledger_metrics.sources.fact_table import (
    clustered,
    get_fact_table,
    read_transactions,
    write_transactions,
)
from ledger_metrics.sources.inputs import read_input, read_ledger
from ledger_metrics.sources.warehouse import Warehouse
from ledger_metrics.warehousing import changes, marts, restatement, star


def _ensure_fact_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    """Return the target warehouse, creating its fact table from the ledger if missing."""
    warehouse = Warehouse(spark, target)
    if not get_fact_table(warehouse).exists():
        write_transactions(read_ledger(spark, data_dir), get_fact_table(warehouse))
    return warehouse


def _split_at_cutoff(ledger: DataFrame, cutoff: Instant) -> tuple[DataFrame, DataFrame]:
    """Split rows by load time into (before the cutoff or null, at or after the cutoff)."""
    created_at = col("created_at")
    cutoff = as_utc(cutoff)
    return ledger.filter(created_at.isNull() | (created_at < cutoff)), ledger.filter(
        created_at >= cutoff
    )


def deduplicate_ledger(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write only the latest version of each transaction, retaining the duplicates for audit."""
    ledger = read_ledger(spark, data_dir).drop(MONTH_COLUMN)
    return changes.deduplicate(ledger, Warehouse(spark, target))


def merge_ledger_updates(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the fact table and return its rows with their merge outcome.

    If the target has no fact table, it is initialised from the ledger.
    """
    table = get_fact_table(_ensure_fact_table(spark, data_dir, target))
    merged = changes.merge_updates(table, read_input(spark, data_dir, "ledger_updates"))
    return merged.select(*LEDGER_COLUMNS, "outcome")


def restate_derived_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply the change feed to the fact table and derived tables; return the restated figures.

    Tables missing from the target are first built from the ledger.
    """
    warehouse = _ensure_fact_table(spark, data_dir, target)
    return restatement.restate_marts(
        warehouse, read_input(spark, data_dir, "ledger_updates")
    )


def transaction_audit_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None
) -> DataFrame:
    """Write the ordered version history of each transaction, with the fields that changed."""
    trail = audit_trail(
        read_ledger(spark, data_dir), read_input(spark, data_dir, "ledger_updates")
    )
    return (
        Warehouse(spark, target, namespace)
        .table("transaction_audit_trail")
        .replace(trail)
    )


def refresh_metrics_for_late_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2025-03-01",
    target: str | None = None
) -> DataFrame:
    """Restate published monthly metrics for rows loaded since a cutoff; return old and new values.

    If the target has no metrics table, it is first built as of the cutoff.
    """
    ledger = read_ledger(spark, data_dir)
    warehouse = Warehouse(spark, target)
    table = warehouse.table(marts.MONTHLY_METRICS)
    baseline_df, late_df = _split_at_cutoff(ledger, cutoff)
    if not table.exists():
        marts.publish_mart(baseline_df, warehouse, marts.MONTHLY_METRICS)
    affected_months = marts.restate_monthly_metrics(ledger, late_df, warehouse)
    previous_metrics = monthly_metrics(
        filter_months(baseline_df, affected_months)
    ).unionByName(table.read().filter(~is_in_dates("month", affected_months)))
    return (
        table.read()
        .join(
            previous_metrics.toDF("month", "mrr_before", "customers_before"),
            "month",
            "left",
        )
        .select(
            "month",
            coalesce_zero("mrr_before").alias("mrr_before"),
            zeroifnull("customers_before").alias("customers_before"),
            "mrr",
            "active_customers",
            is_in_dates("month", affected_months).alias("refreshed"),
        )
    )


def evolve_ledger_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2024-07-01",
    target: str | None = None
) -> DataFrame:
    """Append rows loaded since a cutoff to a ten-column fact table, using the extended schema.

    The table must contain the rows loaded before the cutoff, and is created from them if missing.
    Existing files are not rewritten, so their new columns read as null. Later runs incrementally
    append the rows loaded since the previous run. The job fails without publishing the append if
    the resulting row count differs from the ledger's. Returns control totals.
    """
    ledger = read_ledger(spark, data_dir)
    table = get_fact_table(Warehouse(spark, target))
    baseline_df, recent_df = _split_at_cutoff(ledger, cutoff)
    if not table.exists():
        write_transactions(baseline_df.select(*CORE_COLUMNS), table)
    load_time = unix_micros("created_at")
    high_watermark = read_transactions(table).agg(F.max(load_time)).first()[0]
    new_df = (
        recent_df
        if high_watermark is None
        else recent_df.filter(load_time > high_watermark)
    )
    staged = table.stage_append(clustered(with_reporting_columns(new_df)))
    check_control_total(
        "rows of the extended table", ledger.count(), staged.read().count()
    )
    staged.publish()
    return (
        table.read()
        .groupBy(col(MONTH_COLUMN).alias("month"), "fiscal_period", "is_recurring")
        .agg(
            count("*").alias("row_count"),
            total().alias("total_amount"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the ledger as a star schema and return each customer with their fact table totals."""
    warehouse = Warehouse(spark, target)
    star.publish_star_schema(read_ledger(spark, data_dir), warehouse)
    customers = warehouse.table(star.DIM_CUSTOMER).read()
    totals = (
        warehouse.table(star.STAR_FACT_TABLE)
        .read()
        .groupBy("customer_key")
        .agg(count("*").alias("fact_rows"), total().alias("net_amount"))
    )
    attribute_columns = ("customer_type", "region", "first_seen", "last_seen")
    return customers.join(totals, "customer_key").select(
        "customer_id", "customer_key", *attribute_columns, "fact_rows", "net_amount"
    )


# DuckDB reference query for testing `build_star_schema`. Omits the surrogate key.
CUSTOMER_TOTALS_SQL = """
SELECT customer_id,
       last(customer_type ORDER BY timestamp, customer_type)
         FILTER (customer_type IS NOT NULL) AS customer_type,
       last(region ORDER BY timestamp, region) FILTER (region IS NOT NULL) AS region,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(*) AS fact_rows, sum(amount) AS net_amount
FROM ledger
GROUP BY customer_id
"""
