"""Build and publish the data marts that back the dashboards."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, when

from ledger_metrics.functions.money import total
from ledger_metrics.functions.periods import (
    event_month,
    is_in_dates,
    utc_midnight,
    utc_month,
)
from ledger_metrics.functions.predicates import is_revenue, is_subscription
from ledger_metrics.operators.customer_history import (
    aggregate_customer_months,
    explode_month_bitmaps,
    build_month_bitmaps,
)
from ledger_metrics.operators.recurring import monthly_metrics
from ledger_metrics.operators.retention import cohort_retention
from ledger_metrics.operators.segments import customer_segments
from ledger_metrics.operators.timeline import filter_months
from ledger_metrics.scaling.scratch import materialize, scratch_scope
from ledger_metrics.session import tasks_for
from ledger_metrics.sources.warehouse import (
    Delivery,
    Version,
    Warehouse,
    stage_concurrently,
)

MONTHLY_METRICS = "monthly_metrics"
COHORT_RETENTION = "cohort_retention"
CUSTOMER_SEGMENTS = "customer_segments"
SUBSCRIBER_MONTHS = "subscriber_months"

MARTS = {
    MONTHLY_METRICS: monthly_metrics,
    COHORT_RETENTION: partial(cohort_retention, grain="month"),
    CUSTOMER_SEGMENTS: partial(customer_segments, sales_only=False),
}

# Applied to a low estimate of the fact table's row count, so a task may cover several times as many.
_TRANSACTIONS_PER_TASK = 30_000


def publish_mart(transactions: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Rebuild one mart and return the published table."""
    return warehouse.table(name).replace(MARTS[name](transactions))


def stage_marts(transactions: DataFrame, warehouse: Warehouse) -> dict[str, Version]:
    """Stage a new version of every mart without publishing it."""
    with scratch_scope():
        inputs = _build_mart_inputs(transactions)
        writes = [
            (warehouse.table(name), build(inputs[name]))
            for name, build in MARTS.items()
        ]
        return dict(zip(MARTS, stage_concurrently(*writes), strict=True))


def publish_marts(transactions: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild all marts, publishing them only if every write succeeds."""
    for version in stage_marts(transactions, warehouse).values():
        version.publish()


def restate_monthly_metrics(
    transactions: DataFrame, batch_df: DataFrame, warehouse: Warehouse
) -> list[date]:
    """Recompute the months affected by `batch_df` from `transactions` and return those months.

    `transactions` must include the batch. Reads only the affected months and is idempotent.
    """
    months = _collect_billed_months(batch_df)
    _replace_metrics(
        months, monthly_metrics(filter_months(transactions, months)), warehouse
    )
    return months


def add_to_monthly_metrics(
    batch_df: DataFrame, warehouse: Warehouse, delivery: Delivery
) -> None:
    """Incrementally update `monthly_metrics` with one batch, without rereading earlier batches.

    Distinct customer counts are not additive, so a state table stores each batch's customer-months
    and flags first occurrences. Replaying a batch is idempotent, even after a partial failure.
    """
    history = warehouse.table(SUBSCRIBER_MONTHS)
    months = _collect_billed_months(batch_df)
    join_keys = ["month", "customer_id"]
    is_affected_month = is_in_dates("month", months)

    increment_df = aggregate_customer_months(
        batch_df.filter(is_subscription()), amount=total()
    )
    is_new = lit(True)
    if history.exists():
        existing_df = (
            history.read()
            .filter(is_affected_month & col("is_new"))
            .select(*join_keys, "is_new")
        )
        increment_df = increment_df.join(existing_df, join_keys, "left")
        is_new = col("is_new").isNull()
    # Sort by month so that later batches can use file statistics to skip unaffected months.
    increment_df = increment_df.select(
        *join_keys, "amount", is_new.alias("is_new")
    ).sortWithinPartitions("month")
    history.append(increment_df, delivery)

    metrics_df = (
        history.read()
        .filter(is_affected_month)
        .groupBy("month")
        .agg(total().alias("mrr"), count_if("is_new").alias("active_customers"))
    )
    _replace_metrics(months, metrics_df, warehouse)


def _build_customer_summary(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate the input for all marts in a single scan, to roughly one row per customer.

    Each customer-segment row holds the customer's revenue and subscription months. Rows flagged
    `is_total` have a null customer and segment, and hold one month's total subscription amount.
    """
    is_total = col("is_total")
    masked_columns = {
        c.name: when(~is_total, col(c.name)).alias(c.name, metadata=c.metadata)
        for c in transactions.select("customer_id", "customer_type", "region").schema
    }
    exploded_df = (
        transactions.filter(is_subscription() | is_revenue())
        .withColumn("is_total", explode(lit([False, True])))
        .withColumns(masked_columns)
        .withColumn("month", when(is_total, utc_month()))
    )
    return build_month_bitmaps(
        exploded_df,
        ["is_total", "month", "customer_type", "region"],
        where=is_subscription(),
        has_subscription=bool_or(is_subscription()),
        has_revenue=bool_or(is_revenue()),
        amount=total(where=when(is_total, is_subscription()).otherwise(is_revenue())),
    ).drop("month")


def _build_mart_inputs(transactions: DataFrame) -> dict[str, DataFrame]:
    """Materialize the customer summary and reshape it into equivalent transactions for each mart."""
    is_total = col("is_total")
    summary = (
        materialize(_build_customer_summary(transactions))
        # Partition by customer so that counting their months needs no further shuffle.
        .repartition(
            tasks_for(transactions, _TRANSACTIONS_PER_TASK, expansion=1), "customer_id"
        )
        .withColumn("transaction_type", when(col("has_subscription"), "Subscription"))
        .withColumn("category", when(col("has_revenue"), "Revenue"))
    )
    charges = explode_month_bitmaps(summary).withColumns(
        {"timestamp": utc_midnight("month"), "amount": when(is_total, col("amount"))}
    )
    return {
        MONTHLY_METRICS: charges,
        COHORT_RETENTION: charges.filter(~is_total),
        CUSTOMER_SEGMENTS: summary.filter(~is_total),
    }


def _collect_billed_months(transactions: DataFrame) -> list[date]:
    months = transactions.filter(is_subscription()).select(event_month()).distinct()
    return sorted(row.month for row in months.collect())


def _replace_metrics(
    months: list[date], metrics_df: DataFrame, warehouse: Warehouse
) -> None:
    table = warehouse.table(MONTHLY_METRICS)
    if table.exists():
        metrics_df = metrics_df.unionByName(
            table.read().filter(~is_in_dates("month", months))
        )
    table.replace(metrics_df)
