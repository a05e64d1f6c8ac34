"""Build the executive summary of monthly KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, count, count_if, row_number, struct

from ledger_metrics.functions.money import percent, ratio, total
from ledger_metrics.functions.predicates import is_revenue, is_subscription
from ledger_metrics.operators.customer_history import (
    aggregate_customer_months,
    ordered_month_window,
    value_at_month_offset,
)
from ledger_metrics.operators.efficiency import monthly_financials
from ledger_metrics.operators.timeline import with_previous_period


def _subscriber_metrics(subscriber_months: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute all metrics that depend on customer history in one pass over `subscriber_months`."""
    booked = col("booked")
    booked_year_ago = col("booked_year_ago")
    history_columns = {
        "is_new": row_number().over(ordered_month_window(by)) == 1,
        "arrived": value_at_month_offset("amount", -1, by).isNull(),
        "booked_again": booked.isNotNull()
        & value_at_month_offset(booked, -1, by).isNotNull(),
        "booked_year_ago": value_at_month_offset(booked, -12, by),
    }
    monthly_metrics = (
        subscriber_months.withColumns(history_columns)
        .groupBy("month", *by)
        .agg(
            total().alias("mrr"),
            count("*").alias("active_customers"),
            count_if("is_new").alias("new_customers"),
            count_if("arrived").alias("arrivals"),
            total(booked).alias("booked_mrr"),
            count(booked).alias("booked_customers"),
            count_if("booked_again").alias("retained_customers"),
            total(booked, booked_year_ago.isNotNull()).alias("kept_now"),
            total(booked_year_ago, booked.isNotNull()).alias("kept_year_ago"),
        )
    )
    return with_previous_period(
        monthly_metrics,
        "month",
        add_months("month", 1),
        "active_customers",
        "previous_customers",
        by,
    )


def kpi_summary(
    transactions: DataFrame,
    by: Sequence[str] = (),
    subscriber_months: DataFrame | None = None,
) -> DataFrame:
    """Compute ten KPIs for every month with activity, using two scans instead of ten.

    Each KPI matches its standalone report and is null where that report has no row. Net revenue
    retention is reported in the month its 12-month period ends. With `by`, each group is computed
    independently.

    Callers that can compute `subscriber_months` more cheaply may pass it in. It must match
    `aggregate_customer_months` over each group's subscription rows, with the total `amount` and
    its `booked` portion.
    """
    if subscriber_months is None:
        aggregations = {"amount": total(), "booked": total(where=is_revenue())}
        subscriber_months = aggregate_customer_months(
            transactions.filter(is_subscription()), by, **aggregations
        )
    # A struct join key makes the join null-safe for the grouping columns.
    join_key = struct(*by, "month")
    subscriber_metrics = (
        _subscriber_metrics(subscriber_months, by)
        .withColumn("key", join_key)
        .drop(*by, "month")
    )
    return (
        monthly_financials(transactions, by=by)
        .withColumn("key", join_key)
        .join(subscriber_metrics, "key", "left")
        .select(
            *by,
            "month",
            "mrr",
            "active_customers",
            (col("booked_mrr") * 12).alias("arr"),
            ratio("booked_mrr", "booked_customers").alias("arpu"),
            percent("retained_customers", "booked_customers").alias("retention_rate"),
            percent("arrivals", "previous_customers").alias("churn_rate_pct"),
            ratio("marketing_expense", "new_customers").alias("cac"),
            "gross_margin_pct",
            percent("kept_now", "kept_year_ago").alias("net_revenue_retention"),
            "quick_ratio",
        )
        .orderBy(*by, "month")
    )
