"""Customer retention, churn and revenue retention metrics.

The ledger has no cancellation event, so a customer is active in a month if they were billed in it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    date_format,
    desc,
    first,
    least,
    lit,
    product,
    when,
    year,
)

from ledger_metrics.functions.money import percent, total, total_or_zero
from ledger_metrics.functions.periods import (
    Instant,
    as_month,
    is_before,
    calendar_months_between,
    utc_date,
    utc_month,
)
from ledger_metrics.functions.predicates import (
    coalesce_false,
    is_booked_subscription,
    is_completed,
    is_failed,
    is_refund,
    is_subscription,
)
from ledger_metrics.operators.customer_history import (
    get_active_months,
    aggregate_customer_months,
    value_at_month_offset,
)
from ledger_metrics.operators.timeline import (
    latest_transaction_month,
    with_previous_period,
)
from ledger_metrics.operators.yearly_billing import billed_months
from ledger_metrics.scaling.sequences import KeyedSequences, previous_non_null


def cohort_retention(
    transactions: DataFrame, grain: str = "day", max_months: int = 12
) -> DataFrame:
    """Compute each cohort's retention rate 0 to `max_months` calendar months after subscribing.

    Cohorts group customers by the `day` or `month` of their first subscription. Daily cohorts also
    include their month as a yyyy-MM label. Month offsets with no activity are omitted.
    """
    if grain not in ("day", "month"):
        raise ValueError(f"grain must be day or month, not {grain!r}")
    cohort_window = Window.partitionBy("cohort").orderBy("months_since_first")
    retention = (
        get_active_months(transactions.filter(is_subscription()))
        .withColumn(
            "cohort", utc_date("first_at") if grain == "day" else utc_month("first_at")
        )
        .groupBy(
            "cohort",
            calendar_months_between("month", "cohort").alias("months_since_first"),
        )
        .agg(count("*").alias("active_customers"))
        .filter(col("months_since_first") <= max_months)
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention_rate", percent("active_customers", "cohort_size"))
        .orderBy("cohort", "months_since_first")
    )
    if grain == "month":
        cohort_columns = [col("cohort").alias("cohort_month")]
        count_columns = ("cohort_size", "active_customers")
    else:
        month_label = date_format("cohort", "yyyy-MM")
        cohort_columns = [
            col("cohort").alias("cohort_day"),
            month_label.alias("cohort_month"),
        ]
        count_columns = ("active_customers", "cohort_size")
    return retention.select(
        *cohort_columns, "months_since_first", *count_columns, "retention_rate"
    )


def _month_over_month_counts(subscriptions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count customers active in each month, in the previous calendar month, and in both."""
    monthly_counts = (
        get_active_months(subscriptions, by)
        .groupBy(*by, "month")
        .agg(
            count("*").alias("current_customers"),
            count_if("retained").alias("retained_customers"),
        )
    )
    return with_previous_period(
        monthly_counts,
        "month",
        add_months("month", 1),
        "current_customers",
        "previous_customers",
        by,
    ).fillna(0, "previous_customers")


def monthly_retention(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute month-over-month retention of booked subscribers.

    `retention_rate` divides by the current month's subscribers to match the finance reports, so it
    falls when the business grows. `retention_of_previous` divides by the previous month's.
    """
    return (
        _month_over_month_counts(transactions.filter(is_booked_subscription()), by)
        .select(
            "month",
            *by,
            "current_customers",
            "previous_customers",
            "retained_customers",
            percent("retained_customers", "current_customers").alias("retention_rate"),
            percent("retained_customers", "previous_customers").alias(
                "retention_of_previous"
            ),
        )
        .orderBy("month", *by)
    )


def churn_rate(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute churn relative to the previous month's subscribers, where that month had any.

    `churned_customers` uses the finance reports' formula (current - retained), which actually
    counts new and reactivated customers, so its rate can exceed 100%. `departed_customers` counts
    the customers who left.
    """
    added_count = col("current_customers") - col("retained_customers")
    departed_count = col("previous_customers") - col("retained_customers")
    return (
        _month_over_month_counts(transactions.filter(is_subscription()), by)
        .filter(col("previous_customers") > 0)
        .select(
            "month",
            *by,
            "current_customers",
            "previous_customers",
            added_count.alias("churned_customers"),
            percent(added_count, "previous_customers").alias("churn_rate_pct"),
            departed_count.alias("departed_customers"),
            percent(departed_count, "previous_customers").alias("departure_rate_pct"),
        )
        .orderBy("month", *by)
    )


def refund_adjusted_churn(transactions: DataFrame) -> DataFrame:
    """Compute monthly churn of paying customers, counting fully refunded customers as churned.

    A customer is paying in a month if any of their charges is positive net of refunds. The previous
    month's paying customers are lapsed if they have no charge this month, or refunded if all their
    charges were fully refunded. The latest transaction month is flagged `is_open` because customers
    who have not reached their billing date yet appear lapsed.
    """
    pays_next_month = col("pays_next")
    next_month = add_months("month", 1)
    return (
        aggregate_customer_months(
            _charges_after_refunds(transactions), pays=bool_or("is_kept")
        )
        .withColumns(
            {
                "pays_next": value_at_month_offset("pays", 1),
                "last_month": latest_transaction_month(transactions),
            }
        )
        .filter(col("pays") & (next_month <= col("last_month")))
        .groupBy(next_month.alias("month"))
        .agg(
            count("*").alias("previous_customers"),
            count_if(pays_next_month.isNull()).alias("lapsed_customers"),
            count_if(~pays_next_month).alias("refunded_customers"),
            percent(count_if(~coalesce_false(pays_next_month)), count("*")).alias(
                "churn_rate_pct"
            ),
            bool_or(next_month == col("last_month")).alias("is_open"),
        )
        .orderBy("month")
    )


def _charges_after_refunds(transactions: DataFrame) -> DataFrame:
    """Net refunds against non-failed charges, returning one row per customer and charge timestamp.

    `is_kept` is true if the net amount is positive. A charge with status Refunded counts as fully
    refunded. A refund with status Completed or Refunded is matched to the customer's latest charge
    at or before the refund, regardless of month.
    """
    has_refunded_status = coalesce_false(col("payment_status") == "Refunded")
    timestamp = col("timestamp")
    is_charge = (
        is_booked_subscription() & (col("amount") > 0) & ~coalesce_false(is_failed())
    )
    signed_amount = when(is_refund(), -F.abs("amount")).when(
        ~has_refunded_status, col("amount")
    )
    events = transactions.filter(
        is_charge | (is_refund() & (is_completed() | has_refunded_status))
    ).select(
        "customer_id",
        timestamp,
        is_refund().alias("is_refund"),
        signed_amount.alias("kept"),
    )
    refunds = KeyedSequences(events, ["customer_id"], ["timestamp", "is_refund"]).scan(
        events,
        charged_at=previous_non_null(when(~col("is_refund"), timestamp)),
        keep=col("is_refund"),
    )
    return (
        refunds.filter(col("charged_at").isNotNull())
        .select("customer_id", col("charged_at").alias("timestamp"), "kept")
        .unionByName(events.filter(~col("is_refund")).drop("is_refund"))
        .groupBy("customer_id", timestamp)
        .agg((total_or_zero("kept") > 0).alias("is_kept"))
    )


def survival_curves(transactions: DataFrame, month: Instant) -> DataFrame:
    """Compute Kaplan-Meier survival curves per cohort year, as of `month`.

    A lifetime runs from the first billed month through the last month paid for, which is eleven
    months after a yearly charge. Current customers are right-censored: churn after `month` is not
    yet observable, so they are at risk only for the months before it.
    """
    prepaid_months = when(col("yearly").isNull(), 0).otherwise(11)
    first_month = F.min("month")
    paid_through = F.max(add_months("month", prepaid_months))
    observed_through = least(paid_through, lit(as_month(month, -1)))
    survival_window = Window.partitionBy("cohort_year").orderBy("lifetime_months")
    at_risk_window = Window.partitionBy("cohort_year").orderBy(desc("lifetime_months"))
    conditional_survival = 1 - col("left_customers") / col("customers_at_risk")
    return (
        billed_months(
            transactions.filter(is_subscription() & is_before(as_month(month, 1)))
        )
        .groupBy("customer_hash", "customer_id")
        .agg(
            year(first_month).alias("cohort_year"),
            (calendar_months_between(observed_through, first_month) + 1).alias(
                "lifetime_months"
            ),
            (paid_through < as_month(month)).alias("has_left"),
        )
        .filter(col("lifetime_months") > 0)
        .groupBy("cohort_year", "lifetime_months")
        .agg(count("*").alias("seen"), count_if("has_left").alias("left_customers"))
        .withColumn("customers_at_risk", F.sum("seen").over(at_risk_window))
        .withColumn("survival", product(conditional_survival).over(survival_window))
        .drop("seen")
        .orderBy("cohort_year", "lifetime_months")
    )


def net_revenue_retention(
    transactions: DataFrame,
    horizon: int = 12,
    include_churned: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute net revenue retention (NRR) for the customers billed in each month.

    NRR is their booked MRR `horizon` months later as a percentage of their initial MRR. By default,
    only customers billed in both months are included. With `include_churned`, churned customers
    remain in the denominator, and months that have not yet reached their horizon are excluded.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least one month, not {horizon}")
    customer_mrr = aggregate_customer_months(
        transactions.filter(is_booked_subscription()), by, amount=total()
    )
    mrr_with_horizon = customer_mrr.withColumn(
        "later", value_at_month_offset("amount", horizon, by)
    )
    if include_churned:
        cohort_members = mrr_with_horizon.filter(
            add_months("month", horizon) <= latest_transaction_month(transactions)
        )
        extra_columns = [
            count("*").alias("cohort_customers"),
            count_if(col("later").isNull()).alias("churned_customers"),
        ]
    else:
        cohort_members = mrr_with_horizon.filter(col("later").isNotNull())
        extra_columns = [lit(horizon).cast("long").alias("months_since_cohort")]
    return (
        cohort_members.groupBy(col("month").alias("cohort_month"), *by)
        .agg(
            *extra_columns,
            total().alias("cohort_initial_revenue"),
            total_or_zero("later").alias("cohort_current_revenue"),
        )
        .withColumn(
            "net_revenue_retention",
            percent("cohort_current_revenue", "cohort_initial_revenue"),
        )
        .orderBy("cohort_month", *by)
    )
