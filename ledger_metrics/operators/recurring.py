"""Monthly recurring revenue (MRR) and derived metrics.

Operators that accept `by` also group their results by those label columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    struct,
    trunc,
    when,
)

from ledger_metrics.functions.money import coalesce_zero, ratio, total, total_or_zero
from ledger_metrics.functions.periods import Instant, as_month, event_month, utc_date
from ledger_metrics.functions.predicates import (
    has_type,
    is_booked_subscription,
    is_collected_subscription,
    is_revenue,
    is_subscription,
)
from ledger_metrics.operators.customer_history import (
    aggregate_customer_months,
    ordered_month_window,
    value_at_month_offset,
    customer_window,
)
from ledger_metrics.operators.timeline import (
    filter_months,
    fill_months,
    latest_transaction_month,
    with_previous_period,
)
from ledger_metrics.schema import FREE_PLAN, SEGMENT_COLUMNS

# Supported MRR definitions, from least to most restrictive.
MRR_BASES = {
    "all": is_subscription,
    "revenue": is_booked_subscription,
    "completed": is_collected_subscription,
}

# Divisible by every billing period length, so daily prorated amounts sum without rounding error.
_MONTH_LENGTH_LCM = math.lcm(28, 29, 30, 31)


def mrr(
    transactions: DataFrame, basis: str = "all", by: Sequence[str] = ()
) -> DataFrame:
    """Subscription amounts per month. Only `completed` keeps a failed payment from counting."""
    if basis not in MRR_BASES:
        raise ValueError(f"basis must be one of {', '.join(MRR_BASES)}, not {basis!r}")
    return (
        transactions.filter(MRR_BASES[basis]())
        .groupBy(event_month(), *by)
        .agg(total().alias("mrr"))
        .orderBy("month", *by)
    )


def mrr_by_basis(transactions: DataFrame) -> DataFrame:
    """Compute MRR for every basis in one scan. A basis with no rows in a month is null."""
    return (
        transactions.filter(is_subscription())
        .groupBy(event_month())
        .agg(
            total().alias("mrr"),
            total(where=is_booked_subscription()).alias("mrr_revenue"),
            total(where=is_collected_subscription()).alias("mrr_completed"),
        )
        .orderBy("month")
    )


def monthly_metrics(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MRR on the `all` basis and count billed customers, including the Free plan."""
    return (
        transactions.filter(is_subscription())
        .groupBy(event_month(), *by)
        .agg(
            total().alias("mrr"),
            count_distinct("customer_id").alias("active_customers"),
        )
    )


def arr_and_arpu(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ARR (annualized booked MRR) and ARPU (booked MRR per billed customer) by month."""
    return (
        monthly_metrics(transactions.filter(is_revenue()), by)
        .select(
            "month",
            *by,
            (col("mrr") * 12).alias("arr"),
            ratio("mrr", "active_customers").alias("arpu"),
        )
        .orderBy("month", *by)
    )


def arr(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute annual recurring revenue (ARR). Dropping ARPU avoids a shuffle by customer."""
    return arr_and_arpu(transactions, by).drop("arpu")


def arpu(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute average revenue per user (ARPU)."""
    return arr_and_arpu(transactions, by).drop("arr")


def mrr_by_plan(transactions: DataFrame, month: Instant) -> DataFrame:
    """Compute MRR per plan for the given month, on the `all` basis."""
    return (
        filter_months(transactions, [as_month(month)])
        .filter(is_subscription())
        .groupBy("subscription_plan")
        .agg(total().alias("mrr"))
    )


def mrr_movements(transactions: DataFrame) -> DataFrame:
    """Build the monthly opening-to-closing booked MRR bridge through the latest transaction month.

    A customer counts as paying in a month if their net amount is non-zero. The result satisfies
    opening + new + reactivation + expansion - contraction - churned = closing.
    """
    current = col("amount")
    previous = col("earlier")
    prior_months_window = ordered_month_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    customer_mrr = aggregate_customer_months(
        transactions.filter(is_booked_subscription()), amount=total()
    )
    mrr_with_history = customer_mrr.withColumns(
        {
            "earlier": coalesce_zero(value_at_month_offset(current, -1)),
            "paid_before": count_if(current != 0).over(prior_months_window) > 0,
        }
    )
    is_retained = (current != 0) & (previous != 0)
    monthly_movements = mrr_with_history.groupBy("month").agg(
        total(where=~col("paid_before")).alias("new_mrr"),
        total(where=col("paid_before") & (previous == 0)).alias("reactivation_mrr"),
        total(current - previous, is_retained & (current > previous)).alias(
            "expansion_mrr"
        ),
        total(previous - current, is_retained & (current < previous)).alias(
            "contraction_mrr"
        ),
        total(previous, is_retained).alias("kept_mrr"),
        total().alias("closing_mrr"),
    )
    gap_filled = fill_months(
        monthly_movements, through=latest_transaction_month(transactions)
    )
    bridge = with_previous_period(
        gap_filled, "month", add_months("month", 1), "closing_mrr", "opening_mrr"
    ).withColumn(
        "churned_mrr", coalesce_zero("opening_mrr") - coalesce_zero("kept_mrr")
    )
    components = (
        "opening",
        "new",
        "reactivation",
        "expansion",
        "contraction",
        "churned",
        "closing",
    )
    return bridge.select(
        "month",
        *(coalesce_zero(f"{name}_mrr").alias(f"{name}_mrr") for name in components),
    ).orderBy("month")


def paying_mrr(transactions: DataFrame) -> DataFrame:
    """Compute monthly booked MRR and customer counts excluding trials, plus trial conversions.

    The ledger has no trial flag, so Free-plan rows are used as a proxy. A customer converts once,
    on their first paid transaction, provided a trial strictly precedes it.
    """
    is_trial = col("subscription_plan").eqNullSafe(FREE_PLAN)
    first_paid = col("first_paid")
    timestamp = col("timestamp")
    is_first_paid_month = first_paid == F.min(first_paid).over(customer_window())
    is_conversion = is_first_paid_month & (
        F.min("first_trial").over(customer_window()) < first_paid
    )
    return (
        aggregate_customer_months(
            transactions.filter(is_booked_subscription()),
            amount=total(where=~is_trial),
            first_paid=F.min(when(~is_trial, timestamp)),
            first_trial=F.min(when(is_trial, timestamp)),
        )
        .withColumn("converts", is_conversion)
        .filter(first_paid.isNotNull())
        .groupBy("month")
        .agg(
            total().alias("mrr"),
            count("*").alias("paying_customers"),
            count_if("converts").alias("conversions"),
        )
        .orderBy("month")
    )


def prorated_mrr(transactions: DataFrame) -> DataFrame:
    """Compute booked MRR, prorating each charge by day over one month from its charge date.

    `mrr_with_plan_changes` also includes prorated upgrades and downgrades. Charges on the same day
    have the same weights, so they are aggregated to daily totals before proration.
    """
    daily_totals = (
        transactions.filter(
            is_revenue() & has_type("Subscription", "Upgrade", "Downgrade")
        )
        .groupBy(utc_date().alias("day"))
        .agg(
            total(where=is_subscription()).alias("subscriptions"),
            total().alias("everything"),
        )
    )
    current_month = trunc("day", "month")
    renewal_date = add_months("day", 1)
    next_month = add_months(current_month, 1)
    day_weight = (_MONTH_LENGTH_LCM / datediff(renewal_date, "day")).cast("int")
    month_weights = [
        struct(
            month.alias("month"), (datediff(end, start) * day_weight).alias("weight")
        )
        for month, start, end in (
            (current_month, col("day"), next_month),
            (next_month, next_month, renewal_date),
        )
    ]

    def sum_prorated(column: str):
        return ratio(total_or_zero(col(column) * col("weight")), _MONTH_LENGTH_LCM)

    return (
        daily_totals.select(
            "subscriptions", "everything", inline(array(*month_weights))
        )
        .filter(col("weight") > 0)
        .groupBy("month")
        .agg(
            sum_prorated("subscriptions").alias("mrr"),
            sum_prorated("everything").alias("mrr_with_plan_changes"),
        )
        .orderBy("month")
    )


def subscription_metrics_by_segment(
    transactions: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute monthly booked MRR, ARPU, and active, new and retained customers per dimension.

    New and retained status is determined across all segments, so a customer who changes segment is
    not counted as new again.
    """
    prior_months_window = ordered_month_window().rangeBetween(
        Window.unboundedPreceding, -1
    )
    activity_columns = {
        "gap": col("month_number") - F.max("month_number").over(prior_months_window),
        "rows": count("*").over(ordered_month_window().rangeBetween(0, 0)),
    }
    # Most customers have one row per month. Only those with several need deduplicating by ID.
    repeated_id = when(col("rows") > 1, col("customer_id")).alias("repeated_id")
    group_keys = ("dimension", "segment", "month")
    customer_count = col("customers")
    return (
        aggregate_customer_months(
            transactions.filter(is_booked_subscription()), dimensions, amount=total()
        )
        .withColumns(activity_columns)
        .unpivot(
            ["month", "amount", "gap", repeated_id],
            list(dimensions),
            "dimension",
            "segment",
        )
        .groupBy(*group_keys, "gap", "repeated_id")
        .agg(
            total().alias("amount"),
            when(col("repeated_id").isNull(), count("*"))
            .otherwise(1)
            .alias("customers"),
        )
        .groupBy(*group_keys)
        .agg(
            total().alias("mrr"),
            F.sum(customer_count).alias("active_customers"),
            ratio(total(), F.sum(customer_count)).alias("arpu"),
            F.sum(when(col("gap").isNull(), customer_count).otherwise(0)).alias(
                "new_customers"
            ),
            F.sum(when(col("gap") == 1, customer_count).otherwise(0)).alias(
                "retained_customers"
            ),
        )
    )
