"""Heuristic detection of yearly charges, since the ledger does not record a billing period.

A charge is yearly if its plan offers yearly billing, its amount is several times the plan's median
price, and its customer has no charge in the previous or next month.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from ledger_metrics.functions.money import (
    coalesce_zero,
    rounded_quotient,
    total,
    total_or_zero,
)
from ledger_metrics.functions.predicates import is_booked_subscription
from ledger_metrics.operators.customer_history import (
    aggregate_customer_months,
    ordered_month_window,
    value_at_month_offset,
)
from ledger_metrics.operators.timeline import fill_months
from ledger_metrics.scaling.scratch import materialize, scratch_scope
from ledger_metrics.scaling.sequences import KeyedSequences, running_sum
from ledger_metrics.schema import RECOGNITION_TERMS

YEARLY_PLANS = tuple(RECOGNITION_TERMS)
MIN_MEDIAN_MULTIPLE = 5


def median_prices(charges: DataFrame, plans: Sequence[str]) -> dict[str, Decimal]:
    """Return each plan's exact median positive amount, using the lower median for even counts."""
    plan = col("subscription_plan")
    count = col("count")
    with scratch_scope():
        positive_charges = charges.filter(plan.isin(*plans) & (col("amount") > 0))
        price_counts = materialize(positive_charges.groupBy(plan, "amount").count())
        ranked = KeyedSequences(price_counts, ["subscription_plan"], ["amount"]).scan(
            price_counts,
            lower=running_sum(count),
            higher=running_sum(count, descending=True),
        )
        upper_half = ranked.filter(col("lower") + count >= col("higher"))
        return dict(upper_half.groupBy(plan).agg(F.min("amount")).collect())


def billed_months(charges: DataFrame, plans: Sequence[str] = YEARLY_PLANS) -> DataFrame:
    """Return the total `amount` per customer-month and its `yearly` portion (null if none)."""
    threshold_conditions = (
        (col("subscription_plan") == plan)
        & (col("amount") >= MIN_MEDIAN_MULTIPLE * median)
        for plan, median in median_prices(charges, plans).items()
    )
    no_adjacent_charges = (
        value_at_month_offset("amount", -1).isNull()
        & value_at_month_offset("amount", 1).isNull()
    )
    return aggregate_customer_months(
        charges,
        amount=total(),
        yearly=total(where=reduce(or_, threshold_conditions, lit(False))),
    ).withColumn("yearly", when(no_adjacent_charges, col("yearly")))


def mrr_with_yearly_billing(
    transactions: DataFrame, plans: Sequence[str] = YEARLY_PLANS
) -> DataFrame:
    """Compute booked MRR, active customers and churned customers per month.

    Yearly charges are amortised over 12 months. The output covers every month from the first
    charge to the last.
    """
    offset = col("offset")
    customers = col("customers")
    # Both amounts are scaled by 12 so that they sum exactly before dividing and rounding.
    yearly_scaled = total_or_zero("yearly", offset < 12)
    monthly_scaled = total_or_zero(col("amount") - col("yearly"), offset == 0) * 12
    count_conditions = {
        "active_customers": offset < col("covered"),
        "yearly_customers": offset < col("covered_yearly"),
        "departed_customers": (offset == col("covered")) & col("departs"),
    }
    spans = materialize(
        _count_coverage_spans(
            billed_months(transactions.filter(is_booked_subscription()), plans)
        )
    )
    monthly_metrics = (
        spans.withColumn("offset", explode(sequence(lit(0), lit(12))))
        .groupBy(add_months("month", offset).alias("month"))
        .agg(
            rounded_quotient(monthly_scaled + yearly_scaled, 12).alias("mrr"),
            rounded_quotient(yearly_scaled, 12).alias("yearly_mrr"),
            *(
                F.sum(when(cond, customers)).alias(name)
                for name, cond in count_conditions.items()
            ),
        )
        .filter(col("month") <= spans.select(F.max("month")).scalar())
    )
    return fill_months(monthly_metrics).select(
        "month",
        *(coalesce_zero(name).alias(name) for name in ("mrr", "yearly_mrr")),
        *(zeroifnull(name).alias(name) for name in count_conditions),
    )


def _count_coverage_spans(customer_months: DataFrame) -> DataFrame:
    """Count customer-months by the number of months `covered`, capped at the next billed month."""
    current_month = col("month_number")
    running_window = ordered_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    yearly_term_end = F.max(when(col("yearly").isNotNull(), current_month + 12)).over(
        running_window
    )
    yearly_months_left = greatest(yearly_term_end - current_month, lit(0))
    paid_months = greatest(yearly_months_left, lit(1))
    months_to_next_charge = (
        lead(current_month).over(ordered_month_window()) - current_month
    )
    span_cols = {
        "covered": least(paid_months, months_to_next_charge),
        "covered_yearly": least(yearly_months_left, months_to_next_charge),
        "departs": months_to_next_charge.isNull()
        | (months_to_next_charge > paid_months),
    }
    return (
        customer_months.withColumns(span_cols)
        .groupBy("month", *span_cols)
        .agg(
            F.count("*").alias("customers"),
            total().alias("amount"),
            total_or_zero("yearly").alias("yearly"),
        )
    )
