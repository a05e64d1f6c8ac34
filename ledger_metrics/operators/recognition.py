"""Revenue recognition schedules and deferred revenue.

`terms` maps each plan to its recognition term in months. Other plans default to one month.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, explode, lit, sequence, when

from ledger_metrics.functions.money import (
    coalesce_zero,
    ratio,
    rounded_quotient,
    total,
    total_or_zero,
)
from ledger_metrics.functions.periods import event_month
from ledger_metrics.functions.predicates import (
    has_type,
    is_collected_subscription,
    is_completed,
    is_revenue,
)
from ledger_metrics.operators.timeline import fill_months
from ledger_metrics.schema import RECOGNITION_TERMS

Terms = Mapping[str, int]


def recognized_revenue(transactions: DataFrame) -> DataFrame:
    """Subscriptions net of refunds per month and plan, in any status and for completed rows only.

    A plan whose revenue in a month is all of other types still appears, with 0.
    """
    is_recognizable = has_type("Subscription", "Refund")
    return (
        transactions.filter(is_revenue())
        .groupBy(event_month("recognition_month"), "subscription_plan")
        .agg(
            total_or_zero(where=is_recognizable).alias("recognized_revenue"),
            total_or_zero(where=is_recognizable & is_completed()).alias(
                "recognized_completed"
            ),
        )
        .orderBy("recognition_month", "subscription_plan")
    )


def _recognition_term(terms: Terms) -> Column:
    term = lit(1)
    for plan, months in terms.items():
        if months < 1:
            raise ValueError(
                f"the term of plan {plan!r} must be at least one month, not {months}"
            )
        term = when(col("subscription_plan") == plan, months).otherwise(term)
    return term.alias("term")


def _explode_term_months(collections: DataFrame) -> DataFrame:
    """Explode each row into one per month of its term, adding `recognition_month` and `offset`."""
    offsets = explode(sequence(lit(0), col("term") - 1))
    return collections.withColumn("offset", offsets).withColumn(
        "recognition_month", add_months("collection_month", "offset")
    )


def recognition_schedule(
    transactions: DataFrame, terms: Terms = RECOGNITION_TERMS
) -> DataFrame:
    """Allocate each collected subscription payment evenly across the months of its term."""
    return (
        transactions.filter(is_collected_subscription())
        .select("*", event_month("collection_month"), _recognition_term(terms))
        .withColumn("recognized_amount", ratio("amount", "term"))
        .transform(_explode_term_months)
        .select(
            "collection_month",
            "transaction_id",
            "customer_id",
            "recognition_month",
            "recognized_amount",
        )
    )


def _monthly_shares(transactions: DataFrame, terms: Terms) -> tuple[DataFrame, int]:
    """Return the schedule per collection month and term, and the divisor for its `share` column.

    Payments are aggregated before the explode. Shares are scaled to a common denominator, the
    least common multiple of all terms, so they sum without rounding error.
    """
    divisor = math.lcm(*terms.values())
    shares = (
        transactions.filter(is_collected_subscription())
        .groupBy(event_month("collection_month"), _recognition_term(terms))
        .agg(total().alias("amount"))
        .withColumn("share", col("amount") * (divisor / col("term")).cast("long"))
        .transform(_explode_term_months)
    )
    return shares, divisor


def recognition_waterfall(
    transactions: DataFrame, terms: Terms = RECOGNITION_TERMS
) -> DataFrame:
    """Aggregate revenue by collection month and recognition month."""
    shares, divisor = _monthly_shares(transactions, terms)
    return (
        shares.groupBy("collection_month", "recognition_month")
        .agg(ratio(total("share"), divisor).alias("recognized_revenue"))
        .orderBy("collection_month", "recognition_month")
    )


def deferred_revenue(
    transactions: DataFrame, terms: Terms = RECOGNITION_TERMS
) -> DataFrame:
    """Split each month's collections into deferred and immediately recognized revenue.

    For the outstanding deferred balance, use `deferred_revenue_rollforward` instead.
    """
    shares, divisor = _monthly_shares(transactions, terms)
    is_deferred = col("offset") > 0
    return (
        shares.groupBy("collection_month")
        .agg(
            ratio(total_or_zero("share", is_deferred), divisor).alias(
                "deferred_revenue"
            ),
            ratio(total("share", ~is_deferred), divisor).alias(
                "current_recognized_revenue"
            ),
        )
        .orderBy("collection_month")
    )


def deferred_revenue_rollforward(
    transactions: DataFrame, terms: Terms = RECOGNITION_TERMS
) -> DataFrame:
    """Compute the monthly deferred balance from the first collection to the last recognition.

    Balances are computed from the unrecognized shares instead of a running sum, so rounding errors
    do not accumulate.
    """
    shares, divisor = _monthly_shares(transactions, terms)
    share = col("share")
    is_first_month = col("offset") == 0
    unearned = share * (col("term") - col("offset"))
    metrics = {
        "opening_balance": total(unearned, ~is_first_month),
        "collected": total(unearned, is_first_month),
        "recognized": total(share),
        "closing_balance": total(unearned - share),
    }
    return (
        shares.groupBy(col("recognition_month").alias("month"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .transform(fill_months)
        .select(
            "month",
            *(rounded_quotient(coalesce_zero(c), divisor).alias(c) for c in metrics),
        )
        .orderBy("month")
    )
