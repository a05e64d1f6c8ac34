"""Compute gross margin and quick ratio from conditional sums over a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledger_metrics.functions.money import percent, rounded_ratio, total, total_or_zero
from ledger_metrics.functions.periods import event_month
from ledger_metrics.functions.predicates import (
    has_type,
    is_direct_cost,
    is_marketing,
    is_revenue,
)

_QUICK_RATIO_PARTS = (
    "new_revenue",
    "expansion_revenue",
    "churn_revenue",
    "contraction_revenue",
)


def monthly_financials(
    transactions: DataFrame, fill_missing: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly gross margin, quick ratio and their components. Spark prunes unused columns.

    A component with no matching rows is null, as is any metric derived from it. Set `fill_missing`
    to default such components to 0.
    """
    sum_fn = total_or_zero if fill_missing else total
    abs_amount = F.abs("amount")
    components = {
        "total_revenue": sum_fn(where=is_revenue()),
        "total_cogs": sum_fn(abs_amount, is_direct_cost()),
        "marketing_expense": sum_fn(abs_amount, is_marketing()),
        "new_revenue": sum_fn(
            where=is_revenue() & has_type("Subscription", "One-Time Purchase")
        ),
        "expansion_revenue": sum_fn(where=is_revenue() & has_type("Upgrade", "Add-on")),
        "churn_revenue": sum_fn(abs_amount, is_revenue() & has_type("Refund")),
        "contraction_revenue": sum_fn(abs_amount, is_revenue() & has_type("Downgrade")),
    }
    subtotals = {
        "gross_profit": col("total_revenue") - col("total_cogs"),
        "growth_mrr": col("new_revenue") + col("expansion_revenue"),
        "loss_mrr": col("churn_revenue") + col("contraction_revenue"),
    }
    ratios = {
        "gross_margin_pct": percent("gross_profit", "total_revenue"),
        "quick_ratio": rounded_ratio("growth_mrr", "loss_mrr"),
    }
    # Pre-aggregate by category, type and sign, since every component treats such rows identically.
    type_columns = [name for name in ("category", "transaction_type") if name not in by]
    return (
        transactions.groupBy(event_month(), *by, *type_columns, col("amount") < 0)
        .agg(total().alias("amount"))
        .groupBy("month", *by)
        .agg(*(component.alias(name) for name, component in components.items()))
        .withColumns(subtotals)
        .withColumns(ratios)
    )


def gross_margin(
    transactions: DataFrame, fill_missing: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly gross profit and margin from revenue and direct costs of service.

    Months missing either component are dropped unless `fill_missing` is set.
    """
    return (
        monthly_financials(
            transactions.filter(is_revenue() | is_direct_cost()), fill_missing, by
        )
        .filter(col("gross_profit").isNotNull())
        .select(
            "month",
            *by,
            "total_revenue",
            "total_cogs",
            "gross_profit",
            "gross_margin_pct"
        )
        .orderBy("month", *by)
    )


def quick_ratio(
    transactions: DataFrame, fill_missing: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the monthly ratio of revenue gained to revenue lost.

    Months missing any of the four components are dropped unless `fill_missing` is set. Components
    are classified by transaction type, so "new" includes renewals. See `mrr_movements` for a
    classification based on customer history.
    """
    return (
        monthly_financials(transactions.filter(is_revenue()), fill_missing, by)
        .dropna(subset=_QUICK_RATIO_PARTS)
        .select(
            "month", *by, *_QUICK_RATIO_PARTS, "growth_mrr", "loss_mrr", "quick_ratio"
        )
        .orderBy("month", *by)
    )


def efficiency_ratios(
    transactions: DataFrame, by: Sequence[str] = ("region",)
) -> DataFrame:
    """Return gross margin and quick ratio per active month and segment; missing components are 0."""
    margin_columns = ("total_revenue", "total_cogs", "gross_margin_pct")
    return monthly_financials(transactions, fill_missing=True, by=by).select(
        "month", *by, *margin_columns, "growth_mrr", "loss_mrr", "quick_ratio"
    )
