"""Financial statements and trends by calendar period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    substring_index,
    trunc,
    when,
)

from ledger_metrics.functions.money import percent, total, total_or_zero
from ledger_metrics.functions.periods import (
    Instant,
    explode_periods,
    event_month,
    fiscal_period,
    add_hours,
    utc_date,
    utc_hour,
    utc_midnight,
)
from ledger_metrics.functions.predicates import coalesce_false, is_revenue
from ledger_metrics.operators.timeline import filter_time_range, with_previous_period
from ledger_metrics.schema import EXPENSE_CATEGORIES

# Maps each category to its income statement column.
STATEMENT_LINES = {
    "Revenue": "revenue",
    "Marketing Cost": "marketing_cost",
    "Operational Expense": "operational_expense",
    "Infrastructure Cost": "infrastructure_cost",
    "Customer Support": "customer_support",
    "R&D": "research_development",
    "Administrative": "administrative",
}

_HOURS_PER_GRAIN = {"hour": 1, "day": 24}
_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}
STATEMENT_GRAINS = tuple(_MONTHS_PER_GRAIN)
TREND_GRAINS = (*_HOURS_PER_GRAIN, *_MONTHS_PER_GRAIN)


def monthly_revenue(
    transactions: DataFrame, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Compute net revenue per month between `start` and `end`, inclusive.

    Dates are interpreted as midnight, so an `end` of 31 December excludes the rest of that day.
    """
    return (
        filter_time_range(transactions, start, end)
        .filter(is_revenue())
        .groupBy(event_month())
        .agg(total().alias("revenue"))
        .orderBy("month")
    )


def income_statement(
    transactions: DataFrame, grains: tuple[str, ...] = STATEMENT_GRAINS
) -> DataFrame:
    """Compute profit and loss per period, with one column per category. Expenses are negative.

    Null or unknown categories go to `unclassified`, so net income reconciles with the ledger.
    """
    return _build_income_statement(transactions, explode_periods("month", grains))


def fiscal_income_statement(transactions: DataFrame, start_month: int) -> DataFrame:
    """Compute `income_statement` by fiscal quarter and year, labelled like `Q1 2024`, `FY 2024`."""
    quarter = fiscal_period(utc_midnight("period"), start_month)
    year = concat(lit("FY "), substring_index(quarter, " ", -1))
    label = (
        when(col("grain") == "quarter", quarter).otherwise(year).alias("fiscal_period")
    )
    statement = _build_income_statement(
        transactions, explode_periods("month", ("quarter", "year"), start_month)
    )
    return statement.select(
        "grain", "period", label, *statement.drop("grain", "period").columns
    )


def _build_income_statement(transactions: DataFrame, periods: Column) -> DataFrame:
    category = col("category")
    return (
        transactions.groupBy(event_month(), category)
        .agg(total().alias("amount"))
        .select(periods, category, "amount")
        .groupBy("grain", "period")
        .agg(
            *(
                total_or_zero(where=category == category_name).alias(line_item)
                for category_name, line_item in STATEMENT_LINES.items()
            ),
            total_or_zero(where=~coalesce_false(category.isin(*STATEMENT_LINES))).alias(
                "unclassified"
            ),
            total_or_zero(where=category.isin(*EXPENSE_CATEGORIES)).alias(
                "total_expenses"
            ),
            total().alias("net_income"),
        )
    )


def cash_flow(transactions: DataFrame) -> DataFrame:
    """Compute cash flow per month and payment status. Only Completed rows are settled cash."""
    amount = col("amount")
    return (
        transactions.groupBy(event_month(), "payment_status")
        .agg(
            count("*").alias("transaction_count"),
            total_or_zero(amount, amount > 0).alias("inflow"),
            total_or_zero(-amount, amount < 0).alias("outflow"),
        )
        .withColumn("net", col("inflow") - col("outflow"))
    )


def revenue_trend(
    transactions: DataFrame, grains: tuple[str, ...] = TREND_GRAINS
) -> DataFrame:
    """Compute net revenue per period and its growth over the previous calendar period.

    The ledger is aggregated once by hour, then rolled up to the coarser grains.
    """
    if not grains or not set(grains) <= set(TREND_GRAINS):
        raise ValueError(
            f"grains must be among {', '.join(TREND_GRAINS)}, not {grains}"
        )

    def build_period_bounds(grain: str):
        if grain in _HOURS_PER_GRAIN:
            start = col("hour") if grain == "hour" else utc_midnight(utc_date("hour"))
            end = add_hours(start, _HOURS_PER_GRAIN[grain])
        else:
            first_day = trunc(utc_date("hour"), grain)
            start = utc_midnight(first_day)
            end = utc_midnight(add_months(first_day, _MONTHS_PER_GRAIN[grain]))
        return struct(
            lit(grain).alias("grain"), start.alias("period"), end.alias("end")
        )

    period_revenue = (
        transactions.filter(is_revenue())
        .groupBy(utc_hour().alias("hour"))
        .agg(total().alias("amount"))
        .select(inline(array(*map(build_period_bounds, grains))), "amount")
        .groupBy("grain", "period", "end")
        .agg(total().alias("revenue"))
    )
    growth = percent(col("revenue") - col("previous_revenue"), "previous_revenue")
    return with_previous_period(
        period_revenue,
        "period",
        col("end"),
        "revenue",
        "previous_revenue",
        by=["grain"],
    ).select(
        "grain", "period", "revenue", "previous_revenue", growth.alias("growth_pct")
    )
