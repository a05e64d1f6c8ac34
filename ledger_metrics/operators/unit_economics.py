"""Customer acquisition cost (CAC), lifetime value (LTV) and cohort payback."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    first,
    greatest,
    lead,
    lit,
    row_number,
    when,
)

from ledger_metrics.functions.money import (
    coalesce_zero,
    ratio,
    rounded_quotient,
    rounded_ratio,
    total,
)
from ledger_metrics.functions.periods import (
    event_month,
    calendar_months_between,
    utc_date,
    utc_month,
)
from ledger_metrics.functions.predicates import (
    is_completed,
    is_marketing,
    is_revenue,
    is_sale,
    is_subscription,
)
from ledger_metrics.operators.customer_history import (
    aggregate_customer_months,
    customer_window,
)
from ledger_metrics.operators.timeline import latest_transaction_month, month_range

DAYS_PER_MONTH = 30


def marketing_spend(transactions: DataFrame) -> DataFrame:
    """Sum the absolute amounts of marketing transactions per month."""
    return (
        transactions.filter(is_marketing())
        .groupBy(event_month())
        .agg(total(F.abs("amount")).alias("marketing_expense"))
    )


def acquisition_cost(transactions: DataFrame) -> DataFrame:
    """Compute marketing spend per first-time subscriber, for months that have both."""
    new_customers = (
        transactions.filter(is_subscription())
        .groupBy("customer_id")
        .agg(F.min("timestamp").alias("timestamp"))
        .groupBy(event_month())
        .agg(count("*").alias("new_customer_count"))
    )
    return (
        marketing_spend(transactions)
        .join(new_customers, "month")
        .withColumn("cac", ratio("marketing_expense", "new_customer_count"))
        .orderBy("month")
    )


def customer_value(transactions: DataFrame) -> DataFrame:
    """Compute gross sales and days from first to last purchase, per customer and customer type."""
    return (
        transactions.filter(is_sale())
        .groupBy("customer_id", "customer_type")
        .agg(
            total().alias("total_revenue"),
            utc_date(F.min("timestamp")).alias("first_date"),
            utc_date(F.max("timestamp")).alias("last_date"),
        )
        .withColumn("days_active", datediff("last_date", "first_date").cast("long"))
    )


def lifetime_value(transactions: DataFrame) -> DataFrame:
    """Estimate LTV for each customer type with at least one customer who bought on multiple days.

    `estimated_ltv` uses the finance reports' formula: lifetime revenue times lifetime in months,
    which double-counts duration. `monthly_based_ltv` uses monthly revenue instead.
    """
    days_active = col("days_active")
    monthly_revenue = ratio(
        "total_revenue", greatest(days_active / DAYS_PER_MONTH, lit(1))
    )
    lifetime_days = avg(when(days_active > 0, days_active))
    avg_revenue = ratio(total("total_revenue"), count("*"))
    return (
        customer_value(transactions.filter(col("customer_type").isNotNull()))
        .groupBy("customer_type")
        .agg(
            count("*").alias("customer_count"),
            avg_revenue.alias("avg_revenue_per_customer"),
            lifetime_days.alias("avg_lifetime_days"),
            (avg_revenue * lifetime_days / DAYS_PER_MONTH).alias("estimated_ltv"),
            (avg(monthly_revenue) * lifetime_days / DAYS_PER_MONTH).alias(
                "monthly_based_ltv"
            ),
        )
        .filter(col("avg_lifetime_days").isNotNull())
        .orderBy(desc("estimated_ltv"))
    )


def _ltv_cac_from_totals(totals: DataFrame) -> DataFrame:
    """Compute mean LTV, mean CAC and their ratio, using sums and counts to keep the ratio exact."""
    numerator = col("value") * col("costed")
    denominator = col("cost") * col("valued")
    return totals.select(
        "customer_type",
        ratio("value", "valued").alias("avg_ltv"),
        ratio("cost", "costed").alias("avg_cac"),
        rounded_ratio(numerator, denominator).alias("ltv_cac_ratio"),
    ).orderBy(desc("ltv_cac_ratio"))


def ltv_cac_ratio(
    lifetime_values: DataFrame, acquisition_costs: DataFrame
) -> DataFrame:
    """Compute mean LTV over mean CAC for customer types present in both inputs, highest first."""
    ltv_totals = lifetime_values.groupBy("customer_type").agg(
        total("lifetime_value").alias("value"), count("lifetime_value").alias("valued")
    )
    cac_totals = acquisition_costs.groupBy("customer_type").agg(
        total("customer_acquisition_cost").alias("cost"),
        count("customer_acquisition_cost").alias("costed"),
    )
    return _ltv_cac_from_totals(ltv_totals.join(cac_totals, "customer_type"))


def unit_economics(transactions: DataFrame) -> DataFrame:
    """Compute `ltv_cac_ratio` with both LTV and CAC derived from the ledger.

    LTV is a customer's gross sales. CAC is that of their first subscription month, rounded to
    cents and attributed to their customer type at the time. Months without marketing spend are
    excluded from CAC.
    """
    subscription_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_last("subscribed_at"), desc_nulls_last("customer_type")
    )
    acquisition_month = when(
        row_number().over(subscription_window) == 1, utc_month("subscribed_at")
    )
    cohorts = (
        transactions.filter(is_sale() | is_subscription())
        .groupBy("customer_id", "customer_type")
        .agg(
            total(where=is_sale()).alias("value"),
            F.min(when(is_subscription(), col("timestamp"))).alias("subscribed_at"),
        )
        .withColumn("month", acquisition_month)
        .groupBy("month", "customer_type")
        .agg(
            total("value").alias("value"),
            count("value").alias("valued"),
            count("*").alias("acquired"),
        )
        .withColumn("all_acquired", F.sum("acquired").over(Window.partitionBy("month")))
    )
    has_marketing = col("marketing_expense").isNotNull()
    cac = rounded_quotient("marketing_expense", "all_acquired")
    return (
        cohorts.join(marketing_spend(transactions), "month", "left")
        .groupBy("customer_type")
        .agg(
            total("value").alias("value"),
            F.sum("valued").alias("valued"),
            total(cac * col("acquired")).alias("cost"),
            F.sum(when(has_marketing, col("acquired"))).alias("costed"),
        )
        .dropna(subset=["customer_type", "value", "cost"])
        .transform(_ltv_cac_from_totals)
    )


def cohort_payback(transactions: DataFrame) -> DataFrame:
    """Compare each monthly cohort's cumulative completed revenue to its first-month marketing spend.

    Each curve is forward-filled through the ledger's latest month, so it has no gaps.
    """
    is_paid = is_revenue() & is_completed()
    first_month = F.min(when(col("subscribed"), col("month")))
    cohorts = (
        aggregate_customer_months(
            transactions.filter(is_subscription() | is_paid),
            amount=total(where=is_paid),
            subscribed=bool_or(is_subscription()),
        )
        .withColumn("cohort_month", first_month.over(customer_window()))
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(total().alias("amount"), count("*").alias("customers"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    # Forward-fill each month's metrics until the cohort's next active month.
    fill_end_month = add_months(lead("month").over(cohort_window), -1)
    curves = cohorts.select(
        "cohort_month",
        "month",
        first("customers").over(cohort_window).alias("cohort_size"),
        coalesce_zero(F.sum("amount").over(cohort_window)).alias("cumulative_revenue"),
        coalesce(fill_end_month, latest_transaction_month(transactions)).alias("until"),
    ).withColumn("month", explode(month_range(col("month"), col("until"))))
    spend = marketing_spend(transactions).withColumnRenamed("month", "cohort_month")
    return curves.join(spend, "cohort_month", "left").select(
        "cohort_month",
        calendar_months_between("month", "cohort_month").alias("months_since_first"),
        "cohort_size",
        coalesce_zero("marketing_expense").alias("marketing_expense"),
        "cumulative_revenue",
        ratio("cumulative_revenue", "cohort_size").alias("revenue_per_customer"),
        (col("cumulative_revenue") >= coalesce_zero("marketing_expense")).alias(
            "paid_back"
        ),
    )
