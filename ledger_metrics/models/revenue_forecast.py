"""Linear trend forecast of monthly revenue by region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, try_divide, when, zeroifnull

from ledger_metrics.functions.money import total, total_or_zero
from ledger_metrics.functions.periods import (
    Instant,
    as_month,
    is_before,
    event_month,
    calendar_months_between,
)
from ledger_metrics.functions.predicates import is_revenue
from ledger_metrics.operators.timeline import month_range
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.schema import REGIONS

HALF_LIFE_MONTHS = 4.0


def forecast_revenue(
    transactions: DataFrame,
    first_month: Instant,
    months: int = 3,
    half_life: float = HALF_LIFE_MONTHS,
    regions: Sequence[str] = REGIONS,
) -> DataFrame:
    """Return forecast and actual net revenue per region for `months` months from `first_month`.

    The forecast extrapolates a weighted least-squares line fitted to all earlier months. Weights
    decay exponentially, halving every `half_life` months. Months without revenue count as 0.
    """
    if months < 1 or half_life < 1:
        raise ValueError("months and half_life must each be at least 1")
    monthly_revenue = materialize(
        transactions.filter(is_revenue() & col("region").isin(*regions))
        .filter(is_before(as_month(first_month, months)))
        .groupBy("region", event_month())
        .agg(total().alias("amount"))
    )
    spine_start = least(F.min("month"), lit(as_month(first_month, -1)))
    spine_end = lit(as_month(first_month, months - 1))
    month_spine = (
        monthly_revenue.agg(spine_start.alias("opening"))
        .select(explode(month_range(col("opening"), spine_end)).alias("month"))
        .withColumn("region", explode(lit(list(regions))))
    )
    offset = col("ahead")
    revenue = col("actual_revenue").cast("double")
    weight = when(offset < 0, F.pow(2.0, offset / half_life))
    region_window = Window.partitionBy("region").orderBy(offset)
    full_window = region_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def mean(value: Column) -> Column:
        return F.sum(weight * value).over(full_window) / F.sum(weight).over(full_window)

    covariance = mean(offset * revenue) - mean(offset) * mean(revenue)
    slope = zeroifnull(
        try_divide(covariance, mean(offset * offset) - mean(offset) ** 2)
    )
    return (
        monthly_revenue.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("region", "month")
        .agg(total_or_zero().alias("actual_revenue"))
        .withColumn(
            "ahead", calendar_months_between("month", lit(as_month(first_month)))
        )
        .withColumn("forecast_revenue", mean(revenue) + slope * (offset - mean(offset)))
        .filter(offset >= 0)
        .select("region", "month", "forecast_revenue", "actual_revenue")
    )
