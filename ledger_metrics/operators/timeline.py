"""Ledger time range filters, and helpers for small time series tables with one row per period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from ledger_metrics.functions.periods import (
    Instant,
    as_month,
    is_before,
    in_time_range,
    is_in_dates,
    month_number,
    utc_month,
)
from ledger_metrics.schema import MONTH_COLUMN


def filter_time_range(
    transactions: DataFrame, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Return transactions between `start` and `end`, inclusive. Both bounds are optional.

    Spark cannot prune partitions from a timestamp filter, so stored fact tables are also filtered
    on their month partition column.
    """
    if MONTH_COLUMN in transactions.columns:
        if start is not None:
            transactions = transactions.filter(col(MONTH_COLUMN) >= as_month(start))
        if end is not None:
            transactions = transactions.filter(col(MONTH_COLUMN) <= as_month(end))
    return transactions.filter(in_time_range(start, end))


def filter_months(transactions: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter transactions to `months` (first-of-month dates), allowing partition pruning."""
    if MONTH_COLUMN in transactions.columns:
        return transactions.filter(is_in_dates(MONTH_COLUMN, months))
    if not months:
        return transactions.filter(lit(False))
    in_range = in_time_range(start=min(months)) & is_before(as_month(max(months), 1))
    return transactions.filter(in_range & is_in_dates(utc_month(), months))


def latest_transaction_month(transactions: DataFrame) -> Column:
    """Return the month of the latest transaction as a scalar subquery."""
    return transactions.select(utc_month(F.max("timestamp"))).scalar()


def month_range(start: Column, end: Column) -> Column:
    """Return an array of the months from `start` to `end`, inclusive."""
    offsets = sequence(lit(0), month_number(end) - month_number(start))
    return transform(offsets, lambda offset: add_months(start, offset))


def fill_months(monthly: DataFrame, through: Column | None = None) -> DataFrame:
    """Fill gaps in a monthly series with null rows, extending it to `through` if that is later."""
    metrics = struct(*(name for name in monthly.columns if name != "month"))
    month_lookup = monthly.agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        map_from_entries(collect_list(struct("month", metrics))).alias("by_month"),
    )
    if through is not None:
        month_lookup = month_lookup.withColumn("last", greatest("last", through))
    months = explode(month_range(col("first"), col("last"))).alias("month")
    return (
        month_lookup.select(months, "by_month")
        .select("month", try_element_at("by_month", col("month")).alias("figures"))
        .select("month", "figures.*")
    )


def with_previous_period(
    df: DataFrame,
    period_col: str,
    next_period: Column,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the previous calendar period's `value_col` as `output_col`, or null if it has no row."""
    is_original = col("_own")
    metric_cols = [c for c in df.columns if c not in (*by, period_col)]
    return (
        df.withColumn("_own", explode(lit([True, False])))
        .groupBy(
            *by,
            when(is_original, col(period_col)).otherwise(next_period).alias(period_col),
        )
        .agg(
            *(F.max(when(is_original, col(name))).alias(name) for name in metric_cols),
            F.max(when(~is_original, col(value_col))).alias(output_col),
            bool_or(is_original).alias("_present"),
        )
        .filter("_present")
        .drop("_present")
    )
