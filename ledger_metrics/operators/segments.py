"""Revenue and customer counts by customer type, region and plan.

Labels are set per transaction, so a customer can appear in several groups and customer counts
are not additive across groups. Null labels form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    row_number,
    struct,
    when,
    year,
)

from ledger_metrics.functions.money import percent, ratio, total
from ledger_metrics.functions.periods import utc_date
from ledger_metrics.functions.predicates import is_completed, is_revenue, is_sale
from ledger_metrics.schema import SEGMENT_COLUMNS


def _segment_totals(transactions: DataFrame, *group_keys: str) -> DataFrame:
    return (
        transactions.groupBy(*group_keys)
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            total().alias("total_revenue"),
        )
        .withColumn(
            "avg_revenue_per_customer", ratio("total_revenue", "customer_count")
        )
    )


def customer_segments(transactions: DataFrame, sales_only: bool = True) -> DataFrame:
    """Aggregate revenue by customer type and region, highest first.

    Uses gross sales if `sales_only` is true, and net revenue otherwise.
    """
    revenue_rows = transactions.filter(is_sale() if sales_only else is_revenue())
    return _segment_totals(revenue_rows, "customer_type", "region").orderBy(
        desc("total_revenue")
    )


def revenue_by_segment(transactions: DataFrame) -> DataFrame:
    """Aggregate completed net revenue by customer type, highest first."""
    return (
        _segment_totals(
            transactions.filter(is_revenue() & is_completed()), "customer_type"
        )
        .select(
            "customer_type",
            "total_revenue",
            "customer_count",
            "avg_revenue_per_customer",
        )
        .orderBy(desc("total_revenue"))
    )


def segments_in_region(transactions: DataFrame, region: str = "US") -> DataFrame:
    """Aggregate net revenue by customer type for one region, across all payment statuses."""
    revenue_rows = transactions.filter(is_revenue() & (col("region") == region))
    return _segment_totals(revenue_rows, "customer_type").select(
        "customer_type", "customer_count", col("total_revenue").alias("revenue")
    )


def revenue_breakdown(
    transactions: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute net revenue and exact customer counts for every subset of the dimensions.

    `grouping_id` distinguishes subtotals from null labels: it has a bit set for each rolled-up
    dimension, with the first dimension as the most significant bit. Rows are pre-aggregated per
    customer and cube cell before the cube expands them, and only customers in multiple cells need
    the distinct count.
    """
    cell_count = col("cells")
    customer_count = count_if(cell_count == 1) + count_distinct(
        when(cell_count > 1, col("customer_id"))
    )
    return (
        transactions.filter(is_revenue())
        .groupBy(*dimensions, "customer_id")
        .agg(total().alias("amount"))
        .withColumn("cells", count("*").over(Window.partitionBy("customer_id")))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_id"),
            customer_count.alias("customer_count"),
            total().alias("revenue"),
        )
    )


def top_customers(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by completed revenue per year and type, with revenue shares.

    Spark applies the rank limit before the shuffle, so no task processes an entire segment.
    """
    segment = struct(year(utc_date()).alias("year"), "customer_type").alias("segment")
    customer_revenue = (
        transactions.filter(is_revenue() & is_completed())
        .groupBy(segment, "customer_id")
        .agg(total().alias("revenue"))
    )
    segment_totals = customer_revenue.groupBy("segment").agg(
        total("revenue").alias("whole")
    )
    rank_window = Window.partitionBy("segment").orderBy(desc("revenue"), "customer_id")
    return (
        customer_revenue.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn("running", F.sum("revenue").over(rank_window))
        .join(segment_totals, "segment")
        .select(
            "segment.*",
            "position",
            "customer_id",
            "revenue",
            percent("revenue", "whole").alias("share_pct"),
            percent("running", "whole").alias("cumulative_share_pct"),
        )
    )
