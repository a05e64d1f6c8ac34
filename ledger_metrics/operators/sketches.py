"""Approximate metrics computed from bounded-size sketches, for dashboards and baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from ledger_metrics.functions.periods import explode_periods, event_month
from ledger_metrics.functions.predicates import is_subscription
from ledger_metrics.schema import MONEY

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Amounts of this magnitude or greater may lose precision when cast to double.
_DOUBLE_PRECISION_LIMIT = 10**13


def subscriber_sketches(transactions: DataFrame) -> DataFrame:
    """Return the subscription row count and a mergeable customer sketch per month and region."""
    # Hash the IDs first because HLL sketches ignore empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    return (
        transactions.filter(is_subscription())
        .groupBy(event_month(), "region")
        .agg(count("*").alias("subscription_rows"), customer_sketch.alias("customers"))
    )


def estimate_subscribers(
    sketches: DataFrame, grains: tuple[str, ...] = ("month", "quarter", "year")
) -> DataFrame:
    """Estimate distinct subscribers per period and region from `subscriber_sketches` output."""
    return (
        sketches.select("*", explode_periods("month", grains))
        .groupBy("grain", "period", "region")
        .agg(
            F.sum("subscription_rows").alias("subscription_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact min/max amounts and approximate percentiles per category and payment status.

    Every percentile is an amount present in the data. The sketch stores doubles, so the rare
    amounts that exceed double precision are recovered with a second scan. Data skipping on file
    statistics makes that scan cheap.
    """
    group_key = struct("category", "payment_status").alias("group")
    amount = col("amount")
    amount_double = col("amount").cast("double")
    estimates = percentile_approx(
        amount_double, list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    summary = (
        transactions.groupBy(group_key)
        .agg(
            count("*").alias("row_count"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            estimates.alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("index", "estimate"))
    )
    large_amounts = (
        transactions.filter(
            (amount >= _DOUBLE_PRECISION_LIMIT) | (amount <= -_DOUBLE_PRECISION_LIMIT)
        )
        .groupBy(group_key, amount_double.alias("estimate"))
        .agg(F.min(amount).alias("exact"))
    )
    value = coalesce("exact", col("estimate").try_cast(MONEY))
    return (
        summary.join(large_amounts, ["group", "estimate"], "left")
        .groupBy("group", "row_count", "min_amount", "max_amount")
        .agg(
            *(
                F.max(when(col("index") == i, value)).alias(p)
                for i, p in enumerate(QUANTILES)
            )
        )
        .select("group.*", "row_count", "min_amount", *QUANTILES, "max_amount")
    )
