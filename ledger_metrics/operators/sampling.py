"""Deterministic uniform sampling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, xxhash64

from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.skew import (
    fingerprint,
    in_time_order,
    look_up,
    explode_numbered_copies,
    repeat_rows,
)


def sample_exact(transactions: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Sample exactly `n` rows without replacement (or all rows if fewer), sorted by time.

    Each row gets a pseudorandom draw by hashing its content, duplicate index and the seed. The `n`
    lowest draws are selected, so the sample is independent of row order and partitioning. Selection
    shuffles only fingerprints; the full rows are looked up afterwards.
    """
    if n < 0:
        raise ValueError(f"the sample size cannot be negative: {n}")
    population_size = transactions.count()
    if population_size <= n:
        return in_time_order(transactions)
    fingerprinted = transactions.withColumn("_row", fingerprint(transactions.columns))
    selected_draws = _select_lowest_draws(
        fingerprinted.groupBy("_row").count(), n, population_size, seed
    )
    sample_counts = materialize(
        selected_draws.groupBy("_row").agg(count("*").alias("_picks"))
    )
    sampled_rows = look_up(fingerprinted, sample_counts, "_row").drop("_row").distinct()
    return in_time_order(repeat_rows(sampled_rows, "_picks"))


def _select_lowest_draws(
    fingerprint_counts: DataFrame, n: int, population_size: int, seed: int
) -> DataFrame:
    """Select the `n` lowest draws by oversampling with a threshold and dropping the excess.

    Only the excess, a small multiple of sqrt(n) rows, is ranked in a single partition.
    """

    def compute_draw(copy_index: Column) -> Column:
        return xxhash64(lit(seed), "_row", copy_index.cast("long")) / 2.0**64 + 0.5

    threshold = (n + 6 * math.sqrt(n) + 20) / population_size
    while True:
        prefiltered = fingerprint_counts.filter(
            (col("count") > 1) | (compute_draw(lit(0)) <= threshold)
        )
        draws = explode_numbered_copies(prefiltered, "count").withColumn(
            "draw", compute_draw(col("copy"))
        )
        candidates = materialize(
            draws.filter(col("draw") <= threshold).hint("rebalance")
        )
        excess_count = candidates.count() - n
        if excess_count >= 0:
            excess_rows = candidates.orderBy(desc("draw"), "_row", "copy").limit(
                excess_count
            )
            return candidates.join(excess_rows, ["_row", "copy"], "left_anti")
        threshold *= 2
