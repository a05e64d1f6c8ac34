"""Anomaly model: k-means clustering of failed payment amounts.

The model must be reproducible for audits, but MLlib's k-means depends on the input partitioning.
Here each iteration is a single aggregation of exact sums over the distinct amounts, and sampling
is hash-based, so the same rows always produce the same centers.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    lit,
    ln,
    min_by,
    try_divide,
    xxhash64,
)

from ledger_metrics.functions.predicates import is_failed
from ledger_metrics.operators.anomalies import (
    Centers,
    nearest_center,
    assign_center_ids,
)
from ledger_metrics.scaling.scratch import materialize, create_small_table
from ledger_metrics.sources.warehouse import Warehouse

ANOMALY_MODEL = "anomaly_model"
_MODEL_SCHEMA = (
    "centroid_id int, center double, member_count bigint,"
    " min_amount decimal(18,2), max_amount decimal(18,2)"
)


@dataclass(frozen=True)
class Cluster:
    """A cluster center and summary statistics of the amounts last assigned to it."""

    center: Fraction
    member_count: int = 0
    min_amount: Decimal | None = None
    max_amount: Decimal | None = None


Clusters = dict[int, Cluster]


def _count_failed_amounts(transactions: DataFrame) -> DataFrame:
    """Count failures per amount as `weight`. List prices repeat, so the result is small."""
    failed = transactions.filter(is_failed() & col("amount").isNotNull())
    return materialize(failed.groupBy("amount").agg(F.count("*").alias("weight")))


def _run_kmeans_step(amounts: DataFrame, centers: Centers) -> Clusters:
    """Assign each amount to its nearest center, then recompute each non-empty cluster's mean."""
    totals = amounts.groupBy(nearest_center(centers)).agg(
        F.sum(col("amount") * col("weight")),
        F.sum("weight"),
        F.min("amount"),
        F.max("amount"),
    )
    updated = {
        i: Cluster(Fraction(total_amount) / count, count, min_amount, max_amount)
        for i, total_amount, count, min_amount, max_amount in totals.collect()
    }
    return {
        i: updated.get(i, Cluster(Fraction(center))) for i, center in centers.items()
    }


def refine_clusters(
    transactions: DataFrame, centers: Centers, max_iterations: int = 30
) -> Clusters:
    """Run k-means from `centers` until convergence or `max_iterations`, preserving cluster ids."""
    amounts = _count_failed_amounts(transactions)
    clusters = {i: Cluster(Fraction(center)) for i, center in centers.items()}
    for _ in range(max_iterations):
        previous = get_centers(clusters)
        clusters = _run_kmeans_step(amounts, get_centers(clusters))
        if get_centers(clusters) == previous:
            break
    return clusters


def fit_clusters(
    transactions: DataFrame, k: int = 3, seed: int = 42, tolerance: float = 0.001
) -> Clusters:
    """Fit `k` clusters, at most one per distinct amount, numbered by ascending center.

    Iteration stops when no cluster is empty and no center would move by more than `tolerance`
    standard deviations of the amounts.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    amounts = _count_failed_amounts(transactions)
    initial_centers = _add_initial_centers(amounts, [], k, seed)
    if not initial_centers:
        return {}
    max_shift = tolerance * _standard_deviation(amounts, around=initial_centers[0])
    clusters = _run_kmeans_step(amounts, assign_center_ids(initial_centers))
    while True:
        non_empty = [
            cluster.center for cluster in clusters.values() if cluster.member_count
        ]
        centers = assign_center_ids(
            sorted(_add_initial_centers(amounts, non_empty, len(initial_centers), seed))
        )
        clusters = _run_kmeans_step(amounts, centers)
        if all(
            c.member_count and abs(c.center - centers[i]) <= max_shift
            for i, c in clusters.items()
        ):
            return {
                i: replace(cluster, center=centers[i])
                for i, cluster in clusters.items()
            }


def _add_initial_centers(
    amounts: DataFrame, centers: list[Fraction], k: int, seed: int
) -> list[Fraction]:
    """Add centers up to `k` by k-means++, sampling by weight times squared distance."""
    centers = list(centers)
    while len(centers) < k:
        uniform = xxhash64(lit(seed), lit(len(centers)), "amount") / 2.0**64 + 0.5
        rate = col("weight").cast("double")
        if centers:
            distances = [
                F.abs(col("amount") - _to_decimal(c)).cast("double") for c in centers
            ]
            rate *= array_min(array(*distances)) ** 2
        # Weighted sampling: the minimum exponential variate picks a row in proportion to its rate.
        sampled = amounts.agg(min_by("amount", try_divide(-ln(uniform), rate))).first()[
            0
        ]
        if sampled is None:
            break
        centers.append(Fraction(sampled))
    return centers


def _to_decimal(value: Fraction) -> Decimal:
    """Convert a center to a decimal, since doubles lose precision on the largest amounts."""
    return Decimal(round(value * 10**8)).scaleb(-8)


def _standard_deviation(amounts: DataFrame, around: Fraction) -> float:
    offset = (col("amount") - _to_decimal(around)).cast("double")
    weight = col("weight")
    mean, mean_square = (
        F.sum(offset**power * weight) / F.sum(weight) for power in (1, 2)
    )
    return max(amounts.agg(mean_square - mean**2).first()[0], 0.0) ** 0.5


def get_centers(clusters: Clusters) -> dict[int, Fraction]:
    """Return the centers keyed by cluster id, as the scoring operators expect."""
    return {i: cluster.center for i, cluster in clusters.items()}


def save_model(clusters: Clusters, warehouse: Warehouse) -> DataFrame:
    """Overwrite the anomaly model table and return its new contents."""
    rows = [
        (i, float(c.center), c.member_count, c.min_amount, c.max_amount)
        for i, c in sorted(clusters.items())
    ]
    return warehouse.table(ANOMALY_MODEL).replace(
        create_small_table(warehouse.spark, rows, _MODEL_SCHEMA)
    )


def load_centers(warehouse: Warehouse) -> dict[int, float]:
    """Load the centers of the stored anomaly model."""
    return {
        row.centroid_id: row.center
        for row in warehouse.table(ANOMALY_MODEL).read().collect()
    }


def resolve_centers(
    spark: SparkSession, defaults: Iterable[float], model_path: str | None
) -> Centers:
    """Load centers from the warehouse at `model_path`, or use `defaults` if no path is given."""
    return (
        load_centers(Warehouse(spark, model_path))
        if model_path
        else assign_center_ids(defaults)
    )
