"""Payment anomaly detection based on the cluster that each amount is assigned to.

`centers` maps cluster ids to centers, which `models.amount_clusters` fits and stores.
"""

import math
from collections.abc import Iterable, Mapping
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ledger_metrics.functions.predicates import is_failed
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.skew import look_up, repeat_rows
from ledger_metrics.schema import MONEY_TOTAL

Centers = Mapping[int, float | Fraction]

# Clusters are numbered by ascending center, so the first holds the largest outflows.
ANOMALOUS_CLUSTER = 1


def assign_center_ids(centers: Iterable[float | Fraction]) -> Centers:
    """Assign ids 1, 2, ... to the centers in the order given."""
    return dict(enumerate(centers, start=1))


def nearest_center(centers: Centers) -> Column:
    """Return the id of the center nearest to each amount, or null if there are no centers.

    Ties go to the lowest id. Amounts are whole cents, so each cluster is an exact range. Scoring
    takes one comparison per cluster, which avoids floating-point error when breaking ties.
    """
    if not centers:
        return lit(None).cast("int")
    lowest_ids = {
        Fraction(center): i for i, center in sorted(centers.items(), reverse=True)
    }
    sorted_centers = sorted(lowest_ids.items())
    amount, cases = col("amount"), []
    for (low, low_id), (high, high_id) in pairwise(sorted_centers):
        midpoint = (low + high) / 2 * 100
        max_cents = (
            math.floor(midpoint) if low_id < high_id else math.ceil(midpoint) - 1
        )
        cases.append(when(amount <= Decimal(max_cents).scaleb(-2), low_id))
    return coalesce(*cases, when(amount.isNotNull(), sorted_centers[-1][1]))


def assign_clusters(transactions: DataFrame, centers: Centers) -> DataFrame:
    """Return failed payments with their `centroid_id`. Supports streaming DataFrames."""
    return transactions.filter(is_failed()).withColumn(
        "centroid_id", nearest_center(centers)
    )


def score_failed_payments(
    transactions: DataFrame, centers: Centers, centroid_id: int = ANOMALOUS_CLUSTER
) -> DataFrame:
    """Apply `assign_clusters` and add the `center`, the `distance` to it, and `is_anomaly`."""
    cluster = col("centroid_id")
    center = lit(None).cast("double")
    for i, value in centers.items():
        center = when(cluster == i, float(value)).otherwise(center)
    distance = F.abs(col("amount") - center.cast("decimal(34,16)")).cast(MONEY_TOTAL)
    return assign_clusters(transactions, centers).withColumns(
        {"center": center, "distance": distance, "is_anomaly": cluster == centroid_id}
    )


def payment_anomalies(
    transactions: DataFrame,
    centers: Centers,
    centroid_id: int = ANOMALOUS_CLUSTER,
    match: str = "amount",
) -> DataFrame:
    """Return the transactions that match failed payments in the anomalous cluster.

    With `match="amount"`, a transaction of any status appears once per failure with the same
    amount, so the result can be far larger than the ledger. Failures are counted per amount to
    avoid a many-to-many join. With `match="row"`, only the failures are returned, once each, which
    suits a review queue.
    """
    if match not in ("amount", "row"):
        raise ValueError(f"match must be amount or row, not {match!r}")
    in_cluster = transactions.withColumn("centroid_id", nearest_center(centers)).filter(
        col("centroid_id") == centroid_id
    )
    failures = in_cluster.filter(is_failed())
    if match == "row":
        return failures
    failure_counts = materialize(
        failures.groupBy("amount").agg(count("*").alias("failures"))
    )
    matched = look_up(in_cluster, failure_counts, "amount")
    return repeat_rows(matched, "failures").select(in_cluster.columns)
