"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from ledger_metrics.functions.money import total
from ledger_metrics.functions.periods import Instant, as_utc, utc_date
from ledger_metrics.functions.predicates import is_sale
from ledger_metrics.operators.customer_history import build_month_bitmaps
from ledger_metrics.scaling.scratch import materialize, create_small_table
from ledger_metrics.sources.warehouse import Table

SEGMENT_MODEL = "customer_segment_model"

RFM_FEATURES = ("recency_days", "active_months", "total_revenue")
# Before clustering, customers are binned into a grid with this many cells per standard deviation.
CELLS_PER_DEVIATION = 20


def compute_rfm_features(transactions: DataFrame, as_of: Instant) -> DataFrame:
    """Compute each customer's days since last sale, number of active months and gross sales."""
    recency = datediff(lit(as_utc(as_of).date()), utc_date(F.max("last_at")))
    return (
        build_month_bitmaps(
            transactions.filter(is_sale()), last_at=F.max("timestamp"), amount=total()
        )
        .groupBy("customer_id")
        .agg(
            recency.cast("long").alias("recency_days"),
            F.sum(bit_count("months")).alias("active_months"),
            total().alias("total_revenue"),
        )
    )


def _log_features() -> list[Column]:
    """Log-transform the RFM features so that a single outlier does not form its own segment."""
    return [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    ]


@dataclass(frozen=True)
class SegmentModel:
    """Segment centers in units of `scales`, the standard deviations of the log features."""

    scales: Sequence[float]
    centers: Mapping[int, Sequence[float]]

    @classmethod
    def fit(cls, features: DataFrame, k: int = 4, seed: int = 42) -> "SegmentModel":
        """Fit up to `k` segments with k-means, numbered by descending revenue.

        All customers are included, but k-means runs on weighted grid cells. The number of cells
        depends on the spread of the features rather than on the number of customers.
        """
        stddevs = features.agg(*map(stddev_pop, _log_features())).first()
        scales = [stddev or 1.0 for stddev in stddevs]
        cell = array(
            *(
                rint(value / scale * CELLS_PER_DEVIATION) / CELLS_PER_DEVIATION
                for value, scale in zip(_log_features(), scales, strict=True)
            )
        )
        # Sort so that initialization does not depend on the input partitioning.
        cells = materialize(
            features.groupBy(cell.alias("cell")).count().orderBy("cell")
        )
        centers = [row.cell for row in cells.take(k + 1)] or [[0.0] * len(RFM_FEATURES)]
        if len(centers) > k:
            estimator = KMeans(k=k, seed=seed, weightCol="count", maxIter=50, tol=0.01)
            fitted = estimator.fit(
                cells.withColumn("features", array_to_vector(col("cell")))
            )
            centers = [center.tolist() for center in fitted.clusterCenters()]
        return cls(
            scales, dict(enumerate(sorted(centers, key=lambda c: -c[-1]), start=1))
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the `segment_id` of the nearest center. Also works for unseen customers."""
        point = [
            value / scale
            for value, scale in zip(_log_features(), self.scales, strict=True)
        ]
        candidates = [
            struct(
                sum(
                    (x - c) * (x - c) for x, c in zip(point, center, strict=True)
                ).alias("gap"),
                lit(segment_id).alias("segment_id"),
            )
            for segment_id, center in self.centers.items()
        ]
        return features.withColumn(
            "segment_id", array_min(array(*candidates))["segment_id"]
        )

    def save(self, table: Table) -> None:
        rows = [
            (segment_id, center, self.scales)
            for segment_id, center in self.centers.items()
        ]
        schema = "segment_id int, center array<double>, scales array<double>"
        table.replace(create_small_table(table.location.spark, rows, schema))

    @classmethod
    def load(cls, table: Table) -> "SegmentModel":
        rows = table.read().collect()
        return cls(rows[0].scales, {row.segment_id: row.center for row in rows})
