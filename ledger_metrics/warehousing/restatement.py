"""Propagate a change feed to the marts and keep an audit trail of restated metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledger_metrics.scaling.scratch import scratch_scope
from ledger_metrics.scaling.skew import content_digest
from ledger_metrics.sources.fact_table import get_fact_table
from ledger_metrics.sources.warehouse import Delivery, Version, Warehouse
from ledger_metrics.warehousing import marts
from ledger_metrics.warehousing.changes import merge_updates

RESTATED_FIGURES = "restated_figures"

_GROUP_KEYS = ("table_name", "month", "months_since_first", "customer_type", "region")
_METRIC_COLUMNS = ("customers", "amount")
# Maps each mart's columns to the common group key and metric names.
_MART_COLUMN_RENAMES = {
    marts.MONTHLY_METRICS: {"active_customers": "customers", "mrr": "amount"},
    marts.COHORT_RETENTION: {"cohort_month": "month", "active_customers": "customers"},
    marts.CUSTOMER_SEGMENTS: {"customer_count": "customers", "total_revenue": "amount"},
}


def restate_marts(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge updates into the fact table, rebuild the marts and return the changed groups.

    The diff is written to the audit table, keyed by a digest of the updates, before any rebuilt
    mart is published. A rerun therefore returns the first attempt's diff, even after a failure.
    """
    fact_table = get_fact_table(warehouse)
    audit_table = warehouse.table(RESTATED_FIGURES)
    if not all(warehouse.table(name).exists() for name in marts.MARTS):
        marts.publish_marts(fact_table.read(), warehouse)
    published_versions = {name: warehouse.table(name).current() for name in marts.MARTS}
    with scratch_scope():
        merge_updates(fact_table, updates)
    staged_versions = marts.stage_marts(fact_table.read(), warehouse)

    digest = content_digest(updates.distinct())
    diff_df = _diff_marts(published_versions, staged_versions).withColumn(
        "feed_digest", lit(digest)
    )
    audit_table.append(diff_df, Delivery(digest))
    for version in staged_versions.values():
        version.publish()
    return audit_table.read().filter(col("feed_digest") == digest).drop("feed_digest")


def _diff_marts(before: dict[str, Version], after: dict[str, Version]) -> DataFrame:
    versions_by_side = {"before": before, "after": after}
    mart_dfs = (
        version.read()
        .withColumnsRenamed(_MART_COLUMN_RENAMES[name])
        .withColumns({"table_name": lit(name), "side": lit(side)})
        for side, versions in versions_by_side.items()
        for name, version in versions.items()
    )
    metric_aggs = (
        F.max(when(col("side") == side, col(metric))).alias(f"{metric}_{side}")
        for metric in _METRIC_COLUMNS
        for side in versions_by_side
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), mart_dfs)
        .groupBy(*_GROUP_KEYS)
        .agg(*metric_aggs)
        .filter(
            "NOT (customers_before <=> customers_after AND amount_before <=> amount_after)"
        )
    )
