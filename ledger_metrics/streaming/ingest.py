"""Streaming ingestion into the fact table and its derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, when

from ledger_metrics.operators.conform import split_valid, validate
from ledger_metrics.operators.versions import FEED_VERSION_ORDER, get_latest_versions
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.schema import CORE_COLUMNS
from ledger_metrics.session import shuffle_partitions
from ledger_metrics.sources.fact_table import clustered, get_fact_table
from ledger_metrics.sources.warehouse import Delivery, Table, Warehouse
from ledger_metrics.streaming.runner import first_arrivals, run_stream
from ledger_metrics.warehousing.changes import (
    ID_BUCKET_PREFIX,
    Partitioning,
    merge_updates,
)
from ledger_metrics.warehousing.loading import QUARANTINE
from ledger_metrics.warehousing.marts import MONTHLY_METRICS, add_to_monthly_metrics

CURRENT_VERSIONS = "current_versions"


def run_streaming_load(
    staging: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> Table:
    """Deduplicate and append valid staging rows to the fact table, and quarantine invalid rows.

    Rows are duplicates if all their core fields are equal as strings. The state store holds only
    a hash of each record.
    """
    fact_table = get_fact_table(warehouse)
    quarantine = warehouse.table(QUARANTINE)
    is_rejected = col("reject_reason").isNotNull()
    # Include row_id in the deduplication key of rejected rows so all are kept for inspection.
    dedup_key = struct(*CORE_COLUMNS, when(is_rejected, col("row_id")).alias("row_id"))
    deduplicated = (
        validate(staging)
        .withColumn("_digest", unhex(sha2(to_json(dedup_key), 256)))
        .transform(first_arrivals, "_digest")
        .drop("_digest")
    )

    def load_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        valid, rejected = split_valid(materialize(batch_df), keep=["row_id"])
        quarantine.append(rejected, delivery)
        fact_table.append(clustered(valid), delivery)

    run_stream(
        deduplicated, fact_table, load_batch, large_state=True, interval=interval
    )
    return fact_table


def maintain_monthly_metrics(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> Table:
    """Update `monthly_metrics` incrementally, applying each micro-batch exactly once."""
    table = warehouse.table(MONTHLY_METRICS)

    def update_metrics(batch_df: DataFrame, delivery: Delivery) -> None:
        add_to_monthly_metrics(batch_df, warehouse, delivery)

    run_stream(transactions, table, update_metrics, interval=interval)
    return table


def maintain_current_versions(
    updates: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    buckets: int | None = None,
) -> Table:
    """Upsert the latest version of each transaction from an unordered, at-least-once change feed.

    No streaming state is needed: updates are compared with the table, so stale or duplicate
    versions have no effect. The table is hash-partitioned by transaction ID, so a batch reads only
    the buckets for its IDs and rewrites only those that change. `buckets` applies only to a new
    table and defaults to the number of shuffle partitions.
    """
    if partition_column := warehouse.table(CURRENT_VERSIONS).current().partition_column:
        buckets = int(partition_column.removeprefix(ID_BUCKET_PREFIX))
    partitioning = Partitioning.id_buckets(
        buckets or shuffle_partitions(warehouse.spark)
    )
    table = warehouse.table(CURRENT_VERSIONS, partitioning.column)

    def upsert_batch(batch_df: DataFrame, _: Delivery) -> None:
        if table.exists():
            merge_updates(table, batch_df, FEED_VERSION_ORDER, partitioning)
        else:
            table.replace(
                partitioning.arrange(get_latest_versions(batch_df, FEED_VERSION_ORDER))
            )

    run_stream(updates, table, upsert_batch, interval=interval)
    return table
