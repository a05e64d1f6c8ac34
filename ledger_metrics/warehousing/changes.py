"""Deduplication and change feed upserts for the fact table."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from ledger_metrics.errors import check_control_total
from ledger_metrics.functions.periods import utc_month
from ledger_metrics.operators.versions import (
    LEDGER_VERSION_ORDER,
    DuplicateIds,
    get_effective_updates,
)
from ledger_metrics.scaling.scratch import materialize, scratch_scope
from ledger_metrics.scaling.skew import content_digest, look_up, estimate_hot_keys
from ledger_metrics.schema import MONTH_COLUMN
from ledger_metrics.session import fits_broadcast
from ledger_metrics.sources.fact_table import (
    clustered,
    get_fact_table,
    read_transactions,
)
from ledger_metrics.sources.warehouse import Delivery, Table, Warehouse

REMOVED_DUPLICATES = "removed_duplicates"
ID_BUCKET_PREFIX = "id_bucket_of_"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the column name, its `value` expression, and the layout for writes.

    If `by_id` is set, the table has one row per ID and rows never move between partitions.
    """

    column: str
    value: Callable[[], Column]
    arrange: Callable[[DataFrame], DataFrame]
    by_id: bool = False

    @classmethod
    def id_buckets(cls, buckets: int) -> "Partitioning":
        """Hash-partition by transaction ID. The column name encodes the number of buckets."""
        column = f"{ID_BUCKET_PREFIX}{buckets}"

        def compute_bucket() -> Column:
            return pmod(xxhash64("transaction_id"), lit(buckets)).cast("int")

        def cluster_by_bucket(rows: DataFrame) -> DataFrame:
            bucketed = rows.withColumn(column, compute_bucket()).hint(
                "rebalance", column
            )
            return bucketed.sortWithinPartitions(column, "transaction_id")

        return cls(column, compute_bucket, cluster_by_bucket, by_id=True)


MONTHLY_PARTITIONING = Partitioning(MONTH_COLUMN, utc_month, clustered)


def deduplicate(transactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact table with the latest version of each transaction.

    Removed duplicates are written to an append-only audit table, once per version of the source.
    """
    audit_table = warehouse.table(REMOVED_DUPLICATES)
    with scratch_scope():
        duplicate_ids = DuplicateIds(transactions)
        latest, superseded = duplicate_ids.split()
        removed = materialize(superseded.hint("rebalance"))
        staged = get_fact_table(warehouse).stage(clustered(latest))
        output_count = staged.read().count() + removed.count()
        check_control_total(
            "rows kept or removed", duplicate_ids.total_rows, output_count
        )

        fingerprint = "\n".join(
            [*sorted(transactions.inputFiles()), content_digest(removed)]
        )
        audit_table.append(
            removed, Delivery(hashlib.sha256(fingerprint.encode()).hexdigest())
        )
        staged.publish()
    return staged.read().drop(MONTH_COLUMN)


def merge_updates(
    table: Table,
    updates: DataFrame,
    order_by: Sequence[str] = LEDGER_VERSION_ORDER,
    partitioning: Partitioning = MONTHLY_PARTITIONING,
) -> DataFrame:
    """Upsert a change feed into a table and return the table's rows with an `outcome` column.

    An update replaces all rows with its transaction ID unless one is newer according to `order_by`.
    Only affected partitions are rewritten, and they are published atomically, so a transaction
    that changes month is never duplicated or missing. Replaying a feed writes nothing.
    """
    target = read_transactions(table)
    key = "transaction_id"
    candidates = target
    if partitioning.by_id:
        candidates = _filter_partitions(
            target,
            partitioning,
            _collect_partition_values(updates, partitioning.value()),
        )
    compared = materialize(
        get_effective_updates(candidates, updates, partitioning.column, order_by)
    )
    changes = compared.filter("is_effective")
    sample_counts = compared.select(key, col("draws").alias("count"))
    skip_skew_handling = partitioning.by_id or fits_broadcast(changes)
    hot_keys = (
        [] if skip_skew_handling else estimate_hot_keys(target, key, sample_counts)
    )

    pending = changes.filter(~col("is_applied"))
    old_parts = col("old_partitions")
    new_parts = array(partitioning.value())
    if affected_parts := _collect_partition_values(
        pending, explode(coalesce(concat(old_parts, new_parts), new_parts))
    ):
        rows_to_rewrite = _filter_partitions(target, partitioning, affected_parts)
        unchanged = look_up(
            rows_to_rewrite, pending.select(key), key, "left_anti", hot_keys
        )
        upserts = pending.select(
            *(name for name in pending.columns if name in target.columns)
        )
        merged = unchanged.unionByName(upserts, allowMissingColumns=True)
        table.replace_partitions(partitioning.arrange(merged), affected_parts)

    outcome = when(old_parts.isNull(), "inserted").otherwise("updated").alias("outcome")
    result = look_up(
        read_transactions(table), changes.select(key, outcome), key, "left", hot_keys
    )
    return result.fillna("unchanged", "outcome")


def _collect_partition_values(rows: DataFrame, partition_expr: Column) -> list:
    return [value for (value,) in rows.select(partition_expr).distinct().collect()]


def _filter_partitions(
    df: DataFrame, partitioning: Partitioning, partitions: list
) -> DataFrame:
    data_type = df.schema[partitioning.column].dataType
    values = [lit(str(partition)).cast(data_type) for partition in partitions]
    return df.filter(col(partitioning.column).isin(values))
