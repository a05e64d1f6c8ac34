"""The fact table's physical layout: partitioned by UTC month and clustered for segment filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from ledger_metrics.functions.periods import Instant, utc_month
from ledger_metrics.operators.timeline import filter_time_range
from ledger_metrics.schema import AUDIT_COLUMNS, MONTH_COLUMN, typed_schema
from ledger_metrics.sources.warehouse import Table, Warehouse

FACT_TABLE = "fact_transactions"
CLUSTER_COLUMNS = ("region", "customer_type", "transaction_type")

# Adaptive query execution (AQE) splits partitions by compressed size and misses skew from many
# identical rows, so each segment of a month is always salted across several tasks.
_TASKS_PER_SEGMENT = 4


def get_fact_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's transaction fact table."""
    return warehouse.table(FACT_TABLE, MONTH_COLUMN)


def clustered(
    transactions: DataFrame, by: Sequence[str] = CLUSTER_COLUMNS
) -> DataFrame:
    """Add the month column and cluster rows so each file has few values of `by`, in sorted order.

    This enables data skipping via Parquet statistics for filters on those columns. A rebalance
    splits a segment of any size across tasks and, unlike range partitioning, reads the input once.
    """
    salt = spark_partition_id() % _TASKS_PER_SEGMENT
    return (
        transactions.withColumns({MONTH_COLUMN: utc_month(), "_share": salt})
        .hint("rebalance", MONTH_COLUMN, *by, "_share")
        .drop("_share")
        .sortWithinPartitions(MONTH_COLUMN, *by, "timestamp")
    )


def write_transactions(transactions: DataFrame, table: Table) -> DataFrame:
    """Overwrite the whole fact table, including months absent from the input, and read it back."""
    return table.replace(clustered(transactions))


def read_transactions(table: Table) -> DataFrame:
    """Read a stored fact table, adding any missing audit columns as nulls."""
    stored_df = table.read()
    missing_fields = typed_schema(
        name for name in AUDIT_COLUMNS if name not in stored_df.columns
    )
    null_cols = [
        lit(None).cast(c.dataType).alias(c.name, metadata=c.metadata)
        for c in missing_fields
    ]
    return stored_df.select("*", *null_cols)


def scan_transactions(
    table: Table, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Read a time range from a stored fact table, pruning month partitions outside the range."""
    return filter_time_range(table.read(), start, end).drop(MONTH_COLUMN)
