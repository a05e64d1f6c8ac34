"""Jobs that load transactions into the warehouse or export them."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from ledger_metrics.functions.money import total
from ledger_metrics.functions.periods import as_utc
from ledger_metrics.operators import sampling
from ledger_metrics.operators.conform import with_reporting_columns
from ledger_metrics.operators.profiling import profile
from ledger_metrics.operators.quality import is_late
from ledger_metrics.plans.defaults import DEFAULT_AS_OF
from ledger_metrics.scaling.skew import in_time_order
from ledger_metrics.schema import (
    AUDIT_COLUMNS,
    CORE_COLUMNS,
    CRITICAL_COLUMNS,
    MONEY_TOTAL,
    MONTH_COLUMN,
)
from ledger_metrics.sources.csv_files import read_exports, read_written_csv, write_csv
from ledger_metrics.sources.fact_table import (
    CLUSTER_COLUMNS,
    FACT_TABLE,
    get_fact_table,
    scan_transactions,
    write_transactions,
)
from ledger_metrics.sources.inputs import read_input, read_ledger
from ledger_metrics.sources.warehouse import Warehouse
from ledger_metrics.warehousing import marts
from ledger_metrics.warehousing.lineage import append_load
from ledger_metrics.warehousing.loading import load_csv, stage_load

LEDGER_EXPORT = "ledger_export"


def read_transactions_csv(
    spark: SparkSession, data_dir: str, *, multiline: bool = False
) -> DataFrame:
    """Read a directory of CSV exports as string columns, with each record's file and line."""
    return read_exports(spark, data_dir, multiline).records


def load_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None,
    by_folder: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite the fact table with a directory's valid CSV exports; return a per-file report."""
    warehouse = Warehouse.in_catalog(spark, target, namespace)
    return load_csv(
        spark, data_dir, warehouse, by_folder=by_folder, multiline=multiline
    ).files


def load_with_quarantine(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load valid staged rows and quarantine the rest; return all rows with any reject reason."""
    staging = read_input(spark, data_dir, "ledger_staging")
    facts, quarantine = stage_load(staging, Warehouse(spark, target))
    quarantine.publish()
    facts.publish()
    return (
        facts.read()
        .unionByName(
            quarantine.read().drop("timestamp", "amount"), allowMissingColumns=True
        )
        .select("row_id", "reject_reason", *CORE_COLUMNS)
    )


def load_with_lineage(
    spark: SparkSession,
    data_dir: str,
    *,
    load_ids: tuple[int, ...] = (1, 2),
    load_times: tuple[str, ...] = ("2025-03-01", DEFAULT_AS_OF),
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Append new staged rows with a load ID and audit timestamps, and flag late arrivals.

    A scheduled run passes one load ID and one load time. If several are passed, each except the
    last replays a load of the rows received before its load time.
    """
    staging = read_input(spark, data_dir, "ledger_staging")
    warehouse = Warehouse(spark, target, namespace)
    *earlier_loads, last_load = zip(load_ids, load_times, strict=True)
    for load_id, time in earlier_loads:
        append_load(
            staging.filter(col("received_at") < as_utc(time)), warehouse, load_id, time
        )
    append_load(staging, warehouse, *last_load)
    output_columns = (
        "row_id",
        *CRITICAL_COLUMNS,
        "load_id",
        "loaded_at",
        *AUDIT_COLUMNS,
    )
    return (
        get_fact_table(warehouse)
        .read()
        .select(*output_columns, is_late().alias("is_late"))
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Validate and load staged rows, build the three marts, and return control totals.

    All tables are staged before any is published, so a failed write leaves the existing tables
    unchanged.
    """
    warehouse = Warehouse(spark, target, namespace)
    facts, quarantine = stage_load(
        read_input(spark, data_dir, "ledger_staging"), warehouse
    )
    versions = {FACT_TABLE: facts, **marts.stage_marts(facts.read(), warehouse)}
    for version in (quarantine, *versions.values()):
        version.publish()

    def compute_totals(table_name: str, customers: Column, amount: Column) -> DataFrame:
        table_df = versions[table_name].read()
        return table_df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(customers).alias("customer_total"),
            amount.cast(MONEY_TOTAL).alias("amount_total"),
        )

    control_totals = [
        compute_totals(FACT_TABLE, count_distinct("customer_id"), total()),
        compute_totals(marts.MONTHLY_METRICS, F.sum("active_customers"), total("mrr")),
        compute_totals(marts.COHORT_RETENTION, F.sum("active_customers"), lit(None)),
        compute_totals(
            marts.CUSTOMER_SEGMENTS, F.sum("customer_count"), total("total_revenue")
        ),
    ]
    return reduce(DataFrame.unionByName, control_totals)


def replace_partitioned_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Write the typed ledger as the fact table; return totals by month and clustering columns."""
    table = get_fact_table(Warehouse.in_catalog(spark, target, namespace))
    return (
        write_transactions(read_ledger(spark, data_dir), table)
        .groupBy(MONTH_COLUMN, *CLUSTER_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            total().alias("total_amount"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


def scan_ledger_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = "2024-02-15",
    end: str | None = "2024-05-15",
    target: str | None = None,
) -> DataFrame:
    """Read a time range from the fact table with partition pruning; either bound may be None.

    If `data_dir` has no fact table, the ledger is written to one first.
    """
    table = get_fact_table(Warehouse(spark, data_dir))
    if not table.exists():
        table = get_fact_table(Warehouse(spark, target))
        write_transactions(read_ledger(spark, data_dir), table)
    return scan_transactions(table, start, end).select(*CORE_COLUMNS)


def export_and_profile_ledger(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the ledger as CSV sorted by timestamp, then read the files back and profile them.

    The target's `ledger_export` directory contains only the latest export.
    """
    sorted_df = in_time_order(read_ledger(spark, data_dir).select(*CORE_COLUMNS))
    export_dir = Warehouse(spark, target).hand_over(
        LEDGER_EXPORT, partial(write_csv, sorted_df)
    )
    return profile(read_written_csv(spark, export_dir, sorted_df.schema))


def sample_exact(
    spark: SparkSession, data_dir: str, *, n: int = 15_000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of exactly `n` transactions, sorted by timestamp."""
    return sampling.sample_exact(
        read_ledger(spark, data_dir).select(*CORE_COLUMNS), n, seed
    )


def add_reporting_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded_at: str = DEFAULT_AS_OF,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Populate the recurring flag, fiscal period and audit timestamps of each transaction."""
    return with_reporting_columns(
        read_ledger(spark, data_dir), loaded_at, fiscal_start_month
    )
