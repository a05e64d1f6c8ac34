"""Incremental fact table loads with lineage columns that trace each row to its load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ledger_metrics.errors import check_control_total
from ledger_metrics.functions.periods import Instant, as_utc
from ledger_metrics.operators.conform import split_valid, validate
from ledger_metrics.operators.quality import is_late
from ledger_metrics.scaling.scratch import (
    materialize,
    scratch_scope,
    create_small_table,
)
from ledger_metrics.schema import AUDIT_COLUMNS
from ledger_metrics.sources.fact_table import clustered, get_fact_table
from ledger_metrics.sources.warehouse import Table, Warehouse
from ledger_metrics.warehousing.loading import QUARANTINE

LOAD_LOG = "load_log"

_LOAD_LOG_SCHEMA = (
    "load_id long, loaded_at timestamp, rows_read long, rows_skipped long, rows_loaded long, "
    "rows_rejected long, rows_late long"
)


def append_load(
    staging: DataFrame, warehouse: Warehouse, load_id: int, loaded_at: Instant
) -> None:
    """Append new staging rows to the fact table or quarantine, and record the run in the load log.

    Rows are tagged with `load_id` and `loaded_at`, and audit timestamps are set to `received_at`.
    Rows whose `row_id` is already in either table are skipped, so the load is idempotent.
    """
    fact_table = get_fact_table(warehouse)
    quarantine = warehouse.table(QUARANTINE)
    lineage_cols = {
        "load_id": lit(load_id).cast("long"),
        "loaded_at": lit(as_utc(loaded_at)),
    }
    rows_read, min_id, max_id = staging.agg(
        count("*"), F.min("row_id"), F.max("row_id")
    ).first()
    for table in (fact_table, quarantine):
        if "row_id" in table.current().schema.names:
            # Min/max statistics let the scan skip files outside this load's row_id range.
            processed = (
                table.read()
                .select("row_id")
                .filter(col("row_id").between(min_id, max_id))
            )
            staging = staging.join(processed, "row_id", "left_anti")

    with scratch_scope():
        validated = materialize(validate(staging).withColumns(lineage_cols))
        valid, rejected = split_valid(
            validated, keep=["row_id", *lineage_cols, "received_at"]
        )
        facts = valid.withColumns(dict.fromkeys(AUDIT_COLUMNS, col("received_at")))
        _append_with_count_check(quarantine, rejected, expected=rejected.count())
        _append_with_count_check(
            fact_table, clustered(facts.drop("received_at")), expected=valid.count()
        )

    is_current_load = col("load_id") == load_id
    rows_loaded, rows_late = (
        fact_table.read()
        .filter(is_current_load)
        .agg(count("*"), count_if(is_late()))
        .first()
    )
    rows_rejected = quarantine.read().filter(is_current_load).count()
    rows_skipped = rows_read - rows_loaded - rows_rejected
    entry = (
        load_id,
        as_utc(loaded_at),
        rows_read,
        rows_skipped,
        rows_loaded,
        rows_rejected,
        rows_late,
    )
    entry_df = create_small_table(warehouse.spark, [entry], _LOAD_LOG_SCHEMA)
    load_log = warehouse.table(LOAD_LOG)
    load_log.replace(
        load_log.read().filter(~is_current_load).unionByName(entry_df).coalesce(1)
        if load_log.exists()
        else entry_df
    )


def _append_with_count_check(table: Table, df: DataFrame, expected: int) -> None:
    base_version = table.current()
    if expected or not set(df.columns) <= set(base_version.schema.names):
        staged = table.stage_append(df)
        check_control_total(
            "rows appended", expected, staged.added_since(base_version).count()
        )
        staged.publish()
