"""Full loads of the fact table from CSV exports or raw staging data."""

import logging
import time
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from ledger_metrics.errors import check_control_total
from ledger_metrics.functions.money import coalesce_zero, total
from ledger_metrics.operators.conform import split_valid, to_typed, validate
from ledger_metrics.scaling.scratch import materialize, scratch_scope
from ledger_metrics.scaling.skew import look_up
from ledger_metrics.schema import CRITICAL_COLUMNS, LOADER_PROFILE, SchemaProfile
from ledger_metrics.sources.csv_files import ParsedExports, read_exports
from ledger_metrics.sources.fact_table import clustered, get_fact_table
from ledger_metrics.sources.warehouse import Version, Warehouse, stage_concurrently

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
_NULL_COUNT_COLUMNS = tuple(f"null_{name}" for name in CRITICAL_COLUMNS)


class JobOutcome(StrEnum):
    """Final status of a job. A failed load leaves the table unchanged."""

    SUCCEEDED = "succeeded"
    PARTIAL = "partly succeeded"
    FAILED = "failed"


@dataclass(frozen=True)
class LoadReport:
    """Summary of a CSV load, with per-file metrics in `files`.

    `null_counts` holds the number of nulls in each critical column, and `absent_columns` the
    number of files missing each column from their header. Both omit zero counts.
    """

    files: DataFrame
    outcome: JobOutcome
    files_rejected: int
    rows_read: int
    rows_loaded: int
    null_counts: dict[str, int]
    absent_columns: dict[str, int]
    seconds: float


def get_load_outcome(files: DataFrame) -> JobOutcome:
    """Derive the outcome of a load from its `LoadReport.files`."""
    return _outcome_from_totals(_collect_load_totals(files), strict=False)


def warn_of_nulls(counts: Row) -> dict[str, int]:
    """Log warnings for critical columns with nonzero `null_<column>` counts; return the counts."""
    null_counts = {
        c: counts[f"null_{c}"] for c in CRITICAL_COLUMNS if counts[f"null_{c}"]
    }
    for name, count in null_counts.items():
        log.warning("%d rows have no %s", count, name)
    return null_counts


def _warn_of_absent_columns(files: DataFrame, profile: SchemaProfile) -> dict[str, int]:
    count_exprs = [
        count_if(~array_contains("header", c)).alias(c) for c in profile.columns
    ]
    absent_counts = {
        name: n for name, n in files.agg(*count_exprs).first().asDict().items() if n
    }
    for name, count in absent_counts.items():
        log.warning("%d files have no column %s", count, name)
    return absent_counts


def load_csv(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    *,
    profile: SchemaProfile = LOADER_PROFILE,
    strict: bool = False,
    by_folder: bool = False,
    multiline: bool = False,
) -> LoadReport:
    """Overwrite the fact table with the CSV files at `source` that contain no invalid records.

    Each file is accepted or rejected as a whole; with `by_folder`, so is each directory of part
    files. If any are rejected, the load is partial, or fails if `strict` is set or no rows remain.
    It also fails if there are no input files. A failed load leaves the table unchanged.
    """
    start_time = time.monotonic()
    with scratch_scope() as scope:
        exports = read_exports(spark, source, multiline, profile.columns)
        if by_folder:
            exports = _group_exports_by_folder(exports)
        records = materialize(_validate_records(exports.records, profile))
        files = scope.keep(_build_file_report(exports.files, records))
        totals = _collect_load_totals(files)
        null_counts = warn_of_nulls(totals)
        absent_columns = _warn_of_absent_columns(exports.files, profile)

        rows_loaded, outcome = 0, _outcome_from_totals(totals, strict)
        if outcome is JobOutcome.FAILED:
            zero_metrics = {
                "rows_loaded": lit(0).cast("long"),
                "amount_loaded": coalesce_zero(0),
            }
            files = files.withColumns(zero_metrics)
        else:
            accepted = look_up(records, files, "file_name", hot="rows_read").filter(
                "ok"
            )
            staged = get_fact_table(warehouse).stage(
                clustered(accepted.select(*profile.columns))
            )
            rows_loaded = staged.read().count()
            check_control_total("rows loaded", totals.rows_loaded, rows_loaded)
            staged.publish()

    report = LoadReport(
        files=files,
        outcome=outcome,
        files_rejected=totals.rejected,
        rows_read=totals.rows_read,
        rows_loaded=rows_loaded,
        null_counts=null_counts,
        absent_columns=absent_columns,
        seconds=round(time.monotonic() - start_time, 3),
    )
    log.log(
        logging.INFO if outcome is JobOutcome.SUCCEEDED else logging.WARNING,
        "the load %s: %d of %d rows in %.2f s; %d files rejected",
        outcome,
        rows_loaded,
        totals.rows_read,
        report.seconds,
        totals.rejected,
    )
    return report


def _collect_load_totals(files: DataFrame) -> Row:
    return files.agg(
        count_if("ok").alias("accepted"),
        count_if(~col("ok")).alias("rejected"),
        *(
            zeroifnull(F.sum(c)).alias(c)
            for c in ("rows_read", "rows_loaded", *_NULL_COUNT_COLUMNS)
        ),
    ).first()


def _outcome_from_totals(totals: Row, strict: bool) -> JobOutcome:
    if totals.accepted and not totals.rejected:
        return JobOutcome.SUCCEEDED
    return (
        JobOutcome.PARTIAL if totals.rows_loaded and not strict else JobOutcome.FAILED
    )


def _group_exports_by_folder(exports: ParsedExports) -> ParsedExports:
    folder = substring_index("file_name", "/", 1)
    return ParsedExports(
        exports.files.withColumn("file_name", folder),
        exports.records.withColumn("file_name", folder),
    )


def _validate_records(records: DataFrame, profile: SchemaProfile) -> DataFrame:
    """Return typed records with their file name, a `bad` flag, and critical column null flags."""
    flags = {f"null_{name}": col(name).isNull() for name in CRITICAL_COLUMNS}
    flags["bad"] = col("surplus_fields") | col("reject_reason").isNotNull()
    validated = validate(records, profile).withColumns(flags)
    return to_typed(validated, profile, keep=["file_name", *flags])


def _build_file_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate metrics per file. Null placeholder rows ensure that empty files are included."""
    is_valid = count_if("bad") == 0
    rows_read = F.count("bad")
    return (
        records.unionByName(files.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            is_valid.alias("ok"),
            rows_read.alias("rows_read"),
            *(count_if(name).alias(name) for name in _NULL_COUNT_COLUMNS),
            when(is_valid, rows_read).otherwise(0).alias("rows_loaded"),
            coalesce_zero(when(is_valid, total())).alias("amount_loaded"),
        )
    )


def stage_load(
    staging: DataFrame, warehouse: Warehouse, profile: SchemaProfile = LOADER_PROFILE
) -> tuple[Version, Version]:
    """Stage new fact and quarantine table versions, and reconcile their row count with the input.

    Neither version is published. Fact rows keep their `row_id`; rejected rows keep their raw text.
    """
    valid, rejected = split_valid(validate(staging, profile), profile, keep=["row_id"])
    facts, quarantine = stage_concurrently(
        (get_fact_table(warehouse), clustered(valid)),
        (warehouse.table(QUARANTINE), rejected),
    )
    written_ids = (
        facts.read().select("row_id").union(quarantine.read().select("row_id"))
    )
    check_control_total("rows loaded or rejected", staging.count(), written_ids.count())
    return facts, quarantine
