"""Streaming job that matches failed payments to successful retries, in either arrival order.

Previously seen failures and retries are stored in a state table partitioned by month. Each batch
reads only the months within its retry window and emits only pairs with at least one new side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    explode,
    lit,
    struct,
    when,
)

from ledger_metrics.functions.periods import add_hours, utc_month
from ledger_metrics.functions.predicates import is_failed
from ledger_metrics.operators.payments import (
    MAX_RETRY_DAYS,
    MIN_RETRY_DAYS,
    is_successful_retry,
    retry_id,
)
from ledger_metrics.operators.timeline import filter_months
from ledger_metrics.scaling.intervals import interval_join
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.skew import prefilter_by_key_bitmap
from ledger_metrics.schema import MONTH_COLUMN
from ledger_metrics.sources.fact_table import clustered
from ledger_metrics.sources.warehouse import Delivery, Table, Warehouse
from ledger_metrics.streaming.runner import run_stream

RECOVERED_PAYMENTS = "recovered_payments"
PAYMENT_ATTEMPTS = "failures_and_retries"


def report_recoveries(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> Table:
    """Append each distinct (failure, retry) pair within the retry window once both have arrived."""
    table = warehouse.table(RECOVERED_PAYMENTS)
    state_table = warehouse.table(PAYMENT_ATTEMPTS, MONTH_COLUMN)

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        # Commit the state table last, so a batch replayed before then produces the same matches.
        if state_table.needs(delivery):
            attempts = materialize(
                _union_with_stored_attempts(
                    _select_payment_attempts(batch_df), state_table
                )
            )
            table.append(_find_new_matches(attempts).hint("rebalance"), delivery)
            state_table.append(
                clustered(attempts.filter("is_new").drop("is_new"), by=()), delivery
            )

    run_stream(transactions, table, process_batch, interval=interval)
    return table


def _select_payment_attempts(transactions: DataFrame) -> DataFrame:
    """Select failures and successful retries keyed by `retry_id`. Only failures set `payment`."""
    return transactions.filter(is_failed() | is_successful_retry()).select(
        when(is_failed(), retry_id())
        .otherwise(col("transaction_id"))
        .alias("retry_id"),
        "timestamp",
        when(is_failed(), struct("transaction_id", "customer_id", "amount")).alias(
            "payment"
        ),
    )


def _union_with_stored_attempts(incoming: DataFrame, state_table: Table) -> DataFrame:
    """Union a batch with stored match candidates, deduplicate, and flag unseen rows as `is_new`."""
    if not state_table.exists():
        return incoming.distinct().withColumn("is_new", lit(True))
    incoming = materialize(incoming.distinct())
    bounds = [
        utc_month(add_hours("timestamp", sign * 24 * MAX_RETRY_DAYS))
        for sign in (-1, 1)
    ]
    months = [
        m for (m,) in incoming.select(explode(array(*bounds))).distinct().collect()
    ]
    stored = prefilter_by_key_bitmap(
        filter_months(state_table.read(), months), incoming, "retry_id"
    )
    return (
        incoming.withColumn("is_new", lit(True))
        .unionByName(stored.drop(MONTH_COLUMN).withColumn("is_new", lit(False)))
        .groupBy(incoming.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )


def _find_new_matches(attempts: DataFrame) -> DataFrame:
    """Join new failures to all retries, and previously stored failures to new retries."""

    def build_join_key(flag_column: str) -> Column:
        return struct("retry_id", col(flag_column).alias("of_new_failures")).alias(
            "key"
        )

    event_time = col("timestamp")
    failures = attempts.filter(col("payment").isNotNull()).select(
        build_join_key("is_new"),
        add_hours(event_time, 24 * MIN_RETRY_DAYS).alias("start"),
        add_hours(event_time, 24 * MAX_RETRY_DAYS).alias("end"),
        col("payment").withField("failed_at", event_time).alias("interval"),
    )
    retries = (
        attempts.filter(col("payment").isNull())
        .withColumn(
            "for_new", explode(array_distinct(array(lit(True), ~col("is_new"))))
        )
        .select(
            build_join_key("for_new"),
            event_time.alias("at"),
            struct("retry_id", event_time.alias("recovered_at")).alias("point"),
        )
    )
    return interval_join(failures, retries).select("interval.*", "point.*")
