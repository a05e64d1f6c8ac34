"""Track individual payments: retries, duplicate charges, refunds and processor settlements.

Time-based (as-of) matching scans both sides in a single ordered timeline instead of joining them,
so the cost stays linear regardless of how many rows share a customer or an ID.
"""

import string
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    substring_index,
    translate,
    trim,
    unix_micros,
    upper,
    when,
    zeroifnull,
)

from ledger_metrics.functions.money import coalesce_zero, percent, total, total_or_zero
from ledger_metrics.functions.periods import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    Instant,
    as_utc,
    elapsed_units,
    event_month,
    in_time_range,
    micros_between,
    add_hours,
    utc_date,
)
from ledger_metrics.functions.predicates import (
    coalesce_false,
    is_collected_subscription,
    is_completed,
    is_failed,
    is_payment_attempt,
    is_refund,
    is_retry,
    is_revenue,
    is_subscription,
)
from ledger_metrics.operators.versions import get_latest_versions
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.sequences import (
    KeyedSequences,
    next_non_null,
    previous_non_null,
    running_max,
    running_sum,
)
from ledger_metrics.scaling.skew import look_up
from ledger_metrics.schema import CRITICAL_COLUMNS, RETRY_PREFIX

# Inclusive range of days after a failure in which a retry counts as a recovery.
MIN_RETRY_DAYS = 1
MAX_RETRY_DAYS = 7

# Statuses of outstanding payments, and the lower bound in days of each aging band.
OPEN_STATUSES = ("Pending", "Disputed")
AGING_BANDS = (0, 8, 31, 61, 91)


def retry_id() -> Column:
    """Return a row's expected retry ID: `RETRY_PREFIX` plus the text after its last underscore."""
    return concat(lit(RETRY_PREFIX), substring_index("transaction_id", "_", -1))


def is_successful_retry() -> Column:
    """Return whether the row is a completed retry."""
    return is_retry() & is_completed()


def _failures_with_recovery(transactions: DataFrame, max_days: int) -> DataFrame:
    """Return failed rows with `recovered_at`, the first successful retry in the retry window."""
    timestamp = col("timestamp")
    # Materialize this small subset so that sampling it does not rescan the ledger.
    failures_and_retries = materialize(
        transactions.filter(is_failed() | is_successful_retry())
    )
    # Sort each failure at the start of its retry window, ahead of any retries at that timestamp.
    timeline = failures_and_retries.withColumns(
        {
            "retry_id": when(is_failed(), retry_id()).otherwise(col("transaction_id")),
            "due_at": when(
                is_failed(), add_hours(timestamp, 24 * MIN_RETRY_DAYS)
            ).otherwise(timestamp),
            "succeeded": is_completed(),
        }
    )
    failures = KeyedSequences(timeline, ["retry_id"], ["due_at", "succeeded"]).scan(
        timeline,
        retried_at=next_non_null(when(col("succeeded"), timestamp)),
        keep=~col("succeeded"),
    )
    in_retry_window = col("retried_at") <= add_hours(timestamp, 24 * max_days)
    return failures.withColumn("recovered_at", when(in_retry_window, col("retried_at")))


def match_retries(transactions: DataFrame, max_days: int = MAX_RETRY_DAYS) -> DataFrame:
    """Match each failed payment to the earliest retry that recovered it, or nulls if none did."""
    payment_columns = ("transaction_id", "customer_id", "amount")
    payments = transactions.select(*payment_columns, "timestamp", "payment_status")
    return _failures_with_recovery(payments, max_days).select(
        *payment_columns,
        col("timestamp").alias("failed_at"),
        when(col("recovered_at").isNotNull(), col("retry_id")).alias("retry_id"),
        elapsed_units("recovered_at", "timestamp", SECONDS_PER_DAY)
        .cast("int")
        .alias("days_to_recover"),
    )


def recovery_rates(
    transactions: DataFrame, max_days: int = MAX_RETRY_DAYS
) -> DataFrame:
    """Aggregate first payment attempts, failures and recoveries by month and region."""
    is_first_attempt = is_payment_attempt() & ~is_retry()
    columns = ("timestamp", "region", "amount", "payment_status")
    failures_and_retries = transactions.filter(
        (is_first_attempt & is_failed()) | is_successful_retry()
    )
    failures = _failures_with_recovery(
        failures_and_retries.select("transaction_id", *columns), max_days
    )
    other_attempts = transactions.filter(
        is_first_attempt & ~coalesce_false(is_failed())
    ).select(*columns)
    is_recovered = col("recovered_at").isNotNull()
    return (
        failures.select(*columns, "recovered_at")
        .unionByName(other_attempts, allowMissingColumns=True)
        .groupBy(event_month(), "region")
        .agg(
            count("*").alias("attempts"),
            count_if(is_failed()).alias("failed"),
            total_or_zero(where=is_failed()).alias("failed_amount"),
            count_if(is_recovered).alias("recovered"),
            total_or_zero(where=is_recovered).alias("recovered_amount"),
        )
        .withColumn("recovery_rate_pct", percent("recovered", "failed"))
    )


def find_duplicate_charges(
    transactions: DataFrame, gap_seconds: int = 120
) -> DataFrame:
    """Find paid subscription charges that repeat a customer and amount within `gap_seconds`.

    Rows are deduplicated by ID, keeping the earliest timestamp, so redeliveries are never flagged.
    """
    keys = ["customer_id", "amount"]
    sort_columns = ["timestamp", "transaction_id"]
    paid_charges = transactions.filter(
        is_subscription() & is_completed() & (col("amount") > 0)
    )
    unique_charges = paid_charges.groupBy(*keys, "transaction_id").agg(
        F.min("timestamp").alias("timestamp")
    )
    is_within_gap = (
        micros_between("timestamp", "earlier.timestamp")
        <= gap_seconds * MICROS_PER_SECOND
    )
    return (
        KeyedSequences(paid_charges, keys, sort_columns)
        .scan(
            unique_charges,
            earlier=previous_non_null(struct(*sort_columns)),
            keep=is_within_gap,
        )
        .select(
            *unique_charges.columns,
            col("earlier.transaction_id").alias("previous_id"),
            elapsed_units("timestamp", "earlier.timestamp").alias("gap_seconds"),
        )
    )


def find_unusual_payments(
    transactions: DataFrame, days: int = 365, min_payments: int = 3, factor: float = 2
) -> DataFrame:
    """Find payments above `factor` times the customer's largest completed one in the prior `days`.

    The lookback window must contain at least `min_payments` and excludes the payment's timestamp.

    A sliding window would rescan a large customer's history for every payment. Instead, time is
    bucketed into periods of `days`. Each lookback window combines two running aggregates: the
    current period up to the payment, and the remainder of the previous period.
    """
    amount = col("amount")
    period_micros = days * SECONDS_PER_DAY * MICROS_PER_SECOND
    output_columns = (*CRITICAL_COLUMNS, "transaction_type", "payment_status")
    role = col("role")
    period_offset = pmod(unix_micros("timestamp"), lit(period_micros))
    # Roles sort so that a payment is evaluated before rows with its timestamp enter the history.
    roles = F.slice(
        lit(["judged", "older", "recent"]), 1, when(is_completed(), 3).otherwise(1)
    )
    period_start = (
        unix_micros("timestamp")
        - period_offset
        + when(role == "older", period_micros).otherwise(0)
    )
    timeline = (
        transactions.filter(is_payment_attempt())
        .select(*output_columns, explode(roles).alias("role"))
        .select(
            "customer_id",
            period_start.alias("period"),
            period_offset.alias("phase"),
            role,
            amount,
            when(role == "judged", struct(*output_columns)).alias("payment"),
        )
    )
    running_aggregates = {}
    for role_name, reverse in (("recent", False), ("older", True)):
        paid_amount = when(role == role_name, amount)
        running_aggregates[f"{role_name}_payments"] = running_sum(
            (role == role_name).cast("long"), reverse
        )
        running_aggregates[f"{role_name}_amount"] = running_sum(paid_amount, reverse)
        running_aggregates[f"{role_name}_max"] = running_max(paid_amount, reverse)
    history_max = greatest("recent_max", "older_max")
    is_outlier = amount > zeroifnull(history_max) * Decimal(str(factor))
    return (
        KeyedSequences(timeline, ["customer_id", "period"], ["phase", "role"])
        .scan(timeline, keep=(role == "judged") & is_outlier, **running_aggregates)
        .select(
            "payment.*",
            (col("recent_payments") + col("older_payments")).alias("history_payments"),
            coalesce_zero(col("recent_amount") + col("older_amount")).alias(
                "history_amount"
            ),
            history_max.alias("history_max"),
        )
        .filter(col("history_payments") >= min_payments)
    )


def attribute_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the customer's latest prior paid charge and flag if another followed."""
    is_charge = is_collected_subscription() & (col("amount") > 0)
    payment_columns = ("transaction_id", "timestamp", "amount")
    timeline = transactions.filter(is_refund() | is_charge).select(
        "customer_id", *payment_columns, is_refund().alias("is_refund")
    )
    # Charges sort first on timestamp ties, so they count as preceding the refund.
    sort_columns = ["timestamp", "is_refund", "transaction_id", "amount"]
    refunds = KeyedSequences(timeline, ["customer_id"], sort_columns).scan(
        timeline,
        charge=previous_non_null(when(~col("is_refund"), struct(*payment_columns))),
        later_charge=next_non_null(when(~col("is_refund"), True)),
        keep=col("is_refund"),
    )
    return refunds.select(
        col("transaction_id").alias("refund_id"),
        "customer_id",
        col("timestamp").alias("refunded_at"),
        F.abs("amount").alias("refund_amount"),
        col("charge.transaction_id").alias("charge_id"),
        col("charge.timestamp").alias("charged_at"),
        col("charge.amount").alias("charge_amount"),
        coalesce_false(col("later_charge")).alias("charged_again"),
    )


def open_payment_aging(transactions: DataFrame, as_of: Instant) -> DataFrame:
    """Aggregate pending and disputed payments up to `as_of` by status, region and aging band.

    Only a transaction's latest version counts, so one that has since completed is not open.
    Versions are compared only for IDs that were open at some point.
    """
    is_open = is_payment_attempt() & col("payment_status").isin(*OPEN_STATUSES)
    ever_open_ids = materialize(
        transactions.filter(is_open).select("transaction_id").distinct()
    )
    age_days = elapsed_units(lit(as_utc(as_of)), "timestamp", SECONDS_PER_DAY)
    aging_band = greatest(*(when(age_days >= days, days) for days in AGING_BANDS))
    return (
        get_latest_versions(look_up(transactions, ever_open_ids, "transaction_id"))
        .filter(is_open & in_time_range(end=as_of))
        .groupBy("payment_status", "region", aging_band.alias("min_age_days"))
        .agg(
            count("*").alias("payments"),
            total().alias("open_amount"),
            F.min("timestamp").alias("oldest_at"),
        )
    )


def payment_reference() -> Column:
    """Trim the transaction ID and uppercase a-z, since processors alter its padding and case."""
    trimmed_id = trim("transaction_id")
    # `upper` is much faster than `translate`, but it would also change non-ASCII letters.
    is_ascii = octet_length(trimmed_id) == length(trimmed_id)
    ascii_upper = translate(trimmed_id, string.ascii_lowercase, string.ascii_uppercase)
    return when(is_ascii, upper(trimmed_id)).otherwise(ascii_upper).alias("reference")


def _combine_ledger_and_settlements(
    transactions: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return one row per payment with its completed revenue and processor settlement totals.

    Split settlements are summed and redeliveries are deduplicated. Both sides are unioned and
    aggregated rather than joined, so a payment's rows are partially aggregated before the shuffle.
    """
    completed_revenue = transactions.filter(
        is_revenue() & is_completed() & (col("amount") != 0)
    )
    unique_settlements = settlements.distinct().select("*", payment_reference())
    return (
        completed_revenue.select(payment_reference(), "timestamp", "amount")
        .unionByName(unique_settlements, allowMissingColumns=True)
        .groupBy("reference")
        .agg(
            total().alias("ledger_amount"),
            F.min("timestamp").alias("timestamp"),
            total("gross_amount").alias("settled_amount"),
            total("fee_amount").alias("fees"),
            F.max("settled_on").alias("settled_on"),
        )
    )


def reconcile_settlements(transactions: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return payments whose completed revenue does not match the processor's settlement report."""
    ledger_amount = col("ledger_amount")
    settled_amount = col("settled_amount")
    discrepancy_type = (
        when(settled_amount.isNull(), "not_settled")
        .when(ledger_amount.isNull(), "not_in_ledger")
        .otherwise("amount_mismatch")
    )
    return (
        _combine_ledger_and_settlements(transactions, settlements)
        .filter(~ledger_amount.eqNullSafe(settled_amount))
        .select(
            "reference",
            discrepancy_type.alias("problem"),
            ledger_amount,
            settled_amount,
            (coalesce_zero(settled_amount) - coalesce_zero(ledger_amount)).alias(
                "difference"
            ),
        )
    )


def settlement_costs(transactions: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compute processor fees and average days to full settlement by payment month.

    Only payments present in both the ledger and the settlement report are included.
    """
    return (
        _combine_ledger_and_settlements(transactions, settlements)
        .dropna(subset=["ledger_amount", "settled_amount"])
        .groupBy(event_month())
        .agg(
            count("*").alias("payments"),
            total("settled_amount").alias("settled_amount"),
            total_or_zero("fees").alias("fees"),
            avg(datediff("settled_on", utc_date())).alias("avg_days_to_settle"),
        )
        .withColumn("fee_pct", percent("fees", "settled_amount"))
        .orderBy("month")
    )
