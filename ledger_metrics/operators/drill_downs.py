"""Break down KPIs by customer type, region and plan, computing all dimensions in a single pass.

In each result, `dimension` is the name of a segment column and `segment` is its value. Null values
form their own segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    first,
    inline,
    lit,
    rank,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from ledger_metrics.functions.money import percent, total, total_or_zero
from ledger_metrics.functions.periods import month_number, calendar_months_between
from ledger_metrics.functions.predicates import (
    is_booked_subscription,
    is_revenue,
    is_subscription,
)
from ledger_metrics.operators.customer_history import (
    aggregate_customer_months,
    ordered_month_window,
    customer_window,
)
from ledger_metrics.operators.kpis import kpi_summary
from ledger_metrics.operators.timeline import latest_transaction_month
from ledger_metrics.schema import SEGMENT_COLUMNS
from ledger_metrics.session import tasks_for

_SEGMENT_KEYS = ("dimension", "segment")

# Applied to a low estimate of the ledger's row count, so a task may get several times as many rows.
_EXPANDED_ROWS_PER_TASK = 150_000


def kpis_by_segment(
    transactions: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute `kpi_summary` independently per segment; a customer who transfers in counts as new."""
    subscriber_months = _subscriber_months_by_segment(
        transactions.filter(is_subscription()), dimensions
    )
    return kpi_summary(
        transactions.select("*", _explode_segments(dimensions)),
        _SEGMENT_KEYS,
        subscriber_months,
    )


def cohort_retention_by_segment(
    transactions: DataFrame,
    dimensions: Sequence[str] = SEGMENT_COLUMNS,
    max_months: int = 12,
) -> DataFrame:
    """Compute monthly cohort retention by each customer's initial segment.

    The segment comes from the customer's first subscription row and ignores later changes.
    Timestamp ties resolve to the lexicographically greatest value.
    """
    negated_first_at = -unix_micros("first_at")
    initial_segments = [
        F.max(struct(negated_first_at, name))[name].alias(name) for name in dimensions
    ]
    offset = col("months_since_first")
    active_customers = col("active_customers")
    cohort_window = Window.partitionBy(*_SEGMENT_KEYS, "cohort_month").orderBy(offset)
    subscriptions = transactions.filter(is_subscription())
    return (
        aggregate_customer_months(
            subscriptions, dimensions, first_at=F.min("timestamp")
        )
        .groupBy("customer_hash", "customer_id")
        .agg(
            *initial_segments,
            F.min("month").alias("cohort_month"),
            collect_set("month").alias("all"),
        )
        .withColumn("month", explode("all"))
        .withColumn(
            "months_since_first", calendar_months_between("month", "cohort_month")
        )
        .filter(offset <= max_months)
        .select(_explode_segments(dimensions), "cohort_month", offset)
        .groupBy(*_SEGMENT_KEYS, "cohort_month", offset)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first(active_customers).over(cohort_window))
        .select(*_SEGMENT_KEYS, "cohort_month", offset, "cohort_size", active_customers)
        .withColumn("retention_rate", percent(active_customers, "cohort_size"))
    )


def mrr_movements_by_segment(
    transactions: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute each segment's opening-to-closing booked MRR bridge through the ledger's last month.

    A customer is paying in a segment if their net amount there is nonzero. Starting or stopping
    while paying in another segment counts as a transfer, not as new business or churn.
    """
    current, previous = col("now"), col("earlier")
    dimension_window = customer_window(["dimension"])
    same_month_window = dimension_window.orderBy("month").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    status_flags = {
        "pays": bool_or(current != 0).over(same_month_window),
        "paid": bool_or(previous != 0).over(same_month_window),
        "is_new": rank().over(dimension_window.orderBy("month")) == 1,
    }
    is_paying, was_paying, is_new = map(col, status_flags)
    is_entry = previous == 0
    is_exit = current == 0
    is_retained = (current != 0) & (previous != 0)
    movements = {
        "opening": total_or_zero(previous),
        "new": total_or_zero(current, is_new),
        "reactivation": total_or_zero(current, ~was_paying & ~is_new),
        "expansion": total_or_zero(
            current - previous, is_retained & (current > previous)
        ),
        "transfer_in": total_or_zero(current, is_entry & was_paying),
        "contraction": total_or_zero(
            previous - current, is_retained & (current < previous)
        ),
        "transfer_out": total_or_zero(previous, is_exit & is_paying),
        "churned": total_or_zero(previous, ~is_paying),
        "closing": total_or_zero(current),
    }
    return (
        _with_previous_month_amount(
            transactions.filter(is_booked_subscription()), dimensions
        )
        .withColumns(status_flags)
        .groupBy(*_SEGMENT_KEYS, "month")
        .agg(*(expr.alias(f"{name}_mrr") for name, expr in movements.items()))
        .filter(col("month") <= latest_transaction_month(transactions))
    )


def _subscriber_months_by_segment(
    charges: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return the total `amount` and its `booked` portion per customer, segment and month."""
    num_partitions = tasks_for(
        charges, _EXPANDED_ROWS_PER_TASK, expansion=len(dimensions)
    )
    flagged_charges = charges.withColumn("is_booked", is_revenue())
    # The sort keys are cheaper to recompute than to shuffle, since hashes do not compress.
    sort_keys = {
        "customer_hash": xxhash64("customer_id"),
        "month_number": month_number("month"),
    }
    # Sum each month over a window to reuse the sort that downstream windows need. A groupBy
    # aggregation would hold the rows in memory two more times.
    ordered_window = ordered_month_window(_SEGMENT_KEYS)
    same_month_window = ordered_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    window_columns = {
        "amount": F.sum("part").over(same_month_window),
        "booked": F.sum(when(col("is_booked"), col("part"))).over(same_month_window),
        "is_first": row_number().over(ordered_window) == rank().over(ordered_window),
    }
    return (
        aggregate_customer_months(
            flagged_charges, [*dimensions, "is_booked"], part=total()
        )
        # Repartition by customer before exploding so that all dimensions share one shuffle.
        .repartition(num_partitions, "customer_id")
        .withColumns(sort_keys)
        .select("*", _explode_segments(dimensions))
        .withColumns(window_columns)
        .filter("is_first")
        .select("customer_id", *_SEGMENT_KEYS, "month", *sort_keys, "amount", "booked")
    )


def _with_previous_month_amount(
    charges: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return current (`now`) and previous (`earlier`) monthly amounts per customer and segment.

    Rows where both amounts are 0 are dropped.
    """
    customer_keys = ("customer_hash", "customer_id")
    shift = col("shift")
    num_partitions = tasks_for(
        charges, _EXPANDED_ROWS_PER_TASK, expansion=2 * len(dimensions)
    )
    return (
        aggregate_customer_months(charges, dimensions, amount=total())
        # Repartition by customer before the 6x explode so that all later steps share one shuffle.
        .repartition(num_partitions, *customer_keys)
        .select(*customer_keys, _explode_segments(dimensions), "month", "amount")
        .withColumn("shift", explode(lit([0, 1])))
        .groupBy(
            *customer_keys, *_SEGMENT_KEYS, add_months("month", shift).alias("month")
        )
        .agg(
            total_or_zero(where=shift == 0).alias("now"),
            total_or_zero(where=shift == 1).alias("earlier"),
        )
        .filter("now != 0 OR earlier != 0")
    )


def _explode_segments(dimensions: Sequence[str]) -> Column:
    """Return a generator column that emits one (`dimension`, `segment`) row per dimension."""
    pairs = (
        struct(lit(d).alias("dimension"), col(d).alias("segment")) for d in dimensions
    )
    return inline(array(*pairs))
