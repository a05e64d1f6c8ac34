"""Aggregate transactions by customer and month, the basis for most customer metrics.

After aggregation, each customer has at most one row per calendar month regardless of transaction
volume, so the window partitions here cannot be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    explode_outer,
    first,
    floor,
    getbit,
    lag,
    lead,
    length,
    lit,
    make_date,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from ledger_metrics.functions.periods import event_month, month_number, utc_date

_MONTHS_PER_BITMAP = 60


def aggregate_customer_months(
    transactions: DataFrame, by: Sequence[str] = (), **aggregations: Column
) -> DataFrame:
    """Aggregate by customer and `month`, adding the sort keys used by this module's windows."""
    # IDs share a common prefix, which defeats Spark's prefix sort; a leading hash restores it.
    sort_keys = {
        "customer_hash": xxhash64("customer_id"),
        "month_number": month_number("month"),
    }
    return (
        transactions.groupBy(*by, "customer_id", event_month())
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumns(sort_keys)
    )


def customer_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return an unordered window partitioned by customer and the `by` columns."""
    return Window.partitionBy("customer_hash", "customer_id", *by)


def ordered_month_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return the customer window ordered by month. Range frames count calendar months, not rows."""
    return customer_window(by).orderBy("month_number")


def value_at_month_offset(
    value: Column | str, offset: int, by: Sequence[str] = ()
) -> Column:
    """Return the customer's value `offset` months from this row, or null if that month is absent."""
    if abs(offset) != 1:
        return first(value).over(ordered_month_window(by).rangeBetween(offset, offset))
    neighbour_month = lead("month_number", offset).over(ordered_month_window(by))
    is_adjacent = neighbour_month == col("month_number") + offset
    return when(is_adjacent, lead(value, offset).over(ordered_month_window(by)))


def build_month_bitmaps(
    transactions: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    **aggregations: Column
) -> DataFrame:
    """Build a `months` bitmap of active months for each customer and five-year `era`.

    For metrics that need monthly activity but not monthly amounts, this shuffles about one row per
    customer instead of one per customer and month. If `where` is given, only matching rows mark a
    month as active; `aggregations` are still computed over all rows.
    """
    month_index = month_number(utc_date())
    era = floor(month_index / _MONTHS_PER_BITMAP).cast("int")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(month_index, _MONTHS_PER_BITMAP)
    )
    return transactions.groupBy(*by, "customer_id", era.alias("era")).agg(
        bit_or(bit if where is None else when(where, bit)).alias("months"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )


def explode_month_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode each bitmap into one row per active `month`, or a single null month if it has none."""
    return (
        bitmaps.withColumn("start", _era_start())
        .withColumn("offset", explode_outer(_spanned_offsets()))
        .filter(col("offset").isNull() | (getbit("months", "offset") == 1))
        .select(*bitmaps.columns, add_months("start", "offset").alias("month"))
    )


def get_active_months(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per customer and `month` with a transaction, using `build_month_bitmaps`.

    `first_at` is the timestamp of the customer's first transaction, and `retained` indicates
    whether they were also active in the previous calendar month.
    """
    bitmaps = build_month_bitmaps(transactions, by, first_at=F.min("timestamp"))
    era_window = Window.partitionBy("customer_id", *by).orderBy("era")
    era = col("era")
    previous_bitmap = when(
        lag(era).over(era_window) == era - 1, lag("months").over(era_window)
    )
    carry_bit = shiftright(zeroifnull(previous_bitmap), _MONTHS_PER_BITMAP - 1)
    return (
        bitmaps.withColumns(
            {
                "first_at": first("first_at").over(era_window),
                "preceded": shiftleft("months", 1).bitwiseOR(carry_bit),
                "start": _era_start(),
            }
        )
        .withColumn("offset", explode(_spanned_offsets()))
        .filter(getbit("months", "offset") == 1)
        .select(
            *by,
            "customer_id",
            add_months("start", "offset").alias("month"),
            "first_at",
            (getbit("preceded", "offset") == 1).alias("retained"),
        )
    )


def _era_start() -> Column:
    return make_date(col("era") * (_MONTHS_PER_BITMAP // 12), lit(1), lit(1))


def _spanned_offsets() -> Column:
    """Return the offsets from the bitmap's lowest set bit to its highest, inclusive."""
    bitmap = col("months")
    lowest_bit = bit_count(bitmap.bitwiseXOR(bitmap - 1)) - 1
    highest_bit = length(F.bin(bitmap)) - 1
    return sequence(lowest_bit, highest_bit)
