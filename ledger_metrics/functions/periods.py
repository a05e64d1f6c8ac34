"""UTC calendar arithmetic.

The ledger uses UTC. Dates are derived from epoch seconds rather than by a cast, so results are
independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    col,
    concat,
    date_from_unix_date,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

Instant = datetime | date | str

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def as_utc(instant: Instant) -> datetime:
    """Convert a datetime, date or ISO 8601 string to a timezone-aware UTC datetime.

    Values without an offset are treated as UTC, and dates as midnight.
    """
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    if not isinstance(instant, datetime):
        instant = datetime.combine(instant, time.min)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def as_month(instant: Instant, month_offset: int = 0) -> date:
    """Return the first day of the UTC month `month_offset` months after `instant`.

    Also accepts year-month strings such as `2023-05`.
    """
    if isinstance(instant, str) and len(instant) == len("yyyy-mm"):
        instant += "-01"
    utc_datetime = as_utc(instant)
    year, month = divmod(
        utc_datetime.year * 12 + utc_datetime.month - 1 + month_offset, 12
    )
    return date(year, month + 1, 1)


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str = "timestamp") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str = "timestamp") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def utc_midnight(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def event_month(alias: str = "month") -> Column:
    """Return the transaction's UTC month, aliased for use as a grouping key."""
    return utc_month("timestamp").alias(alias)


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by 1 with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the month boundaries between two dates, e.g. 1 from 31 January to 1 February."""
    return (month_number(end) - month_number(start)).cast("long")


def add_hours(timestamp: Column | str, hours: float) -> Column:
    """Add a fixed number of hours to a timestamp, with microsecond precision."""
    micros = round(hours * SECONDS_PER_HOUR * MICROS_PER_SECOND)
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(end: Column | str, start: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def elapsed_units(
    end: Column | str, start: Column | str, unit_seconds: int = 1
) -> Column:
    """Return the time from `start` to `end` in units of `unit_seconds`, truncated toward zero."""
    unit_micros = lit(unit_seconds * MICROS_PER_SECOND)
    return call_function("div", micros_between(end, start), unit_micros)


def in_time_range(start: Instant | None = None, end: Instant | None = None) -> Column:
    """Match transactions from `start` to `end`, inclusive. None leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col("timestamp") >= as_utc(start)
    if end is not None:
        condition &= col("timestamp") <= as_utc(end)
    return condition


def is_before(cutoff: Instant) -> Column:
    """Match transactions strictly before `cutoff`."""
    return col("timestamp") < as_utc(cutoff)


def in_month_range(origin: Instant, start: int, stop: int) -> Column:
    """Match transactions whose month offset from `origin` is in the range [start, stop)."""
    return ~is_before(as_month(origin, start)) & is_before(as_month(origin, stop))


def is_in_dates(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Check whether a date column's value is in `dates`.

    Literals are passed as strings because PySpark cannot pass dates with years below 1000.
    """
    column = col(date_col) if isinstance(date_col, str) else date_col
    return column.isin([lit(value.isoformat()).cast("date") for value in dates])


def explode_periods(
    month: Column | str, grains: tuple[str, ...], start_month: int = 1
) -> Column:
    """Explode a month into one (`grain`, `period`) row for each period that contains it.

    Quarters and years are aligned to `start_month`.
    """
    if not grains or not set(grains) <= {"month", "quarter", "year"}:
        raise ValueError(f"grains must be among month, quarter and year, not {grains}")

    def period_start(grain: str) -> Column:
        return add_months(
            trunc(add_months(month, 1 - start_month), grain), start_month - 1
        )

    periods = (
        struct(lit(g).alias("grain"), period_start(g).alias("period")) for g in grains
    )
    return inline(array(*periods))


def fiscal_period(
    timestamp: Column | str = "timestamp", start_month: int = 1
) -> Column:
    """Return a fiscal quarter label such as `Q1 2023`.

    A fiscal year is named after the calendar year in which it ends.
    """
    if not 1 <= start_month <= 12:
        raise ValueError(
            f"the fiscal year must start in month 1 to 12, not {start_month}"
        )
    fiscal_month = add_months(utc_month(timestamp), (13 - start_month) % 12)
    quarter = F.quarter(fiscal_month).cast("string")
    year = F.year(fiscal_month).cast("string")
    return concat(lit("Q"), quarter, lit(" "), year)
