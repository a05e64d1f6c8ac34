"""Exact monetary totals and ratios.

Amounts are summed as decimals, so totals do not depend on partitioning. All ratios return null on
division by zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

from ledger_metrics.schema import MONEY_TOTAL

Operand = Column | str | int


def _to_column(operand: Operand) -> Column:
    return col(operand) if isinstance(operand, str) else lit(operand)


def coalesce_zero(amount: Operand) -> Column:
    """Replace a null amount with 0 and cast the result to `MONEY_TOTAL`."""
    return coalesce(_to_column(amount), lit(0)).cast(MONEY_TOTAL)


def total(amount: Operand = "amount", where: Column | None = None) -> Column:
    """Sum signed amounts over the rows matching `where`, returning null if none match."""
    filtered_amount = (
        _to_column(amount) if where is None else when(where, _to_column(amount))
    )
    return F.sum(filtered_amount).cast(MONEY_TOTAL)


def total_or_zero(amount: Operand = "amount", where: Column | None = None) -> Column:
    """Sum signed amounts over the rows matching `where`, returning 0 if none match."""
    return coalesce_zero(total(amount, where))


def ratio(dividend: Operand, divisor: Operand) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def rounded_quotient(dividend: Operand, divisor: Operand) -> Column:
    """Divide counts or amounts, returning a decimal rounded half away from zero to 2 places.

    Rounding a double or Spark's six-place decimal quotient would cause double rounding, which can
    give the wrong result near a tie. Adding 0.005 to the exact magnitude and truncating avoids it.
    """
    dividend = _to_column(dividend).cast(MONEY_TOTAL)
    divisor = _to_column(divisor).cast(MONEY_TOTAL)
    numerator = F.abs(dividend) * 200 + F.abs(divisor)
    denominator = F.abs(divisor) * 2
    magnitude = try_divide(
        numerator - try_mod(numerator, denominator), denominator * 100
    )
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return (magnitude * sign).cast(MONEY_TOTAL)


def rounded_ratio(dividend: Operand, divisor: Operand) -> Column:
    """Return `rounded_quotient` cast to a double."""
    return rounded_quotient(dividend, divisor).cast("double")


def percent(part: Operand, whole: Operand) -> Column:
    """Return 100 * part / whole, with the same rounding as `rounded_ratio`."""
    return rounded_ratio(_to_column(part).cast(MONEY_TOTAL) * 100, whole)
