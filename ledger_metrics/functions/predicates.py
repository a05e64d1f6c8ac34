"""Transaction filter predicates used in metric definitions. String comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from ledger_metrics.schema import DIRECT_COST_CATEGORIES, RETRY_PREFIX, SALE_TYPES


def has_type(*types: str) -> Column:
    """Match any of the given transaction types."""
    return col("transaction_type").isin(*types)


def is_subscription() -> Column:
    """Match subscription charges, regardless of category or payment status."""
    return col("transaction_type") == "Subscription"


def is_revenue() -> Column:
    """Match transactions booked as revenue, including refunds and downgrades."""
    return col("category") == "Revenue"


def is_completed() -> Column:
    """Match completed payments."""
    return col("payment_status") == "Completed"


def is_failed() -> Column:
    """Match failed payments."""
    return col("payment_status") == "Failed"


def is_booked_subscription() -> Column:
    """Match subscription charges booked as revenue."""
    return is_subscription() & is_revenue()


def is_collected_subscription() -> Column:
    """Match paid subscription charges booked as revenue."""
    return is_booked_subscription() & is_completed()


def is_sale() -> Column:
    """Match gross revenue transactions, excluding refunds and downgrades."""
    return is_revenue() & has_type(*SALE_TYPES)


def is_refund() -> Column:
    """Match refunds booked against revenue, regardless of payment status."""
    return is_revenue() & has_type("Refund")


def is_payment_attempt() -> Column:
    """Match attempts to charge a customer, regardless of payment status."""
    return is_revenue() & (col("amount") > 0)


def is_retry() -> Column:
    """Match retries of failed payments."""
    return col("transaction_id").startswith(RETRY_PREFIX)


def is_marketing() -> Column:
    """Match marketing (customer acquisition) costs."""
    return col("category") == "Marketing Cost"


def is_direct_cost() -> Column:
    """Match outflows that count toward the cost of goods sold (COGS)."""
    return col("category").isin(*DIRECT_COST_CATEGORIES) & (col("amount") < 0)


def coalesce_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(condition, lit(False))
