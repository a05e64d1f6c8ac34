"""Ledger column definitions, schema profiles with required columns, and business constants."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

_FIELDS = {
    "transaction_id": (StringType(), "Identifies one financial event"),
    "timestamp": (TimestampType(), "Instant at which the event happened"),
    "customer_id": (StringType(), "Account that the event is booked against"),
    "amount": (MONEY, "Value in USD: inflow is positive, outflow negative"),
    "transaction_type": (
        StringType(),
        "Kind of event, such as a subscription charge or a refund",
    ),
    "subscription_plan": (StringType(), "Product tier that the event relates to"),
    "category": (StringType(), "Accounting class: revenue or a kind of expense"),
    "region": (StringType(), "Sales region of the account"),
    "payment_status": (StringType(), "How far the payment got"),
    "customer_type": (StringType(), "Market segment of the account"),
    "is_recurring": (BooleanType(), "Whether the event is a subscription charge"),
    "fiscal_period": (StringType(), "Fiscal quarter and year, such as Q1 2023"),
    "created_at": (TimestampType(), "When the record was loaded"),
    "updated_at": (TimestampType(), "When the record last changed"),
}

CRITICAL_COLUMNS = ("transaction_id", "timestamp", "customer_id", "amount")
LABEL_COLUMNS = (
    "transaction_type",
    "subscription_plan",
    "category",
    "region",
    "payment_status",
    "customer_type",
)
REQUIRED_LABELS = ("transaction_type", "category", "payment_status")
SEGMENT_COLUMNS = ("customer_type", "region", "subscription_plan")
AUDIT_COLUMNS = ("created_at", "updated_at")
CORE_COLUMNS = (*CRITICAL_COLUMNS, *LABEL_COLUMNS)
LEDGER_COLUMNS = (*CORE_COLUMNS, *AUDIT_COLUMNS)
EXTENDED_COLUMNS = (*CORE_COLUMNS, "is_recurring", "fiscal_period", *AUDIT_COLUMNS)

# Partition column, present only in a stored fact table.
MONTH_COLUMN = "txn_month"


def typed_schema(columns: Iterable[str]) -> StructType:
    """Build a schema for the given ledger columns, with their descriptions as column comments."""
    return StructType(
        [
            StructField(name, _FIELDS[name][0], metadata={"comment": _FIELDS[name][1]})
            for name in columns
        ]
    )


@dataclass(frozen=True)
class SchemaProfile:
    """The columns of a fact table and the subset that is required."""

    columns: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return typed_schema(self.columns)


LOADER_PROFILE = SchemaProfile(CORE_COLUMNS, CRITICAL_COLUMNS)
DOCUMENTED_PROFILE = SchemaProfile(CORE_COLUMNS, (*CRITICAL_COLUMNS, *REQUIRED_LABELS))
EXTENDED_PROFILE = SchemaProfile(EXTENDED_COLUMNS, DOCUMENTED_PROFILE.required)
PROFILES = {
    "loader": LOADER_PROFILE,
    "documented": DOCUMENTED_PROFILE,
    "extended": EXTENDED_PROFILE,
}

# Allowed values for each label column. Plans are ordered from lowest to highest tier.
DOMAINS = {
    "transaction_type": (
        "Subscription",
        "Refund",
        "One-Time Purchase",
        "Upgrade",
        "Downgrade",
        "Add-on",
    ),
    "subscription_plan": ("Free", "Basic", "Pro", "Enterprise", "Custom"),
    "category": (
        "Revenue",
        "Marketing Cost",
        "Operational Expense",
        "Infrastructure Cost",
        "Customer Support",
        "R&D",
        "Administrative",
    ),
    "region": ("US", "EU", "APAC", "LATAM", "MEA"),
    "payment_status": ("Completed", "Pending", "Failed", "Refunded", "Disputed"),
    "customer_type": ("B2C", "SMB", "Mid-Market", "Enterprise"),
}
PLANS = DOMAINS["subscription_plan"]
REGIONS = DOMAINS["region"]
EXPENSE_CATEGORIES = tuple(name for name in DOMAINS["category"] if name != "Revenue")

# Label groups used by the metrics: sales, revenue reductions and direct costs.
SALE_TYPES = ("Subscription", "One-Time Purchase", "Upgrade", "Add-on")
LOSS_TYPES = ("Refund", "Downgrade")
DIRECT_COST_CATEGORIES = (
    "Infrastructure Cost",
    "Customer Support",
    "Operational Expense",
)

# Revenue recognition term in months, by plan. Other plans are recognized in one month.
RECOGNITION_TERMS = {"Enterprise": 12, "Custom": 12}

# The ledger has no billing period. A single charge of this size is usually an annual prepayment.
LARGE_CHARGE_THRESHOLD = 1_500

FREE_PLAN = "Free"
RETRY_PREFIX = "RETRY_"
