"""Compute subscription plan distribution, transitions and history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    struct,
    when,
)

from ledger_metrics.functions.money import percent, total, total_or_zero
from ledger_metrics.functions.periods import event_month
from ledger_metrics.functions.predicates import (
    has_type,
    coalesce_false,
    is_booked_subscription,
    is_completed,
    is_revenue,
    is_subscription,
)
from ledger_metrics.operators.customer_history import aggregate_customer_months
from ledger_metrics.scaling.sequences import (
    KeyedSequences,
    count_before,
    next_non_null,
    previous_non_null,
)
from ledger_metrics.schema import PLANS


def plan_tier() -> Column:
    """Return the tier of a row's plan (0 is lowest), or null for a missing or unknown plan."""
    plan = col("subscription_plan")
    return coalesce(*(when(plan == name, tier) for tier, name in enumerate(PLANS)))


def plan_name(tier: Column) -> Column:
    """Return the plan name for the given tier."""
    return get(lit(list(PLANS)), tier)


def tiered_subscriptions(transactions: DataFrame) -> DataFrame:
    """Filter to subscription charges on a known plan and add the plan's `tier`."""
    is_known_plan_charge = is_subscription() & col("subscription_plan").isin(*PLANS)
    return transactions.filter(is_known_plan_charge).withColumn("tier", plan_tier())


def plan_distribution(transactions: DataFrame) -> DataFrame:
    """Compute each plan's monthly customer count, booked MRR and share of total MRR."""
    return (
        transactions.filter(is_booked_subscription())
        .groupBy(event_month(), "subscription_plan")
        .agg(
            count_distinct("customer_id").alias("customer_count"), total().alias("mrr")
        )
        .withColumn("all_plans", F.sum("mrr").over(Window.partitionBy("month")))
        .withColumn("mrr_share_pct", percent("mrr", "all_plans"))
        .drop("all_plans")
    )


def addon_adoption(transactions: DataFrame) -> DataFrame:
    """Compute the share of booked subscribers who also paid for an add-on, by month and plan.

    Each subscriber is attributed to the highest plan they were billed for that month, regardless
    of the plan on the add-on row.
    """
    is_addon = is_revenue() & is_completed() & has_type("Add-on")
    return (
        aggregate_customer_months(
            transactions.filter(is_booked_subscription() | is_addon),
            tier=F.max(when(is_subscription(), plan_tier())),
            addons=total(where=is_addon),
        )
        .filter(col("tier").isNotNull())
        .groupBy("month", plan_name(col("tier")).alias("subscription_plan"))
        .agg(
            count("*").alias("subscribers"),
            count("addons").alias("adopters"),
            total_or_zero("addons").alias("addon_revenue"),
        )
        .withColumn("adoption_pct", percent("adopters", "subscribers"))
    )


def plan_transitions(transactions: DataFrame) -> DataFrame:
    """Count plan changes between each customer's consecutive charges, by source and target plan.

    Charges without a known plan are skipped and do not break a sequence.
    """
    sort_columns = ["timestamp", "transaction_id", "tier"]
    charges = tiered_subscriptions(transactions).select("customer_id", *sort_columns)
    previous_tier = col("earlier_tier")
    current_tier = col("tier")
    changes = KeyedSequences(charges, ["customer_id"], sort_columns).scan(
        charges,
        earlier_tier=previous_non_null(current_tier),
        keep=previous_tier != current_tier,
    )
    return (
        changes.groupBy(previous_tier, current_tier)
        .agg(
            plan_name(previous_tier).alias("from_plan"),
            plan_name(current_tier).alias("to_plan"),
            when(current_tier > previous_tier, "upgrade")
            .otherwise("downgrade")
            .alias("direction"),
            count("*").alias("transitions"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .drop("earlier_tier", "tier")
    )


def plan_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one version per consecutive run of a customer's plan.

    `valid_to` is exclusive and null for the current version. Gaps in billing do not end a run.
    Timestamp ties resolve to the lexicographically greatest plan.
    """
    plan = col("subscription_plan")
    timestamp = col("timestamp")
    charges = transactions.filter(is_subscription() & plan.isNotNull())
    sequences = KeyedSequences(charges, ["customer_id"], ["timestamp"])
    plan_by_timestamp = charges.groupBy("customer_id", timestamp).agg(
        F.max(plan).alias("subscription_plan")
    )

    is_run_start = ~plan.eqNullSafe(col("earlier_plan"))
    is_run_end = ~plan.eqNullSafe(col("next.subscription_plan"))
    boundaries = sequences.scan(
        plan_by_timestamp,
        earlier_plan=previous_non_null(plan),
        next=next_non_null(struct(timestamp, plan)),
        keep=is_run_start | is_run_end,
    )
    runs = sequences.scan(
        boundaries,
        started_at=previous_non_null(when(is_run_start, timestamp)),
        earlier_runs=count_before(is_run_end),
        keep=is_run_end,
    )
    return runs.select(
        "customer_id",
        (col("earlier_runs") + 1).alias("version"),
        plan,
        when(is_run_start, timestamp).otherwise(col("started_at")).alias("valid_from"),
        col("next.timestamp").alias("valid_to"),
        timestamp.alias("last_billed_at"),
        col("next").isNull().alias("is_current"),
    )


def revenue_by_plan_in_force(transactions: DataFrame) -> DataFrame:
    """Aggregate non-subscription revenue by month, type and the customer's effective plan.

    The effective plan matches `plan_history` as of the row's timestamp, and is null before the
    customer's first plan.
    """
    plan = col("subscription_plan")
    is_charge = coalesce_false(is_subscription())
    is_relevant = (is_charge & plan.isNotNull()) | (~is_charge & is_revenue())
    timeline = transactions.filter(is_relevant).select(
        "customer_id",
        "timestamp",
        "transaction_type",
        "amount",
        (~is_charge).alias("is_attributed"),
        when(is_charge, plan).alias("plan"),
    )
    sequences = KeyedSequences(
        timeline, ["customer_id"], ["timestamp", "is_attributed", "plan"]
    )
    return (
        sequences.scan(
            timeline,
            plan_in_force=previous_non_null(col("plan")),
            keep=col("is_attributed"),
        )
        .groupBy(event_month(), "plan_in_force", "transaction_type")
        .agg(
            count("*").alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
            total().alias("revenue"),
        )
    )
