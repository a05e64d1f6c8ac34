"""Financial planning: budget vs. actual and what-if pricing scenarios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lit,
    sort_array,
    trunc,
    when,
    year,
    zeroifnull,
)

from ledger_metrics.functions.money import percent, ratio, total, total_or_zero
from ledger_metrics.functions.periods import event_month
from ledger_metrics.functions.predicates import is_collected_subscription, is_completed
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.skew import look_up

_SCENARIO_GROUP_KEYS = ("month", "customer_type")
# Baseline scale factor: 100% of the price times 100% customer retention.
_BASELINE_FACTOR = 100 * 100


def budget_vs_actual(transactions: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Compare budgeted and completed amounts by month, category and region, with YTD variance.

    Both sides are signed, so a positive variance is favourable for revenue and expenses alike.
    """
    group_keys = ("category", "region")
    budget = budget_lines.select(
        trunc("budget_date", "month").alias("month"),
        *group_keys,
        col("amount").alias("planned")
    )
    actuals = transactions.filter(is_completed()).select(
        event_month(), *group_keys, "amount"
    )
    ytd_window = Window.partitionBy(*group_keys, year("month")).orderBy("month")
    return (
        budget.unionByName(actuals, allowMissingColumns=True)
        .groupBy("month", *group_keys)
        .agg(total_or_zero("planned").alias("budget"), total_or_zero().alias("actual"))
        .withColumn("variance", col("actual") - col("budget"))
        .withColumn("variance_pct", percent("variance", F.abs("budget")))
        .withColumn("ytd_variance", F.sum("variance").over(ytd_window))
    )


def pricing_scenarios(transactions: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Restate collected MRR under each pricing scenario, by month and customer type.

    A scenario applies a price change and an assumed customer loss to selected plans; other plans
    are unchanged. `repriced_customers` counts the customers with a charge on a selected plan.
    """
    charges = transactions.filter(is_collected_subscription())
    scenario_plans = (
        scenarios.select("subscription_plan").distinct().withColumn("listed", lit(True))
    )
    plan_set_totals = materialize(
        _aggregate_by_plan_set(
            look_up(charges, scenario_plans, "subscription_plan", "left")
        )
    )
    plan_totals = plan_set_totals.groupBy(
        *_SCENARIO_GROUP_KEYS, "subscription_plan"
    ).agg(total().alias("amount"))

    price_pct = 100 + zeroifnull("price_change_pct")
    retention_pct = 100 - zeroifnull("customer_loss_pct")
    scaled_change = (
        col("amount") * (price_pct * retention_pct - _BASELINE_FACTOR)
    ).alias("change")
    changes = plan_totals.join(scenarios, "subscription_plan").select(
        "scenario", *_SCENARIO_GROUP_KEYS, scaled_change
    )
    scaled_scenario_mrr = total() * _BASELINE_FACTOR + zeroifnull(F.sum("change"))
    return (
        _scenario_baselines(plan_totals, scenarios)
        .unionByName(changes, allowMissingColumns=True)
        .unionByName(
            _reprice_groups(plan_set_totals, scenarios), allowMissingColumns=True
        )
        .groupBy("scenario", *_SCENARIO_GROUP_KEYS)
        .agg(
            total().alias("baseline_mrr"),
            ratio(scaled_scenario_mrr, _BASELINE_FACTOR).alias("scenario_mrr"),
            zeroifnull(F.sum("customers")).alias("repriced_customers"),
        )
    )


def _aggregate_by_plan_set(charges: DataFrame) -> DataFrame:
    """Aggregate `customers` and `amount` by month, customer type, plan set (`plans`) and plan.

    A plan set holds the scenario plans a customer was charged for. Plans that appear in no scenario
    are mapped to null. After this step, row counts no longer grow with the size of the ledger.
    """
    plan = when(col("listed"), col("subscription_plan")).alias("subscription_plan")
    customer_month_window = Window.partitionBy("customer_id", *_SCENARIO_GROUP_KEYS)
    return (
        charges.groupBy("customer_id", event_month(), "customer_type", plan)
        .agg(total().alias("amount"))
        .withColumn(
            "plans",
            sort_array(collect_list("subscription_plan").over(customer_month_window)),
        )
        .groupBy(*_SCENARIO_GROUP_KEYS, "plans", "subscription_plan")
        .agg(total().alias("amount"), count("*").alias("customers"))
    )


def _scenario_baselines(plan_totals: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Replicate the totals per month and customer type for every scenario, joining on month."""
    baselines = plan_totals.groupBy(*_SCENARIO_GROUP_KEYS).agg(total().alias("amount"))
    months = baselines.select(collect_set("month")).scalar()
    scenario_months = (
        scenarios.select("scenario").distinct().withColumn("months", months)
    )
    return scenario_months.select("scenario", explode("months").alias("month")).join(
        baselines, "month"
    )


def _reprice_groups(plan_set_totals: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return disjoint groups of repriced `customers` per scenario, month and customer type."""
    plan_sets = plan_set_totals.filter(col("subscription_plan") == get("plans", 0))
    affected_plan_sets = (
        plan_sets.select("plans")
        .distinct()
        .withColumn("subscription_plan", explode("plans"))
        .join(scenarios, "subscription_plan")
        .select("plans", "scenario")
        .distinct()
    )
    return plan_sets.join(affected_plan_sets, "plans").select(
        "scenario", *_SCENARIO_GROUP_KEYS, "customers"
    )
