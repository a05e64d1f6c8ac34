"""Projection of the customer distribution across plans, as a monthly Markov chain."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lead, lit, struct, when

from ledger_metrics.functions.periods import Instant, as_month, is_before, month_number
from ledger_metrics.operators.customer_history import (
    aggregate_customer_months,
    ordered_month_window,
)
from ledger_metrics.operators.plan_changes import tiered_subscriptions
from ledger_metrics.scaling.scratch import create_small_table
from ledger_metrics.schema import PLANS

STATES = (*PLANS, "Inactive")
_INACTIVE = STATES.index("Inactive")


def count_transitions(transactions: DataFrame, month: Instant) -> DataFrame:
    """Count monthly transitions (`moves`) from each `origin` state to each `destination`.

    From their first charge through `month`, a customer's state is their highest plan in a month, or
    Inactive. States are indexes into STATES; rows with a null destination count the customers in
    each state in `month`. Inactive periods are counted by length, not exploded into monthly rows.
    """

    def build_transition(origin: Column, destination: Column, count: Column) -> Column:
        return struct(
            origin.alias("origin"),
            destination.alias("destination"),
            count.cast("long").alias("moves"),
        )

    end = as_month(month, 1)
    window = ordered_month_window()
    next_billed = coalesce(lead("month_number").over(window), month_number(lit(end)))
    plan = col("tier")
    next_plan = col("next")
    gap = col("idle")
    inactive = lit(_INACTIVE)
    transitions = array(
        build_transition(plan, when(gap > 0, inactive).otherwise(next_plan), lit(1)),
        build_transition(inactive, inactive, gap - 1),
        build_transition(inactive, next_plan, gap > 0),
    )
    return (
        aggregate_customer_months(
            tiered_subscriptions(transactions.filter(is_before(end))), tier=F.max(plan)
        )
        .withColumns(
            {
                "next": lead(plan).over(window),
                "idle": next_billed - col("month_number") - 1,
            }
        )
        .select(inline(transitions))
        .filter(col("moves") > 0)
        .groupBy("origin", "destination")
        .agg(F.sum("moves").alias("moves"))
    )


def project_plan_mix(
    transactions: DataFrame, month: Instant, steps: int = 12
) -> DataFrame:
    """Project the expected number of customers in each state, 0 to `steps` months after `month`.

    Spark aggregates the ledger into a small transition matrix, which is multiplied on the driver.
    A state with no observed transitions, even to itself, is treated as absorbing.
    """
    transition_counts = np.zeros((len(STATES), len(STATES)))
    customers = np.zeros(len(STATES))
    for origin, destination, count in count_transitions(transactions, month).collect():
        if destination is None:
            customers[origin] = count
        else:
            transition_counts[origin, destination] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    probabilities = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (step, state, expected)
        for step in range(steps + 1)
        for state, expected in zip(
            STATES, customers @ np.linalg.matrix_power(probabilities, step)
        )
    ]
    schema = "step int, state string, expected_customers double"
    return create_small_table(transactions.sparkSession, rows, schema)
