"""Churn model: logistic regression predicting which subscribers will not be billed next month.

All signals are boolean, so a single aggregation reduces the history to one count per combination
of signals. The regression iterates over those few rows regardless of the ledger's size.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    exp,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledger_metrics.functions.periods import (
    Instant,
    as_month,
    is_before,
    in_month_range,
)
from ledger_metrics.functions.predicates import (
    has_type,
    coalesce_false,
    is_failed,
    is_revenue,
    is_subscription,
)
from ledger_metrics.models.linear import LinearModel
from ledger_metrics.operators.customer_history import (
    aggregate_customer_months,
    ordered_month_window,
    value_at_month_offset,
)
from ledger_metrics.scaling.scratch import materialize, create_small_table
from ledger_metrics.schema import FREE_PLAN, LARGE_CHARGE_THRESHOLD, RECOGNITION_TERMS

CHURN_MODEL = "churn_model"

SIGNALS = (
    "payment_failed",
    "refunded",
    "downgraded",
    "bought_more",
    "on_free_plan",
    "on_top_plan",
    "is_consumer",
    "failed_last_month",
    "is_newcomer",
    "is_veteran",
    "back_after_gap",
    "billed_yearly",
    "large_first_charge",
)
NEWCOMER_MONTHS = 3
VETERAN_MONTHS = 12
# Churn probability of one pseudo-observation per signal. Keeps rare signals' coefficients finite.
PRIOR_CHURN = 0.1


def build_subscriber_signals(transactions: DataFrame, month: Instant) -> DataFrame:
    """Build one row per subscriber and month through `month`, with signals as of each month's end.

    The `churned` label is true if the subscriber was not billed the following month. It is null
    for `month` itself because later transactions are not read. Only that month's rows keep their
    `customer_id`; the rest are training examples, which take far less storage without it.
    """

    def any_match(condition: Column) -> Column:
        return bool_or(coalesce_false(condition))

    plan = col("subscription_plan")
    billed = col("billed")
    monthly_flags = {
        "billed": any_match(is_subscription()),
        "large_charge": any_match(
            is_subscription() & (col("amount") >= LARGE_CHARGE_THRESHOLD)
        ),
        "payment_failed": any_match(is_failed()),
        "refunded": any_match(has_type("Refund")),
        "downgraded": any_match(has_type("Downgrade")),
        "bought_more": any_match(has_type("Upgrade", "Add-on", "One-Time Purchase")),
        "on_free_plan": any_match(is_subscription() & (plan == FREE_PLAN)),
        "on_top_plan": any_match(is_subscription() & plan.isin(*RECOGNITION_TERMS)),
        "is_consumer": any_match(col("customer_type") == "B2C"),
    }
    prior_months = ordered_month_window().rowsBetween(Window.unboundedPreceding, -1)
    months_billed = count_if(billed).over(prior_months) + 1
    gap = col("month_number") - F.max(when(billed, col("month_number"))).over(
        prior_months
    )
    history_columns = {
        "failed_last_month": coalesce_false(
            value_at_month_offset("payment_failed", -1)
        ),
        "is_newcomer": months_billed <= NEWCOMER_MONTHS,
        "is_veteran": months_billed > VETERAN_MONTHS,
        "back_after_gap": coalesce_false(gap > 2),
        "billed_yearly": coalesce_false(gap == 12),
        "large_first_charge": col("large_charge") & gap.isNull(),
        "churned": when(
            col("month") < as_month(month),
            ~coalesce_false(value_at_month_offset(billed, 1)),
        ),
    }
    history = transactions.filter(
        is_before(as_month(month, 1)) & (is_subscription() | is_revenue())
    )
    return (
        aggregate_customer_months(history, **monthly_flags)
        .withColumns(history_columns)
        .filter(billed)
        .withColumn("customer_id", when(col("churned").isNull(), col("customer_id")))
        .select("customer_id", *SIGNALS, "churned")
    )


def fit_churn_model(signals: DataFrame) -> LinearModel:
    """Fit the churn model on the labeled rows from `build_subscriber_signals`."""
    observed = (
        signals.filter(col("churned").isNotNull())
        .groupBy(*SIGNALS, col("churned").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    prior_rows = [
        (*(name == signal for name in SIGNALS), label, weight)
        for signal in (None, *SIGNALS)
        for label, weight in ((1.0, PRIOR_CHURN), (0.0, 1 - PRIOR_CHURN))
    ]
    prior = create_small_table(
        signals.sparkSession, prior_rows, observed.schema.simpleString()
    )
    # Sort so that the solver is deterministic for a given history.
    training_data = materialize(observed.union(prior).orderBy(observed.columns))
    return LinearModel.fit(
        LogisticRegression(weightCol="weight"), training_data, SIGNALS
    )


def score_churn(signals: DataFrame, model: LinearModel) -> DataFrame:
    """Predict `churn_probability` for each subscriber whose outcome is not yet known."""
    probability = 1 / (1 + exp(-model.score()))
    return signals.filter(col("churned").isNull()).select(
        "customer_id", probability.alias("churn_probability")
    )


def with_churn_outcome(
    scores: DataFrame, transactions: DataFrame, month: Instant
) -> DataFrame:
    """Add the actual `churned` label: true if not billed in the month after `month`."""
    billed_next = transactions.filter(is_subscription() & in_month_range(month, 1, 2))
    retained = billed_next.select("customer_id", lit(False).alias("churned")).distinct()
    return scores.join(retained, "customer_id", "left").fillna(True, "churned")


def evaluate_churn_predictions(outcomes: DataFrame) -> DataFrame:
    """Return one row with ROC AUC (ties count as half) and the predicted and actual churn rates.

    There is at most one distinct score per combination of signals, so the sorted array is small.
    """
    churned = col("churned")
    score = col("churn_probability")
    counts_by_score = outcomes.groupBy(score).agg(
        count_if(churned).cast("double").alias("left"),
        count_if(~churned).cast("double").alias("stayed"),
    )
    positives = col("left")
    negatives = col("stayed")
    initial_acc = struct(lit(0.0).alias("below"), lit(0.0).alias("wins"))
    concordant_pairs = aggregate(
        sort_array(collect_list(struct(score, positives, negatives))),
        initial_acc,
        lambda acc, group: struct(
            (acc["below"] + group["stayed"]).alias("below"),
            (acc["wins"] + group["left"] * (acc["below"] + group["stayed"] / 2)).alias(
                "wins"
            ),
        ),
    )["wins"]
    customer_count = F.sum(positives + negatives)
    return counts_by_score.agg(
        zeroifnull(customer_count).cast("long").alias("customers"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        (F.sum(score * (positives + negatives)) / customer_count).alias(
            "predicted_churn"
        ),
        (F.sum(positives) / customer_count).alias("actual_churn"),
    )
