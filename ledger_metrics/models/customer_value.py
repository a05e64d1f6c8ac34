"""Customer value model: forecasts each customer's net revenue over the coming months.

The model is trained on features as of an earlier date, labeled with the revenue that followed, and
then applied to features as of the cutoff.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    least,
    struct,
    when,
)

from ledger_metrics.functions.money import coalesce_zero, total, total_or_zero
from ledger_metrics.functions.periods import (
    Instant,
    as_month,
    is_before,
    in_month_range,
)
from ledger_metrics.functions.predicates import (
    coalesce_false,
    is_retry,
    is_revenue,
    is_subscription,
)
from ledger_metrics.models.linear import LinearModel
from ledger_metrics.scaling.scratch import create_small_table
from ledger_metrics.schema import LARGE_CHARGE_THRESHOLD

VALUE_MODEL = "customer_value_model"

HORIZON_MONTHS = 6
FEATURES = (
    "steady_billing",
    "added_billing",
    "first_billing",
    "renewals_due",
    "extras",
)
_MONTHLY_FEATURES = FEATURES[:3]


def _aggregate_features(as_of: date) -> Column:
    """Build an aggregate expression for a customer's features over the year before `as_of`.

    Last month's billing is split into the amount carried over from the month before, any increase,
    and first charges. A single charge early in the year is treated as an annual plan due for
    renewal. Extras are the non-subscription revenue of customers who are still being billed.
    """
    is_billing = coalesce_false(is_subscription()) & ~is_retry()

    def sum_months(condition: Column, start: int, stop: int) -> Column:
        return total_or_zero(where=condition & in_month_range(as_of, start, stop)).cast(
            "double"
        )

    def zero_unless(condition: Column, value: Column) -> Column:
        return when(condition, value).otherwise(0.0)

    last_billing = sum_months(is_billing, -1, 0)
    steady_billing = least(last_billing, sum_months(is_billing, -2, -1))
    charged_once = count_if(is_billing & in_month_range(as_of, -12, 0)) == 1
    billed_last_month = bool_or(is_billing & in_month_range(as_of, -1, 0))
    values = (
        steady_billing,
        zero_unless(~charged_once, last_billing - steady_billing),
        zero_unless(
            charged_once & (last_billing < LARGE_CHARGE_THRESHOLD), last_billing
        ),
        zero_unless(charged_once, sum_months(is_billing, -12, HORIZON_MONTHS - 12)),
        zero_unless(
            billed_last_month,
            sum_months(~coalesce_false(is_subscription()), -HORIZON_MONTHS, 0),
        ),
    )
    return struct(
        *(value.alias(name) for name, value in zip(FEATURES, values, strict=True))
    )


def build_value_history(transactions: DataFrame, cutoff: Instant) -> DataFrame:
    """Build one row per customer, using only revenue transactions before the cutoff month.

    `now` holds the features at the cutoff, `then` the features one horizon earlier, and
    `past_revenue` the revenue between the two.
    """
    cutoff_month = as_month(cutoff)
    training_month = as_month(cutoff, -HORIZON_MONTHS)
    return (
        transactions.filter(is_revenue() & is_before(cutoff_month))
        .groupBy("customer_id")
        .agg(
            _aggregate_features(training_month).alias("then"),
            _aggregate_features(cutoff_month).alias("now"),
            total_or_zero(where=~is_before(training_month)).alias("past_revenue"),
        )
    )


def fit_value_model(history: DataFrame) -> LinearModel:
    """Fit weighted least squares with no intercept, so churned customers are predicted at zero.

    Weights decrease with feature magnitude. Each customer's influence is then proportional to
    their revenue, as with absolute error, rather than to its square.
    """
    l1_norm = sum(F.abs(name) for name in FEATURES)
    observed = (
        history.select("then.*", col("past_revenue").cast("double").alias("label"))
        .filter(l1_norm > 0)
        .withColumn("weight", 1 / (1 + l1_norm))
    )
    # One pseudo-observation per feature, assuming unchanged billing, ensures a unique solution.
    prior_rows = [
        (
            *(float(name == feature) for name in FEATURES),
            float(HORIZON_MONTHS if feature in _MONTHLY_FEATURES else 0),
            1.0,
        )
        for feature in FEATURES
    ]
    prior = create_small_table(
        history.sparkSession, prior_rows, observed.schema.simpleString()
    )
    estimator = GeneralizedLinearRegression(weightCol="weight", fitIntercept=False)
    return LinearModel.fit(estimator, observed.union(prior), FEATURES)


def predict_value(history: DataFrame, model: LinearModel) -> DataFrame:
    """Return each customer's `past_revenue` and their `predicted_revenue` over the horizon."""
    return history.select("customer_id", "past_revenue", "now.*").select(
        "customer_id", "past_revenue", model.score().alias("predicted_revenue")
    )


def with_actual_value(
    forecast: DataFrame, transactions: DataFrame, cutoff: Instant
) -> DataFrame:
    """Add `actual_revenue` over the horizon that starts with the cutoff month."""
    actuals = (
        transactions.filter(is_revenue() & in_month_range(cutoff, 0, HORIZON_MONTHS))
        .groupBy("customer_id")
        .agg(total().alias("actual_revenue"))
    )
    return forecast.join(actuals, "customer_id", "left").withColumn(
        "actual_revenue", coalesce_zero("actual_revenue")
    )


def evaluate_value_predictions(outcomes: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a `past_revenue` baseline."""

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col).cast("double") - col("actual_revenue")))

    return outcomes.agg(
        count("*").alias("customers"),
        mean_absolute_error("predicted_revenue").alias("model_error"),
        mean_absolute_error("past_revenue").alias("baseline_error"),
    )
