"""Model training and scoring jobs. With `train=False`, a job uses the model saved in `target`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.models import churn, customer_value, plan_mix, revenue_forecast
from ledger_metrics.models.customer_clusters import (
    SEGMENT_MODEL,
    SegmentModel,
    compute_rfm_features,
)
from ledger_metrics.models.linear import LinearModel
from ledger_metrics.plans.defaults import DEFAULT_AS_OF, LAST_FULL_MONTH
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.sources.inputs import read_ledger
from ledger_metrics.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _report_accuracy(metrics: DataFrame, warehouse: Warehouse, model_name: str) -> None:
    saved_metrics = warehouse.table(f"{model_name}_accuracy").replace(metrics)
    log.info("%s on held-out months: %s", model_name, saved_metrics.first().asDict())


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = "2025-03",
    train: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Predict each subscriber's probability of no charge in the next month, with actual outcomes."""
    ledger = read_ledger(spark, data_dir)
    warehouse = Warehouse(spark, target)
    model_table = warehouse.table(churn.CHURN_MODEL)
    features = materialize(churn.build_subscriber_signals(ledger, month))
    if train:
        churn.fit_churn_model(features).save(model_table)
    scores = churn.score_churn(features, LinearModel.load(model_table))
    outcomes = warehouse.table("churn_scores").replace(
        churn.with_churn_outcome(scores, ledger, month)
    )
    _report_accuracy(
        churn.evaluate_churn_predictions(outcomes), warehouse, churn.CHURN_MODEL
    )
    return outcomes


def forecast_customer_value(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2024-11",
    train: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Return each customer's predicted and actual net revenue for the six months from `cutoff`."""
    ledger = read_ledger(spark, data_dir)
    warehouse = Warehouse(spark, target)
    model_table = warehouse.table(customer_value.VALUE_MODEL)
    history = materialize(customer_value.build_value_history(ledger, cutoff))
    if train:
        customer_value.fit_value_model(history).save(model_table)
    forecast = customer_value.predict_value(history, LinearModel.load(model_table))
    outcomes = warehouse.table("customer_value_forecast").replace(
        customer_value.with_actual_value(forecast, ledger, cutoff)
    )
    _report_accuracy(
        customer_value.evaluate_value_predictions(outcomes),
        warehouse,
        customer_value.VALUE_MODEL,
    )
    return outcomes


def forecast_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = "2025-02",
    months: int = 3,
    half_life: float = revenue_forecast.HALF_LIFE_MONTHS,
) -> DataFrame:
    """Forecast monthly revenue per region (one quarter ahead by default), alongside actuals."""
    ledger = read_ledger(spark, data_dir)
    return revenue_forecast.forecast_revenue(ledger, first_month, months, half_life)


def project_plan_mix(
    spark: SparkSession, data_dir: str, *, month: str = LAST_FULL_MONTH, steps: int = 12
) -> DataFrame:
    """Project the plan distribution of a month's customers using historical transition rates."""
    return plan_mix.project_plan_mix(read_ledger(spark, data_dir), month, steps)


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = DEFAULT_AS_OF,
    k: int = 4,
    train: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and monetary value (RFM)."""
    model_table = Warehouse(spark, target).table(SEGMENT_MODEL)
    features = materialize(compute_rfm_features(read_ledger(spark, data_dir), as_of))
    if train:
        SegmentModel.fit(features, k).save(model_table)
    return SegmentModel.load(model_table).assign(features)
