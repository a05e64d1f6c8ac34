"""Test the ML models against reference implementations and on held-out months."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from statistics import mean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledger_metrics.functions.periods import as_utc
from ledger_metrics.models import amount_clusters, churn, customer_value
from ledger_metrics.models.customer_clusters import RFM_FEATURES
from ledger_metrics.models.plan_mix import STATES
from ledger_metrics.models.revenue_forecast import forecast_revenue
from ledger_metrics.operators.anomalies import assign_clusters
from ledger_metrics.plans import forecasting, payments
from ledger_metrics.scaling.skew import repeat_rows
from ledger_metrics.schema import PLANS, SALE_TYPES
from ledger_metrics.sources.inputs import read_ledger
from tests.awkward import generate_edge_case_tables
from tests.building import create_input_df, records, collect_tuples, txn, write_tables

SMALL_DATA_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_ledger_rows(spark, data_dir, condition: str) -> list[dict]:
    return records(read_ledger(spark, data_dir).filter(condition))


def month_of(row: dict) -> str:
    return f"{row['timestamp']:%Y-%m}"


def create_failed_payments_df(spark, amounts):
    return create_input_df(
        spark,
        [txn("2024-01-01", amount, payment_status="Failed") for amount in amounts],
    )


def find_nearest_center(amount, centers: dict) -> int:
    return min(centers, key=lambda i: (abs(Fraction(amount) - Fraction(centers[i])), i))


@pytest.mark.parametrize(
    "centers", [{1: 0, 2: 1}, {2: 0, 1: 1}, {3: 0.51, 2: 0.51, 1: 0.48}, {7: 3}]
)
def test_cluster_assignment_breaks_ties_by_lowest_id(spark, centers):
    scored = assign_clusters(
        create_failed_payments_df(spark, ["-9", "0.49", "0.50", "0.51", "9"]), centers
    )
    assert all(
        row.centroid_id == find_nearest_center(row.amount, centers)
        for row in scored.collect()
    )


@pytest.mark.parametrize(
    "data_dir", [*SMALL_DATA_FIXTURES, "large_sample_dir"], indirect=True
)
def test_trained_centers_converge(spark, data_dir):
    flagged = payments.train_and_flag_anomalies(spark, data_dir).collect()
    failed_payments = read_ledger_rows(spark, data_dir, "payment_status = 'Failed'")
    assert Counter(row.amount for row in flagged) == Counter(
        row["amount"] for row in failed_payments
    )
    centers = dict(sorted((row.centroid_id, row.center) for row in flagged))
    assert list(centers) == ([1, 2, 3] if failed_payments else [])
    assert list(centers.values()) == sorted(centers.values())
    assert all(
        row.centroid_id == find_nearest_center(row.amount, centers) for row in flagged
    )
    assert all(row.is_anomaly == (row.centroid_id == 1) for row in flagged)
    for i, center in centers.items():
        members = [float(row.amount) for row in flagged if row.centroid_id == i]
        assert abs(mean(members) - center) <= 0.01 * pstdev(
            float(row.amount) for row in flagged
        )


@pytest.mark.parametrize(
    ("amounts", "centers"),
    [
        ([5, 5], [5]),
        ([7, 5, 5], [5, 7]),
        ([-901, -899, 9, 11, 5000, 5002], [-900, 10, 5001]),
    ],
)
def test_finds_well_separated_clusters(spark, amounts, centers):
    clusters = amount_clusters.fit_clusters(create_failed_payments_df(spark, amounts))
    assert amount_clusters.get_centers(clusters) == dict(enumerate(centers, start=1))


def test_persisted_anomaly_model_is_reusable_across_jobs(spark, warehouse, sample_dir):
    warehouse_path = warehouse.location.path
    expected = payments.train_and_flag_anomalies(
        spark, sample_dir, target=warehouse_path
    ).filter("is_anomaly")
    flagged = payments.payment_anomalies(
        spark, sample_dir, model=warehouse_path, match="row"
    )
    assert sorted(collect_tuples(flagged, "transaction_id")) == sorted(
        collect_tuples(expected, "transaction_id")
    )


def test_training_is_independent_of_partitioning(spark, sample_dir):
    ledger = read_ledger(spark, sample_dir)
    clusters = amount_clusters.fit_clusters(ledger)
    assert clusters == amount_clusters.fit_clusters(ledger.repartition(5))


@pytest.mark.parametrize("max_iterations", [2, 30])
@pytest.mark.parametrize("data_dir", SMALL_DATA_FIXTURES, indirect=True)
def test_cluster_refinement_matches_reference_k_means(spark, data_dir, max_iterations):
    amounts = [
        row["amount"]
        for row in read_ledger_rows(spark, data_dir, "payment_status = 'Failed'")
    ]
    centers = {1: -170, 2: 20, 3: 310}
    for _ in range(max_iterations):
        members = {
            i: [a for a in amounts if find_nearest_center(a, centers) == i]
            for i in centers
        }
        centers = {
            i: mean(map(Fraction, m)) if m else centers[i] for i, m in members.items()
        }
    refined = payments.refine_amount_clusters(
        spark, data_dir, max_iterations=max_iterations
    )
    assert sorted(map(tuple, refined.collect())) == [
        (i, float(centers[i]), len(m), min(m, default=None), max(m, default=None))
        for i, m in members.items()
    ]


@pytest.mark.parametrize("data_dir", SMALL_DATA_FIXTURES, indirect=True)
def test_plan_mix_matches_reference_markov_chain(spark, data_dir):
    tiers_by_customer = defaultdict(dict)
    for row in read_ledger_rows(spark, data_dir, "transaction_type = 'Subscription'"):
        if row["subscription_plan"] in PLANS and month_of(row) < "2025-05":
            month = row["timestamp"].year * 12 + row["timestamp"].month
            monthly_tiers = tiers_by_customer[row["customer_id"]]
            monthly_tiers[month] = max(
                monthly_tiers.get(month, 0), PLANS.index(row["subscription_plan"])
            )
    transitions, state_counts = defaultdict(Counter), Counter()
    for monthly_tiers in tiers_by_customer.values():
        history = [
            STATES[monthly_tiers.get(month, -1)]
            for month in range(min(monthly_tiers), 2025 * 12 + 5)
        ]
        state_counts[history[-1]] += 1
        for from_state, to_state in pairwise(history):
            transitions[from_state][to_state] += 1
    expected = {}
    for step in range(13):
        expected |= {(step, state): state_counts[state] for state in STATES}
        previous_counts, state_counts = state_counts, Counter()
        for from_state, count in previous_counts.items():
            outgoing = transitions[from_state] or Counter([from_state])
            state_counts.update(
                {state: count * n / outgoing.total() for state, n in outgoing.items()}
            )

    projected = collect_tuples(forecasting.project_plan_mix(spark, data_dir))
    assert {(step, state): count for step, state, count in projected} == pytest.approx(
        expected
    )


def test_churn_model_accuracy_on_held_out_month(spark, warehouse, large_sample_dir):
    scores = forecasting.predict_churn(
        spark, large_sample_dir, target=warehouse.location.path
    )
    probability, churned = map(
        np.array, zip(*collect_tuples(scores, "churn_probability", "churned"))
    )
    auc = (
        np.mean(np.sign(probability[churned][:, None] - probability[~churned])) / 2
        + 0.5
    )
    assert auc >= 0.68
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.02)
    reported = warehouse.table(f"{churn.CHURN_MODEL}_accuracy").read().first()
    expected = (len(churned), auc, probability.mean(), churned.mean())
    assert tuple(reported) == pytest.approx(expected)


def test_churn_coefficients_stay_bounded_with_large_homogeneous_groups(spark):
    ledger = create_input_df(
        spark, generate_edge_case_tables(seed=5, size=40)["ledger"]
    )
    signals = churn.build_subscriber_signals(ledger, "2025-03").withColumn(
        "times", lit(1000)
    )
    model = churn.fit_churn_model(repeat_rows(signals, "times"))
    assert max(map(abs, model.coefficients.values())) < 100


@pytest.mark.parametrize("data_dir", SMALL_DATA_FIXTURES, indirect=True)
def test_every_subscriber_gets_one_churn_score(spark, data_dir):
    subscribers_by_month = defaultdict(set)
    for row in read_ledger_rows(spark, data_dir, "transaction_type = 'Subscription'"):
        subscribers_by_month[month_of(row)].add(row["customer_id"])
    scores = forecasting.predict_churn(spark, data_dir).collect()
    assert sorted((row.customer_id, row.churned) for row in scores) == [
        (customer, customer not in subscribers_by_month["2025-04"])
        for customer in sorted(subscribers_by_month["2025-03"])
    ]
    assert all(0 <= row.churn_probability <= 1 for row in scores)


def test_value_forecast_beats_naive_baseline(spark, warehouse, large_sample_dir):
    target = warehouse.location.path
    forecast = collect_tuples(
        forecasting.forecast_customer_value(spark, large_sample_dir, target=target)
    )
    model_mae = mean(abs(predicted - actual) for _, _, predicted, actual in forecast)
    baseline_mae = mean(abs(past - actual) for _, past, _, actual in forecast)
    assert model_mae < 0.9 * baseline_mae
    reported = warehouse.table(f"{customer_value.VALUE_MODEL}_accuracy").read().first()
    assert tuple(reported) == pytest.approx((len(forecast), model_mae, baseline_mae))


@pytest.mark.parametrize("data_dir", SMALL_DATA_FIXTURES, indirect=True)
def test_every_existing_customer_gets_one_value_forecast(spark, data_dir):
    revenue = read_ledger_rows(spark, data_dir, "category = 'Revenue'")

    def sum_revenue(customer: str, start_month: str, end_month: str):
        customer_rows = (row for row in revenue if row["customer_id"] == customer)
        return sum(
            row["amount"]
            for row in customer_rows
            if start_month <= month_of(row) <= end_month
        )

    existing_ids = sorted(
        {row["customer_id"] for row in revenue if month_of(row) < "2024-11"}
    )
    forecast = sorted(forecasting.forecast_customer_value(spark, data_dir).collect())
    assert [
        (row.customer_id, row.past_revenue, row.actual_revenue) for row in forecast
    ] == [
        (c, sum_revenue(c, "2024-05", "2024-10"), sum_revenue(c, "2024-11", "2025-04"))
        for c in existing_ids
    ]
    assert all(math.isfinite(row.predicted_revenue) for row in forecast)


def test_revenue_forecast_accuracy_on_held_out_months(spark, large_sample_dir):
    rows = collect_tuples(forecasting.forecast_revenue(spark, large_sample_dir))
    assert len(rows) == 15
    assert sum(abs(predicted - actual) for *_, predicted, actual in rows) <= 0.15 * sum(
        r[3] for r in rows
    )


def test_revenue_forecast_extrapolates_linear_trend(spark):
    rows = [txn(f"2024-{month:02d}-15", 100 * month) for month in range(1, 13)]
    ledger = create_input_df(spark, [*rows, txn("2025-01-01", 7)])
    forecast = forecast_revenue(ledger, "2025-01", months=2, regions=["US", "EU"])
    assert sorted(collect_tuples(forecast)) == [
        ("EU", "2025-01-01", 0, 0),
        ("EU", "2025-02-01", 0, 0),
        ("US", "2025-01-01", pytest.approx(1300), 7),
        ("US", "2025-02-01", pytest.approx(1400), 0),
    ]


@pytest.mark.parametrize(
    ("job", "cutoff", "columns"),
    [
        (forecasting.predict_churn, "2025-04-01", ("customer_id", "churn_probability")),
        (
            forecasting.forecast_customer_value,
            "2024-11-01",
            ("customer_id", "predicted_revenue"),
        ),
        (
            forecasting.forecast_revenue,
            "2025-02-01",
            ("region", "month", "forecast_revenue"),
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, tmp_path, awkward_dir, job, cutoff, columns
):
    pre_cutoff_rows = [
        row
        for row in generate_edge_case_tables()["ledger"]
        if row["timestamp"] < as_utc(cutoff)
    ]
    with_future, without_future = (
        {row[:-1]: row[-1] for row in collect_tuples(job(spark, input_dir), *columns)}
        for input_dir in (awkward_dir, write_tables(tmp_path, ledger=pre_cutoff_rows))
    )
    assert with_future and with_future == pytest.approx(without_future, rel=1e-9)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, sample_data, size):
    customers = forecasting.cluster_customers(spark, str(sample_data / size))
    matrix = np.array(collect_tuples(customers, *RFM_FEATURES, "segment_id"))
    features, labels = np.log1p(np.maximum(matrix[:, :3], 0)), matrix[:, 3]
    features /= features.std(axis=0)
    assert set(labels) == {1, 2, 3, 4}
    clusters = [features[labels == label] for label in set(labels)]
    within_cluster_variance = sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
    ) / len(features)
    assert within_cluster_variance <= 0.45 * features.var(axis=0).sum()


@pytest.mark.parametrize("data_dir", ["awkward_dir", "empty_dir"], indirect=True)
def test_segmented_customers_include_rfm_features(spark, data_dir):
    sales = defaultdict(list)
    for row in read_ledger_rows(spark, data_dir, "category = 'Revenue'"):
        if row["transaction_type"] in SALE_TYPES:
            sales[row["customer_id"]].append(row)
    as_of_date = as_utc("2025-05-20").date()
    segmented = forecasting.cluster_customers(spark, data_dir).collect()
    assert {row.customer_id: row[1:4] for row in segmented} == {
        customer: (
            (as_of_date - max(row["timestamp"] for row in rows).date()).days,
            len(set(map(month_of, rows))),
            sum(row["amount"] for row in rows),
        )
        for customer, rows in sales.items()
    }
    assert {row.segment_id for row in segmented} <= {1, 2, 3, 4}


PERSISTED_MODEL_JOBS = [
    payments.train_and_flag_anomalies,
    forecasting.predict_churn,
    forecasting.forecast_customer_value,
    forecasting.cluster_customers,
]


@pytest.mark.parametrize("job", PERSISTED_MODEL_JOBS)
def test_model_trains_on_single_customer_and_reproduces_scores_after_reload(
    spark, tmp_path, job
):
    rows = [txn("2024-10-05", payment_status="Failed"), txn("2025-03-05")]
    data_dir = write_tables(tmp_path, ledger=rows)
    target = str(tmp_path / "models")
    with pytest.raises(FileNotFoundError):
        job(spark, data_dir, target=target, train=False)
    scores = collect_tuples(job(spark, data_dir, target=target))
    assert len(scores) == 1 and None not in scores[0]
    assert collect_tuples(job(spark, data_dir, target=target, train=False)) == scores
