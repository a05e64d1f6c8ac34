"""Tests for operators and their variants, using a small synthetic ledger and hand-calculated results."""

import csv

import pytest

from ledger_metrics.operators import (
    anomalies,
    efficiency,
    kpis,
    payments,
    profiling,
    recognition,
    recurring,
    retention,
    segments,
    statements,
    unit_economics,
)
from ledger_metrics.schema import LABEL_COLUMNS
from tests.building import create_input_df, collect_tuples, txn

LEDGER_CSV = """\
REV_01,2023-01-05 09:00:00,C1,50,Subscription,Pro,Revenue,US,Completed,SMB
REV_02,2023-01-31 20:00:00,C2,20,Subscription,Basic,Revenue,EU,Completed,B2C
REV_03,2023-01-05 10:00:00,C3,240,Subscription,Enterprise,Revenue,US,Completed,Enterprise
EXP_04,2023-01-10 12:00:00,C1,-300,Downgrade,Pro,Marketing Cost,US,Completed,SMB
EXP_05,2023-01-12 12:00:00,C2,-62,Downgrade,Basic,Infrastructure Cost,EU,Completed,B2C
REV_06,2023-02-01 08:00:00,C2,20,Subscription,Basic,Revenue,EU,Failed,B2C
RETRY_06,2023-02-03 08:00:00,C2,20,Subscription,Basic,Revenue,EU,Completed,B2C
REV_08,2023-02-10 12:00:00,C4,0,Subscription,Free,Revenue,,Completed,
REV_09,2023-02-11 12:00:00,C1,-10,Refund,Pro,Revenue,US,Refunded,SMB
REV_10,2023-02-12 12:00:00,C1,20,Upgrade,Pro,Revenue,APAC,Completed,SMB
REV_11,2023-02-13 12:00:00,C3,-5,Downgrade,Enterprise,Revenue,US,Completed,Enterprise
REV_12,2023-12-31 08:00:00,C2,100,One-Time Purchase,Basic,Revenue,EU,Pending,B2C
REV_13,2024-01-05 09:00:00,C1,60,Subscription,Enterprise,Revenue,US,Completed,SMB
"""
JAN = "2023-01-01"
FEB = "2023-02-01"
DEC = "2023-12-01"
NEXT_JAN = "2024-01-01"


@pytest.fixture(scope="module")
def ledger(spark):
    rows = []
    for transaction_id, timestamp, customer_id, amount, *labels in csv.reader(
        LEDGER_CSV.splitlines()
    ):
        labels_by_column = {
            column: label or None for column, label in zip(LABEL_COLUMNS, labels)
        }
        rows.append(
            txn(
                timestamp,
                amount,
                customer_id,
                transaction_id=transaction_id,
                **labels_by_column
            )
        )
    return create_input_df(spark, rows)


@pytest.mark.parametrize(
    ("basis", "february"), [("all", 40), ("revenue", 40), ("completed", 20)]
)
def test_mrr_excludes_failed_payments_only_on_completed_basis(ledger, basis, february):
    assert collect_tuples(recurring.mrr(ledger, basis)) == [
        (JAN, 310),
        (FEB, february),
        (NEXT_JAN, 60),
    ]


def test_mrr_groups_by_dimension(ledger):
    assert collect_tuples(recurring.mrr(ledger, by=["region"])) == [
        (JAN, "EU", 20),
        (JAN, "US", 290),
        (FEB, None, 0),
        (FEB, "EU", 40),
        (NEXT_JAN, "US", 60),
    ]


def test_arr_annualizes_mrr_and_arpu_includes_free_customers(ledger):
    assert collect_tuples(recurring.arr(ledger)) == [
        (JAN, 3720),
        (FEB, 480),
        (NEXT_JAN, 720),
    ]
    assert collect_tuples(recurring.arpu(ledger)) == [
        (JAN, 310 / 3),
        (FEB, 20),
        (NEXT_JAN, 60),
    ]


def test_date_bounds_are_interpreted_as_midnight(ledger):
    assert collect_tuples(statements.monthly_revenue(ledger, JAN, "2023-12-31")) == [
        (JAN, 310),
        (FEB, 45),
    ]
    assert collect_tuples(statements.monthly_revenue(ledger, start=DEC)) == [
        (DEC, 100),
        (NEXT_JAN, 60),
    ]


def test_recognized_revenue_includes_zero_revenue_plans(ledger):
    february_rows = [
        row[1:]
        for row in collect_tuples(recognition.recognized_revenue(ledger))
        if row[0] == FEB
    ]
    assert february_rows == [
        ("Basic", 40, 20),
        ("Enterprise", 0, 0),
        ("Free", 0, 0),
        ("Pro", -10, 0),
    ]


def test_annual_plan_revenue_is_deferred(ledger):
    assert recognition.recognition_schedule(ledger).count() == 28
    deferred_df = recognition.deferred_revenue(ledger)
    assert collect_tuples(deferred_df) == [
        (JAN, 220, 90),
        (FEB, 0, 20),
        (NEXT_JAN, 55, 5),
    ]


def test_recognition_terms_are_configurable(ledger):
    balances_df = recognition.deferred_revenue_rollforward(
        ledger, {"Pro": 3, "Enterprise": 2}
    )
    assert collect_tuples(balances_df)[:4] == [
        (JAN, 0, 310, 156.67, 153.33),
        (FEB, 153.33, 20, 156.67, 16.67),
        ("2023-03-01", 16.67, 0, 16.67, 0),
        ("2023-04-01", 0, 0, 0, 0),
    ]


def test_gross_margin_requires_revenue_and_cost_unless_fill_missing(ledger):
    assert collect_tuples(efficiency.gross_margin(ledger)) == [(JAN, 310, 62, 248, 80)]
    filled_df = efficiency.gross_margin(ledger, fill_missing=True)
    assert collect_tuples(filled_df, "gross_margin_pct") == [
        (80,),
        (100,),
        (100,),
        (100,),
    ]


def test_quick_ratio_requires_all_components_unless_fill_missing(ledger):
    assert collect_tuples(efficiency.quick_ratio(ledger)) == [
        (FEB, 40, 20, 10, 5, 60, 15, 4)
    ]
    filled_df = efficiency.quick_ratio(ledger, fill_missing=True)
    assert collect_tuples(filled_df, "growth_mrr", "quick_ratio")[:3] == [
        (310, None),
        (60, 4),
        (100, None),
    ]


def test_revenue_retention_with_and_without_churn(ledger):
    assert collect_tuples(retention.net_revenue_retention(ledger)) == [
        (JAN, 12, 50, 60, 120)
    ]
    assert collect_tuples(retention.net_revenue_retention(ledger, horizon=1)) == [
        (JAN, 1, 20, 40, 200)
    ]
    with_churn_df = retention.net_revenue_retention(ledger, include_churned=True)
    assert collect_tuples(with_churn_df) == [(JAN, 3, 2, 310, 60, 19.35)]


def test_daily_cohorts_share_a_month_label(ledger):
    assert collect_tuples(retention.cohort_retention(ledger).drop("cohort_day")) == [
        ("2023-01", 0, 2, 2, 100),
        ("2023-01", 12, 1, 2, 50),
        ("2023-01", 0, 1, 1, 100),
        ("2023-01", 1, 1, 1, 100),
        ("2023-02", 0, 1, 1, 100),
    ]


def test_monthly_cohorts_are_limited_to_max_months(ledger):
    monthly_df = retention.cohort_retention(ledger, "month", max_months=11)
    assert collect_tuples(monthly_df) == [
        (JAN, 0, 3, 3, 100),
        (JAN, 1, 3, 1, 33.33),
        (FEB, 0, 1, 1, 100),
    ]


def test_retention_and_churn_under_both_definitions(ledger):
    rates = collect_tuples(
        retention.monthly_retention(ledger), "retention_rate", "retention_of_previous"
    )
    assert rates == [(0, None), (50, 33.33), (0, None)]
    assert collect_tuples(retention.churn_rate(ledger)) == [
        (FEB, 2, 3, 1, 33.33, 2, 66.67)
    ]
    assert collect_tuples(retention.churn_rate(ledger, by=["region"])) == [
        (FEB, "EU", 1, 1, 0, 0, 0, 0)
    ]


def test_acquisition_cost_and_lifetime_value(ledger):
    assert collect_tuples(unit_economics.acquisition_cost(ledger)) == [
        (JAN, 300, 3, 100)
    ]
    assert collect_tuples(unit_economics.lifetime_value(ledger)) == [
        ("B2C", 1, 160, 334, pytest.approx(1781.3333), pytest.approx(160)),
        ("SMB", 1, 130, 365, pytest.approx(1581.6667), pytest.approx(130)),
    ]


def test_customer_segments_report_gross_or_net_revenue(ledger):
    gross = collect_tuples(segments.customer_segments(ledger), "total_revenue")
    net = collect_tuples(
        segments.customer_segments(ledger, sales_only=False), "total_revenue"
    )
    assert gross == [(240,), (160,), (110,), (20,), (0,)]
    assert net == [(235,), (160,), (100,), (20,), (0,)]


@pytest.mark.parametrize(
    ("match", "ids"),
    [("amount", ["RETRY_06", "REV_02", "REV_06", "REV_10"]), ("row", ["REV_06"])],
)
def test_anomalies_match_by_amount_or_by_row(ledger, match, ids):
    anomalies_df = anomalies.payment_anomalies(ledger, {1: 20, 2: 240}, match=match)
    assert sorted(row.transaction_id for row in anomalies_df.collect()) == ids


def test_retries_match_only_within_max_days(ledger):
    columns = ("retry_id", "days_to_recover")
    assert collect_tuples(payments.match_retries(ledger), *columns) == [("RETRY_06", 2)]
    assert collect_tuples(payments.match_retries(ledger, max_days=1), *columns) == [
        (None, None)
    ]


def test_mrr_bridge_reconciles(ledger):
    bridge = collect_tuples(recurring.mrr_movements(ledger))
    assert bridge[1] == (FEB, 310, 0, 0, 20, 0, 290, 40)
    assert bridge[-1] == (NEXT_JAN, 0, 0, 60, 0, 0, 0, 60)
    for _, opening, new, reactivation, expansion, contraction, churn, closing in bridge:
        assert opening + new + reactivation + expansion - contraction - churn == closing


def test_kpi_summary_returns_null_for_missing_metrics(ledger):
    assert collect_tuples(kpis.kpi_summary(ledger))[1:] == [
        (FEB, 40, 2, 480, 20, 50, 33.33, None, None, None, 4),
        (DEC, *[None] * 10),
        (NEXT_JAN, 60, 1, 720, 60, 0, None, None, None, 120, None),
    ]


def test_null_counts_skip_missing_columns(ledger):
    counts_df = profiling.critical_null_counts(ledger.drop("customer_id", "amount"))
    assert counts_df.columns == [
        "row_count",
        "null_transaction_id",
        "null_timestamp",
        "null_count",
    ]
    assert collect_tuples(profiling.null_row_count(ledger)) == [(0,)]


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (recurring.mrr, {"basis": "net"}),
        (retention.cohort_retention, {"grain": "week"}),
        (retention.net_revenue_retention, {"horizon": 0}),
        (recognition.recognition_schedule, {"terms": {"Pro": 0}}),
        (statements.revenue_trend, {"grains": ("week",)}),
        (statements.income_statement, {"grains": ("day",)}),
        (anomalies.payment_anomalies, {"centers": {1: 0}, "match": "id"}),
    ],
)
def test_invalid_arguments_raise_value_error(ledger, operator, arguments):
    with pytest.raises(ValueError):
        operator(ledger, **arguments)
