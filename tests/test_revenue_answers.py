"""Test the revenue and finance jobs on synthetic rows against hand-calculated results."""

from collections import Counter
from datetime import date

import pytest

from tests.building import collect_multiset, expense, refund, collect_tuples, txn

JAN, FEB, MAR, APR = (f"2024-0{month}-01" for month in range(1, 5))


def test_trial_converts_once_and_only_if_it_precedes_payment(run_job):
    def trial_txn(timestamp: str, customer_id: str) -> dict:
        return txn(timestamp, 0, customer_id, subscription_plan="Free")

    rows = [
        *(
            trial_txn(JAN, "A"),
            txn(FEB, 10, "A"),
            trial_txn(MAR, "A"),
            txn(APR, 10, "A"),
        ),
        *(trial_txn(FEB, "B"), txn(FEB, 0, "B", subscription_plan=None)),
    ]
    assert collect_tuples(run_job("paying_mrr", rows)) == [
        (FEB, 10, 2, 1),
        (APR, 10, 1, 0),
    ]


def test_january_31_charge_is_prorated_over_28_days(run_job):
    rows = [
        txn("2023-01-31 23:00:00", 56),
        txn("2023-03-01", 31, transaction_type="Upgrade"),
    ]
    assert collect_tuples(run_job("prorated_mrr", rows)) == [
        ("2023-01-01", 2, 2),
        ("2023-02-01", 54, 54),
        ("2023-03-01", 0, 31),
    ]


def test_plan_share_is_percentage_of_monthly_total(run_job):
    rows = [
        txn(JAN, 10),
        txn(JAN, 10),
        txn(JAN, 10, subscription_plan=None),
        txn(FEB, 0),
    ]
    assert collect_multiset(run_job("plan_distribution", rows)) == Counter(
        [
            (JAN, "Basic", 1, 20, 66.67),
            (JAN, None, 1, 10, 33.33),
            (FEB, "Basic", 1, 0, None),
        ]
    )


REVENUE_MOVEMENT_ROWS = [
    *(txn(JAN, 10, "mover"), txn(FEB, 12, "mover", region=None)),
    *(txn(JAN, 20, "grower"), txn(FEB, 25, "grower"), txn(MAR, 21, "grower")),
    *(txn(JAN, 40, "returner"), txn(FEB, 0, "returner"), txn(MAR, 30, "returner")),
]


def test_customer_changing_segment_counts_as_retained_not_new(run_job):
    result_df = run_job(
        "subscription_metrics_by_segment", REVENUE_MOVEMENT_ROWS
    ).filter("dimension = 'region'")
    assert collect_multiset(result_df.drop("dimension")) == Counter(
        [
            ("US", JAN, 70, 3, 70 / 3, 3, 0),
            ("US", FEB, 25, 2, 12.5, 0, 2),
            (None, FEB, 12, 1, 12, 0, 1),
            ("US", MAR, 51, 2, 25.5, 0, 2),
        ]
    )


def test_mrr_bridge_reports_segment_transfers_separately(run_job):
    result_df = run_job("mrr_movements_by_segment", REVENUE_MOVEMENT_ROWS).filter(
        "dimension = 'region'"
    )
    assert collect_multiset(result_df.drop("dimension")) == Counter(
        [
            ("US", JAN, 0, 70, 0, 0, 0, 0, 0, 0, 70),
            ("US", FEB, 70, 0, 0, 5, 0, 0, 10, 40, 25),
            (None, FEB, 0, 0, 0, 0, 12, 0, 0, 0, 12),
            ("US", MAR, 25, 0, 30, 0, 0, 4, 0, 0, 51),
            (None, MAR, 12, 0, 0, 0, 0, 0, 0, 12, 0),
        ]
    )


def test_segment_kpi_summary_uses_only_rows_in_segment(run_job):
    rows = [*REVENUE_MOVEMENT_ROWS, expense(FEB, 6, "Marketing Cost", region=None)]
    result_df = run_job("kpi_summary_by_segment", rows).filter("dimension = 'region'")
    columns = ("segment", "month", "arr", "retention_rate", "churn_rate_pct", "cac")
    assert collect_multiset(result_df, *columns) == Counter(
        [
            ("US", JAN, 840, 0, None, None),
            ("US", FEB, 300, 100, 0, None),
            (None, FEB, 144, 0, None, 6),
            ("US", MAR, 612, 100, 0, None),
        ]
    )


def test_isolated_charge_of_five_times_median_is_treated_as_yearly(run_job):
    def custom_plan_txn(timestamp: str, amount: str | int, customer_id: str) -> dict:
        return txn(timestamp, amount, customer_id, subscription_plan="Custom")

    # The positive amounts are 10, 20, 20, 99.99, 100 and 100, so the lower median is 20.
    rows = [
        *(custom_plan_txn(JAN, 100, "yearly"), custom_plan_txn(MAR, 10, "yearly")),
        *(
            custom_plan_txn(JAN, 100, "has a neighbour"),
            custom_plan_txn(FEB, 20, "has a neighbour"),
        ),
        custom_plan_txn(JAN, "99.99", "too small"),
        custom_plan_txn("2025-03-01", 20, "much later"),
    ]
    metrics_by_month = {
        row[0]: row[1:]
        for row in collect_tuples(run_job("mrr_with_yearly_billing", rows))
    }
    assert metrics_by_month == {
        JAN: (208.32, 8.33, 3, 1, 0),
        FEB: (28.33, 8.33, 2, 1, 1),
        MAR: (18.33, 8.33, 1, 1, 1),
        **{f"2024-{month:02d}-01": (8.33, 8.33, 1, 1, 0) for month in range(4, 13)},
        "2025-01-01": (0, 0, 0, 0, 1),
        "2025-02-01": (0, 0, 0, 0, 0),
        "2025-03-01": (20, 0, 1, 0, 0),
    }


def test_recognition_waterfall_amortizes_only_collected_yearly_plans(run_job):
    rows = [
        txn("2024-01-31", 120, subscription_plan="Enterprise"),
        txn(JAN, 5, subscription_plan=None),
        txn(JAN, 999, subscription_plan="Custom", payment_status="Pending"),
    ]
    assert sorted(collect_tuples(run_job("recognition_waterfall", rows))) == [
        (JAN, f"2024-{month:02d}-01", 15 if month == 1 else 10)
        for month in range(1, 13)
    ]


LEDGER_ROWS = [
    txn("2024-01-31 23:59:59.999999", 100),
    refund(FEB, 20, payment_status=None),
    txn(FEB, 0, payment_status=None),
    expense(FEB, 30, "Customer Support"),
    expense(APR, 5, "r&d", region=None),
]
INCOME_STATEMENT_COLUMNS = (
    "revenue",
    "customer_support",
    "unclassified",
    "total_expenses",
    "net_income",
)


def test_income_statement_reports_unknown_categories_as_unclassified(run_job):
    assert sorted(
        collect_tuples(
            run_job("income_statement", LEDGER_ROWS),
            "grain",
            "period",
            *INCOME_STATEMENT_COLUMNS,
        )
    ) == [
        ("month", JAN, 100, 0, 0, 0, 100),
        ("month", FEB, -20, -30, 0, -30, -50),
        ("month", APR, 0, 0, -5, 0, -5),
        ("quarter", JAN, 80, -30, 0, -30, 50),
        ("quarter", APR, 0, 0, -5, 0, -5),
        ("year", JAN, 80, -30, -5, -30, 45),
    ]


@pytest.mark.parametrize(
    ("start_month", "periods"),
    [
        (1, [("FY 2024", JAN, 45), ("Q1 2024", JAN, 50), ("Q2 2024", APR, -5)]),
        (
            2,
            [
                ("FY 2024", "2023-02-01", 100),
                ("FY 2025", FEB, -55),
                ("Q1 2025", FEB, -55),
                ("Q4 2024", "2023-11-01", 100),
            ],
        ),
        (
            12,
            [
                ("FY 2024", "2023-12-01", 45),
                ("Q1 2024", "2023-12-01", 50),
                ("Q2 2024", MAR, -5),
            ],
        ),
    ],
)
def test_fiscal_year_label_uses_end_year(run_job, start_month, periods):
    result_df = run_job(
        "income_statement_by_fiscal_period", LEDGER_ROWS, fiscal_start_month=start_month
    )
    assert (
        sorted(collect_tuples(result_df, "fiscal_period", "period", "net_income"))
        == periods
    )


def test_cash_flow_splits_by_sign_and_status(run_job):
    assert collect_multiset(run_job("cash_flow", LEDGER_ROWS)) == Counter(
        [
            (JAN, "Completed", 1, 100, 0, 100),
            (FEB, None, 2, 0, 20, -20),
            (FEB, "Completed", 1, 0, 30, -30),
            (APR, "Completed", 1, 0, 5, -5),
        ]
    )


def test_regional_efficiency_fills_missing_amounts_with_zero(run_job):
    assert collect_multiset(
        run_job("efficiency_by_region", [*LEDGER_ROWS, txn(FEB, 70)])
    ) == Counter(
        [
            (JAN, "US", 100, 0, 100, 100, 0, None),
            (FEB, "US", 50, 30, 40, 70, 20, 3.5),
            (APR, None, 0, 0, None, 0, 0, None),
        ]
    )


def test_growth_is_relative_to_previous_calendar_period(run_job):
    rows = [txn("2023-12-31 23:59:59", 30), txn(JAN, 40), txn(MAR, 0), txn(APR, 5)]
    trend = sorted(collect_tuples(run_job("revenue_trend", rows)))
    by_grain = {
        grain: [row[2:] for row in trend if row[0] == grain] for grain, *_ in trend
    }
    first_periods = [(30, None, None), (40, 30, 33.33)]
    assert by_grain == {
        **dict.fromkeys(
            ("hour", "day"), [*first_periods, (0, None, None), (5, None, None)]
        ),
        "month": [*first_periods, (0, None, None), (5, 0, None)],
        "quarter": [*first_periods, (5, 40, -87.5)],
        "year": [(30, None, None), (45, 30, 50)],
    }


def test_underspend_is_favourable_and_ytd_variance_resets_each_year(run_job):
    budget_entries = [
        (date(2023, 12, 9), -10),
        (date(2024, 1, 31), -40),
        (date(2024, 1, 1), None),
    ]
    tables = {
        "budget_lines": [
            {
                "budget_line_id": n,
                "budget_date": day,
                "category": "R&D",
                "amount": amount,
            }
            for n, (day, amount) in enumerate(budget_entries)
        ],
        "ledger": [
            expense(JAN, 30, "R&D", region=None),
            expense(JAN, 99, "R&D", region=None, payment_status="Pending"),
            expense(MAR, 4, "R&D", region=None),
        ],
    }
    assert sorted(
        collect_tuples(run_job("budget_vs_actual", tables).drop("category", "region"))
    ) == [
        ("2023-12-01", -10, 0, 10, 100, 10),
        (JAN, -40, -30, 10, 25, 10),
        (MAR, 0, -4, -4, None, 6),
    ]
