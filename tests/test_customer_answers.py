"""Tests for customer jobs, using synthetic rows and hand-calculated expected results."""

from collections import Counter

import pytest

from tests.building import collect_multiset, expense, refund, collect_tuples, txn

JAN, FEB, MAR, APR = (f"2024-0{month}-01" for month in range(1, 5))


def test_churn_nets_only_successful_refunds_against_original_charge(run_job):
    rows = [
        *(txn("2024-01-30", 10, customer_id) for customer_id in "ABCDEFG"),
        *(txn("2024-02-28", 10, customer_id) for customer_id in "ABCD"),
        refund("2024-03-02", 10, "A"),
        refund("2024-02-29", 10, "B", payment_status="Failed"),
        refund("2024-02-29", 9, "C"),
        refund("2024-02-29", 5, "D"),
        refund("2024-02-29", 5, "D", payment_status="Refunded"),
        txn("2024-02-28", 10, "E", payment_status="Refunded"),
        txn("2024-02-28", 10, "F", payment_status="Failed"),
        txn("2024-03-01", 10, "B"),
        txn("2024-01-30", 10, "never paid"),
        refund("2024-02-02", 10, "never paid"),
    ]
    assert collect_tuples(run_job("refund_adjusted_churn", rows)) == [
        (FEB, 7, 2, 3, 71.43, False),
        (MAR, 2, 1, 0, 50, True),
    ]


def test_survival_censors_active_customers_before_last_month(run_job):
    billed_months = {
        "A": (1,),
        "B": (1, 3),
        "C": (1, 2, 3, 4),
        "D": (3, 4),
        "E": (4, 5),
    }
    rows = [
        txn(f"2025-0{m}-15", 10, customer_id)
        for customer_id, months in billed_months.items()
        for m in months
    ]
    assert collect_tuples(run_job("customer_survival", rows)) == [
        (2025, 1, 1, 4, 0.75),
        (2025, 3, 1, 2, 0.375),
    ]


def test_annual_subscriber_does_not_churn_within_paid_term(run_job):
    rows = [
        txn("2025-02-01", 1200, "yearly", subscription_plan="Custom"),
        txn("2025-02-01", 100, "once", subscription_plan="Custom"),
    ]
    survival_curve = collect_tuples(run_job("customer_survival", rows))
    assert survival_curve == [(2025, 1, 1, 2, 0.5), (2025, 2, 0, 1, 0.5)]


def test_cohorts_use_segment_at_acquisition(run_job):
    rows = [
        *(txn("2024-01-31", region=region) for region in (None, "EU", "APAC")),
        txn("2024-02-01", region="US"),
        txn("2025-01-31"),
        txn("2025-02-01"),
        *(txn("2024-01-02", customer=customer_id, region="EU") for customer_id in "BC"),
        txn("2024-01-02", customer="D", region=None),
        txn("2024-01-03", customer="D", region="US"),
    ]
    result_df = run_job("cohort_retention_by_segment", rows).filter(
        "dimension = 'region'"
    )
    assert collect_multiset(result_df.drop("dimension")) == Counter(
        [
            ("EU", JAN, 0, 3, 3, 100),
            ("EU", JAN, 1, 3, 1, 33.33),
            ("EU", JAN, 12, 3, 1, 33.33),
            (None, JAN, 0, 1, 1, 100),
        ]
    )


PLAN_CHANGES = [
    txn(JAN, subscription_plan="Basic"),
    txn("2024-01-15", subscription_plan=None),
    txn(FEB, subscription_plan="Basic"),
    txn(MAR, subscription_plan="Pro", transaction_id="a"),
    txn(MAR, subscription_plan="Custom", transaction_id="b"),
    txn("2024-03-15", subscription_plan="Gold"),
    txn("2026-01-01", subscription_plan="Basic"),
    txn("2026-02-01", subscription_plan="Pro", payment_status="Failed"),
]


def test_transitions_skip_unknown_plans_and_break_ties_by_id(run_job):
    assert sorted(collect_tuples(run_job("plan_transitions", PLAN_CHANGES * 2))) == [
        ("Basic", "Pro", "upgrade", 2, 1),
        ("Custom", "Basic", "downgrade", 1, 1),
        ("Pro", "Custom", "upgrade", 1, 1),
    ]


def test_plan_history_adds_version_per_plan_change(run_job):
    columns = (
        "version",
        "subscription_plan",
        "valid_from",
        "valid_to",
        "last_billed_at",
    )
    history = sorted(
        collect_tuples(run_job("customer_plan_history", PLAN_CHANGES[:6]), *columns)
    )
    assert [
        (version, plan, *(ts and ts[:10] for ts in timestamps))
        for version, plan, *timestamps in history
    ] == [
        (1, "Basic", JAN, MAR, FEB),
        (2, "Pro", MAR, "2024-03-15", MAR),
        (3, "Gold", "2024-03-15", None, "2024-03-15"),
    ]


def test_revenue_is_attributed_to_plan_effective_at_transaction_time(run_job):
    sales = [
        txn("2023-12-31", 1, transaction_type="Add-on", subscription_plan="Pro"),
        *[txn("2024-01-20", 2, transaction_type=None)] * 2,
        txn(MAR, 4, transaction_type="Add-on"),
        refund("2025-06-01", 8),
        expense(MAR, 16, "R&D"),
    ]
    assert sorted(
        collect_tuples(run_job("revenue_by_plan_in_force", PLAN_CHANGES + sales))
    ) == [
        ("2023-12-01", None, "Add-on", 1, 1, 1),
        (JAN, "Basic", None, 2, 1, 4),
        (MAR, "Pro", "Add-on", 1, 1, 4),
        ("2025-06-01", "Gold", "Refund", 1, 1, -8),
    ]


def test_addons_are_attributed_to_highest_subscribed_plan(run_job):
    rows = [
        *(txn(JAN, 10, customer_id) for customer_id in "ABCD"),
        txn(JAN, 50, "A", subscription_plan="Pro"),
        *(
            txn(JAN, 3, customer_id, transaction_type="Add-on")
            for customer_id in ("A", "B", "B", "no plan")
        ),
        txn(JAN, 3, "C", transaction_type="Add-on", payment_status="Failed"),
    ]
    assert sorted(collect_tuples(run_job("addon_adoption", rows))) == [
        (JAN, "Basic", 3, 1, 6, 33.33),
        (JAN, "Pro", 1, 1, 3, 100),
    ]


SALES = [
    txn(JAN, 100, "A"),
    refund(FEB, 30, "A"),
    txn(JAN, 20, "B", region="EU"),
    txn(JAN, 5, "B", payment_status="Failed"),
    txn(JAN, 200, "A", customer_type=None, region=None),
    expense(JAN, 1000, "R&D"),
]


def test_segment_revenue_sums_completed_payments_net_of_refunds(run_job):
    assert collect_tuples(run_job("revenue_by_segment", SALES)) == [
        (None, 200, 1, 200),
        ("SMB", 90, 2, 45),
    ]


def test_segments_in_region_includes_all_payment_statuses(run_job):
    assert collect_tuples(run_job("segments_in_region", SALES)) == [("SMB", 2, 75)]


def test_subtotals_count_distinct_customers_and_differ_from_null_groups(run_job):
    breakdown = collect_multiset(run_job("revenue_breakdown", SALES))
    assert len(breakdown) == 18
    assert {row for row in breakdown if row[3] in (3, 5, 7)} == {
        ("SMB", None, None, 3, 2, 95),
        (None, None, None, 3, 1, 200),
        (None, "US", None, 5, 2, 75),
        (None, "EU", None, 5, 1, 20),
        (None, None, None, 5, 1, 200),
        (None, None, None, 7, 2, 295),
    }


def test_top_customer_shares_are_relative_to_segment_total(run_job):
    rows = [
        txn(JAN, amount, customer_id)
        for customer_id, amount in (("C", 20), ("B", 20), ("A", 10), ("D", 30))
    ]
    rows += [
        txn("2023-12-31 23:59:59", 0, customer_type=None),
        txn(JAN, 99, payment_status=None),
    ]
    assert sorted(collect_tuples(run_job("top_customers_by_segment", rows, top=2))) == [
        (2023, None, 1, "A", 0, None, None),
        (2024, "SMB", 1, "D", 30, 37.5, 37.5),
        (2024, "SMB", 2, "B", 20, 25, 62.5),
    ]


def test_ltv_cac_ratio_inner_joins_averages_on_customer_type(run_job):
    lifetime_values = [
        ("SMB", 1),
        ("SMB", None),
        ("B2C", 5),
        ("Mid-Market", 5),
        (None, 5),
    ]
    acquisition_costs = [("SMB", 0), ("SMB", 12), ("SMB", 12), ("B2C", 0), (None, 5)]
    tables = {
        "customer_lifetime_values": [
            {"customer_type": t, "lifetime_value": ltv} for t, ltv in lifetime_values
        ],
        "customer_acquisition_costs": [
            {"customer_type": t, "customer_acquisition_cost": cac}
            for t, cac in acquisition_costs
        ],
    }
    assert collect_tuples(run_job("ltv_cac_ratio", tables)) == [
        ("SMB", 1, 8, 0.13),
        ("B2C", 5, 0, None),
    ]


ACQUISITIONS = [
    expense(JAN, 100, "Marketing Cost", payment_status="Failed"),
    txn(JAN, 40, "A"),
    txn(JAN, 20, "B", customer_type="B2C"),
    txn(JAN, 9, "C", customer_type=None, payment_status="Failed"),
    txn(MAR, 50, "A", transaction_type="Add-on"),
    refund(MAR, 10, "A"),
    txn(MAR, 10, "D"),
    expense(APR, 1, "R&D"),
]


def test_acquisition_cost_rounds_to_cents_and_skips_months_without_marketing(run_job):
    assert sorted(
        collect_tuples(run_job("unit_economics_from_ledger", ACQUISITIONS))
    ) == [
        ("B2C", 20, pytest.approx(33.33), 0.6),
        ("SMB", 50, pytest.approx(33.33), 1.5),
    ]


def test_cohort_pays_back_when_cumulative_revenue_reaches_spend(run_job):
    result_df = run_job("cohort_payback", ACQUISITIONS).drop("revenue_per_customer")
    assert sorted(collect_tuples(result_df)) == [
        (JAN, 0, 3, 100, 60, False),
        (JAN, 1, 3, 100, 60, False),
        (JAN, 2, 3, 100, 100, True),
        (JAN, 3, 3, 100, 100, True),
        (MAR, 0, 1, 0, 10, True),
        (MAR, 1, 1, 0, 10, True),
    ]
