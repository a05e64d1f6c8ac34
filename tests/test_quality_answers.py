"""Test the data quality jobs on deliberately invalid rows with hand-calculated expected results."""

from collections import Counter

from tests.building import collect_multiset, staged_row, collect_tuples, txn

NOON = "2024-01-05 12:00:00"

# One valid row, followed by rows whose transaction IDs describe their rule violations.
QUALITY_CHECK_ROWS = [
    txn("2025-05-20", transaction_id="clean", created_at="2025-05-21"),
    txn(NOON, transaction_id="incomplete", category=None, payment_status=None),
    txn(NOON, transaction_id="unlisted", region="us", customer_type=""),
    txn("2025-05-20 00:00:00.000001", transaction_id="future"),
    txn(NOON, 0, transaction_id="zero", subscription_plan="Free"),
    txn(NOON, -1, transaction_id="negative sale"),
    txn(NOON, transaction_id="positive cost", category="R&D"),
    txn(NOON, transaction_id="no plan", subscription_plan=None),
    txn(NOON, transaction_id="late", created_at="2024-01-06 12:00:00.000001"),
    txn(NOON, 1, transaction_id="thrice", updated_at="2024-02-01"),
    *[txn(NOON, 2, transaction_id="thrice")] * 2,
]
EXPECTED_VIOLATIONS = [
    ("incomplete", "completeness", "category"),
    ("incomplete", "completeness", "payment_status"),
    ("unlisted", "domain", "region"),
    ("unlisted", "domain", "customer_type"),
    ("future", "not_future", "timestamp"),
    ("zero", "non_zero", "amount"),
    ("negative sale", "sign", "amount"),
    ("positive cost", "sign", "amount"),
    ("no plan", "plan_required", "subscription_plan"),
    ("late", "timeliness", "created_at"),
    *[("thrice", "unique", "transaction_id")] * 2,
]


def test_quality_report_counts_checked_rows_and_violations_per_rule(run_job):
    report = {
        row[:2]: row[2:]
        for row in collect_tuples(run_job("data_quality_report", QUALITY_CHECK_ROWS))
    }
    assert len(report) == 19
    violation_counts = {
        rule: violations for rule, (_, violations) in report.items() if violations
    }
    assert violation_counts == Counter(
        violation[1:] for violation in EXPECTED_VIOLATIONS
    )
    assert {
        rule: checked for rule, (checked, _) in report.items() if checked != 12
    } == {
        ("domain", "subscription_plan"): 11,
        ("domain", "category"): 11,
        ("domain", "payment_status"): 11,
        ("timeliness", "created_at"): 2,
    }


def test_lists_all_violations_without_flagging_latest_version_as_duplicate(run_job):
    violations = run_job("list_rule_violations", QUALITY_CHECK_ROWS)
    assert collect_multiset(
        violations, "transaction_id", "rule", "column_name"
    ) == Counter(EXPECTED_VIOLATIONS)
    assert collect_tuples(violations.filter("rule = 'unique'"), "amount") == [
        (2,),
        (2,),
    ]


def test_violation_list_matches_report_counts(run_job, awkward_dir):
    report = collect_tuples(run_job("data_quality_report", awkward_dir))
    violation_counts = collect_multiset(
        run_job("list_rule_violations", awkward_dir), "rule", "column_name"
    )
    assert violation_counts == Counter(
        {(rule, column): count for rule, column, _, count in report}
    )


def test_each_violation_fails_one_quality_flag(run_job, warehouse):
    scored = run_job(
        "score_transaction_quality", QUALITY_CHECK_ROWS, target=warehouse.location.path
    )
    failed_flags_and_scores = {
        row.transaction_id: (
            [flag for flag in scored.columns if row[flag] is False],
            row[-1],
        )
        for row in scored.collect()
    }
    assert failed_flags_and_scores == {
        "clean": ([], 1),
        "incomplete": (["is_complete"], 5 / 6),
        **dict.fromkeys(("unlisted", "future"), (["is_valid"], 5 / 6)),
        **dict.fromkeys(
            ("zero", "negative sale", "positive cost"), (["is_accurate"], 5 / 6)
        ),
        "no plan": (["is_consistent"], 5 / 6),
        "late": (["is_timely"], 5 / 6),
        "thrice": (["is_unique"], 5 / 6),
    }
    stored = warehouse.table("scored_transactions").read()
    assert collect_multiset(stored, "txn_month") == {
        ("2024-01-01",): 10,
        ("2025-05-01",): 2,
    }


def test_completeness_accepts_whitespace_and_blocks_only_on_critical_columns(run_job):
    rows = [
        staged_row(1, amount=" ", region=None),
        staged_row(2, customer_id="", category=None),
    ]
    assert collect_multiset(
        run_job("check_completeness", {"ledger_staging": rows})
    ) == {
        (2, "customer_id", True, 2): 1,
        (2, "category", False, 2): 1,
    }


def test_amounts_are_validated_before_rounding(run_job):
    rows = [
        staged_row(1, amount="1.500"),
        staged_row(2, amount="-0.001"),
        staged_row(3, amount="-0.00"),
        staged_row(4, amount="0", subscription_plan="Free"),
        staged_row(5, amount="-1,5"),
        staged_row(6, amount="+3", transaction_type="Refund", category=None),
        staged_row(7, amount="-3", category=None),
        staged_row(8, amount=""),
    ]
    violations = run_job("check_amounts", {"ledger_staging": rows})
    assert sorted(collect_tuples(violations, "row_id", "rule", "exempt")) == [
        (2, "excess_decimals", False),
        (2, "wrong_sign", False),
        (3, "zero", False),
        (4, "zero", True),
        (5, "unreadable", False),
        (6, "wrong_sign", False),
    ]


def test_domain_check_validates_labels_per_column(run_job):
    rows = [
        *[txn("2024-01-01", region="SMB")] * 2,
        txn(NOON, customer="B", region="SMB", customer_type=""),
        txn(NOON, region=None),
    ]
    assert sorted(collect_tuples(run_job("check_domains", rows))) == [
        ("customer_type", "", 1, 1, NOON, NOON),
        ("region", "SMB", 3, 2, "2024-01-01 00:00:00", NOON),
    ]


def test_uniqueness_check_distinguishes_exact_duplicates_from_versions(run_job):
    rows = [
        *[txn(NOON, transaction_id="REV_1", region=None)] * 2,
        *(
            txn(NOON, transaction_id="REV_2", region=region)
            for region in (None, "", "")
        ),
        txn(NOON, transaction_id="RETRY_1"),
    ]
    duplicates = sorted(collect_tuples(run_job("check_unique_ids", rows)))
    assert duplicates == [("REV_1", 2, 1, 1), ("REV_2", 3, 2, 2)]


def test_id_format_check_requires_full_match(run_job):
    digits = "0123456789AF"
    cases = [
        (f"RETRY_{digits}", "CUST_123456", "R&D", None),
        (f"REV_{digits}", "CUST_12345678901", None, None),
        (f"REV_{digits}\n", "CUST_12345", "Revenue", (True, True, False)),
        (f"REV_{digits.lower()}", "CUST_123456", "R&D", (True, False, True)),
        (f"EXP_{digits}", "CUST_123456789012", "Revenue", (False, True, True)),
    ]
    rows = [
        txn(NOON, 1, customer, transaction_id=txn_id, category=category)
        for txn_id, customer, category, _ in cases
    ]
    expected = [(*row, *flags) for *row, flags in cases if flags]
    assert collect_multiset(run_job("check_id_formats", rows)) == Counter(expected)


def test_only_subscriptions_need_a_valid_plan(run_job):
    rows = [
        txn(NOON, subscription_plan=plan, category=None)
        for plan in (None, "", "pro", "Pro")
    ]
    rows.append(txn(NOON, subscription_plan=None, transaction_type=None))
    violations = run_job("check_plan_consistency", rows)
    assert collect_multiset(violations, "subscription_plan", "problem") == Counter(
        [(None, "missing_plan"), ("", "unknown_plan"), ("pro", "unknown_plan")]
    )


def test_timestamp_check_allows_exact_one_day_lag_and_exact_cutoff(run_job):
    early_row = txn(
        "2025-06-01", transaction_id="early", created_at="2025-05-31 23:59:58.5"
    )
    violations = run_job("check_timestamps", [*QUALITY_CHECK_ROWS, early_row])
    assert sorted(
        collect_tuples(
            violations, "transaction_id", "is_future", "is_late", "lag_seconds"
        )
    ) == [
        ("early", True, False, -1),
        ("future", True, False, None),
        ("late", False, True, 86_400),
    ]


def test_label_distribution_excludes_nulls_and_sorts_by_descending_count(run_job):
    rows = [txn(NOON, customer_type=label) for label in ("SMB", "", "", None)]
    assert collect_tuples(run_job("label_distribution", rows)) == [
        ("customer_type", "", 2),
        ("customer_type", "SMB", 1),
        ("subscription_plan", "Basic", 4),
    ]
