"""Test the payment jobs on synthetic rows with hand-calculated expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests.building import collect_multiset, refund, collect_tuples, txn


def make_settlement(
    settlement_id: int, txn_id: str | None, gross: int, fee: int | None, day: int
) -> dict:
    return {
        "settlement_id": settlement_id,
        "transaction_id": txn_id,
        "settled_on": date(2024, 1, day),
        "gross_amount": Decimal(gross),
        "fee_amount": fee and Decimal(fee),
    }


RECONCILIATION_TABLES = {
    "ledger": [
        txn("2024-01-01", 100, transaction_id="REV_SPLIT"),
        txn("2024-01-02", 50, transaction_id="REV_SHORT"),
        txn("2024-01-02", 7, transaction_id="REV_UNPAID"),
        txn("2024-01-02", 9, transaction_id="REV_FAILED", payment_status="Failed"),
        txn("2024-01-02", 0, transaction_id="REV_FREE"),
    ],
    "processor_settlements": [
        *[make_settlement(1, " rev_split ", 60, 2, day=3)] * 2,
        make_settlement(2, "REV_SPLIT", 40, None, day=6),
        make_settlement(3, "REV_SHORT", 45, 1, day=4),
        make_settlement(4, "REV_FAILED", 9, 1, day=4),
        make_settlement(5, None, 3, 1, day=4),
    ],
}


def test_detects_double_charges_within_two_minutes_inclusive(run_job):
    charge_times = {
        "a": "10:00:00",
        "b": "10:02:00",
        "c": "10:02:00",
        "d": "10:04:00.000001",
    }
    rows = [
        *(
            txn(f"2024-01-01 {time}", transaction_id=txn_id)
            for txn_id, time in charge_times.items()
        ),
        txn("2024-01-01 10:03:59", transaction_id="a"),
        txn("2024-01-01 10:00:01", 11, transaction_id="other amount"),
        txn("2024-01-01 10:00:01", customer="B", transaction_id="other customer"),
        txn("2024-01-01 10:00:01", transaction_id="failed", payment_status="Failed"),
        *(
            txn("2024-01-01", 0, transaction_id=txn_id)
            for txn_id in ("free", "free again")
        ),
    ]
    double_charges = run_job("detect_double_charges", rows)
    assert sorted(
        collect_tuples(double_charges, "transaction_id", "previous_id", "gap_seconds")
    ) == [
        ("b", "a", 120),
        ("c", "b", 0),
    ]


def test_refund_is_attributed_to_latest_paid_charge_as_of_refund_time(run_job):
    rows = [
        refund("2023-12-31", 1, transaction_id="too early"),
        txn("2024-01-01", 30, transaction_id="a"),
        txn("2024-01-01", 10, transaction_id="b"),
        txn("2024-01-01", 20, transaction_id="b"),
        refund("2024-01-01", 2, transaction_id="same instant"),
        txn("2024-02-01", transaction_id="failed", payment_status="Failed"),
        refund("2026-01-01", 3, transaction_id="years later", payment_status="Pending"),
    ]
    columns = (
        "refund_id",
        "refund_amount",
        "charge_id",
        "charge_amount",
        "charged_again",
    )
    assert sorted(collect_tuples(run_job("refund_attribution", rows), *columns)) == [
        ("same instant", 2, "b", 20, False),
        ("too early", 1, None, None, True),
        ("years later", 3, "b", 20, False),
    ]


def test_reconciliation_reports_only_discrepancies(run_job):
    assert collect_multiset(
        run_job("reconcile_settlements", RECONCILIATION_TABLES)
    ) == Counter(
        [
            ("REV_SHORT", "amount_mismatch", 50, 45, -5),
            ("REV_UNPAID", "not_settled", 7, None, -7),
            ("REV_FAILED", "not_in_ledger", None, 9, 9),
            (None, "not_in_ledger", None, 3, 3),
        ]
    )


def test_settlement_costs_include_only_matched_payments(run_job):
    assert collect_tuples(run_job("settlement_costs", RECONCILIATION_TABLES)) == [
        ("2024-01-01", 2, 145, 3, 3.5, 2.07)
    ]


RETRIED_AT = {
    1: "2024-02-01 11:59:59.999999",
    2: "2024-02-01 12:00:00",
    4: "2024-02-07 12:00:00",
    8: "2024-02-07 12:00:00.000001",
}
RETRIES = [
    *(
        txn(
            "2024-01-31 12:00:00", n, transaction_id=f"REV_{n}", payment_status="Failed"
        )
        for n in RETRIED_AT
    ),
    *(
        txn(retried_at, n, transaction_id=f"RETRY_{n}")
        for n, retried_at in RETRIED_AT.items()
    ),
    txn("2024-02-03", 2, transaction_id="RETRY_2"),
    txn("2024-02-03", 8, transaction_id="RETRY_8", payment_status="Pending"),
    txn("2024-01-01", region=None),
]


def test_recovery_window_is_24_to_168_hours_after_failure(run_job):
    assert collect_multiset(run_job("payment_recovery_rates", RETRIES)) == Counter(
        [
            ("2024-01-01", "US", 4, 4, 15, 2, 6, 50),
            ("2024-01-01", None, 1, 0, 0, 0, 0, None),
        ]
    )


def test_stream_emits_each_retry_in_recovery_window_once(run_job):
    matches = run_job("stream_match_retries", RETRIES * 2)
    assert sorted(collect_tuples(matches, "amount", "recovered_at")) == [
        (2, "2024-02-01 12:00:00"),
        (2, "2024-02-03 00:00:00"),
        (4, "2024-02-07 12:00:00"),
    ]


def test_open_payment_aging_uses_whole_days_and_latest_version(run_job):
    def make_pending_txn(timestamp: str, amount: int, **overrides) -> dict:
        return txn(
            timestamp,
            amount,
            **{"transaction_id": timestamp, "payment_status": "Pending", **overrides},
        )

    rows = [
        make_pending_txn("2025-05-20", 1),
        make_pending_txn("2025-05-12 00:00:01", 2),
        make_pending_txn("2025-05-12", 4),
        make_pending_txn("2025-02-18", 8, payment_status="Disputed", region=None),
        make_pending_txn("2025-05-20 00:00:01", 16),
        make_pending_txn("2025-01-01", 32),
        make_pending_txn(
            "2025-01-01", 32, payment_status="Completed", updated_at="2025-01-02"
        ),
    ]
    assert sorted(collect_tuples(run_job("open_payment_aging", rows))) == [
        ("Disputed", None, 91, 1, 8, "2025-02-18 00:00:00"),
        ("Pending", "US", 0, 2, 3, "2025-05-12 00:00:01"),
        ("Pending", "US", 8, 1, 4, "2025-05-12 00:00:00"),
    ]


def test_flags_payments_above_twice_the_trailing_365_day_max(run_job):
    rows = [
        txn("2022-02-28 23:59:59.999999", 500),
        txn("2022-03-01", 10),
        *[txn("2023-01-15", 20)] * 2,
        txn("2023-02-01", 900, payment_status="Failed"),
        txn("2023-03-01", 40, transaction_id="exactly double"),
        txn(
            "2023-03-01", "40.01", transaction_id="just over", payment_status="Pending"
        ),
        txn("2023-03-01", 99, transaction_id="same instant"),
        *[txn("2023-01-15", 1, "B")] * 2,
        txn("2023-03-01", 99, "B", transaction_id="short history"),
    ]
    columns = ("transaction_id", "history_payments", "history_amount", "history_max")
    assert sorted(collect_tuples(run_job("flag_unusual_payments", rows), *columns)) == [
        ("just over", 3, 50, 20),
        ("same instant", 3, 50, 20),
    ]
