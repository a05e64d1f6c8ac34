"""Tests that compare samples and sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledger_metrics.operators.sampling import sample_exact
from ledger_metrics.operators.sketches import QUANTILES, amount_percentiles
from ledger_metrics.plans import loading, publishing, quality
from ledger_metrics.schema import CORE_COLUMNS
from ledger_metrics.sources.inputs import read_ledger
from tests.building import create_input_df, records, collect_tuples, txn


def test_sample_has_exact_size_and_is_sorted_and_representative(
    spark, large_sample_dir
):
    ledger_rows = collect_tuples(read_ledger(spark, large_sample_dir), *CORE_COLUMNS)
    sample_rows = collect_tuples(loading.sample_exact(spark, large_sample_dir))
    assert len(sample_rows) == 15_000 and Counter(sample_rows) <= Counter(ledger_rows)
    timestamps = [row[1] for row in sample_rows]
    assert timestamps == sorted(timestamps)
    for key_fn in (lambda r: r[1][:7], lambda r: r[2], lambda r: r[4], lambda r: r[7]):
        sample_counts = Counter(map(key_fn, sample_rows))
        for value, count in Counter(map(key_fn, ledger_rows)).items():
            assert sample_counts[value] / len(sample_rows) == pytest.approx(
                count / len(ledger_rows), abs=0.02
            )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    ledger_df = read_ledger(spark, awkward_dir)
    sample = Counter(collect_tuples(sample_exact(ledger_df, 200)))
    assert sample == Counter(
        collect_tuples(sample_exact(ledger_df.repartition(7, "region"), 200))
    )
    assert sample != Counter(collect_tuples(sample_exact(ledger_df, 200, seed=1)))


def test_duplicate_rows_are_sampled_individually(spark):
    rows = [txn("2024-01-01", 0)] * 1000 + [
        txn("2024-01-02", n) for n in range(1, 2001)
    ]
    amount_counts = Counter(
        collect_tuples(sample_exact(create_input_df(spark, rows), 900), "amount")
    )
    assert amount_counts.total() == 900 and 250 < amount_counts[(0,)] < 350


@pytest.mark.parametrize(("n", "size"), [(0, 0), (2, 2), (3, 3), (4, 3)])
def test_sample_size_edge_cases(spark, n, size):
    assert (
        sample_exact(create_input_df(spark, [txn("2024-01-01")] * 3), n).count() == size
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_active_customers_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    subscriptions_df = read_ledger(spark, data_dir).filter(
        "transaction_type = 'Subscription'"
    )
    customers_by_group = defaultdict(list)
    for row in records(subscriptions_df.select("timestamp", "region", "customer_id")):
        month_start = row["timestamp"].date().replace(day=1)
        for grain, months in (("month", 1), ("quarter", 3), ("year", 12)):
            period_start = month_start.replace(
                month=month_start.month - (month_start.month - 1) % months
            )
            customers_by_group[grain, period_start.isoformat(), row["region"]].append(
                row["customer_id"]
            )

    estimates = collect_tuples(publishing.approx_active_customers(spark, data_dir))
    assert len(estimates) == len(customers_by_group)
    for *key, row_count, estimate in estimates:
        customers = customers_by_group[tuple(key)]
        assert row_count == len(customers)
        assert estimate == pytest.approx(len(set(customers)), rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_percentiles_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    amounts_by_group = defaultdict(list)
    for row in records(
        read_ledger(spark, data_dir).select("category", "payment_status", "amount")
    ):
        amounts_by_group[row["category"], row["payment_status"]].append(row["amount"])

    summaries = records(quality.approx_amount_percentiles(spark, data_dir))
    assert len(summaries) == len(amounts_by_group)
    for row in summaries:
        amounts = sorted(amounts_by_group[row["category"], row["payment_status"]])
        n = len(amounts)
        assert row["row_count"] == n
        assert (row["min_amount"], row["max_amount"]) == (amounts[0], amounts[-1])
        for column, q in QUANTILES.items():
            lower_rank = bisect_left(amounts, row[column])
            upper_rank = bisect_right(amounts, row[column])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (q + 0.002) * n + 1 and upper_rank >= (q - 0.002) * n - 1
            )


def test_percentiles_preserve_amounts_beyond_double_precision(spark):
    low = Decimal("-1234567890123456.78")
    high = Decimal("9999999999999999.99")
    row = amount_percentiles(
        create_input_df(spark, [txn("2024-01-01", a) for a in (low, 5, high)])
    ).first()
    assert (row.p01, row.p50, row.p99) == (low, 5, high)
