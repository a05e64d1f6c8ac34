"""Test that shared scans and shuffles run once and match the results of standalone steps."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, udf, xxhash64

from ledger_metrics.operators.drill_downs import kpis_by_segment
from ledger_metrics.operators.kpis import kpi_summary
from ledger_metrics.schema import SEGMENT_COLUMNS
from ledger_metrics.session import session_options
from ledger_metrics.sources.fact_table import (
    get_fact_table,
    read_transactions,
    write_transactions,
)
from ledger_metrics.warehousing import changes, marts
from tests.building import collect_multiset, create_input_df, txn

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def metered(spark):
    """Return a DataFrame wrapper that counts every row read in the `metered.rows` accumulator."""
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def track_reads(df):
        return df.filter(count_row_udf())

    track_reads.rows = rows_read
    return track_reads


@pytest.fixture(scope="module")
def odd_ledger(spark):
    """Build a synthetic ledger with nulls, duplicates, gaps and customers changing segments."""
    rng = random.Random(0)
    days = [
        "0224-01-10",
        "2019-12-31",
        "2020-01-01",
        "2024-01-05",
        "2024-12-31",
        "2025-01-01",
    ]
    choices = {
        "transaction_type": ["Subscription", "Subscription", "Refund", None],
        "category": ["Revenue", "Revenue", "Marketing Cost", None],
        "customer_type": ["SMB", None],
        "region": ["US", "us", None],
        "subscription_plan": ["Pro", "", None],
    }
    rows = []
    for customer, day in itertools.product(
        [None, "", *"ABCDEFGHIJKLMNOP"], [*days, None]
    ):
        for _ in range(rng.choice([0, 1, 3] if day else [0, 0, 0, 2])):
            attributes = {name: rng.choice(values) for name, values in choices.items()}
            row = txn(day, rng.randrange(-5, 20), customer, **attributes)
            rows.append(row | {"amount": None} if rng.random() < 0.2 else row)
    return create_input_df(spark, rows + rows[::7])


def test_marts_share_single_scan(warehouse, odd_ledger, metered):
    marts.publish_marts(metered(odd_ledger), warehouse)
    assert metered.rows.value == odd_ledger.count()


@pytest.mark.parametrize(
    "kept",
    ["true", "false", "amount IS NULL", "customer_id IS NULL", "timestamp IS NULL"],
)
def test_marts_built_together_match_standalone_builds(warehouse, odd_ledger, kept):
    ledger_df = odd_ledger.filter(kept)
    marts.publish_marts(ledger_df, warehouse)
    for name, build in marts.MARTS.items():
        mart_table = warehouse.table(name)
        expected_df = build(ledger_df)
        assert collect_multiset(mart_table.read()) == collect_multiset(expected_df)
        assert mart_table.current().schema == expected_df.schema


def test_monthly_totals_do_not_fan_out_by_segment(spark):
    ledger_df = create_input_df(
        spark, [txn("2024-01-10", 1, str(n), region=str(n)) for n in range(50)]
    )
    assert collect_multiset(
        marts._build_customer_summary(ledger_df).filter("customer_id IS NULL"), "amount"
    ) == {(50,): 1}


def feed(spark, *transaction_ids: str | None):
    rows = [
        txn(
            "2024-01-20",
            7,
            transaction_id=transaction_id,
            update_id=update_id,
            updated_at="2024-06-01",
        )
        for update_id, transaction_id in enumerate(transaction_ids)
    ]
    return create_input_df(spark, rows * 2, "ledger_updates")


def test_merge_scans_table_once_to_compare_and_once_to_rewrite(
    spark, warehouse, metered, monkeypatch
):
    table = get_fact_table(warehouse)
    existing_rows = [txn("2024-01-10", transaction_id=c) for c in "abcde"]
    write_transactions(create_input_df(spark, existing_rows), table)
    monkeypatch.setattr(
        changes, "read_transactions", lambda t: metered(read_transactions(t))
    )
    with session_options(spark, LARGE_DATA_CONF):
        changes.merge_updates(table, feed(spark, "a"))
    assert metered.rows.value == 2 * len(existing_rows)


@pytest.mark.parametrize(
    ("hot_id", "updated_at", "in_feed", "outcomes"),
    [
        ("hot", None, False, {"unchanged": 3000}),
        ("hot", None, True, {"updated": 1}),
        ("hot", "2024-09-01", True, {"unchanged": 3000}),
        (None, None, True, {"unchanged": 3001}),
    ],
)
def test_merge_detects_hot_key_regardless_of_update_feed(
    spark, warehouse, monkeypatch, hot_id, updated_at, in_feed, outcomes
):
    hot_key_rows = [
        txn("2024-01-10", transaction_id=hot_id, updated_at=updated_at)
    ] * 3000
    other_rows = [txn("2024-01-10", transaction_id=str(n)) for n in range(1000)]
    table = get_fact_table(warehouse)
    hot_keys_per_call = []
    write_transactions(create_input_df(spark, hot_key_rows + other_rows), table)

    def look_up_spy(rows, entries, key, how, hot, original_look_up=changes.look_up):
        hot_keys_per_call.append(hot)
        return original_look_up(rows, entries, key, how, hot)

    monkeypatch.setattr(changes, "look_up", look_up_spy)
    with session_options(spark, LARGE_DATA_CONF):
        merged_df = changes.merge_updates(table, feed(spark, "0", *[hot_id] * in_feed))
        assert collect_multiset(merged_df, "transaction_id", "outcome") == Counter(
            {(hot_id, outcome): row_count for outcome, row_count in outcomes.items()}
            | {(str(n), "unchanged" if n else "updated"): 1 for n in range(1000)}
        )
    hot_key_hash = (
        create_input_df(spark, hot_key_rows[:1])
        .select(xxhash64("transaction_id"))
        .first()[0]
    )
    assert hot_keys_per_call == [[hot_key_hash]] * 2


def test_customers_are_shuffled_before_exploding_by_dimension(odd_ledger, capsys):
    kpis_by_segment(odd_ledger).explain()
    plan = capsys.readouterr().out
    customer_exchanges = re.findall(r"Exchange hashpartitioning.*customer_id.*", plan)
    assert len(customer_exchanges) == 2 and not any(
        "segment" in exchange for exchange in customer_exchanges
    )
    assert len(re.findall(r"Sort .*customer_id", plan)) == 1


@pytest.mark.parametrize("dimensions", [SEGMENT_COLUMNS, ("category",)])
def test_segment_kpis_match_per_dimension_summaries(odd_ledger, dimensions):
    expected = Counter()
    for dimension in dimensions:
        expected += collect_multiset(
            kpi_summary(odd_ledger, [dimension]).select(
                lit(dimension).alias("dimension"), "*"
            )
        )
    assert collect_multiset(kpis_by_segment(odd_ledger, dimensions)) == expected
