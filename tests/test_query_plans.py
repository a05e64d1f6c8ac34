"""Test the physical plan properties that determine whether a job scales."""

import inspect
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from ledger_metrics.operators.drill_downs import (
    _with_previous_month_amount,
    mrr_movements_by_segment,
)
from ledger_metrics.operators.planning import pricing_scenarios
from ledger_metrics.operators.quality import flag_unlisted_labels
from ledger_metrics.plans.registry import discover_jobs
from ledger_metrics.plans.sql import load_sql_definitions
from ledger_metrics.scaling.intervals import interval_join
from ledger_metrics.scaling.scratch import materialize, create_small_table
from ledger_metrics.scaling.skew import in_time_order, look_up, prefilter_by_key_bitmap
from ledger_metrics.schema import MONEY, SEGMENT_COLUMNS
from ledger_metrics.session import session_options
from ledger_metrics.sources.fact_table import clustered
from ledger_metrics.sources.inputs import read_input, read_ledger
from tests.building import collect_multiset, create_input_df, collect_tuples, txn
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
REPORT_JOB_NAMES = [
    name
    for name, job in JOBS.items()
    if "target" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_on_large_data(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        yield


@pytest.fixture(scope="module")
def flooded(spark):
    """Return a skewed ledger in which 75% of the rows are duplicates of one transaction."""
    unique_rows = [txn("2024-02-01", n, transaction_id=f"REV_{n}") for n in range(1000)]
    rows = [txn("2024-01-01", transaction_id="flood")] * 3000 + unique_rows
    return materialize(create_input_df(spark, rows).repartition(32))


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", REPORT_JOB_NAMES)
def test_reports_avoid_python_udfs_and_cartesian_joins(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoopJoin|Python|InPandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "gross_margin",
        "quick_ratio",
        "cohort_retention_by_first_day",
        "churn_rate",
        "net_revenue_retention",
        "lifetime_value_by_segment",
        "deferred_revenue_rollforward",
        "revenue_trend",
        "subscription_metrics_by_segment",
    ],
)
def test_ledger_is_scanned_once_without_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("mrr_by_plan")
    assert "EqualTo(transaction_type,Subscription)" in plan
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan
    assert "customer_id" not in plan and "region" not in plan


def test_top_customers_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_customers_by_segment")


def test_segment_bridge_partition_size_stays_bounded_as_ledger_grows(spark):
    def create_ledger(num_customers: int):
        base_columns = {name: lit(value) for name, value in txn("2024-01-01").items()}
        overrides = {
            "customer_id": col("id").cast("string"),
            "amount": lit(10).cast(MONEY),
        }
        return spark.range(num_customers).withColumns(base_columns | overrides)

    def get_max_partition_size(num_customers: int) -> int:
        expanded = _with_previous_month_amount(
            create_ledger(num_customers), SEGMENT_COLUMNS
        )
        return (
            expanded.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert get_max_partition_size(200_000) < 1.2 * get_max_partition_size(50_000)
        bridge = mrr_movements_by_segment(create_ledger(100_000))
        assert collect_multiset(bridge, "segment", "new_mrr", "closing_mrr") == Counter(
            (segment, 1_000_000, 1_000_000) for segment in ("SMB", "US", "Basic")
        )


@pytest.mark.parametrize("arrange", [clustered, in_time_order])
def test_skewed_duplicates_are_spread_across_write_partitions(
    as_on_large_data, flooded, arrange
):
    assert get_max_partition_fraction(arrange(flooded)) < 0.45


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_on_large_data, flooded, how):
    lookup_rows = [("flood", 1), ("REV_7", 2), ("absent", 3)]
    lookup_df = create_small_table(
        spark, lookup_rows, "transaction_id string, entry int"
    )
    joined = look_up(flooded, lookup_df, "transaction_id", how)
    assert Counter(collect_tuples(joined)) == Counter(
        collect_tuples(flooded.join(lookup_df, "transaction_id", how))
    )
    assert get_max_partition_fraction(joined) < 0.45


@pytest.mark.parametrize(
    "name",
    [
        "merge_ledger_updates",
        "deduplicate_ledger",
        "load_transactions",
        "payment_anomalies",
    ],
)
def test_jobs_match_sql_with_auto_broadcast_disabled(
    spark, as_on_large_data, awkward_dir, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), load_sql_definitions()[name], awkward_dir
    )


def test_bitmap_prefilter_keeps_all_matches_without_shuffling_rows(
    spark, as_on_large_data, capsys
):
    filtered = prefilter_by_key_bitmap(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert (
        set(range(0, 100_000, 100)) <= {key for (key,) in collect_tuples(filtered)}
        and filtered.count() < 1_020
    )
    filtered.explain()
    assert "hashpartitioning(id" not in capsys.readouterr().out


def test_interval_join_matches_range_join(spark, as_on_large_data):
    rng = random.Random(0)
    interval_rows = [
        (n % 7 // 5, n, start := rng.randrange(200), start + n % 9) for n in range(400)
    ]
    point_rows = [(n % 5 // 2, n, rng.randrange(200)) for n in range(400)]
    intervals = create_small_table(
        spark, interval_rows, "key int, interval int, start int, end int"
    )
    points = create_small_table(spark, point_rows, "key int, point int, at int")
    expected = intervals.join(points, "key").where("at BETWEEN start AND end")
    assert collect_multiset(interval_join(intervals, points)) == collect_multiset(
        expected, "interval", "point"
    )


def test_large_domain_table_join_matches_inline_lookup(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)
    domains = read_input(spark, awkward_dir, "field_domains")
    joined = flag_unlisted_labels(ledger, domains, max_inline=3)
    assert Counter(collect_tuples(joined)) == Counter(
        collect_tuples(flag_unlisted_labels(ledger, domains))
    )


def test_pricing_supports_large_number_of_scenarios(spark):
    plans = ("Basic", "Pro", "Team")
    rows = [
        {
            "scenario": f"{n:05d}",
            "subscription_plan": plans[n % 3],
            "price_change_pct": n % 900,
        }
        for n in range(10_001)
    ]
    ledger = [
        txn("2024-01-01", 100, customer, subscription_plan="Pro") for customer in "AB"
    ]
    result = pricing_scenarios(
        create_input_df(spark, [*ledger, txn("2024-01-01", 100, "A")]),
        create_input_df(spark, rows, "price_scenarios"),
    )
    repriced_counts = (1, 2, 0)
    assert sorted(
        collect_tuples(result, "scenario", "scenario_mrr", "repriced_customers")
    ) == [
        (f"{n:05d}", 300 + n % 900 * repriced_counts[n % 3], repriced_counts[n % 3])
        for n in range(10_001)
    ]
