from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledger_metrics.errors import ControlTotalError
from ledger_metrics.operators import dimensions
from ledger_metrics.plans import maintenance
from ledger_metrics.scaling.scratch import create_small_table
from ledger_metrics.schema import CORE_COLUMNS, LEDGER_COLUMNS
from ledger_metrics.sources.fact_table import (
    clustered,
    get_fact_table,
    write_transactions,
)
from ledger_metrics.sources.inputs import read_ledger
from ledger_metrics.sources.warehouse import Delivery, Table, Version
from ledger_metrics.warehousing import changes, marts, star
from tests.building import (
    collect_multiset,
    create_input_df,
    collect_tuples,
    txn,
    write_tables,
)
from tests.comparing import assert_matches_sql


def stop(*_):
    raise InterruptedError


def test_deduplicate_accounts_for_all_rows_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    ledger = read_ledger(spark, awkward_dir)
    deduplicated = changes.deduplicate(ledger, warehouse)
    duplicates = warehouse.table(changes.REMOVED_DUPLICATES).read()
    assert Counter(
        collect_tuples(deduplicated) + collect_tuples(duplicates)
    ) == Counter(collect_tuples(ledger))
    for source in (deduplicated, ledger):
        assert collect_multiset(
            changes.deduplicate(source, warehouse)
        ) == collect_multiset(deduplicated)
        assert collect_multiset(
            warehouse.table(changes.REMOVED_DUPLICATES).read()
        ) == collect_multiset(duplicates)


def test_redelivered_duplicate_is_audited_again(spark, warehouse):
    warehouse_path = warehouse.location.path
    table = get_fact_table(warehouse)
    transaction_df = create_input_df(spark, [txn("2024-01-10")])
    write_transactions(transaction_df, table)
    for delivery_number in (1, 2):
        table.append(clustered(transaction_df), Delivery("feed", delivery_number))
        assert (
            maintenance.deduplicate_ledger(
                spark, warehouse_path, target=warehouse_path
            ).count()
            == 1
        )
        assert (
            warehouse.table(changes.REMOVED_DUPLICATES).read().count()
            == delivery_number
        )


def test_merge_moves_rows_across_partitions_and_is_atomic_and_idempotent(
    spark, warehouse, monkeypatch
):
    table = get_fact_table(warehouse)
    existing_rows = [
        txn("2024-01-10", 1, transaction_id="moves"),
        txn("2024-03-10", 3, transaction_id="newer", updated_at="2024-09-01"),
    ]
    write_transactions(create_input_df(spark, existing_rows), table)
    march_files = {path for path in table.read().inputFiles() if "2024-03-01" in path}
    update_rows = [
        txn(
            "2024-02-10",
            2,
            transaction_id=txn_id,
            update_id=update_id,
            updated_at="2024-06-01",
        )
        for update_id, txn_id in enumerate(["moves", "newer", "late"])
    ]
    updates = create_input_df(spark, update_rows, "ledger_updates")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "publish", stop)
        changes.merge_updates(table, updates)
    assert table.read().count() == 2
    for _ in range(2):
        changes.merge_updates(table, updates)
        assert sorted(
            collect_tuples(table.read(), "transaction_id", "txn_month", "amount")
        ) == [
            ("late", "2024-02-01", 2),
            ("moves", "2024-02-01", 2),
            ("newer", "2024-03-01", 3),
        ]
        assert table.current().number == 2
    assert march_files < set(table.read().inputFiles())


def test_merge_adds_missing_audit_columns(spark, warehouse):
    table = get_fact_table(warehouse)
    existing_rows = [txn("2024-01-10", 1), txn("2024-02-10", 2, transaction_id="other")]
    write_transactions(
        create_input_df(spark, existing_rows).select(*CORE_COLUMNS), table
    )
    update_rows = [txn("2024-01-10", 5, update_id=1, updated_at="2024-06-01")]
    changes.merge_updates(table, create_input_df(spark, update_rows, "ledger_updates"))
    merged = sorted(collect_tuples(table.read(), "amount", "updated_at"))
    assert merged == [(2, None), (5, "2024-06-01 00:00:00")]


def test_merge_corrects_timestamp_with_wrong_century(spark, warehouse):
    table = get_fact_table(warehouse)
    write_transactions(create_input_df(spark, [txn("0224-01-10")]), table)
    update_rows = [txn("2024-01-10", update_id=1, updated_at="2024-06-01")]
    changes.merge_updates(table, create_input_df(spark, update_rows, "ledger_updates"))
    assert collect_tuples(table.read(), "txn_month") == [("2024-01-01",)]


def test_delivery_is_applied_exactly_once_after_failed_attempt(
    spark, warehouse, monkeypatch
):
    initial_batch = create_input_df(spark, [txn("2024-01-10"), txn("2024-02-10")])
    marts.add_to_monthly_metrics(initial_batch, warehouse, Delivery("feed", 0))
    late_batch = create_input_df(
        spark, [txn("2024-02-11", 5), txn("2024-02-12", 1, "B")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", stop)
        marts.add_to_monthly_metrics(late_batch, warehouse, Delivery("feed", 1))
    for _ in range(2):
        marts.add_to_monthly_metrics(late_batch, warehouse, Delivery("feed", 1))
        metrics = warehouse.table(marts.MONTHLY_METRICS).read()
        assert sorted(collect_tuples(metrics)) == [
            ("2024-01-01", 10, 1),
            ("2024-02-01", 16, 2),
        ]


def test_late_rows_restate_only_affected_months(spark, warehouse):
    warehouse_path = warehouse.location.path
    existing_rows = [txn("2024-01-10"), txn("2024-02-10", created_at="2024-02-10")]
    marts.publish_mart(
        create_input_df(spark, existing_rows), warehouse, marts.MONTHLY_METRICS
    )
    late_row = txn("2024-02-11", 5, created_at="2024-03-01")
    # Omit January's row so that the test fails if that month is recomputed.
    write_transactions(
        create_input_df(spark, [existing_rows[1], late_row]), get_fact_table(warehouse)
    )
    for _ in range(2):
        metrics_diff = maintenance.refresh_metrics_for_late_rows(
            spark, warehouse_path, cutoff="2024-03-01", target=warehouse_path
        )
        assert sorted(collect_tuples(metrics_diff)) == [
            ("2024-01-01", 10, 1, 10, 1, False),
            ("2024-02-01", 10, 1, 15, 1, True),
        ]


def test_schema_evolution_is_idempotent_and_in_place(spark, warehouse, tmp_path):
    rows = [txn("2024-01-10", 1), txn("2024-01-11", 2, created_at="2024-08-01")]
    data_dir = write_tables(tmp_path, ledger=rows)
    table = get_fact_table(warehouse)

    write_transactions(create_input_df(spark, rows).select(*CORE_COLUMNS), table)
    with pytest.raises(ControlTotalError):
        maintenance.evolve_ledger_schema(
            spark, data_dir, target=warehouse.location.path
        )

    legacy_df = write_transactions(
        create_input_df(spark, rows[:1]).select(*CORE_COLUMNS), table
    )
    for _ in range(2):
        maintenance.evolve_ledger_schema(
            spark, data_dir, target=warehouse.location.path
        )
    assert sorted(collect_tuples(table.read(), "amount", "fiscal_period")) == [
        (1, None),
        (2, "Q1 2024"),
    ]
    assert set(legacy_df.inputFiles()) < set(table.read().inputFiles())


def test_evolved_table_appends_new_rows_or_fails_control_totals(run_job, warehouse):
    def evolve_and_count(*load_times: str | None) -> int:
        rows = [txn("2024-01-10", created_at=load_time) for load_time in load_times]
        totals = run_job("evolve_ledger_schema", rows, target=warehouse.location.path)
        return sum(count for (count,) in collect_tuples(totals, "row_count"))

    assert evolve_and_count(None, "2024-08-01") == 2
    assert evolve_and_count(None, "2024-08-01", "2024-09-01") == 3
    with pytest.raises(ControlTotalError):
        evolve_and_count(None, "2024-08-01", "2024-08-15", "2024-09-01")
    assert get_fact_table(warehouse).read().count() == 3


def test_star_schema_joins_reconstruct_ledger(spark, warehouse, awkward_dir):
    customers = maintenance.build_star_schema(
        spark, awkward_dir, target=warehouse.location.path
    )
    assert_matches_sql(
        customers.drop("customer_key"), maintenance.CUSTOMER_TOTALS_SQL, awkward_dir
    )

    joined = (
        warehouse.table(star.STAR_FACT_TABLE)
        .read()
        .join(customers.select("customer_key", "customer_id"), "customer_key")
        .join(warehouse.table("dim_plan").read(), "plan_key")
        .join(warehouse.table("dim_region").read(), "region_key")
    )
    ledger = read_ledger(spark, awkward_dir)
    assert Counter(collect_tuples(joined, *LEDGER_COLUMNS)) == Counter(
        collect_tuples(ledger)
    )

    rebuilt = dimensions.customer_dimension(
        dimensions.aggregate_dimension_members(ledger.repartition(5))
    )
    keys = ("customer_id", "customer_key")
    assert sorted(collect_tuples(rebuilt, *keys)) == sorted(
        collect_tuples(customers, *keys)
    )


def test_surrogate_keys_stay_unique_on_hash_collision(spark):
    names = create_small_table(
        spark, [(None,), *((f"n{i}",) for i in range(50))], "name string"
    )
    dimension = dimensions.with_surrogate_key(names, "name", "key", rank_bits=61)
    facts = names.withColumn("expected", col("name"))
    keyed_facts = dimensions.replace_with_surrogate_key(
        facts, dimension, "name", "key", rank_bits=61
    )
    assert dimensions.find_key_violations(keyed_facts, dimension, "key").isEmpty()
    assert sorted(collect_tuples(keyed_facts, "key", "expected")) == sorted(
        collect_tuples(dimension)
    )


def test_detects_missing_and_duplicate_dimension_keys(spark):
    facts = create_small_table(spark, [(1,), (1,), (2,), (3,)], "key int")
    dimension = create_small_table(spark, [(1,), (2,), (2,), (4,)], "key int")
    assert sorted(
        collect_tuples(dimensions.find_key_violations(facts, dimension, "key"))
    ) == [(2, 2), (3, 0)]
