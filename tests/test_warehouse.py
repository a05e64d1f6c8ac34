from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from ledger_metrics.errors import DeliveryError
from ledger_metrics.plans import finance, revenue
from ledger_metrics.scaling import scratch
from ledger_metrics.session import session_options
from ledger_metrics.sources.fact_table import (
    CLUSTER_COLUMNS,
    clustered,
    get_fact_table,
    scan_transactions,
    write_transactions,
)
from ledger_metrics.sources.inputs import read_ledger
from ledger_metrics.sources.warehouse import Delivery, Warehouse
from tests.building import create_input_df, collect_tuples, txn


@pytest.fixture
def table(spark, warehouse):
    fact_table = get_fact_table(warehouse)
    rows = [txn("2024-01-10", 1), txn("2024-02-10", 2), txn("2024-03-01", 3)]
    write_transactions(create_input_df(spark, rows), fact_table)
    return fact_table


def collect_sorted_amounts(df) -> list[float]:
    return sorted(amount for (amount,) in collect_tuples(df, "amount"))


def test_overwrite_replaces_all_existing_partitions(spark, table):
    previous_df = table.read()
    write_transactions(create_input_df(spark, [txn("2024-02-20", 9)]), table)
    assert collect_sorted_amounts(table.read()) == [9]
    assert collect_sorted_amounts(previous_df) == [1, 2, 3]
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    df = create_input_df(spark, [txn("2024-02-20", 9)])
    with pytest.raises(PySparkException):
        write_transactions(df.filter(raise_error(col("customer_id")).isNull()), table)
    assert collect_sorted_amounts(table.read()) == [1, 2, 3]
    assert collect_sorted_amounts(write_transactions(df, table)) == [9]


def test_staged_rows_are_invisible_until_published(spark, table):
    staged = table.stage(clustered(create_input_df(spark, [txn("2024-02-20", 9)])))
    assert (
        collect_sorted_amounts(staged.read()),
        collect_sorted_amounts(table.read()),
    ) == ([9], [1, 2, 3])
    staged.publish()
    assert collect_sorted_amounts(table.read()) == [9]


def test_publish_fails_after_concurrent_commit(spark, table):
    stale_write = table.stage(clustered(create_input_df(spark, [txn("2024-02-20", 8)])))
    write_transactions(create_input_df(spark, [txn("2024-02-20", 9)]), table)
    with pytest.raises(FileExistsError):
        stale_write.publish()
    assert collect_sorted_amounts(table.read()) == [9]


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    march_files = [path for path in table.read().inputFiles() if "2024-03-01" in path]
    df = clustered(create_input_df(spark, [txn("2024-02-20", 9)]))
    table.replace_partitions(df, [date(2024, 1, 1), date(2024, 2, 1)])
    assert collect_sorted_amounts(table.read()) == [3, 9]
    assert set(march_files) < set(table.read().inputFiles())
    unused_partitions = [Path(folder).name for folder in table.unused_folders()]
    assert unused_partitions == ["txn_month=2024-01-01", "txn_month=2024-02-01"]


def test_append_is_idempotent_and_allows_new_columns(spark, table):
    old_files = set(table.read().inputFiles())
    df = clustered(
        create_input_df(spark, [txn("2024-03-20", 9)]).withColumn("memo", lit("new"))
    )
    assert [table.append(df, Delivery("feed", 4)) for _ in range(2)] == [True, False]
    stored_rows = sorted(collect_tuples(table.read(), "amount", "memo"))
    assert stored_rows == [(1, None), (2, None), (3, None), (9, "new")]
    assert old_files < set(table.read().inputFiles())


@pytest.mark.parametrize(
    "next_batch", [(5, "another query"), (3, "query"), (6, "query")]
)
def test_stream_batches_must_be_consecutive_and_from_same_query(next_batch):
    last_delivery = Delivery("stream", 4, "query")
    assert not last_delivery.is_new_after(last_delivery) and Delivery(
        "stream", 5, "query"
    ).is_new_after(last_delivery)
    with pytest.raises(DeliveryError):
        Delivery("stream", *next_batch).is_new_after(last_delivery)


def test_compaction_preserves_rows_and_delivery_history(spark, table):
    df = clustered(create_input_df(spark, [txn("2024-03-20", 9)]))
    table.append(df, Delivery("feed"))
    table.compact(clustered)
    assert not table.append(df, Delivery("feed"))
    assert collect_sorted_amounts(table.read()) == [1, 2, 3, 9]
    assert len(table.read().inputFiles()) == 3


def test_append_rejects_column_type_change(spark, table):
    df = create_input_df(spark, [txn("2024-03-20")]).withColumn("amount", lit("ten"))
    with pytest.raises(TypeError, match="amount"):
        table.append(clustered(df), Delivery("feed"))


def test_reading_unpublished_table_raises(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("nothing").read()
    with pytest.raises(FileNotFoundError):
        read_ledger(spark, warehouse.location.path)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2024-02-10", "2024-03-01", [2, 3]),
        ("2024-02-10 00:00:01", None, [3]),
        (None, "2024-02-29", [1, 2]),
        (None, None, [1, 2, 3]),
    ],
)
def test_range_scan_bounds_are_inclusive(table, start, end, expected):
    assert collect_sorted_amounts(scan_transactions(table, start, end)) == expected


def test_date_range_reports_prune_partitions(spark, table, tmp_path):
    for path in tmp_path.rglob("txn_month=2024-01-01/*.parquet"):
        # Corrupt the file so that the query fails if it is read.
        path.write_text("not parquet")
    warehouse_dir = str(tmp_path / "warehouse")
    assert collect_sorted_amounts(scan_transactions(table, start="2024-02-01")) == [
        2,
        3,
    ]
    assert collect_tuples(
        revenue.mrr_by_plan(spark, warehouse_dir, month="2024-02")
    ) == [("Basic", 2)]
    revenue_df = finance.monthly_revenue_in_range(
        spark, warehouse_dir, start="2024-02-01", end=None
    )
    assert collect_tuples(revenue_df) == [("2024-02-01", 2), ("2024-03-01", 3)]


def test_files_are_sorted_by_the_clustering_columns(spark, warehouse, sample_dir):
    stored_df = write_transactions(
        read_ledger(spark, sample_dir), get_fact_table(warehouse)
    )
    for url in stored_df.inputFiles():
        parquet_file = pq.ParquetFile(unquote(urlparse(url).path))
        sort_keys = [
            [(value is not None, (value or "").encode()) for value in row.values()]
            for row in parquet_file.read().select(CLUSTER_COLUMNS).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert parquet_file.schema.column(1).physical_type == "INT64"


def test_catalog_view_reflects_every_table_change(spark, tmp_path):
    root = str(tmp_path / "Sales books")
    table = get_fact_table(Warehouse.in_catalog(spark, root))
    view = "sales_books.fact_transactions"
    write_transactions(create_input_df(spark, []), table)
    assert spark.table(view).count() == 0

    table = get_fact_table(Warehouse(spark, root))
    write_transactions(
        create_input_df(spark, [txn("2024-01-10", 1), txn("2024-02-10", 2)]), table
    )
    df = create_input_df(spark, [txn("2024-02-20", 9)]).withColumn("memo", lit("new"))
    table.replace_partitions(clustered(df), [date(2024, 2, 1)])
    assert sorted(collect_tuples(spark.table(view), "amount", "memo")) == [
        (1, None),
        (9, "new"),
    ]
    comments = {
        column.name: column.description for column in spark.catalog.listColumns(view)
    }
    assert "USD" in comments["amount"]


def test_scratch_files_use_configured_checkpoint_dir(spark, tmp_path):
    with session_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_options(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(tmp_path in Path(urlparse(url).path).parents for url in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope() as scope:
        scoped_df = scratch.materialize(outer_df)
        files = scoped_df.inputFiles()
        retained_df = scope.keep(scoped_df)
    assert not any(Path(urlparse(url).path).exists() for url in files)
    assert outer_df.count() == retained_df.count() == 3


def test_jobs_leave_session_config_unchanged(spark, table):
    original_conf = spark.conf.getAll
    write_transactions(create_input_df(spark, [txn("2024-02-20")]), table)
    assert spark.conf.getAll == original_conf
