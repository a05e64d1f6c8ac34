import csv
import io
import logging
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from ledger_metrics.errors import ControlTotalError
from ledger_metrics.operators.conform import conform, validate, with_reporting_columns
from ledger_metrics.plans import loading, quality
from ledger_metrics.scaling.scratch import get_checkpoint_dir
from ledger_metrics.schema import CORE_COLUMNS, DOCUMENTED_PROFILE, EXTENDED_PROFILE
from ledger_metrics.session import session_options
from ledger_metrics.sources.csv_files import read_lines, read_written_csv
from ledger_metrics.sources.fact_table import get_fact_table
from ledger_metrics.sources.inputs import read_ledger
from ledger_metrics.sources.warehouse import Version, Warehouse
from ledger_metrics.warehousing import loading as loader
from ledger_metrics.warehousing import marts
from ledger_metrics.warehousing.loading import JobOutcome
from tests.awkward import DIRTY_LABELS
from tests.building import (
    create_input_df,
    staged_row,
    collect_tuples,
    txn,
    write_csv_files,
    write_tables,
)

CSV_HEADER = "transaction_id,timestamp,customer_id,amount\n"
VALID_CSV = (
    CSV_HEADER + "REV_1,2024-01-05 09:00:00,A,10\nREV_2,2024-02-05T09:00:00Z,B,0.005\n"
)
# Synthetic test data: the second record is missing customer_id.
INVALID_CSV = (
    CSV_HEADER + "REV_3,2024-03-05 09:00:00,C,7\nREV_4,2024-03-05 09:00:00,,7\n"
)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    source = write_csv_files(
        tmp_path, {"a b+c%.csv": "\n".join(lines), "deep/er.csv.gz": "x\ny\n"}
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df, first_lines_df = read_lines(spark, source)
    assert sorted(collect_tuples(first_lines_df, "line_text")) == [("line 1",), ("x",)]
    assert sorted(collect_tuples(lines_df)) == [
        *(("a b+c%.csv", line_no, line) for line_no, line in enumerate(lines, start=1)),
        ("deep/er.csv.gz", 1, "x"),
        ("deep/er.csv.gz", 2, "y"),
    ]


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    source = write_csv_files(
        tmp_path,
        {
            "a.csv": '﻿amount,memo,"region"\n5,"x, y",NA\n\n6\n7,,"",extra\n',
            "b.csv": "Amount,region\r\n1, EU \r\nAmount,region\r\n\r\n",
        },
    )
    columns = ("file_name", "line_no", "amount", "region", "surplus_fields")
    assert sorted(
        collect_tuples(loading.read_transactions_csv(spark, source), *columns)
    ) == [
        ("a.csv", 2, "5", "NA", False),
        ("a.csv", 4, "6", None, False),
        ("a.csv", 5, "7", None, True),
        ("b.csv", 2, None, " EU ", False),
        ("b.csv", 3, None, "region", False),
    ]
    single_file_df = loading.read_transactions_csv(spark, f"{source}/b.csv")
    assert set(collect_tuples(single_file_df, "file_name")) == {("b.csv",)}


def test_multiline_parsing_matches_python_csv_module(spark, tmp_path):
    rng = random.Random(0)
    fields = [
        "",
        "a",
        '5" disk',
        '"b,c"',
        '"d\ne"',
        '"\n""\n"',
        '",\n,"',
        '"""f"""',
        '"\n\n"',
    ]
    lines = [",".join(rng.choices(fields, k=3)) for _ in range(600)]
    long_field = '"' + "line\n" * 10_001 + '"'
    csv_text = "\n".join(
        ["amount,region,category", *lines, f"x,{long_field},y", "last,,"]
    )
    source = write_csv_files(tmp_path, {"a.csv": csv_text})
    parsed_df = loading.read_transactions_csv(spark, source, multiline=True)
    _, *expected = csv.reader(io.StringIO(csv_text))
    rows = collect_tuples(
        parsed_df.orderBy("line_no").fillna(""), "amount", "region", "category"
    )
    assert rows == list(map(tuple, expected))


def test_unterminated_quote_does_not_consume_next_record(spark, tmp_path):
    source = write_csv_files(tmp_path, {"a.csv": 'amount,region\n1,"cut off\n2,EU\n'})
    parsed_df = loading.read_transactions_csv(spark, source, multiline=True)
    assert sorted(collect_tuples(parsed_df, "amount", "region")) == [
        ("1", '"cut off'),
        ("2", "EU"),
    ]


def test_load_cleans_up_scratch_dirs_except_report(spark, tmp_path, warehouse):
    existing_dirs = set(get_checkpoint_dir(spark).names("scratch-*"))
    report = loader.load_csv(
        spark, write_csv_files(tmp_path, {"good.csv": VALID_CSV}), warehouse
    )
    [remaining_dir] = set(get_checkpoint_dir(spark).names("scratch-*")) - existing_dirs
    assert remaining_dir in report.files.inputFiles()[0]


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.load_transactions(spark, str(tmp_path / "nowhere"))


def test_each_file_loads_atomically(spark, tmp_path, warehouse, caplog):
    source = write_csv_files(
        tmp_path,
        {"good.csv": VALID_CSV, "bad.csv": INVALID_CSV, "header.csv": CSV_HEADER},
    )
    with caplog.at_level(logging.WARNING):
        report = loader.load_csv(spark, source, warehouse)
    assert report.outcome is JobOutcome.PARTIAL
    assert (report.rows_read, report.rows_loaded) == (4, 2)
    assert sorted(collect_tuples(report.files, "file_name", "ok", "amount_loaded")) == [
        ("bad.csv", False, 0),
        ("good.csv", True, 10.01),
        ("header.csv", True, 0),
    ]
    assert (
        report.null_counts == {"customer_id": 1}
        and report.absent_columns["region"] == 3
    )
    assert "1 rows have no customer_id" in caplog.text
    fact_df = get_fact_table(warehouse).read()
    assert all(fact_df.schema[column].metadata["comment"] for column in CORE_COLUMNS)


@pytest.mark.parametrize(
    ("files", "options"),
    [
        ({"bad.csv": INVALID_CSV}, {}),
        ({"bad.csv": INVALID_CSV, "header.csv": CSV_HEADER}, {}),
        (
            {"good.csv": VALID_CSV.replace("10", "99"), "bad.csv": INVALID_CSV},
            {"strict": True},
        ),
        (
            {"x/1.csv": VALID_CSV.replace("10", "99"), "x/y/2.csv": INVALID_CSV},
            {"by_folder": True},
        ),
    ],
)
def test_failed_load_preserves_existing_table(
    spark, tmp_path, warehouse, files, options
):
    loader.load_csv(
        spark, write_csv_files(tmp_path, {"good.csv": VALID_CSV}), warehouse
    )
    report = loader.load_csv(
        spark, write_csv_files(tmp_path, files, "second"), warehouse, **options
    )
    assert report.outcome is JobOutcome.FAILED
    assert set(collect_tuples(report.files, "rows_loaded", "amount_loaded")) == {(0, 0)}
    assert sorted(collect_tuples(get_fact_table(warehouse).read(), "amount")) == [
        (0.01,),
        (10,),
    ]


def test_export_writes_sorted_standard_csv_that_round_trips(spark, tmp_path, warehouse):
    labels = [
        *DIRTY_LABELS,
        " padded ",
        'three\n"short"\n\nlines',
        "a\rb",
        "a\r\nb",
        "#1",
    ]
    rows = [
        txn(f"2024-01-{28 - i:02d} 10:00:00.000001", i, subscription_plan=label)
        for i, label in enumerate(labels)
    ]
    target = warehouse.location.path
    for ledger_rows in ([txn("2020-01-01")], rows):
        data_dir = write_tables(
            tmp_path / str(len(ledger_rows)), files=3, ledger=ledger_rows
        )
        with session_options(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            loading.export_and_profile_ledger(spark, data_dir, target=target)

    export_dir = tmp_path / "warehouse" / loading.LEDGER_EXPORT
    original_df = read_ledger(spark, data_dir).select(*CORE_COLUMNS)
    exported_df = read_written_csv(spark, str(export_dir), original_df.schema)
    assert Counter(collect_tuples(exported_df)) == Counter(collect_tuples(original_df))

    files = sorted(export_dir.rglob("*.csv"))
    parsed_files = [
        list(csv.reader(file.open(newline="", encoding="utf-8"))) for file in files
    ]
    assert len(files) > 1 and all(
        tuple(file_rows[0]) == CORE_COLUMNS for file_rows in parsed_files
    )
    plans = [row[5] for file_rows in parsed_files for row in file_rows[1:]]
    assert plans == [label or "" for label in reversed(labels)]

    report = loader.load_csv(spark, str(export_dir), warehouse, multiline=True)
    assert report.outcome is JobOutcome.SUCCEEDED
    reloaded_rows = collect_tuples(get_fact_table(warehouse).read(), *CORE_COLUMNS)
    assert Counter(reloaded_rows) == Counter(
        collect_tuples(original_df.replace("", None))
    )


def test_schema_profile_determines_required_columns(spark):
    raw_df = create_input_df(
        spark,
        [staged_row(1, category=None), staged_row(2, region=None)],
        "ledger_staging",
    )
    assert collect_tuples(validate(raw_df), "reject_reason") == [(None,), (None,)]
    assert collect_tuples(validate(raw_df, DOCUMENTED_PROFILE), "reject_reason") == [
        ("category",),
        (None,),
    ]
    assert (
        conform(raw_df.filter("row_id = 2"), EXTENDED_PROFILE).schema
        == EXTENDED_PROFILE.schema
    )
    with pytest.raises(PySparkException, match="category"):
        conform(raw_df, DOCUMENTED_PROFILE).select("amount").collect()


def test_adding_reporting_columns_is_idempotent(spark, awkward_dir):
    enriched_df = loading.add_reporting_columns(spark, awkward_dir)
    assert collect_tuples(
        with_reporting_columns(enriched_df, "2030-01-01")
    ) == collect_tuples(enriched_df)


def test_null_counts_warn_without_failing(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        quality.critical_null_counts(spark, awkward_dir)
    assert len(caplog.records) == 4


def test_quarantine_preserves_raw_values(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path, ledger_staging=[staged_row(1), staged_row(2, amount="1,299.00")]
    )
    for _ in range(2):
        loading.load_with_quarantine(spark, data_dir, target=warehouse.location.path)
        quarantine_df = warehouse.table(loader.QUARANTINE).read()
        assert collect_tuples(quarantine_df, "amount", "reject_reason") == [
            ("1,299.00", "amount")
        ]
        assert collect_tuples(get_fact_table(warehouse).read(), "row_id") == [(1,)]


def test_control_total_mismatch_prevents_publish(
    spark, warehouse, sample_dir, monkeypatch
):
    original_clustered = loader.clustered
    monkeypatch.setattr(loader, "clustered", lambda df: original_clustered(df.limit(5)))
    with pytest.raises(ControlTotalError):
        loading.load_with_quarantine(spark, sample_dir, target=warehouse.location.path)
    assert not get_fact_table(warehouse).exists()


def test_refresh_can_be_rerun_after_interrupted_publish(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, ledger_staging=[staged_row(1), staged_row(2, customer_id="B")]
    )
    target = str(tmp_path / "warehouse")
    original_publish = Version.publish

    def publish_or_interrupt(version):
        if version.location.path.endswith(marts.COHORT_RETENTION):
            raise InterruptedError
        original_publish(version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "publish", publish_or_interrupt)
        loading.refresh_warehouse(spark, data_dir, target=target)
    loading.refresh_warehouse(spark, data_dir, target=target)
    assert [
        collect_tuples(Warehouse(spark, target).table(name).read())
        for name in marts.MARTS
    ] == [
        [("2024-01-01", 20, 2)],
        [("2024-01-01", 0, 2, 2, 100)],
        [("SMB", "US", 2, 20, 10)],
    ]


def test_no_mart_is_published_if_any_build_fails(spark, warehouse):
    missing_region_df = create_input_df(spark, [txn("2024-01-01")]).drop("region")
    with pytest.raises(PySparkException):
        marts.publish_marts(missing_region_df, warehouse)
    assert not any(warehouse.table(name).exists() for name in marts.MARTS)
