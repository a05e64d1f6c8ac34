import json

import pytest

from ledger_metrics.cli import main
from ledger_metrics.plans.registry import discover_jobs
from tests.building import write_csv_files

CSV_HEADER = "transaction_id,timestamp,customer_id,amount,category\n"
VALID_CSV = CSV_HEADER + "".join(
    f"REV_{n},2023-0{n % 3 + 1}-05 09:00:00,A,10,Revenue\n" for n in range(300)
)
# Synthetic test data: the record is missing customer_id.
INVALID_CSV = CSV_HEADER + "REV_1,2023-01-05 09:00:00,,10,Revenue\n"


def test_load_and_report(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "books")
    report_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "load",
                write_csv_files(tmp_path, {"good.csv": VALID_CSV}),
                warehouse_dir,
                "--strict",
            ]
        )
        == 0
    )
    summary = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert summary["outcome"] == "succeeded"
    assert summary["rows_loaded"] == 300 and summary["seconds"] > 0
    assert spark.table("books.fact_transactions").count() == 300

    assert main(["compact", warehouse_dir]) == 0
    assert spark.table("books.fact_transactions").count() == 300
    assert main(["data_quality_report", warehouse_dir, "--as-of", "2023-04-01"]) == 0

    options = [
        "--fill-missing",
        "--by",
        "region",
        "customer_type",
        "--output",
        report_dir,
    ]
    assert main(["gross_margin", warehouse_dir, *options]) == 0
    assert spark.read.parquet(report_dir).columns[:3] == [
        "month",
        "region",
        "customer_type",
    ]

    assert (
        main(
            [
                "monthly_revenue_in_range",
                warehouse_dir,
                "--start",
                "2023-03-01",
                "--end",
                "",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "2023-03-01" in stdout and "2023-02-01" not in stdout


def test_failure_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert main(["load", str(tmp_path / "nowhere"), str(tmp_path / "books")]) == 1
    assert "load failed in" in caplog.text


@pytest.mark.parametrize("command", [("load",), ("load_transactions", "--target")])
def test_exit_code_distinguishes_partial_from_failed_load(spark, tmp_path, command):
    def run_load(dir_name: str, files: dict[str, str]) -> int:
        source = write_csv_files(tmp_path, files, dir_name)
        return main([command[0], source, *command[1:], str(tmp_path / "books")])

    assert run_load("partly bad", {"good.csv": VALID_CSV, "bad.csv": INVALID_CSV}) == 3
    assert run_load("all bad", {"header.csv": CSV_HEADER, "bad.csv": INVALID_CSV}) == 1
    assert spark.table("books.fact_transactions").count() == 300


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
