"""Helpers for building small test inputs and collecting results."""

import gzip
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledger_metrics.functions.periods import as_utc
from ledger_metrics.sources.inputs import INPUT_SCHEMAS


def txn(
    at: str, amount: str | int | Decimal = 10, customer: str = "A", **fields
) -> dict:
    """Build a completed subscription charge, with `fields` overriding the defaults."""
    row = {
        "transaction_id": "REV_000000000001",
        "timestamp": at,
        "customer_id": customer,
        "amount": Decimal(amount),
        "transaction_type": "Subscription",
        "subscription_plan": "Basic",
        "category": "Revenue",
        "region": "US",
        "payment_status": "Completed",
        "customer_type": "SMB",
        "created_at": None,
        "updated_at": None,
        **fields,
    }
    timestamp_columns = ("timestamp", "created_at", "updated_at")
    return row | {name: as_utc(row[name]) for name in timestamp_columns if row[name]}


def refund(at: str, amount: int, customer: str = "A", **fields) -> dict:
    return txn(at, -amount, customer, transaction_type="Refund", **fields)


def expense(at: str, amount: int, category: str, **fields) -> dict:
    return txn(at, -amount, transaction_type="Downgrade", category=category, **fields)


def staged_row(row_id: int, received: str = "2024-02-01", **fields) -> dict:
    """Build a valid staging row, with `fields` overriding the defaults."""
    raw_fields = {"timestamp": "2024-01-05 09:00:00", "amount": "10.00"}
    ingestion_metadata = {"row_id": row_id, "received_at": as_utc(received)}
    return txn("2024-01-05") | raw_fields | ingestion_metadata | fields


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def create_input_df(
    spark: SparkSession, rows: list[dict], name: str = "ledger"
) -> DataFrame:
    """Create a DataFrame from `rows` using the named input table's schema."""
    return spark.createDataFrame(arrow_table(name, rows), INPUT_SCHEMAS[name])


def append_parquet_file(data_dir: Path, name: str, rows: list[dict]) -> Path:
    """Append a Parquet part file to an input table and return its path."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(name, rows), path)
    return path


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each input table round-robin across `files` part files and return the directory."""
    for name, rows in tables.items():
        for index in range(files):
            append_parquet_file(data_dir, name, rows[index::files])
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows in order as dicts, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, with dates as ISO strings and decimals as floats for concise assertions."""

    def to_primitive(value):
        if isinstance(value, datetime):
            return as_utc(value).replace(tzinfo=None).isoformat(" ")
        if isinstance(value, Decimal):
            return float(value)
        return value.isoformat() if hasattr(value, "isoformat") else value

    return [
        tuple(to_primitive(row[c]) for c in columns or df.columns)
        for row in records(df)
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return the output of `collect_tuples` as a multiset for order-insensitive comparison."""
    return Counter(collect_tuples(df, *columns))


def write_csv_files(
    tmp_path: Path, files: dict[str, str], dir_name: str = "exports"
) -> str:
    """Write CSV files from a mapping of relative path to content and return their directory."""
    for relative_path, text in files.items():
        path = tmp_path / dir_name / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
        )
    return str(tmp_path / dir_name)
