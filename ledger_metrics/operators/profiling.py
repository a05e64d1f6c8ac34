"""Data profiling: null counts, summary statistics and value frequencies."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit
from pyspark.sql.types import StringType

from ledger_metrics.functions.money import total
from ledger_metrics.functions.parsing import is_blank
from ledger_metrics.functions.predicates import coalesce_false, is_revenue
from ledger_metrics.schema import CRITICAL_COLUMNS

# Every report needs these columns. Rows without a customer_id can still be reported.
_MONITORED_COLUMNS = ("transaction_id", "timestamp", "amount")


def is_missing(df: DataFrame, column: str) -> Column:
    """Check whether a value is null or, for string columns, blank."""
    is_string = df.schema[column].dataType == StringType()
    return is_blank(col(column)) if is_string else col(column).isNull()


def critical_null_counts(df: DataFrame) -> DataFrame:
    """Count missing values in the critical columns.

    Returns one row with `row_count`, a `null_<column>` for each critical column present, and
    `null_count`, the number of rows missing at least one of transaction ID, timestamp or amount.
    """
    null_checks = {
        name: is_missing(df, name) for name in CRITICAL_COLUMNS if name in df.columns
    }
    any_missing = reduce(
        or_,
        (null_checks[c] for c in _MONITORED_COLUMNS if c in null_checks),
        lit(False),
    )
    return df.agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(f"null_{name}")
            for name, condition in null_checks.items()
        ),
        count_if(any_missing).alias("null_count"),
    )


def null_row_count(df: DataFrame) -> DataFrame:
    """Return only the `null_count` column of `critical_null_counts`."""
    return critical_null_counts(df).select("null_count")


def profile(transactions: DataFrame) -> DataFrame:
    """Summarize row counts, time range, distinct customers and total amount in one row.

    All non-revenue rows count as expenses.
    """
    return transactions.agg(
        count("*").alias("row_count"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        count_distinct("customer_id").alias("customer_count"),
        count_if(is_revenue()).alias("revenue_rows"),
        count_if(~coalesce_false(is_revenue())).alias("expense_rows"),
        total().alias("total_amount"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-null value per string column, most frequent first."""
    return (
        df.groupBy(*columns)
        .count()
        .unpivot("count", list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("row_count"))
        .orderBy("column_name", desc("row_count"))
    )
