"""Helpers for document keys, deduplication and grouping on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.session import shuffle_partitions

# Minimum number of occurrences in a planning sample for a value to count as frequent.
MIN_SAMPLE_FREQUENCY = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text_col: str = "text") -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def row_key() -> Column:
    """Build a composite key of the id and a text hash, which distinguishes duplicate or null ids.

    The key is never null, so joins on it do not need a null-safe comparison.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def dedup_sort_key() -> Column:
    """Wrap `row_key` in a sort key that ranks duplicates to keep: lowest id first, nulls last."""
    return struct(col("row_key.doc_id").isNull().alias("unnumbered"), "row_key")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is marked `kept` in `decisions`, with all columns.

    Rows with the same id and text are deduplicated, using the other columns as a tiebreaker.
    """
    tiebreaker = to_json(col("document").dropFields("text"))
    return (
        docs.select(row_key().alias("row_key"), struct("*").alias("document"))
        .groupBy("row_key")
        .agg(min_by("document", tiebreaker).alias("document"))
        .join(decisions.filter("kept").select("row_key"), "row_key", "left_semi")
        .select("document.*")
    )


def salt(spark: SparkSession, *cols: Column | str) -> Column:
    """Return a salt that spreads a group across shuffle partitions and is stable on task retry."""
    return pmod(xxhash64(*cols), lit(shuffle_partitions(spark)))


def find_frequent_values(
    df: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    key: str,
    sampled_rows: int,
    most: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return up to `most` frequent values of `key` in `expand(df)`, estimated from a sample.

    These values only determine which rows can skip a shuffle, so missing one affects load
    balancing but never correctness.
    """
    sample = df.sample(fraction=min(1.0, sampled_rows / max(df.count(), 1)), seed=0)
    key_counts = expand(sample).groupBy(key).agg(count("*").alias("seen"), *aggregates)
    frequent = key_counts.filter(col("seen") >= MIN_SAMPLE_FREQUENCY)
    return materialize(frequent.orderBy(desc("seen"), key).limit(most).drop("seen"))
