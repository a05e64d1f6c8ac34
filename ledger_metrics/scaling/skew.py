"""Utilities for handling data skew, where one key accounts for a large share of the rows.

Rows are salted with their source partition ID. Unlike a random salt, it is stable across task
retries, so a retry cannot drop or duplicate rows.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    getbit,
    least,
    lit,
    pmod,
    rand,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledger_metrics.session import (
    estimated_source_rows,
    fits_broadcast,
    shuffle_partitions,
)

COPIES_PER_BLOCK = 10_000
KEY_BITMAP_BITS = 2**26

# A slice is a fraction of the average rows per task. A key is hot if it fills at least one slice.
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

# Oversample to compensate for filters between the source table and the sampled DataFrame.
_OVERSAMPLING = 8


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices that a shuffle's rows are divided into."""
    return min(SLICES_PER_TASK * shuffle_partitions(spark), MAX_SLICES)


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Uniformly sample at most SAMPLES_PER_SLICE rows per slice in one pass, for planning."""
    sample_size = get_slice_count(rows.sparkSession) * SAMPLES_PER_SLICE
    fraction = min(
        1.0, _OVERSAMPLING * sample_size / max(estimated_source_rows(rows), 1)
    )
    sample_df = rows.withColumn("_draw", rand(seed=0)).filter(col("_draw") < fraction)
    return sample_df.orderBy("_draw").limit(sample_size).drop("_draw")


def is_sampled(table: DataFrame) -> Column:
    """Return a predicate that samples rows for `estimate_hot_keys` during an existing pass.

    The row count is underestimated, so each slice is expected to get at least SAMPLES_PER_SLICE
    samples.
    """
    sample_size = get_slice_count(table.sparkSession) * SAMPLES_PER_SLICE
    return rand(seed=0) * estimated_source_rows(table) < sample_size


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence[int] | str | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per join key.

    `how` is an inner join or any type of left join. A table within the broadcast threshold is
    broadcast to avoid a shuffle. Otherwise each hot key is salted: its rows are distributed across
    tasks and its lookup rows are replicated for each salt. Adaptive query execution (AQE) is not
    sufficient, as it relies on compressed size and misses skew from many identical rows.

    Hot keys are estimated by sampling unless `hot` is either the hashes from `hot_keys` or the
    name of a column in `table` that holds each key's row count.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    if hot is None:
        hot = estimate_hot_keys(rows, key)
    elif isinstance(hot, str):
        rows_per_slice = table.select(
            F.sum(hot) / get_slice_count(rows.sparkSession)
        ).scalar()
        hot = hot_keys(table, key, hot, at_least=rows_per_slice)
    if not hot:
        return rows.join(table, key, how)
    is_hot = xxhash64(key).isin(hot)
    num_salts = when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
    salt_col = f"_salt_{uuid.uuid4().hex}"
    salted_df = rows.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_df = table.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def estimate_hot_keys(
    rows: DataFrame, key: str, sample_counts_df: DataFrame | None = None
) -> list[int]:
    """Estimate hot keys from a sample and return their hashes, like `hot_keys`.

    `rows` is not read if `sample_counts_df` provides each key's `count` of rows matching
    `is_sampled`.
    """
    if sample_counts_df is None:
        sample_counts_df = sample_for_skew(rows.select(key)).groupBy(key).count()
    return hot_keys(sample_counts_df, key, "count", at_least=SAMPLES_PER_SLICE)


def hot_keys(
    counts_df: DataFrame, key: str, count_col: str, at_least: int | Column
) -> list[int]:
    """Return hashes of the most frequent keys with `at_least` rows, capped at the slice count."""
    hot_keys_df = counts_df.filter(col(count_col) >= at_least).orderBy(
        desc(count_col), key
    )
    hashes_df = hot_keys_df.limit(get_slice_count(counts_df.sparkSession)).select(
        xxhash64(key)
    )
    return [row[0] for row in hashes_df.collect()]


def prefilter_by_key_bitmap(
    rows: DataFrame, table: DataFrame, key: str, keep: Column | None = None
) -> DataFrame:
    """Filter out most rows whose key is missing from `table`, without shuffling `rows`.

    Keys are hashed into a fixed-size bitmap to bound the broadcast size. There are no false
    negatives, but the false positive rate grows with the number of keys. Rows matching `keep` are
    always retained.
    """
    bit_position = pmod(xxhash64(key), lit(KEY_BITMAP_BITS))
    word_index = shiftright(bit_position, 6)
    bit_offset = bit_position.bitwiseAND(63).cast("int")
    bitmap_df = table.groupBy(word_index.alias("_word")).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_offset)).alias(
            "_bits"
        )
    )
    word_matches = word_index == col("_word")
    is_bit_set = getbit("_bits", bit_offset) == 1
    if keep is None:
        return rows.join(broadcast(bitmap_df), word_matches & is_bit_set, "left_semi")
    joined_df = rows.join(broadcast(bitmap_df), word_matches, "left")
    return joined_df.filter(is_bit_set | keep).drop(*bitmap_df.columns)


def explode_numbered_copies(
    rows: DataFrame, count_col: str, block_size: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a zero-based `copy` index.

    Each count is first split into blocks that are repartitioned across the cluster, so a very
    large count neither builds a huge array nor runs in a single task.
    """
    last_index = col(count_col).cast("long") - 1
    block_starts = sequence(
        lit(0).cast("long"), last_index, lit(block_size).cast("long")
    )
    copy_indexes = sequence(
        "_start", least(col("_start") + (block_size - 1), last_index)
    )
    return (
        rows.filter(col(count_col) > 0)
        .withColumn("_start", explode(block_starts))
        .repartition(shuffle_partitions(rows.sparkSession))
        .withColumn("copy", explode(copy_indexes))
        .drop(count_col, "_start")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat rows like `explode_numbered_copies`, but without the `copy` index."""
    return explode_numbered_copies(rows, count_col).drop("copy")


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `copies`."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit row hash that can be shuffled instead of the full row."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    values = [*map(col, columns), *(col(name).isNull() for name in columns)]
    return struct(
        *(xxhash64(lit(half), *values).alias(half) for half in ("high", "low"))
    )


def content_digest(rows: DataFrame) -> str:
    """Return a short, order-independent checksum of a DataFrame's rows."""
    row_hash = fingerprint(rows.columns)["high"].cast("decimal(38, 0)")
    row_count, hash_sum = rows.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def in_time_order(transactions: DataFrame) -> DataFrame:
    """Sort by timestamp, breaking ties by source partition so a hot timestamp spans tasks."""
    return transactions.orderBy("timestamp", spark_partition_id())
