"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
ID (the `name` column). Adjacent IDs are then paired and the pairs assigned IDs in the same way,
halving each document until a single root ID remains. Two documents have the same root ID if and
only if their texts are equal: hashes are used for bucketing, never for equality.

The text is shuffled once. Every later level processes only two integers per pair.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ledger_metrics.llm.rows import (
    find_frequent_values,
    apply_dedup_decisions,
    dedup_sort_key,
    row_key,
    salt,
    text_or_empty,
)
from ledger_metrics.scaling.scratch import materialize, scratch_scope
from ledger_metrics.scaling.skew import explode_numbered_copies
from ledger_metrics.session import shuffle_partitions

BLOCK_BYTES = 4096

# Values are sorted within hash buckets. An ID encodes the bucket number and the rank within it.
_NUM_BUCKETS = 2**20
# Text lengths are 32-bit, so no document needs more levels.
_LEVELS = 32
_FREQUENT_BLOCK_BYTES = 8 * 2**20
_SAMPLE_ROWS_PER_TASK = 64


def normalize_text(text: str = "text") -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as an empty string."""
    # Single spaces need no replacement, and skipping them saves most of the work.
    return regexp_replace(
        text_or_empty(text), r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " "
    )


def group_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents by their `normalize_text` result and mark each group's lowest ID as kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `row_key`.

    Null text is treated as empty. Duplicate rows all count toward the group size, but at most one
    is kept. A null ID is kept only if its group has no non-null ID. Other columns are ignored, and
    empty input produces an empty result.
    """
    spark = docs.sparkSession
    text_ids = _compute_text_ids(docs.select("doc_id", "text"), block_bytes)
    text_ids = text_ids.withColumn("salt", salt(spark, "row_key"))

    group_window = Window.partitionBy("identity")
    groups = (
        text_ids.groupBy("identity", "salt")
        .agg(F.min(dedup_sort_key()).alias("first"), F.sum("copies").alias("rows"))
        .select(
            "identity",
            "salt",
            F.min("first").over(group_window)["row_key"].alias("keeper"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return explode_numbered_copies(
        text_ids.join(groups, ["identity", "salt"]), "copies"
    ).select(
        col("row_key.doc_id").alias("doc_id"),
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((col("row_key") == col("keeper")) & (col("copy") == 0)).alias("kept"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents kept by `group_exact_duplicates`, with all columns unchanged."""
    return apply_dedup_decisions(docs, group_exact_duplicates(docs, block_bytes))


def _compute_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct `row_key` with its text ID (`identity`) and row count (`copies`)."""
    with scratch_scope() as scope:
        levels = [materialize(_assign_block_ids(docs, block_bytes))]
        max_width = levels[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_width - 1).bit_length()):
            levels.append(materialize(_assign_pair_ids(levels[-1].filter("width > 1"))))
        roots_by_level = (
            level_df.filter("width = 1").withColumn(
                "identity", col("name") * _LEVELS + level
            )
            for level, level_df in enumerate(levels)
        )
        roots = reduce(DataFrame.unionByName, roots_by_level)
        return scope.keep(
            roots.groupBy("row_key", "identity").agg(F.sum("copies").alias("copies"))
        )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per `block`, with its `position` and the text's `width` in blocks (>= 1)."""
    content = col("content")
    width = greatest(ceil(length(content) / block_bytes), lit(1)).cast("int")
    blocks = transform(
        sequence(lit(0), width - 1),
        lambda position: substring(content, position * block_bytes + 1, block_bytes),
    )
    return docs.select(
        row_key().alias("row_key"), normalize_text().cast("binary").alias("content")
    ).select(
        "row_key",
        width.alias("width"),
        posexplode_outer(blocks).alias("position", "block"),
    )


def _assign_block_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign an integer ID to every block.

    Frequent blocks are ranked separately and get negative IDs via a broadcast join. Their rows are
    then spread across tasks without the block content, so heavy duplication does not skew the sort.
    """
    frequent_blocks = find_frequent_values(
        docs,
        lambda sample: _split_into_blocks(sample, block_bytes),
        "block",
        sampled_rows=_SAMPLE_ROWS_PER_TASK * shuffle_partitions(docs.sparkSession),
        most=max(_FREQUENT_BLOCK_BYTES // max(block_bytes, BLOCK_BYTES), 1),
    )
    sorted_blocks = frequent_blocks.agg(
        sort_array(collect_list("block")).alias("blocks")
    )
    ranks = sorted_blocks.select(posexplode("blocks").alias("frequent_rank", "block"))

    is_rare = col("frequent_rank").isNull()
    salted_bucket = _bucket("row_key", "position", spark_partition_id())
    bucket = when(is_rare, _bucket("block")).otherwise(salted_bucket)
    return (
        _split_into_blocks(docs, block_bytes)
        .join(broadcast(ranks), "block", "left")
        .withColumns({"bucket": bucket, "block": when(is_rare, col("block"))})
        .withColumn(
            "name", coalesce(-1 - col("frequent_rank"), _rank_based_id("block"))
        )
        .select(
            "row_key", "width", "position", "name", lit(1).cast("long").alias("copies")
        )
    )


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    """Build the next level, with one ID per adjacent pair. A trailing ID is paired with null."""
    is_left = col("position") % 2 == 0
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    pairs = (
        names.groupBy("row_key", "width", shiftright("position", 1).alias("parent"))
        .agg(pair.alias("pair"), F.sum(when(is_left, col("copies"))).alias("copies"))
        .withColumn("salt", salt(names.sparkSession, "row_key", "parent"))
    )
    pair_ids = (
        pairs.select("pair", "salt")
        .distinct()
        .withColumn("bucket", _bucket("pair"))
        .select("pair", "salt", _rank_based_id("pair").alias("name"))
    )
    return pairs.join(pair_ids, ["pair", "salt"]).select(
        "row_key",
        shiftright(col("width") + 1, 1).alias("width"),
        col("parent").alias("position"),
        "name",
        "copies",
    )


def _bucket(*cols: Column | str) -> Column:
    return pmod(xxhash64(*cols), lit(_NUM_BUCKETS))


def _rank_based_id(value_col: str) -> Column:
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy(value_col))
    return rank.cast("long") * _NUM_BUCKETS + col("bucket")
