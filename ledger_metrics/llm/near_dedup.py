"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Collapse documents with the same shingle set into one node, so exact duplicates add no more work.
2. Bucket each node by its probe keys. Any two signatures within the distance threshold share at
   least one bucket.
3. Merge overlapping buckets into candidate groups, since similar texts share many buckets. A node's
   shingles are then fetched for a few groups instead of hundreds of buckets.
4. Self-join each group in blocks of bounded size: filter by Hamming distance, then verify on the
   full shingle sets. Each block emits which of its nodes are connected, not every matching pair.
5. Compute connected components over the block results to get the duplicate clusters.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    first,
    inline,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ledger_metrics.llm.components import connected_components
from ledger_metrics.llm.group_links import find_links_within_groups
from ledger_metrics.llm.minhash import MinHashScheme
from ledger_metrics.llm.rows import (
    find_frequent_values,
    apply_dedup_decisions,
    dedup_sort_key,
    row_key,
)
from ledger_metrics.llm.workers import map_text_batches
from ledger_metrics.scaling.scratch import materialize, scratch_scope
from ledger_metrics.scaling.skew import (
    look_up,
    explode_numbered_copies,
    prefilter_by_key_bitmap,
    estimate_hot_keys,
)
from ledger_metrics.session import shuffle_partitions

_MAX_FREQUENT_KEYS = 2**16
_SAMPLE_ROWS_PER_TASK = 8


def group_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_nodes: int | None = None,
) -> DataFrame:
    """Cluster near duplicates transitively and mark the lowest id in each cluster as kept.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the id that is kept),
    `kept` and `row_key`. `block_nodes` sets the block size and does not affect the result.

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows are kept
    at most once; rows that share only their id are separate documents. A null id is kept only if
    its cluster has no other id. Other columns are ignored, and empty input gives empty output.
    """
    docs = docs.select("doc_id", "text")
    sketch = map_text_batches(
        docs.sparkSession,
        scheme.sketches,
        "n_shingles long, set_digest binary, signature binary",
    )
    with scratch_scope() as scope:
        sketched_df = docs.select(row_key().alias("row_key"), sketch.alias("sketch"))
        sketches = materialize(sketched_df.select("row_key", "sketch.*"))
        nodes = materialize(_deduplicate_shingle_sets(sketches))
        members = materialize(
            _with_shingle_sets(
                _build_candidate_groups(nodes, scheme), nodes, docs, scheme
            )
        )
        labels = connected_components(
            find_links_within_groups(members, scheme, block_nodes)
        )
        return scope.keep(_build_dedup_decisions(sketches, nodes, labels))


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`, with their original columns unchanged."""
    return apply_dedup_decisions(docs, group_near_duplicates(docs, scheme))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return a `node` id and the `first` document for each distinct non-empty shingle set."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles")
        .agg(
            F.min(dedup_sort_key()).alias("first"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_lsh_buckets(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return each `node` in a multi-node bucket, along with that bucket's `pivot` node.

    Buckets with the same pivot are merged, and a node's `centrality` is the sum of their sizes. Hot
    keys are salted and their pivots broadcast, so their rows are never shuffled to a single task.
    """
    probe_keys_udf = arrow_udf(
        lambda signatures: scheme.probe_keys(signatures), "array<bigint>"
    )

    def explode_probe_keys(df: DataFrame) -> DataFrame:
        return df.select(
            "node", explode_outer(probe_keys_udf("signature")).alias("key")
        )

    sample_size = _SAMPLE_ROWS_PER_TASK * shuffle_partitions(nodes.sparkSession)
    hot_keys = find_frequent_values(
        nodes,
        explode_probe_keys,
        "key",
        sample_size,
        most=_MAX_FREQUENT_KEYS,
        aggregates=[F.min("node").alias("known_pivot"), count("*").alias("in_sample")],
    )
    is_hot_key = col("known_pivot").isNotNull()
    estimated_size = col("in_sample") * max(nodes.count() // sample_size, 1)
    bucket_window = Window.partitionBy("key")
    return (
        explode_probe_keys(nodes)
        .join(broadcast(hot_keys), "key", "left")
        .withColumn(
            "key", when(is_hot_key, xxhash64("key", "node")).otherwise(col("key"))
        )
        .select(
            "node",
            coalesce("known_pivot", F.min("node").over(bucket_window)).alias("pivot"),
            coalesce(estimated_size, count("*").over(bucket_window)).alias("size"),
        )
        .filter("size > 1")
        .groupBy("pivot", "node")
        .agg(F.sum("size").alias("centrality"))
    )


def _build_candidate_groups(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return (`group`, `node`) rows such that every bucket is fully contained in one group.

    Each pivot's buckets are assigned to the largest pivot (by member count) of any of their members.
    This runs only once, so loosely related texts cannot chain into one giant group.
    """
    buckets = materialize(_build_lsh_buckets(nodes, scheme))
    join_on_pivot = partial(
        look_up, buckets, key="pivot", hot=estimate_hot_keys(buckets, "pivot")
    )
    # A node has at most one row per probe key, which bounds the window partition size.
    largest_pivot = F.max(struct("count", "pivot")).over(Window.partitionBy("node"))
    pivot_groups = (
        join_on_pivot(buckets.groupBy("pivot").count())
        .withColumn("home", largest_pivot)
        .groupBy("pivot")
        .agg(F.max("home")["pivot"].alias("group"))
    )
    # Repartition by node so this aggregation and the downstream steps share one shuffle.
    grouped = join_on_pivot(pivot_groups).repartition("node").groupBy("group", "node")
    return grouped.agg(F.sum("centrality").alias("centrality"))


def _with_shingle_sets(
    groups: DataFrame, nodes: DataFrame, docs: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Add each member's `signature` and `shingles`, recomputing the shingles from its text."""
    memberships = collect_list(struct("group", "centrality")).alias("memberships")
    candidate_nodes = materialize(
        groups.groupBy("node")
        .agg(memberships)
        .join(nodes, "node")
        .select("first.row_key", "node", "n_shingles", "signature", "memberships")
    )
    shingles = map_text_batches(docs.sparkSession, scheme.shingle_sets, "array<bigint>")
    return (
        prefilter_by_key_bitmap(
            docs.select(row_key().alias("row_key"), "text"), candidate_nodes, "row_key"
        )
        .dropDuplicates(["row_key"])
        .join(candidate_nodes, "row_key")
        .withColumn("shingles", shingles)
        .select("node", "n_shingles", "signature", "shingles", inline("memberships"))
    )


def _build_dedup_decisions(
    sketches: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Propagate each cluster's canonical document to its nodes, then to all their documents."""
    labelled_nodes = materialize(
        nodes.select("node", "set_digest", "first").join(labels, "node")
    )
    clusters = labelled_nodes.groupBy("label").agg(F.min("first").alias("class_first"))
    cluster_by_digest = look_up(labelled_nodes, clusters, "label").select(
        "set_digest", "class_first"
    )
    canonical_keys = nodes.join(cluster_by_digest, "set_digest", "left").select(
        "set_digest", coalesce("class_first", "first")["row_key"].alias("keeper")
    )
    row_counts = sketches.groupBy("row_key", "set_digest", "n_shingles").count()
    decisions = look_up(
        row_counts,
        canonical_keys,
        "set_digest",
        "left",
        estimate_hot_keys(sketches, "set_digest"),
    )
    canonical_key = coalesce("keeper", "row_key")
    return explode_numbered_copies(decisions, "count").select(
        col("row_key.doc_id").alias("doc_id"),
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        ((col("row_key") == canonical_key) & (col("copy") == 0)).alias("kept"),
        "row_key",
    )
