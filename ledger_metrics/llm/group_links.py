"""Verify links within groups of near-duplicate candidates, using blocks of bounded size.

A small group fits in one block. A large group is pruned in steps that each take linear time:

1. Join every block with the group's most central node. Nodes connected to it form the core and
   need not be compared with each other. The remaining nodes form the fringe.
2. Prune nodes that have too many unique shingles to reach the similarity threshold.
3. Apply the triangle inequality for Jaccard distance. Core and fringe nodes can be linked only at
   the border, where their distances from the center differ by at most the distance threshold.
4. If the fringe is still large, for example because it holds a second cluster, repeat these steps
   on it with a new center.

Any unresolved nodes are compared block by block, so no link is missed.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from ledger_metrics.llm.minhash import MinHashScheme, jaccard_distances
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.skew import look_up, estimate_hot_keys
from ledger_metrics.session import shuffle_partitions

# The block size is the number of nodes per task, clamped to these limits.
MIN_BLOCK_NODES = 64
MAX_BLOCK_NODES = 2048

# Longer texts count as multiple nodes, which bounds a block's byte size as well as its pair count.
_SHINGLES_PER_NODE = 512
# Up to this many blocks, pairwise comparison is cheaper than another round.
_FEW_BLOCKS = 8
# Run another round only if at most this fraction of a group remains, keeping the total work linear.
_SHRINKAGE = 0.9
_ROUNDING_TOLERANCE = 1e-9
_MEMBER_KEYS = ["group", "node"]

# Joins rows to a table with one row per group.
_GroupJoin = Callable[[DataFrame, DataFrame], DataFrame]


def find_links_within_groups(
    members: DataFrame, scheme: MinHashScheme, block_nodes: int | None = None
) -> DataFrame:
    """Return `node`-`neighbor` edges with the same connected components as all in-group links.

    `members` is a materialized table of `group`, `node`, `centrality`, `signature`, `shingles` and
    `n_shingles`. `block_nodes` overrides the block size and does not affect the result.
    """
    block_nodes = block_nodes or _choose_block_size(members)
    edges = []
    while members is not None:
        round_edges, members = _run_linking_round(members, scheme, block_nodes)
        edges.append(round_edges.select("node", "neighbor"))
    return reduce(DataFrame.unionByName, edges)


def _run_linking_round(
    members: DataFrame, scheme: MinHashScheme, block_nodes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges found using one center per group, and the next round's members or None."""
    join_on_group = partial(
        look_up, key="group", hot=estimate_hot_keys(members, "group")
    )
    groups = materialize(
        members.groupBy("group").agg(
            _count_required_blocks(lit(True), block_nodes).alias("blocks"),
            max_by("node", "centrality").alias("center"),
        )
    )
    center_edges = materialize(
        _join_tiles(_build_center_tiles(join_on_group(members, groups)), scheme)
    )
    large_groups = groups.filter("blocks > 1")
    if large_groups.isEmpty():
        return center_edges, None

    unresolved = _find_unresolved_members(
        join_on_group(members, large_groups), center_edges, join_on_group, scheme
    )
    zones = materialize(_plan_zones(unresolved, block_nodes))
    features = members.select(*_MEMBER_KEYS, "signature", "shingles")
    tiles = _build_fringe_tiles(join_on_group(unresolved, zones), features)
    edges = center_edges.unionByName(materialize(_join_tiles(tiles, scheme)))
    next_groups = zones.filter("again").select("group")
    if next_groups.isEmpty():
        return edges, None
    fringe = unresolved.filter("not in_core").select(
        *_MEMBER_KEYS, "n_shingles", "centrality"
    )
    return edges, materialize(
        join_on_group(fringe, next_groups).join(features, _MEMBER_KEYS)
    )


def _build_center_tiles(members: DataFrame) -> DataFrame:
    """Build one `tile` per block, replicating the group's center to each."""
    is_center = col("node") == col("center")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_blocks = when(is_center, all_blocks).otherwise(
        array(_hash_block_id("blocks"))
    )
    return (
        members.withColumn("tile", explode(assigned_blocks))
        .withColumns(
            {"in_core": is_center, "is_origin": is_center & (col("blocks") > 1)}
        )
        .withColumns({"left": lit(True), "right": lit(True)})
    )


def _find_unresolved_members(
    members: DataFrame,
    center_edges: DataFrame,
    join_on_group: _GroupJoin,
    scheme: MinHashScheme,
) -> DataFrame:
    """Return the members that may have more links, with `in_core` and `at_border` flags.

    `centrality` is updated to the size of the member's connected component within its block.
    """
    in_core = col("in_core")
    distance = col("distance")
    node_stats = center_edges.groupBy(*_MEMBER_KEYS).agg(
        bool_or(in_core).alias("in_core"),
        F.min(distance).alias("distance"),
        F.max("class_size").alias("centrality"),
    )
    candidates = materialize(
        _compute_max_partner_sizes(members, scheme).join(node_stats, _MEMBER_KEYS)
    )
    group_bounds = candidates.groupBy("group").agg(
        F.min("n_shingles").alias("smallest"),
        F.max(when(in_core, distance)).alias("core_end"),
        F.min(when(~in_core, distance)).alias("fringe_start"),
    )
    gap = when(in_core, col("fringe_start") - distance).otherwise(
        distance - col("core_end")
    )
    is_within_threshold = gap <= 1 - scheme.min_percent / 100 + _ROUNDING_TOLERANCE
    return (
        join_on_group(candidates, materialize(group_bounds))
        .filter("reach >= smallest")
        .withColumn("at_border", is_within_threshold.eqNullSafe(True))
    )


def _compute_max_partner_sizes(members: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Compute the largest set size each member can match (`reach`), dropping unmatchable members.

    Sets of a and b shingles are linked only if they share at least t * (a + b) / (1 + t), where t
    is the threshold. Shingles unique to one member of a group cannot contribute to that overlap.
    """
    size = col("n_shingles")
    percent = scheme.min_percent
    unique_shingle_counts = (
        members.select(*_MEMBER_KEYS, explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(count("*").alias("holders"), F.max("node").alias("node"))
        .filter("holders = 1")
        .groupBy(*_MEMBER_KEYS)
        .count()
    )
    max_partner_size = (
        floor((size - zeroifnull("count")) * (100 + percent) / percent) - size
    )
    return (
        members.join(unique_shingle_counts, _MEMBER_KEYS, "left")
        .select(*_MEMBER_KEYS, size, "blocks", max_partner_size.alias("reach"))
        .filter(100 * col("reach") >= percent * size)
    )


def _plan_zones(unresolved: DataFrame, block_nodes: int) -> DataFrame:
    """Count blocks per zone for each group with a fringe; set `again` if it needs another round.

    The fringe is split into zones `far` from and `near` the core. `core` counts only border nodes.
    """
    in_core = col("in_core")
    at_border = col("at_border")
    n_fringe = col("far") + col("near")
    return (
        unresolved.groupBy("group", "blocks")
        .agg(
            _count_required_blocks(~in_core & ~at_border, block_nodes).alias("far"),
            _count_required_blocks(~in_core & at_border, block_nodes).alias("near"),
            _count_required_blocks(in_core & at_border, block_nodes).alias("core"),
        )
        .filter(n_fringe > 0)
        .withColumn(
            "again", (n_fringe > _FEW_BLOCKS) & (n_fringe <= _SHRINKAGE * col("blocks"))
        )
        .drop("blocks")
    )


def _build_fringe_tiles(unresolved: DataFrame, features: DataFrame) -> DataFrame:
    """Build one `tile` for each pair of blocks to compare in this round.

    Blocks are numbered in zone order: far, near, core. Near blocks are compared with core blocks.
    Fringe blocks are compared with each other unless that is deferred to the next round.
    """
    in_core = col("in_core")
    at_border = col("at_border")
    near_start = col("far")
    core_start = col("far") + col("near")
    start = when(in_core, near_start).when(col("again"), core_start).otherwise(0)
    end = when(~in_core & at_border, core_start + col("core")).otherwise(core_start)
    block_id = (
        when(in_core, core_start + _hash_block_id("core"))
        .when(at_border, near_start + _hash_block_id("near"))
        .otherwise(_hash_block_id("far"))
    )
    return (
        unresolved.filter((at_border | ~in_core) & (start < end))
        .select(
            *_MEMBER_KEYS,
            "in_core",
            block_id.alias("own"),
            start.alias("first"),
            end.alias("end")
        )
        .join(features, _MEMBER_KEYS)
        .withColumn("other", explode(sequence("first", col("end") - 1)))
        .withColumns(
            {
                "tile": array(least("own", "other"), greatest("own", "other")),
                "left": col("own") <= col("other"),
                "right": col("own") >= col("other"),
                "is_origin": lit(False),
            }
        )
    )


def _join_tiles(tiles: DataFrame, scheme: MinHashScheme) -> DataFrame:
    flag_cols = ["in_core", "is_origin", "left", "right"]
    return (
        tiles.select("group", "tile", "node", "signature", "shingles", *flag_cols)
        .repartition(shuffle_partitions(tiles.sparkSession), "group", "tile")
        .groupBy("group", "tile")
        .applyInArrow(
            lambda tile: _find_tile_components(scheme, tile),
            "group long, node long, neighbor long, class_size long, in_core boolean, "
            "distance double",
        )
    )


def _find_tile_components(scheme: MinHashScheme, tile: pa.Table) -> pa.Table:
    """Map each node in a tile (one or two blocks) to the lowest node in its connected component.

    If the tile has an origin node, also compute each node's Jaccard `distance` from it.
    """
    tile = tile.sort_by("node")
    nodes, in_core, is_origin, left, right = (
        tile[name].to_numpy()
        for name in ("node", "in_core", "is_origin", "left", "right")
    )
    labels = np.where(in_core, -1, np.arange(len(tile)))
    symbols = scheme.symbols(tile["signature"])
    shingles = tile["shingles"].combine_chunks()
    labels = scheme.link(symbols, shingles, left, right, labels)
    _, first_indices, component_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    nulls = pa.nulls(len(tile), pa.float64())
    return pa.table(
        {
            "group": tile["group"],
            "node": nodes,
            "neighbor": nodes[first_indices[component_ids]],
            "class_size": np.bincount(component_ids)[component_ids],
            "in_core": np.isin(labels, labels[in_core][:1]),
            "distance": (
                jaccard_distances(shingles, is_origin.argmax())
                if is_origin.any()
                else nulls
            ),
        }
    )


def _choose_block_size(members: DataFrame) -> int:
    total_weight = members.agg(F.sum(_node_weight())).first()[0] or 0
    weight_per_partition = total_weight // shuffle_partitions(members.sparkSession)
    return min(max(weight_per_partition, MIN_BLOCK_NODES), MAX_BLOCK_NODES)


def _node_weight() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_NODE)


def _count_required_blocks(condition: Column, block_nodes: int) -> Column:
    return ceil(F.sum(_node_weight() * condition.cast("int")) / block_nodes).cast("int")


def _hash_block_id(blocks: str) -> Column:
    return pmod(xxhash64("node"), col(blocks)).cast("int")
