"""Connected components by iterative graph contraction (Boegeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledger_metrics.scaling.scratch import materialize, scratch_scope
from ledger_metrics.scaling.skew import look_up


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component `label` to each `node` in a (`node`, `neighbor`) edge list.

    Each iteration merges every node into the minimum of itself and its neighbors. Iterations
    alternate between ordering by id, which collapses star graphs in one step, and by hash, which
    shrinks any graph by a constant factor on average. Nodes with only self-loops are omitted.
    """
    with scratch_scope() as scope:
        edges = edges.select("node", "neighbor").filter(col("node") != col("neighbor"))
        labels_by_iteration = []
        for iteration in count():
            labels_by_iteration.append(
                materialize(_compute_merge_labels(edges, iteration))
            )
            edges = materialize(_contract_edges(edges, labels_by_iteration[-1]))
            if edges.isEmpty():
                break
        labels = labels_by_iteration.pop()
        while labels_by_iteration:
            labels = materialize(_relabel(labels_by_iteration.pop(), "label", labels))
        return scope.keep(labels.select("node", "label"))


def _compute_merge_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to the representative (`label`) it merges into in this iteration."""

    def sort_key(column: str) -> Column:
        return xxhash64(lit(iteration), column) if iteration % 2 else col(column)

    min_node = when(sort_key("node") < sort_key("neighbor"), col("node")).otherwise(
        col("neighbor")
    )
    return (
        edges.select(
            min_node.alias("first"), explode(array("node", "neighbor")).alias("node")
        )
        .groupBy("node")
        .agg(min_by("first", sort_key("first")).alias("label"))
    )


def _contract_edges(edges: DataFrame, merge_labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    endpoints = ("node", "neighbor")
    return (
        _relabel(_relabel(edges, "neighbor", merge_labels), "node", merge_labels)
        .filter(col("node") != col("neighbor"))
        .select(greatest(*endpoints).alias("node"), least(*endpoints).alias("neighbor"))
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unmatched ids unchanged."""
    labels = labels.select(col("node").alias(column), col("label").alias("new_label"))
    joined_df = look_up(df, labels, column, "left")
    return joined_df.withColumn(column, coalesce("new_label", column)).drop("new_label")
