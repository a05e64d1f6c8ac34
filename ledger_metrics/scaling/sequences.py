"""Skew-tolerant window functions over the preceding or following rows of each key.

`Window.partitionBy(customer)` sorts all of a customer's rows in one task, so a reseller with a
third of the ledger dominates the runtime. `KeyedSequences` computes the same results in four steps:

1. Use a bounded sample to find hot keys and their slice boundaries. Boundaries are positions in
   the sort order, so they also split rows that share a timestamp or are exact duplicates.
2. Evaluate the window within each slice, using a single shuffle.
3. Compute one summary per slice of a hot key and carry it over to the subsequent slices.
4. Broadcast the summaries and merge them into the rows whose result depends on another slice.

If there are no hot keys, only a regular window is evaluated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    get,
    greatest,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.skew import SAMPLES_PER_SLICE, sample_for_skew


@dataclass(frozen=True)
class WindowScan:
    """A window aggregate over the rows preceding or following the current row.

    `aggregate` reduces the values in a window frame. `merge` combines any number of partial
    aggregates, nearest first, into the final result.

    See `previous_non_null`, `next_non_null` and `count_before`.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[..., Column]
    descending: bool = False

    def window(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))

    def over(self, value: Column, window: WindowSpec) -> Column:
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def previous_non_null(value: Column) -> WindowScan:
    """Return a scan for the nearest non-null value in the preceding rows."""
    return WindowScan(value, _last_non_null, coalesce)


def next_non_null(value: Column) -> WindowScan:
    """Return a scan for the nearest non-null value in the following rows."""
    return WindowScan(value, _last_non_null, coalesce, descending=True)


def running_sum(value: Column, descending: bool = False) -> WindowScan:
    """Return a scan for the sum of preceding rows (following if `descending`), or 0 if none."""
    return WindowScan(
        value, F.sum, lambda *sums: reduce(add, map(zeroifnull, sums)), descending
    )


def running_max(value: Column, descending: bool = False) -> WindowScan:
    """Return a scan for the maximum of preceding rows (following if `descending`)."""
    return WindowScan(
        value, F.max, lambda *maxima: reduce(greatest, maxima), descending
    )


def count_before(condition: Column) -> WindowScan:
    """Return a scan that counts the preceding rows matching `condition`."""
    return running_sum(condition.cast("long"))


class KeyedSequences:
    """Evaluates window scans over each key's ordered rows. The constructor samples `rows`."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]):
        self.keys = keys
        self.order = order_cols
        self._cuts, self.most_cuts = self._find_cuts(rows)

    def scan(
        self, rows: DataFrame, keep: Column | None = None, **scans: WindowScan
    ) -> DataFrame:
        """Add a column for each scan and return the rows matching the `keep` predicate.

        `rows` may be derived from the sampled DataFrame, since slice boundaries affect only load
        balancing, never the result. `keep` may reference columns from `previous_non_null` and
        `next_non_null`. It is first applied within each slice, so it may only place upper bounds
        on counts and maxima. The order of ties is nondeterministic.
        """
        keep = lit(True) if keep is None else keep
        if not self.most_cuts:
            return self._scan_whole(rows, scans).filter(keep)
        partial_df = materialize(self._scan_slices(rows, keep, scans))
        merged_cols = {
            n: s.merge(col(n), col(f"_carried_{n}")) for n, s in scans.items()
        }
        return (
            partial_df.join(
                broadcast(_compute_slice_carryover(partial_df, scans)),
                ["_sequence", "_slice"],
                "left",
            )
            .withColumns(merged_cols)
            .filter(keep)
            .select(*rows.columns, *scans)
        )

    def _scan_whole(self, rows: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        rows, partition_cols = _prepend_key_hash(rows, self.keys)
        scan_cols = {
            name: scan.merge(
                scan.over(scan.value, scan.window(partition_cols, self.order))
            )
            for name, scan in scans.items()
        }
        return rows.withColumns(scan_cols).drop("_hash")

    def _place(self) -> dict[str, Column]:
        """Return the key and sort position columns. The source partition ID breaks ties."""
        position = struct(*self.order, spark_partition_id().alias("_source"))
        return {"_key": struct(*self.keys), "_position": position}

    def _find_cuts(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the sorted slice boundaries per hot key and the largest boundary count of any key.

        The sample size caps the boundaries at `skew.MAX_SLICES`, so they can be broadcast.
        """
        sample_df = sample_for_skew(rows.withColumns(self._place()))
        positions = sort_array(collect_list("_position"))
        boundaries = F.filter(
            positions, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )
        boundaries_df = (
            sample_df.groupBy("_key")
            .agg(boundaries.alias("_cuts"))
            .filter(size("_cuts") > 0)
            .withColumn("_sequence", monotonically_increasing_id())
        )
        arrow_table = boundaries_df.toArrow()
        max_boundaries = max(map(len, arrow_table["_cuts"]), default=0)
        return (
            rows.sparkSession.createDataFrame(arrow_table, boundaries_df.schema),
            max_boundaries,
        )

    def _slice(self, rows: DataFrame) -> DataFrame:
        """Add `_sequence` (hot keys only) and the `_slice` index by binary search of boundaries."""
        sliced_df = rows.withColumns({**self._place(), "_slice": lit(0)})
        sliced_df = sliced_df.join(broadcast(self._cuts), "_key", "left")
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = col("_slice") + (1 << bit)
            reached_boundary = get("_cuts", candidate - 1) <= col("_position")
            sliced_df = sliced_df.withColumn(
                "_slice", when(reached_boundary, candidate).otherwise(col("_slice"))
            )
        return sliced_df.drop("_key", "_position", "_cuts")

    def _scan_slices(
        self, rows: DataFrame, keep: Column, scans: dict[str, WindowScan]
    ) -> DataFrame:
        """Scan each slice, retaining matching rows, unresolved rows and each scan's last row."""
        sliced_df, partition_cols = _prepend_key_hash(
            self._slice(rows), [*self.keys, "_slice"]
        )
        is_hot = col("_sequence").isNotNull()
        window_cols, summary_cols = {}, {}
        for name, scan in scans.items():
            window = scan.window(partition_cols, self.order)
            slice_end_col = f"_closes_{name}"
            window_cols[name] = scan.over(scan.value, window)
            window_cols[slice_end_col] = is_hot & lead("_slice").over(window).isNull()
            summary_cols[f"_summary_{name}"] = when(
                col(slice_end_col), scan.merge(scan.value, col(name))
            )
            keep = keep | col(slice_end_col) | (is_hot & col(name).isNull())
        return (
            sliced_df.withColumns(window_cols)
            .filter(keep)
            .withColumns(summary_cols)
            .drop("_hash")
        )


def _prepend_key_hash(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Prepend a hash to the window keys, as it sorts faster than IDs with a common prefix."""
    return rows.withColumn("_hash", xxhash64(*keys)), ["_hash", *keys]


def _compute_slice_carryover(
    partial_df: DataFrame, scans: dict[str, WindowScan]
) -> DataFrame:
    """Compute the aggregates carried into each hot-key slice (at most two rows per boundary)."""
    summaries_df = (
        partial_df.filter(col("_sequence").isNotNull())
        .groupBy("_sequence", "_slice")
        .agg(
            *(first(f"_summary_{name}", ignorenulls=True).alias(name) for name in scans)
        )
    )
    carryover_cols = [
        scan.over(col(name), scan.window(["_sequence"], ["_slice"])).alias(
            f"_carried_{name}"
        )
        for name, scan in scans.items()
    ]
    return summaries_df.select("_sequence", "_slice", *carryover_cols)
