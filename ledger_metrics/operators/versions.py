"""Transaction deduplication and version history.

The latest version is selected with an aggregate rather than a ranking window, so rows with a
heavily duplicated ID are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from ledger_metrics.functions.predicates import coalesce_false
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.sequences import (
    KeyedSequences,
    count_before,
    next_non_null,
    previous_non_null,
)
from ledger_metrics.scaling.skew import (
    SAMPLES_PER_SLICE,
    count_copies,
    fingerprint,
    hot_keys,
    is_sampled,
    look_up,
    prefilter_by_key_bitmap,
    repeat_rows,
    get_slice_count,
)
from ledger_metrics.schema import CORE_COLUMNS, LEDGER_COLUMNS

LEDGER_VERSION_ORDER = ("updated_at",)
FEED_VERSION_ORDER = ("updated_at", "update_id")


def get_latest_versions(
    df: DataFrame, order_by: Sequence[str] = LEDGER_VERSION_ORDER
) -> DataFrame:
    """Return the latest row per transaction by `order_by`, breaking ties on the other columns.

    Nulls sort lowest, and the result does not depend on input row order.
    """
    other_cols = [
        name for name in df.columns if name not in ("transaction_id", *order_by)
    ]
    return (
        df.groupBy("transaction_id")
        .agg(F.max(struct(*order_by, *other_cols)).alias("latest"))
        .select("transaction_id", "latest.*")
        .select(df.columns)
    )


class DuplicateIds:
    """The duplicate transaction IDs in a table, along with its row count (`total_rows`).

    Detection reads only the ID column, so full rows are shuffled only for duplicate IDs.
    """

    def __init__(self, transactions: DataFrame):
        row_count = col("count")
        # IDs that occur only once are counted together under a null key.
        id_counts = materialize(
            transactions.groupBy("transaction_id")
            .count()
            .groupBy(when(row_count > 1, col("transaction_id")).alias("transaction_id"))
            .agg(F.sum(row_count).alias("count"))
        )
        self.total_rows = id_counts.agg(F.sum(row_count)).first()[0] or 0
        self._transactions = transactions
        self._counts = id_counts.dropna()
        rows_per_slice = self.total_rows // get_slice_count(transactions.sparkSession)
        self._hot = hot_keys(
            self._counts, "transaction_id", "count", at_least=rows_per_slice
        )

    def marked(self) -> DataFrame:
        """Return all rows with an `is_unique` flag that is true if the ID occurs only once."""
        return (
            self._join("left")
            .withColumn("is_unique", col("count").isNull())
            .drop("count")
        )

    def versions(self) -> DataFrame:
        """Return the distinct rows for duplicate IDs, with their occurrence count in `copies`."""
        return count_copies(self._join("left_semi").select(self._transactions.columns))

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Split into the latest row per ID and all other rows, including its exact duplicates."""
        columns = self._transactions.columns
        versions = materialize(self.versions())
        latest_versions = get_latest_versions(versions.drop("copies"))
        duplicates = (
            versions.unionByName(latest_versions.withColumn("copies", lit(-1)))
            .groupBy(columns)
            .agg(F.sum("copies").alias("copies"))
        )
        deduplicated = self._join("left_anti").unionByName(latest_versions)
        return deduplicated.select(columns), repeat_rows(duplicates, "copies")

    def _join(self, how: str) -> DataFrame:
        return look_up(
            self._transactions, self._counts, "transaction_id", how, self._hot
        )


def get_effective_updates(
    target: DataFrame, updates: DataFrame, partition_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest update per transaction, unless a target row is newer by `order_by`.

    These updates are flagged `is_effective`. `old_partitions` lists the partitions containing the
    rows to replace, and is null for a new transaction. `is_applied` is true if the transaction has
    exactly one target row and that row already matches the update.

    The same pass samples the target rows to detect skew. An ID whose sample count (`draws`) makes
    it a hot key is included even if it has no effective update.
    """
    latest_updates = get_latest_versions(updates, FEED_VERSION_ORDER).withColumn(
        "is_update", lit(True)
    )
    flagged_target = target.withColumn("is_drawn", is_sampled(target))
    in_sample = col("is_drawn")
    common_cols = [name for name in updates.columns if name in target.columns]
    # Rows with the same update_id are identical, so read only that column if the target has it.
    content_hash = fingerprint(
        ["update_id"] if "update_id" in common_cols else common_cols
    )["high"]
    target_summary = (
        prefilter_by_key_bitmap(
            flagged_target, updates, "transaction_id", keep=in_sample
        )
        .groupBy("transaction_id")
        .agg(
            F.max(struct(*order_by)).alias("held"),
            collect_set(partition_col).alias("old_partitions"),
            when(count("*") == 1, F.max(content_hash)).alias("only_content"),
            count_if(in_sample).alias("draws"),
        )
    )
    is_applied = col("only_content").eqNullSafe(content_hash).alias("is_applied")
    is_stale = coalesce_false(col("held") > struct(*order_by))
    return (
        latest_updates.join(target_summary, "transaction_id", "full")
        .withColumn("is_effective", coalesce_false(col("is_update")) & ~is_stale)
        .filter(col("is_effective") | (col("draws") >= SAMPLES_PER_SLICE))
        .select(*updates.columns, "old_partitions", is_applied, "is_effective", "draws")
    )


def audit_trail(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each transaction's distinct versions, with version numbers and changed columns.

    Versions are ordered by `updated_at`. On ties, ledger rows come first, ordered by their other
    columns, followed by updates ordered by `update_id`.
    """
    tracked_cols = CORE_COLUMNS[1:]
    all_versions = transactions.select(*LEDGER_COLUMNS).unionByName(
        updates, allowMissingColumns=True
    )
    sequences = KeyedSequences(
        all_versions,
        ["transaction_id"],
        [*FEED_VERSION_ORDER, *tracked_cols, "created_at"],
    )
    history = sequences.scan(
        all_versions.distinct(),
        older=count_before(lit(True)),
        earlier=previous_non_null(struct(*tracked_cols)),
        later=next_non_null(struct("updated_at")),
    )
    changed_cols = (
        when(~col(name).eqNullSafe(col("earlier")[name]), name) for name in tracked_cols
    )
    return history.select(
        "transaction_id",
        (col("older") + 1).alias("version"),
        *LEDGER_COLUMNS[1:],
        "update_id",
        col("later.updated_at").alias("superseded_at"),
        col("later").isNull().alias("is_current"),
        when(col("older") > 0, concat_ws(",", *changed_cols)).alias("changed_columns"),
    )
