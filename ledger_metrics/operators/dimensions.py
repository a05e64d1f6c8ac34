"""Split the flat ledger into a fact table and customer, plan and region dimensions.

A surrogate key is the hash of a natural key with its low byte cleared, plus the key's rank among
natural keys that collide on that hash. Keys are therefore unique and deterministic, and the fact
table can compute them without a shuffle: only the rare keys with a rank above 0 need a lookup.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from ledger_metrics.operators.plan_changes import plan_tier
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.skew import look_up
from ledger_metrics.schema import REGIONS, SEGMENT_COLUMNS

RANK_BITS = 8


def _hash_natural_key(natural_key: str, rank_bits: int) -> Column:
    return xxhash64(natural_key).bitwiseAND(lit(-1 << rank_bits))


def with_surrogate_key(
    dimension: DataFrame, natural_key: str, key: str, rank_bits: int = RANK_BITS
) -> DataFrame:
    """Prepend a surrogate key column to a table that has one row per natural key."""
    key_hash = _hash_natural_key(natural_key, rank_bits)
    collision_rank = (
        row_number().over(Window.partitionBy(key_hash).orderBy(natural_key)) - 1
    )
    return dimension.select((key_hash + collision_rank).alias(key), "*")


def replace_with_surrogate_key(
    facts: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    key: str,
    rank_bits: int = RANK_BITS,
) -> DataFrame:
    """Replace the fact table's natural key with the dimension's surrogate key."""
    key_hash = _hash_natural_key(natural_key, rank_bits)
    join_key = struct(natural_key).alias("_natural")
    collisions = dimension.filter(col(key) != key_hash).select(join_key, key)
    if collisions.isEmpty():
        return facts.withColumn(key, key_hash).drop(natural_key)
    return (
        facts.select("*", join_key)
        .transform(look_up, materialize(collisions), "_natural", "left")
        .withColumn(key, coalesce(key, key_hash))
        .drop("_natural", natural_key)
    )


def aggregate_dimension_members(transactions: DataFrame) -> DataFrame:
    """Aggregate activity by customer and segment columns, as input to all three dimensions."""
    return transactions.groupBy("customer_id", *SEGMENT_COLUMNS).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        count("*").alias("count"),
    )


def customer_dimension(members: DataFrame) -> DataFrame:
    """Return each customer's latest non-null type and region, and first and last seen times."""

    def latest_non_null(column: str) -> Column:
        timestamped_value = when(col(column).isNotNull(), struct("last_seen", column))
        return F.max(timestamped_value)[column].alias(column)

    return (
        members.groupBy("customer_id")
        .agg(
            latest_non_null("customer_type"),
            latest_non_null("region"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .transform(with_surrogate_key, "customer_id", "customer_key")
    )


def plan_dimension(members: DataFrame) -> DataFrame:
    """Return one row per distinct plan, including null. Unknown plans have a null `tier`."""
    plans = (
        members.select("subscription_plan").distinct().withColumn("tier", plan_tier())
    )
    return with_surrogate_key(plans, "subscription_plan", "plan_key")


def region_dimension(members: DataFrame) -> DataFrame:
    """Return one row per distinct region, including null, with an `is_known` flag."""
    is_known = col("region").isNotNull() & col("region").isin(*REGIONS)
    regions = members.select("region").distinct().withColumn("is_known", is_known)
    return with_surrogate_key(regions, "region", "region_key")


def find_key_violations(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return orphaned fact keys and duplicate dimension keys."""
    return (
        facts.select(key, lit(0).alias("rows"))
        .unionByName(dimension.select(key, lit(1).alias("rows")))
        .groupBy(key)
        .agg(F.sum("rows").alias("dimension_rows"))
        .filter(col("dimension_rows") != 1)
    )
