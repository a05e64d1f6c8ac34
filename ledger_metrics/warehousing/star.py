"""Publish the ledger as a star schema."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledger_metrics.errors import check_control_total
from ledger_metrics.operators.dimensions import (
    find_key_violations,
    customer_dimension,
    aggregate_dimension_members,
    plan_dimension,
    replace_with_surrogate_key,
    region_dimension,
)
from ledger_metrics.scaling.scratch import materialize, scratch_scope
from ledger_metrics.schema import MONTH_COLUMN
from ledger_metrics.sources.fact_table import clustered
from ledger_metrics.sources.warehouse import Warehouse, stage_concurrently

STAR_FACT_TABLE = "fact_ledger"
DIM_CUSTOMER = "dim_customer"


class _Dimension(NamedTuple):
    table: str
    build: Callable[[DataFrame], DataFrame]
    natural_key: str
    key: str


_DIMENSIONS = (
    _Dimension(DIM_CUSTOMER, customer_dimension, "customer_id", "customer_key"),
    _Dimension("dim_plan", plan_dimension, "subscription_plan", "plan_key"),
    _Dimension("dim_region", region_dimension, "region", "region_key"),
)


def publish_star_schema(transactions: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the three dimension tables and the fact table that references them.

    Publishes only if row counts reconcile and every foreign key matches exactly one dimension row.
    The fact table keeps `customer_type` as of the transaction; the dimension has the latest value.
    """
    with scratch_scope():
        members_df = materialize(aggregate_dimension_members(transactions))
        writes = [(warehouse.table(d.table), d.build(members_df)) for d in _DIMENSIONS]
        staged_dims = stage_concurrently(*writes)
        dimension_dfs = [
            (d, version.read())
            for d, version in zip(_DIMENSIONS, staged_dims, strict=True)
        ]

        fact_df = transactions
        for dimension, dim_df in dimension_dfs:
            fact_df = replace_with_surrogate_key(
                fact_df, dim_df, dimension.natural_key, dimension.key
            )
        clustered_df = clustered(
            fact_df, by=("region_key", "customer_type", "transaction_type")
        )
        staged_facts = warehouse.table(STAR_FACT_TABLE, MONTH_COLUMN).stage(
            clustered_df
        )

        key_counts_df = materialize(
            staged_facts.read().groupBy(*(d.key for d in _DIMENSIONS)).count()
        )
        rows_read, rows_written = (
            df.groupBy().sum("count").first()[0] for df in (members_df, key_counts_df)
        )
        check_control_total("fact rows", rows_read, rows_written)
        violations = [
            find_key_violations(key_counts_df, dim_df, dimension.key)
            for dimension, dim_df in dimension_dfs
        ]
        check_control_total(
            "broken keys", 0, reduce(DataFrame.union, violations).count()
        )
    for version in (*staged_dims, staged_facts):
        version.publish()
