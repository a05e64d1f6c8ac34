"""Spark session creation and configuration helpers."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Avoids tiny shuffle blocks in very large shuffles. The session's setting may exceed this cap.
_MAX_DERIVED_TASKS = 32_768
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording each Column's Python call site costs more than planning most of these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("ledger-metrics")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULT_SPARK_CONF, **(options or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        # Stateful streaming stages are never coalesced, and each partition needs a state store.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate (file size, if stored) allows a broadcast join."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def estimated_source_rows(df: DataFrame) -> int:
    """Estimate the row count of a DataFrame's largest source table without reading any data.

    This is an underestimate, as it divides the table's compressed size on disk by the uncompressed
    row width. Sources of unknown size are treated as empty.
    """
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    estimates = [0]
    for leaf in map(leaves.apply, range(leaves.size())):
        size_bytes = int(str(leaf.stats().sizeInBytes()))
        if size_bytes < default_size:
            estimates.append(size_bytes // max(leaf.schema().defaultSize(), 1))
    return max(estimates)


def tasks_for(df: DataFrame, rows_per_task: int, expansion: int) -> int:
    """Return the task count for a shuffle whose rows each expand into `expansion` rows afterwards.

    Adaptive query execution (AQE) coalesces partitions by compressed input size and ignores
    downstream fan-out. This count scales with `estimated_source_rows` instead. It is never below
    the configured shuffle partition count, which is also the fallback for sources of unknown size.
    """
    required_tasks = math.ceil(estimated_source_rows(df) * expansion / rows_per_task)
    return max(
        min(required_tasks, _MAX_DERIVED_TASKS), shuffle_partitions(df.sparkSession)
    )


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a file scan's input splits for all later queries, without materializing its rows.

    Spark otherwise replans the splits for each query, based on the cores available at the time.
    """
    spark = scan_df.sparkSession
    java_df = scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_df.rdd(), java_df.schema()), spark
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
