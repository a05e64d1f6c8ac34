"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_metrics.filesystem import Location, TemporaryFolder
from ledger_metrics.session import is_local, session_options

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledger-metrics-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates lineage, enables downstream column pruning and gives the planner accurate size
    statistics, so it broadcasts the result only if it is small. Upstream shuffle files are cleaned
    up. The Parquet files last until the process or the enclosing `scratch_scope` exits.
    """
    return _materialize_to_parquet(df, _scoped_folders.get([]))


@dataclass(frozen=True)
class ScratchScope:
    """A scope whose intermediate results are deleted on exit."""

    outer_folders: list[TemporaryFolder]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the enclosing scope so that it outlives this one."""
        return _materialize_to_parquet(df, self.outer_folders)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Open a scope that deletes, on exit, the files `materialize` wrote within it."""
    scope = ScratchScope(_scoped_folders.get([]))
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield scope
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
    max_iterations: int,
) -> DataFrame:
    """Apply `step` until the result converges or `max_iterations` is reached.

    Each intermediate result is deleted once the next is materialized.
    """
    latest_folders = []
    try:
        for _ in range(max_iterations):
            with scratch_scope():
                _scoped_folders.get().extend(latest_folders)
                latest_folders = []
                df = _materialize_to_parquet(step(df), latest_folders)
            if has_converged(df):
                break
    finally:
        _scoped_folders.get([]).extend(latest_folders)
    return df


def _materialize_to_parquet(
    df: DataFrame, cleanup_folders: list[TemporaryFolder]
) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(get_checkpoint_dir(spark), "scratch")
    cleanup_folders.append(folder)
    with session_options(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) via Arrow, so it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
