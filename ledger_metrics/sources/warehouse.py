"""Versioned Parquet tables with atomic commits, using the write-audit-publish pattern.

Overwriting a directory in place corrupts the table if the job fails midway. Instead, Spark writes
each change to a new directory, the job optionally audits it, and the change is committed by
creating a numbered manifest that lists the table's data directories:

    <table>/data/write=<id>/[<partition column>=<value>/]part-*
    <table>/versions/<number>.json

Nothing is overwritten or deleted, so an interrupted job is safe to rerun. Concurrent writers to
the same table are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledger_metrics.errors import DeliveryError
from ledger_metrics.filesystem import Location
from ledger_metrics.scaling.scratch import get_checkpoint_dir
from ledger_metrics.session import session_options
from ledger_metrics.sources import catalog

log = logging.getLogger(__name__)

TRIAL_NAMESPACE = "ledger_trial"

# Spark's default encoding, INT96, has no statistics for timestamp predicate pushdown.
TIMESTAMP_ENCODING = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Delivery(NamedTuple):
    """Idempotency key for appending a batch of rows. `number` increases within each feed.

    Feeds whose numbering can reset, such as streaming micro-batches, also set `origin`.
    """

    feed: str
    number: int = 0
    origin: str | None = None

    def is_new_after(self, last: "Delivery | None") -> bool:
        """Return whether this delivery is newer than the feed's last committed delivery.

        Raises `DeliveryError` if the origins differ. When an origin is set, the number must also
        equal or directly follow the last one, since anything else would lose rows.
        """
        if last is None:
            return True
        if self.origin != last.origin or (
            self.origin and self.number - last.number not in (0, 1)
        ):
            raise DeliveryError(
                f"{self} cannot follow {last}: the checkpoint is not this table's"
            )
        return self.number > last.number


@dataclass(frozen=True)
class TableWrite:
    """Metadata for one Spark write: its directory, columns and active partitions."""

    folder: str
    columns: list[str]
    partitions: list[str] | None


@dataclass(frozen=True)
class Version:
    """A table snapshot, readable by the writer once staged and by others once published."""

    location: Location
    number: int
    partition_column: str | None
    schema: StructType
    writes: list[TableWrite]
    deliveries: Mapping[str, Delivery]
    view: list[str] | None

    def folders(self) -> list[str]:
        """Return the directories that contain this version's data files."""
        data_dir = self.location / "data"
        column = self.partition_column
        if column is None:
            return [f"{data_dir}/{write.folder}" for write in self.writes]
        return [
            f"{data_dir}/{w.folder}/{column}={p}"
            for w in self.writes
            for p in w.partitions
        ]

    def read(self) -> DataFrame:
        """Read this version. Columns added after a row was written are null for that row."""
        spark, paths = self.location.spark, self.folders()
        if not paths:
            null_columns = [
                lit(None).cast(c.dataType).alias(c.name) for c in self.schema
            ]
            return spark.range(0).select(null_columns)
        reader = spark.read.schema(self.schema).option(
            "basePath", (self.location / "data").path
        )
        return reader.parquet(*paths).drop("write")

    def added_since(self, previous: "Version") -> DataFrame:
        """Return the rows appended since the given version."""
        return replace(
            self, writes=[w for w in self.writes if w not in previous.writes]
        ).read()

    def publish(self) -> None:
        """Commit this as the table's current version and update its catalog view, if any."""
        manifest = {
            "partition_column": self.partition_column,
            "schema": self.schema.jsonValue(),
            "writes": [asdict(write) for write in self.writes],
            "deliveries": list(self.deliveries.values()),
            "view": self.view,
        }
        spark = self.location.spark
        if self.view:
            catalog.ensure_namespace(
                spark, self.view[0], self.location.path.rpartition("/")[0]
            )
        (self.location / f"versions/{self.number:010d}.json").create_text(
            json.dumps(manifest)
        )
        if self.view:
            data_dir = self.location / "data"
            sources = [
                (f"{data_dir}/{w.folder}", w.columns, w.partitions) for w in self.writes
            ]
            catalog.replace_view(
                spark, self.view, self.schema, self.partition_column, sources
            )
        log.info("published version %d of %s", self.number, self.location)


class Table:
    """A versioned table. `partition_column` applies to writes; reads take it from the manifest."""

    def __init__(
        self, location: Location, partition_column: str | None, view: list[str] | None
    ):
        self.location = location
        self.partition_column = partition_column
        self.view = view

    def current(self) -> Version:
        """Return the latest published version, or version 0 with an empty schema if none exists."""
        file_name = (self.location / "versions").last_name("*.json")
        if file_name is None:
            return Version(
                self.location, 0, self.partition_column, StructType(), [], {}, self.view
            )
        manifest = json.loads((self.location / "versions" / file_name).read_text())
        return Version(
            location=self.location,
            number=int(file_name.removesuffix(".json")),
            partition_column=manifest["partition_column"],
            schema=StructType.fromJson(manifest["schema"]),
            writes=[TableWrite(**write) for write in manifest["writes"]],
            deliveries={
                feed: Delivery(feed, *rest) for feed, *rest in manifest["deliveries"]
            },
            view=self.view or manifest["view"],
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self) -> DataFrame:
        """Read the current version. The snapshot remains readable after later commits."""
        version = self.current()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        return version.read()

    def stage(self, df: DataFrame) -> Version:
        """Stage a full overwrite and return the unpublished version for validation."""
        empty_base = replace(
            self.current(), schema=StructType(), writes=[], deliveries={}
        )
        return self._stage(df, empty_base)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the published rows, read back from storage."""
        version = self.stage(df)
        version.publish()
        return version.read()

    def needs(self, delivery: Delivery) -> bool:
        """Return True if the delivery has not been appended yet."""
        return delivery.is_new_after(self.current().deliveries.get(delivery.feed))

    def stage_append(self, df: DataFrame, delivery: Delivery | None = None) -> Version:
        """Stage an append, adding any new columns, and return the unpublished version."""
        base = self.current()
        new_delivery = {delivery.feed: delivery} if delivery else {}
        return self._stage(
            df, replace(base, deliveries={**base.deliveries, **new_delivery})
        )

    def append(self, df: DataFrame, delivery: Delivery) -> bool:
        """Append rows, adding any new columns. Return False if `delivery` was already committed."""
        if not self.needs(delivery):
            log.info("%s already holds %s", self.location, delivery)
            return False
        self.stage_append(df, delivery).publish()
        return True

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[date | int]
    ) -> None:
        """Overwrite the given partitions with `df` without rewriting other partitions."""
        base = self.current()
        dropped = set(map(str, partitions))
        retained = [
            replace(w, partitions=sorted(set(w.partitions) - dropped))
            for w in base.writes
        ]
        self._stage(df, replace(base, writes=retained)).publish()

    def compact(self, apply_layout: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the table into one write using `apply_layout`, preserving delivery metadata."""
        self._stage(
            apply_layout(self.read()), replace(self.current(), writes=[])
        ).publish()

    def unused_folders(self) -> list[str]:
        """List write and partition directories unreferenced by the current version, for cleanup."""
        current = self.current()
        data_dir = self.location / "data"
        partitioned_dirs = {w.folder for w in current.writes if w.partitions}
        paths = []
        for name in data_dir.names("write=*"):
            if name in partitioned_dirs:
                partitions = (data_dir / name).names(f"{current.partition_column}=*")
                paths += (f"{data_dir}/{name}/{partition}" for partition in partitions)
            else:
                paths.append(f"{data_dir}/{name}")
        return sorted(set(paths) - set(current.folders()))

    def _stage(self, df: DataFrame, base: Version) -> Version:
        column = self.partition_column
        if base.writes and base.partition_column != column:
            raise ValueError(
                f"{self.location} is split by {base.partition_column}, not {column}"
            )
        schema = _merge_schemas(base.schema, df.schema)
        dir_name = f"write={uuid.uuid4()}"
        write_dir = self.location / "data" / dir_name
        with session_options(df.sparkSession, TIMESTAMP_ENCODING):
            df.write.parquet(write_dir.path, partitionBy=column)
        partitions = None
        if column:
            partitions = [
                entry.partition("=")[2] for entry in write_dir.names(f"{column}=*")
            ]
        new_write = TableWrite(dir_name, df.columns, partitions)
        writes = [
            write for write in (*base.writes, new_write) if write.partitions != []
        ]
        return replace(
            base,
            number=base.number + 1,
            partition_column=column,
            schema=schema,
            writes=writes,
        )


def stage_concurrently(*changes: tuple[Table, DataFrame]) -> list[Version]:
    """Run `Table.stage` on tables in parallel, so small writes use cores large ones leave idle."""
    spark = changes[0][1].sparkSession
    with session_options(spark, TIMESTAMP_ENCODING), ThreadPoolExecutor(
        len(changes)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(table.stage), df)
            for table, df in changes
        ]
    return [future.result() for future in futures]


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raise `TypeError` if a column's type changes."""
    for column in incoming:
        if (
            column.name in stored.names
            and stored[column.name].dataType != column.dataType
        ):
            raise TypeError(
                f"{column.name} is stored as {stored[column.name].dataType.simpleString()},"
                f" not {column.dataType.simpleString()}"
            )
    return StructType([*stored, *(c for c in incoming if c.name not in stored.names)])


class Warehouse:
    """A directory of tables. `root` defaults to a new path under the shared checkpoint directory.

    If `namespace` is set, each table is also registered as a catalog view for SQL access.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ):
        root_dir = (
            Location(spark, root)
            if root
            else get_checkpoint_dir(spark).new_subfolder("warehouse")
        )
        self.spark = spark
        self.location = root_dir.qualified()
        self.namespace = namespace

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ) -> "Warehouse":
        """Create a warehouse with catalog views, deriving the default namespace from `root`."""
        if namespace is None:
            dir_name = (
                str(root).rstrip("/").rpartition("/")[2] if root else TRIAL_NAMESPACE
            )
            namespace = re.sub(r"[^a-z0-9]", "_", dir_name.lower())
        return cls(spark, root, namespace)

    def table(self, name: str, partition_column: str | None = None) -> Table:
        view = [self.namespace, name] if self.namespace else None
        return Table(self.location / name, partition_column, view)

    def hand_over(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Replace an unversioned directory read by external tools and return its stable path.

        `write_fn` writes and validates a staging directory, which is then moved into place. The
        previous contents are moved to `<name>.archive`, for a retention policy to expire.
        """
        target_dir = self.location / name
        archive_dir = self.location / f"{name}.archive"
        run_dir = archive_dir.new_subfolder("run")
        write_fn((run_dir / "new").path)
        if target_dir.exists():
            target_dir.move_to(run_dir / "replaced")
        (run_dir / "new").move_to(target_dir)
        log.info("replaced %s", target_dir)
        return target_dir.path
