"""Helpers for running streaming queries that write to warehouse tables.

Ledger rows can arrive months late and none may be dropped, so no stream uses a watermark.
Unbounded state is therefore kept in RocksDB, on disk rather than on the heap.
"""

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledger_metrics.scaling.scratch import scratch_scope
from ledger_metrics.session import session_options
from ledger_metrics.sources.warehouse import Delivery, Table

BatchHandler = Callable[[DataFrame, Delivery], object]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
LARGE_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    table: Table,
    batch_handler: BatchHandler,
    *,
    output_mode: str = "append",
    large_state: bool = False,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch to `batch_handler`, resuming from the table's checkpoint.

    Without `interval`, the query processes all available data and stops, which suits scheduled
    jobs. With a trigger interval such as "5 minutes", it runs until stopped. On restart, the last
    batch may be replayed with the same `Delivery`. A table that was appended to under a different
    checkpoint rejects the batches.
    """
    checkpoint = table.location / "checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        with scratch_scope():
            batch_handler(batch_df, Delivery("stream", batch_id, origin=query_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with session_options(stream.sparkSession, LARGE_STATE_CONF if large_state else {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream: DataFrame, table: Table, **options) -> None:
    """Append every row of a stream to a table exactly once."""

    def append_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        if not table.append(batch_df, delivery):
            # A replayed batch must still execute, or the state store would fall a version behind.
            batch_df.write.format("noop").mode("append").save()

    run_stream(stream, table, append_batch, **options)


def overwrite_from_stream(aggregated: DataFrame, table: Table, **options) -> None:
    """Overwrite a table with a streaming aggregate each batch. The group count must be bounded."""
    run_stream(
        aggregated,
        table,
        lambda df, _: table.replace(df),
        output_mode="complete",
        **options,
    )


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key` across its entire history.

    Each Arrow batch is deduplicated locally before the shuffle, so a hot key does not overload the
    task that holds its state. Spark has no map-side deduplication for streams.
    """

    def deduplicate_within_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )
