"""Point-in-interval range join that runs in time linear in input rows plus matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.sequences import KeyedSequences, count_before
from ledger_metrics.scaling.skew import look_up, explode_numbered_copies

_OPENS, _POINT, _CLOSES = range(3)


def interval_join(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Join each `interval` to every `point` with the same `key` where `start <= at <= end`.

    An equi-join would build the Cartesian product of each key's rows before filtering on time.
    Instead, one ordered scan indexes each key's points and finds the index range that each interval
    covers. Only those indices are then looked up. `interval` values must be unique within a key.
    """
    boundary_events = [
        struct(col(bound).alias("at"), lit(event).alias("event"))
        for bound, event in (("start", _OPENS), ("end", _CLOSES))
    ]
    timeline = intervals.select(
        "key", "interval", inline(array(*boundary_events))
    ).unionByName(
        points.select("key", "point", "at", lit(_POINT).alias("event")),
        allowMissingColumns=True,
    )
    is_point = col("event") == _POINT
    indexed_events = materialize(
        KeyedSequences(timeline, ["key"], ["at", "event"]).scan(
            timeline, number=count_before(is_point)
        )
    )
    index_ranges = (
        indexed_events.filter(~is_point)
        .groupBy("key", "interval")
        .agg(
            F.min("number").alias("first"),
            (F.max("number") - F.min("number")).alias("covered"),
        )
    )
    exploded_df = explode_numbered_copies(index_ranges, "covered").withColumn(
        "number", col("first") + col("copy")
    )
    join_key = struct("key", "number").alias("place")
    indexed_points = indexed_events.filter(is_point).select(join_key, "point")
    return look_up(
        exploded_df.select(join_key, "interval"), indexed_points, "place"
    ).drop("place")
