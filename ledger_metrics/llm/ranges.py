"""Range partitioning of a corpus by document id, balanced by text size."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from ledger_metrics.llm.rows import text_or_empty
from ledger_metrics.scaling.scratch import materialize, scratch_scope

# Above this limit, the range size increases instead of the number of ranges.
MAX_RANGES = 2**16
_CANDIDATES_PER_RANGE = 16
_MIN_ID = -(2**63)


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges, where `last_ids[r]` is the inclusive upper bound of range `r`.

    Null is treated as the minimum id. An id that bounds several ranges is split across them.
    """

    last_ids: tuple[int, ...]

    @classmethod
    def of(
        cls, docs: DataFrame, range_bytes: int, share_ids: bool = False
    ) -> "IdRanges":
        """Compute ranges that each hold roughly `range_bytes` of text.

        With `share_ids`, a skewed id with multiple rows totalling more than that gets as many
        ranges as its size requires. The result depends only on the data, not on its partitioning.
        """
        by_id = docs.groupBy(_coalesce_min_id(col("doc_id")).alias("id")).agg(
            F.sum(octet_length(text_or_empty()) + 1).alias("size"),
            F.count("*").alias("rows"),
        )
        with scratch_scope():
            sizes = materialize(by_id)
            total_bytes, max_id = sizes.agg(F.sum("size"), F.max("id")).first()
            if max_id is None:
                return cls(())
            range_bytes = max(range_bytes, math.ceil(total_bytes / MAX_RANGES))
            is_skewed = (col("rows") > 1) & (col("size") > range_bytes)
            skewed = dict(sizes.filter(is_skewed).select("id", "size").collect())
            bounds = _cuts(
                sizes.filter(~is_skewed),
                total_bytes - sum(skewed.values()),
                range_bytes,
            )
        last_ids = [*{*bounds, *skewed, max_id}]
        if share_ids:
            last_ids += [
                key for key, size in skewed.items() for _ in range(size // range_bytes)
            ]
        return cls(tuple(sorted(last_ids)))

    @property
    def count(self) -> int:
        return max(len(self.last_ids), 1)

    def number(self, doc_id: Column) -> Column:
        """Return the index of the first range that contains `doc_id`."""
        return self._count_while(lambda last_id: last_id < doc_id)

    def dealt_number(self, doc_id: Column, text: Column) -> Column:
        """Return a row's range index, salting ids that span ranges by text and source partition."""
        first_range = self.number(doc_id)
        if len(set(self.last_ids)) == len(self.last_ids):
            return first_range
        num_ranges = (
            self._count_while(lambda last_id: last_id <= _coalesce_min_id(doc_id))
            - first_range
        )
        salt = F.hash(text, spark_partition_id())
        return first_range + pmod(salt, greatest(num_ranges, lit(1)))

    def is_last(self, doc_id: Column, range_index: Column) -> Column:
        """Check whether `doc_id` is the upper bound of the given range."""
        return _coalesce_min_id(doc_id) == self._last_id(range_index)

    def _last_id(self, range_index: Column) -> Column:
        return get(
            from_json(lit(json.dumps(self.last_ids)), "array<bigint>"), range_index
        )

    def _count_while(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading ranges whose upper bound satisfies `predicate`, using binary search."""
        steps = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])

        def advance(acc: Column, step: Column) -> Column:
            candidate = acc + step
            return when(predicate(self._last_id(candidate - 1)), candidate).otherwise(
                acc
            )

        return aggregate(steps, lit(0), advance)


def _cuts(sizes: DataFrame, total_bytes: int, range_bytes: int) -> list[int]:
    """Estimate boundary ids that split `total_bytes` evenly, from a size-weighted hash sample."""
    num_ranges = math.ceil(total_bytes / range_bytes)
    if num_ranges < 2:
        return []
    sample_size = num_ranges * _CANDIDATES_PER_RANGE
    priority = shiftrightunsigned(xxhash64("id"), 11) / 2**53 / col("size")
    sample = (
        sizes.filter(priority < 2 * sample_size / total_bytes)
        .orderBy(priority, "id")
        .limit(sample_size)
    )
    ids = sorted(doc_id for (doc_id,) in sample.select("id").collect())
    return [
        ids[index * len(ids) // num_ranges] for index in range(1, num_ranges) if ids
    ]


def _coalesce_min_id(doc_id: Column) -> Column:
    return coalesce(doc_id, lit(_MIN_ID))
