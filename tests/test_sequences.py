import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ledger_metrics.scaling.scratch import materialize, create_small_table
from ledger_metrics.scaling.sequences import (
    KeyedSequences,
    count_before,
    next_non_null,
    previous_non_null,
)
from ledger_metrics.scaling.skew import fingerprint, explode_numbered_copies
from tests.building import collect_tuples

SCHEMA = "key string, step int, value int"


def create_partitioned_df(spark, rows):
    return materialize(create_small_table(spark, rows, SCHEMA).repartition(8))


def compute_expected_sequentially(rows):
    """Map each step to (previous non-null, next non-null, prior even count) within its key."""
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), key=lambda r: r[0]
    ):
        _, steps, values = zip(*group)
        for index, step in enumerate(steps):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            even_count = sum(value % 2 == 0 for value in preceding)
            expected[step] = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
                even_count,
            )
    return expected


@pytest.mark.parametrize("hot_keys", [[], ["hot", None]])
@pytest.mark.parametrize("filled", [0.9, 0.005])
def test_keyed_scans_match_sequential_reference(spark, hot_keys, filled):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([*hot_keys, f"k{rng.randrange(400)}"]),
            step,
            rng.randrange(5) if rng.random() < filled else None,
        )
        for step in range(2400)
    ]
    df = create_partitioned_df(spark, rows)
    value_col = col("value")
    sequences = KeyedSequences(df, ["key"], ["step"])
    assert (sequences.most_cuts > 5) == bool(hot_keys)

    result_df = sequences.scan(
        df,
        back=previous_non_null(value_col),
        ahead=next_non_null(value_col),
        evens=count_before(value_col % 2 == 0),
        keep=~col("back").eqNullSafe(col("ahead")),
    )
    expected = {
        step: row
        for step, row in compute_expected_sequentially(rows).items()
        if row[0] != row[1]
    }
    assert sorted(collect_tuples(result_df, "step", "back", "ahead", "evens")) == [
        (step, *row) for step, row in sorted(expected.items())
    ]


def test_duplicate_rows_split_across_partitions_are_each_counted_once(spark):
    df = create_partitioned_df(spark, [("hot", 1, 1)] * 2000)
    sequences = KeyedSequences(df, ["key"], ["step"])
    numbered_df = sequences.scan(df, number=count_before(lit(True)))
    assert sequences.most_cuts > 5
    assert sorted(row.number for row in numbered_df.collect()) == list(range(2000))


def test_copies_are_numbered_across_blocks_and_tasks(spark):
    counts_df = create_small_table(
        spark, [("many", 95), ("one", 1), ("none", 0)], "name string, times int"
    )
    exploded_df = explode_numbered_copies(counts_df, "times", block_size=10)
    assert sorted(collect_tuples(exploded_df)) == [
        *(("many", n) for n in range(95)),
        ("one", 0),
    ]
    assert exploded_df.select(spark_partition_id()).distinct().count() > 4


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)]
    df = create_small_table(spark, rows, "a string, b string")
    assert df.select(fingerprint(["a", "b"])).distinct().count() == len(rows)
