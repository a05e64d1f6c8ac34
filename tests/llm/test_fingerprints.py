import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledger_metrics.llm.fingerprints import Fingerprinter, with_fingerprints
from ledger_metrics.scaling.scratch import create_small_table
from tests.building import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    jaccard_similarity,
    prose,
    compute_shingles,
)


def collect_fingerprint_stages(
    spark, fingerprinter: Fingerprinter, texts: list[str]
) -> list[tuple]:
    docs = create_documents_df(spark, texts).withColumn(
        "hashes", fingerprinter.shingle_hashes(col("text"))
    )
    binned_df = docs.withColumn("minima", fingerprinter.bin_minima(col("hashes")))
    return binned_df.select(
        "text", "hashes", "minima", fingerprinter.densified(col("minima"))
    ).collect()


def test_bins_hold_min_hashes_and_densification_fills_empty_bins(spark):
    texts = [prose(num_words, num_words) for num_words in (1, 5, 6, 20, 60, 900)]
    for text, hashes, minima, densified in collect_fingerprint_stages(
        spark, Fingerprinter(bins=32), texts
    ):
        assert len(hashes) == max(len(text.split()) - 4, 1)
        min_hash_by_bin = {value >> 58: value for value in sorted(hashes, reverse=True)}
        assert minima == [min_hash_by_bin.get(bin_index) for bin_index in range(32)]
        assert {
            bin_index: densified[bin_index] for bin_index in min_hash_by_bin
        } == min_hash_by_bin
        assert set(densified) == set(min_hash_by_bin.values())


def test_densification_selects_source_bins_uniformly_and_independently(spark):
    [(*_, densified)] = collect_fingerprint_stages(
        spark, Fingerprinter(bins=1024), [prose(8, 0)]
    )
    _, value_counts = np.unique(densified, return_counts=True)
    assert len(value_counts) == 4 and value_counts.min() > 200
    assert (
        np.mean([left == right for left, right in zip(densified, densified[1:])]) < 0.32
    )


@pytest.mark.parametrize(
    ("shared", "own"), [(0, 200), (0, 3), (100, 100), (300, 40), (14, 5)]
)
def test_jaccard_estimates_are_unbiased(spark, shared, own):
    pairs = [
        tuple(
            f"{prose(shared, seed)} {prose(own, seed + seed_offset)}"
            for seed_offset in (1000, 2000)
        )
        for seed in range(40)
    ]
    fingerprinter = Fingerprinter()
    similarity = fingerprinter.similarity(
        *(fingerprinter.fingerprint(col(column)) for column in "ab")
    )
    estimates = np.ravel(
        create_small_table(spark, pairs, "a string, b string")
        .select(similarity)
        .collect()
    )
    errors = estimates - [
        jaccard_similarity(compute_shingles(left, 5), compute_shingles(right, 5))
        for left, right in pairs
    ]
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.15


def test_handles_edge_case_rows(odd_docs):
    fingerprints_df = with_fingerprints(odd_docs)
    assert fingerprints_df.columns == odd_docs.columns
    self_similarity = Fingerprinter().similarity(col("fingerprint"), col("fingerprint"))
    rows = collect_tuples(
        fingerprints_df.select(
            "text", "fingerprint", self_similarity.alias("similarity")
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        re.fullmatch("[0-9A-F]{256}", fingerprint) and similarity == 1
        for _, fingerprint, similarity in rows
    )
    pairs = {((text or "").strip(), fingerprint) for text, fingerprint, _ in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_handles_empty_input(no_docs):
    assert with_fingerprints(no_docs).isEmpty()


def test_plan_has_no_python_udfs_or_shuffles(odd_docs, plan_of):
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", plan_of(with_fingerprints(odd_docs))
    )


@pytest.mark.parametrize("options", [{"bins": 100}, {"bits": 3}, {"shingle_words": 0}])
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Fingerprinter(**options)
