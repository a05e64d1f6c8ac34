import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledger_metrics.llm import group_links, jobs
from ledger_metrics.llm.components import connected_components
from ledger_metrics.llm.minhash import MinHashScheme, jaccard_distances
from ledger_metrics.llm.near_dedup import group_near_duplicates
from ledger_metrics.scaling.scratch import create_small_table
from tests.building import collect_tuples
from tests.faults import losing_shuffle_output
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    jaccard_similarity,
    prose,
    read_rows,
    compute_shingles,
)

STRICT_SCHEME = MinHashScheme(shingle_words=3, min_percent=85)
RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(
    texts: list[str | None], scheme: MinHashScheme
) -> list[tuple]:
    shingle_sets = [compute_shingles(text, scheme.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= scheme.min_percent * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "scheme",
    [
        STRICT_SCHEME,
        MinHashScheme(),
        MinHashScheme(permutations=64, bits=8, chunk_errors=2),
    ],
)
def test_signatures_within_hamming_radius_share_a_probe_key(scheme):
    rng = np.random.default_rng(0)
    signature = rng.integers(0, 255, scheme.permutations).astype(
        f"<u{scheme.bits // 8}"
    )
    round_robin = sorted(
        (rank, pos) for chunk in scheme.chunks for rank, pos in enumerate(chunk)
    )
    worst_case_positions = [pos for _, pos in round_robin]

    def shares_probe_key(error_positions) -> bool:
        perturbed = signature.copy()
        perturbed[error_positions] += 1
        keys = scheme.probe_keys(
            pa.array([signature.tobytes(), perturbed.tobytes()])
        ).to_pylist()
        return bool(set(keys[0]) & set(keys[1]))

    assert shares_probe_key(worst_case_positions[: scheme.radius])
    assert all(
        shares_probe_key(rng.permutation(worst_case_positions)[: scheme.radius])
        for _ in range(20)
    )
    assert not shares_probe_key(
        worst_case_positions[: len(scheme.chunks) * (scheme.chunk_errors + 1)]
    )


def test_signature_distances_are_binomial():
    texts = [
        make_numbered_words(1000 * n, 1000 * n + size)
        for n in range(400)
        for size in (102, 87)
    ]
    symbols = STRICT_SCHEME.symbols(
        STRICT_SCHEME.sketches(pa.array(texts)).field("signature")
    )
    distances = (symbols[0::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(256 * 0.15, rel=0.03)
    assert distances.var() == pytest.approx(256 * 0.15 * 0.85, rel=0.2)


@pytest.mark.parametrize(
    ("scheme", "block_nodes"), [(STRICT_SCHEME, 8), (MinHashScheme(), 2048)]
)
def test_components_match_brute_force(spark, without_broadcasts, scheme, block_nodes):
    base_text = prose(200, 0)
    shared_prefix = prose(80, 1)
    texts = [
        *(replace_words(base_text, seed % 9, seed) for seed in range(70)),
        *(f"{shared_prefix} {prose(size, size)}" for size in range(2, 60, 3)),
        *(make_numbered_words(start, start + 100) for start in range(0, 120, 6)),
        *(make_numbered_words(1000, 1000 + size) for size in (102, 87)),
        *(make_numbered_words(2000, 2000 + size) for size in (102, 86)),
        *("Two words", "two\nWORDS", "two", "Ünder", "ünder", "", " ", None),
    ]
    random.Random(0).shuffle(texts)
    result_df = group_near_duplicates(
        create_documents_df(spark, texts), scheme, block_nodes
    )
    assert sorted(collect_tuples(result_df, *RESULT_COLUMNS)) == brute_force_near_dedup(
        texts, scheme
    )


@pytest.fixture
def rows_joined(monkeypatch) -> list[int]:
    """Record the input row count of each `_join_tiles` call."""
    counts = []
    original_join_tiles = group_links._join_tiles

    def join_tiles_spy(tiles, scheme):
        counts.append(tiles.count())
        return original_join_tiles(tiles, scheme)

    monkeypatch.setattr(group_links, "_join_tiles", join_tiles_spy)
    return counts


def test_large_group_with_mixed_similarity_avoids_pairwise_block_joins(
    spark, rows_joined
):
    base_text = prose(400, 0)
    texts = [
        replace_words(base_text, 1 if seed < 200 else 15, seed) for seed in range(300)
    ]
    assert (
        0.75
        < jaccard_similarity(
            compute_shingles(texts[0], 3), compute_shingles(texts[-1], 3)
        )
        < 0.85
    )
    result_df = group_near_duplicates(
        create_documents_df(spark, texts), STRICT_SCHEME, block_nodes=20
    )
    assert set(collect_tuples(result_df, "component_id")) == set(
        zip([0, *range(200, 300)])
    )
    assert sum(rows_joined) < 1.1 * len(texts)


def test_large_partially_similar_clusters_avoid_cross_cluster_comparisons(
    spark, rows_joined
):
    base_texts = [f"{prose(300, 0)} {prose(100, seed)}" for seed in (1, 2, 3)]
    texts = [replace_words(base_texts[seed % 3], 1, seed) for seed in range(900)]
    result_df = group_near_duplicates(
        create_documents_df(spark, texts), STRICT_SCHEME, block_nodes=20
    )
    assert sorted(collect_tuples(result_df, "doc_id", "component_id")) == [
        (n, n % 3) for n in range(900)
    ]
    assert sum(rows_joined) < 2.5 * len(texts)


@pytest.mark.parametrize("few_blocks", [2, 1000])
def test_preserves_edges_across_core_boundary(spark, monkeypatch, few_blocks):
    monkeypatch.setattr(group_links, "_FEW_BLOCKS", few_blocks)
    # Adjacent windows have exactly 85% Jaccard similarity, so any missed edge splits the chain.
    chain = [make_numbered_words(start, start + 187) for start in range(0, 75, 15)]
    base_texts = [chain[0], chain[-1], f"{make_numbered_words(30, 170)} {prose(50, 0)}"]
    texts = [
        *(replace_words(base_texts[seed % 3], 1, seed) for seed in range(90)),
        *chain,
    ]
    expected = brute_force_near_dedup(texts, STRICT_SCHEME)
    assert {label for _, _, label, _ in expected} == {0, 2}
    result_df = group_near_duplicates(
        create_documents_df(spark, texts), STRICT_SCHEME, block_nodes=6
    )
    assert sorted(collect_tuples(result_df, *RESULT_COLUMNS)) == expected


def test_jaccard_distances_match_set_based_reference():
    texts = [replace_words(prose(60, 0), edits, edits) for edits in range(12)] + ["one"]
    expected = [
        1 - jaccard_similarity(compute_shingles(texts[4], 3), compute_shingles(text, 3))
        for text in texts
    ]
    assert jaccard_distances(
        STRICT_SCHEME.shingle_sets(pa.array(texts)), 4
    ) == pytest.approx(expected)


def test_find_near_duplicates_matches_brute_force_after_shuffle_output_loss(
    spark, sample_dir
):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    with losing_shuffle_output(spark):
        result_df = jobs.find_near_duplicates(spark, sample_dir)
    assert sorted(collect_tuples(result_df)) == brute_force_near_dedup(
        texts, STRICT_SCHEME
    )


def test_handles_edge_case_rows(odd_docs):
    actual = collect_tuples(
        group_near_duplicates(odd_docs), "doc_id", "component_id", "kept"
    )
    representatives = [
        (doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, None, -7, 8, 2**62)
    ]
    assert Counter(actual) == Counter(
        [*representatives, (5, 5, True), (5, 5, False), (None, 5, False)]
    )


def test_handles_empty_input(no_docs):
    assert group_near_duplicates(no_docs).isEmpty()


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((150, n) for n in range(100, 130)),
        (200, 200),
    ]
    labels = collect_tuples(
        connected_components(
            create_small_table(spark, edges, "node long, neighbor long")
        )
    )
    components = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert components == {frozenset(range(61)), frozenset([150, *range(100, 130)])}


@pytest.mark.parametrize(
    "options", [{"bits": 3}, {"min_percent": 0}, {"min_percent": 30}]
)
def test_rejects_invalid_minhash_schemes(options):
    with pytest.raises(ValueError):
        MinHashScheme(permutations=7, **options)
