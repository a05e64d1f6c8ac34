import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from ledger_metrics.llm import jobs, packing, tokenizing
from ledger_metrics.llm.packing import PackingConfig, pack
from ledger_metrics.llm.ranges import IdRanges
from ledger_metrics.llm.tokenizing import Encoder, Vocabulary
from ledger_metrics.scaling.scratch import create_small_table
from tests.building import records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    junk,
    prose,
    read_rows,
)

PACKING_SORT_KEY = itemgetter("sequence_id", "offset")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(jobs.VOCABULARY_FILE, jobs.END_OF_DOCUMENT)


def encode_reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[bytes]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, vocabulary.end_id], "<u4").tobytes()
        for encoding in encodings
    ]


def get_sequence_lengths(segments: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its segments are contiguous."""
    lengths = []
    for _, sequence_segments in groupby(
        sorted(segments, key=PACKING_SORT_KEY), itemgetter("sequence_id")
    ):
        lengths.append(0)
        for segment in sequence_segments:
            assert segment["offset"] == lengths[-1] and segment["length"] > 0
            lengths[-1] += segment["length"]
    return lengths


def unpack_documents(segments: list[dict]) -> list[tuple]:
    """Reassemble segments into (doc_id, token_ids) pairs, in packing order."""
    docs, token_ids = [], b""
    for segment in sorted(segments, key=PACKING_SORT_KEY):
        assert 4 * segment["start"] == len(token_ids) and 4 * segment["length"] == len(
            segment["ids"]
        )
        token_ids += segment["ids"]
        if len(token_ids) == 4 * segment["doc_tokens"]:
            docs.append((segment["doc_id"], token_ids))
            token_ids = b""
    return docs


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 12])),
        min_size=1,
        max_size=9,
    )
)
def test_best_cuts_minimizes_cost(steps):
    positions = np.cumsum([0, *(size for size, _ in steps)])
    penalties = np.array([0, *(penalty for _, penalty in steps)])
    penalty_by_position = dict(zip(positions, penalties))

    def compute_cost(cuts) -> float:
        sizes = np.diff(cuts)
        return (
            sum(10 - sizes) + sum(map(penalty_by_position.get, cuts))
            if max(sizes) <= 10
            else np.inf
        )

    interior_positions = positions[1:-1]
    cut_subsets = (
        subset
        for count in range(len(steps))
        for subset in combinations(interior_positions, count)
    )
    min_cost = min(compute_cost([0, *subset, positions[-1]]) for subset in cut_subsets)
    assert (
        compute_cost(PackingConfig(length=10).best_cuts(positions, penalties))
        == min_cost
    )


@pytest.mark.parametrize(("penalty", "cuts"), [(1, [0, 9, 18]), (11, [0, 6, 12, 18])])
def test_splits_document_only_when_padding_saved_exceeds_penalty(penalty, cuts):
    config = PackingConfig(length=10, sentence_cut_penalty=penalty)
    candidates = config.candidates(
        np.array([6, 12, 18]), sentence_ends=np.array([3, 9, 15])
    )
    assert config.best_cuts(*candidates).tolist() == cuts


@pytest.mark.parametrize("name", [jobs.VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 50)
    vocabulary = Vocabulary.load(name, end_id=2)
    edge_case_text = "It's é ́x    a\x1cb ΟΔΟΣ İ 12.5% <|endoftext|>! 東京。\x85 \x00"
    texts = [
        prose(80, 1),
        junk(40, 2),
        edge_case_text,
        "~ a~ ~~ b",
        "",
        " \n",
        " ",
        prose(80, 1),
    ]
    encoder = Encoder(vocabulary)
    unbatched_ids = [
        encoder.encode(pa.array(texts).slice(i, 1))[0] for i in range(len(texts))
    ]
    assert (
        unbatched_ids
        == encoder.encode(pa.array(texts))
        == encode_reference_token_ids(vocabulary, texts)
    )


def test_packing_preserves_order_and_splits_at_sentence_boundaries(spark, vocabulary):
    texts = [prose(20 + seed * 37 % 400, seed) for seed in range(150)]
    docs = create_documents_df(spark, texts)
    config = PackingConfig(length=512, token_cut_penalty=512)
    segments = records(pack(docs, vocabulary, config, range_bytes=60_000))
    assert unpack_documents(segments) == list(
        enumerate(encode_reference_token_ids(vocabulary, texts))
    )
    lengths = get_sequence_lengths(segments)
    assert max(lengths) <= 512 and sum(lengths) > 0.92 * 512 * len(lengths)
    period_id, end_id = np.frombuffer(
        encode_reference_token_ids(vocabulary, ["."])[0], "<u4"
    )
    assert {np.frombuffer(segment["ids"], "<u4")[-1] for segment in segments} == {
        period_id,
        end_id,
    }

    repartitioned_segments = records(
        pack(docs.repartition(7), vocabulary, config, range_bytes=60_000)
    )
    assert sorted(repartitioned_segments, key=PACKING_SORT_KEY) == sorted(
        segments, key=PACKING_SORT_KEY
    )


def test_large_range_is_batched_without_splitting_documents(monkeypatch):
    monkeypatch.setattr(packing, "_RUN_TOKENS", 5)
    encoded = [
        (0, doc_id, bytes(4 * n_tokens)) for doc_id, n_tokens in enumerate([2, 3, 9, 1])
    ]
    assert [
        [doc_id for doc_id, _ in batch] for batch in packing._batch_documents(encoded)
    ] == [[0, 1], [2], [3]]


def test_id_ranges_are_balanced_by_text_size(spark):
    docs = create_documents_df(
        spark, ["x" * (1000 if doc_id < 500 else 50) for doc_id in range(3000)]
    )
    ranges = IdRanges.of(docs, range_bytes=160_000)
    sizes = collect_tuples(
        docs.groupBy(ranges.number(docs.doc_id)).sum("n_chars"), "sum(n_chars)"
    )
    assert len(sizes) == 4 and all(70_000 < size < 280_000 for (size,) in sizes)
    assert all(low < high for low, high in pairwise(ranges.last_ids))


def test_null_ids_and_duplicate_rows_do_not_skew_partitions(spark, vocabulary):
    rows = [
        *((None, prose(40, -seed)) for seed in range(300)),
        *((seed, prose(40, seed)) for seed in range(300)),
        *[(150, prose(40, 0))] * 300,
    ]
    docs = create_small_table(spark, rows, "doc_id long, text string").repartition(32)
    packed_df = pack(docs, vocabulary, range_bytes=15_000)
    segments = records(packed_df.withColumn("task", spark_partition_id()))
    doc_ids, texts = zip(*rows)
    assert Counter(unpack_documents(segments)) == Counter(
        zip(doc_ids, encode_reference_token_ids(vocabulary, texts))
    )
    assert [doc_id for doc_id, _ in unpack_documents(segments)] == [
        None
    ] * 300 + sorted(doc_ids[300:])
    assert max(Counter(segment["task"] for segment in segments).values()) < 160
    assert max(get_sequence_lengths(segments)) <= 4096


def test_pack_sequences_checksums_match_reference_token_ids(
    spark, vocabulary, sample_dir
):
    token_ids = encode_reference_token_ids(
        vocabulary, [row["text"] for row in read_rows(sample_dir, "documents")]
    )
    segments = records(jobs.pack_sequences(spark, sample_dir))
    for segment in segments:
        start = 4 * segment["start"]
        end = 4 * (segment["start"] + segment["length"])
        assert segment["ids_crc32"] == zlib.crc32(
            token_ids[segment["doc_id"]][start:end]
        )
    lengths = get_sequence_lengths(segments)
    assert 4 * sum(lengths) == sum(map(len, token_ids))
    assert max(lengths) <= 4096 and sum(lengths) > 0.96 * 4096 * len(lengths)


def test_handles_edge_case_rows(odd_docs, vocabulary):
    segments = records(pack(odd_docs, vocabulary, range_bytes=100_000))
    expected = zip(
        (row[0] for row in EDGE_CASE_ROWS),
        encode_reference_token_ids(vocabulary, [r[1] for r in EDGE_CASE_ROWS]),
    )
    assert Counter(unpack_documents(segments)) == Counter(expected)
    assert [doc_id for doc_id, _ in unpack_documents(segments)][:4] == [
        None,
        None,
        -7,
        1,
    ]
    assert max(get_sequence_lengths(segments)) <= 4096


def test_handles_empty_input(no_docs, vocabulary):
    assert pack(no_docs, vocabulary).isEmpty()
