import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_metrics.llm import workers
from ledger_metrics.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    Words,
    distinct_per_text,
    hash_ngrams,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab1 \n.\x00é 🙂", max_size=60), max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [(NOT_SPACE, rb"\S+"), (ALPHANUMERIC, rb"[0-9A-Za-z\x80-\xff]+")],
)
@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_words_and_hashes_match_regex_tokenization(word_bytes, pattern, texts):
    words = Words.of(pa.array(["before", *texts], pa.string()).slice(1), word_bytes)
    expected = [re.findall(pattern, (text or "").encode()) for text in texts]
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, []) and list(words.counts) == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(70)
        for pos in range(size + 1)
    ]
    assert len(set(Words.of(pa.array([" ".join(words)])).hashes())) == len(words)


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY, size=st.integers(1, 5))
def test_distinct_ngrams_do_not_cross_text_boundaries(texts, size):
    words = Words.of(pa.array(texts, pa.string()))
    hashes, offsets = distinct_per_text(
        *hash_ngrams(words.hashes(), words.offsets, size)
    )
    expected = []
    for tokens in ((text or "").encode().split() for text in texts):
        starts = range(max(len(tokens) - size + 1, 1)) if tokens else ()
        expected.append({tuple(tokens[start : start + size]) for start in starts})
    assert list(np.diff(offsets)) == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


def test_iter_slices_limits_size_without_splitting_texts():
    texts = [
        "a" * size
        for size in (10, 3 * workers.SLICE_BYTES, 0, 5, workers.SLICE_BYTES, 1)
    ]
    batches = [batch.to_pylist() for batch in workers.iter_slices(pa.array(texts))]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) < workers.SLICE_BYTES for batch in batches)
