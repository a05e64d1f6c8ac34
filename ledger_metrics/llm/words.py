"""Vectorized tokenization and word hashing over the raw bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Lookup tables marking the bytes that belong to a word. All non-ASCII bytes are included.
NOT_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Maximum little-endian 8-byte lanes per word. Longer words are rare and hashed individually.
_LANES = 4
_LANE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with its next element."""
    return splitmix64(hashes * _GOLDEN_RATIO + next_values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words in their original order.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> "Words":
        """Tokenize each text into maximal runs of `word_bytes`. Null texts have no words."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, bounds, data_buffer = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]

        is_word_byte = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        return cls(padded, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes."""
        lengths = self.ends - self.starts
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_lane = lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, 8)]
        hashes = combine_hashes(lengths.astype(np.uint64), first_lane)
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, 8 * _LANES, 8):
            remaining = lengths[pending] - byte_offset
            lane = (
                lanes[self.starts[pending] + byte_offset]
                & _LANE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], lane)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's token n-grams and their per-text offsets.

    A text with fewer than `n` tokens yields one n-gram of all its tokens, or none if it is empty.
    """
    counts = np.diff(offsets)
    num_ngrams = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    ngram_offsets = counts_to_offsets(num_ngrams)
    starts = np.arange(ngram_offsets[-1]) + np.repeat(
        offsets[:-1] - ngram_offsets[:-1], num_ngrams
    )
    hashes = tokens[starts]
    for step in range(1, n):
        next_tokens = tokens.take(starts + step, mode="clip")
        next_tokens[ngram_offsets[:-1][(counts > 0) & (counts <= step)]] = 0
        hashes = combine_hashes(hashes, next_tokens)
    return hashes, ngram_offsets


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values, returning them with their new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
