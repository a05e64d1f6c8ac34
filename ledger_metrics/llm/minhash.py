"""b-bit MinHash signatures of word shingles, and their multi-index keys (Norouzi et al., 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledger_metrics.llm.words import (
    Words,
    combine_hashes,
    distinct_per_text,
    hash_ngrams,
    counts_to_offsets,
    splitmix64,
)
from ledger_metrics.llm.workers import to_list_array, to_struct_array


@dataclass(frozen=True)
class MinHashScheme:
    """Near-duplicate threshold and MinHash parameters for candidate generation.

    Two texts match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at
    least `min_percent` / 100. A signature has one `bits`-bit symbol per permutation. Matching texts
    have signatures within Hamming distance `radius`, with a false negative rate of at most
    `miss_probability` at the threshold and far lower above it. Signatures within `radius` always
    share a probe key.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 16
    chunk_errors: int = 1
    miss_probability: float = 5e-5

    def __post_init__(self):
        if self.bits not in (8, 16, 32):
            raise ValueError("bits must be 8, 16 or 32")
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent between 1 and 100"
            )
        if len(self.chunks[-1]) <= self.chunk_errors:
            raise ValueError("too few permutations for so low a similarity")

    @cached_property
    def radius(self) -> int:
        """The Hamming distance threshold, computed as a quantile of the binomial distribution."""
        mismatch_prob = 1 - self.min_percent / 100
        n_symbols = self.permutations
        cdf = 0.0
        for distance in range(n_symbols):
            n_combinations = math.comb(n_symbols, distance)
            cdf += (
                n_combinations
                * mismatch_prob**distance
                * (1 - mismatch_prob) ** (n_symbols - distance)
            )
            if cdf >= 1 - self.miss_probability:
                return distance
        return n_symbols

    @cached_property
    def chunks(self) -> list[np.ndarray]:
        """The symbol positions in each chunk. By the pigeonhole principle, signatures within
        `radius` have at least one chunk with at most `chunk_errors` mismatches."""
        n_chunks = self.radius // (self.chunk_errors + 1) + 1
        return np.array_split(np.arange(self.permutations), n_chunks)

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are split on ASCII whitespace, and A-Z are lowercased. If a text is shorter than one
        shingle, all of its words form a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        shingles = hash_ngrams(words.hashes(), words.offsets, self.shingle_words)
        hashes, offsets = distinct_per_text(*shingles)
        return to_list_array(hashes.view(np.int64), offsets)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
        shingle_sets = self.shingle_sets(texts)
        hashes = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy()
        sizes = np.diff(offsets)
        min_hashes = np.zeros((self.permutations, len(texts)), np.uint32)
        non_empty = np.flatnonzero(sizes)
        low_bits = hashes.astype(np.uint32)
        starts = offsets[non_empty]
        multipliers = splitmix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        for row, multiplier in zip(
            min_hashes, multipliers.astype(np.uint32) | 1, strict=True
        ):
            row[non_empty] = np.minimum.reduceat(low_bits * multiplier, starts)
        symbols = splitmix64(min_hashes.T.astype(np.uint64)).astype(self._symbol_type)
        return to_struct_array(
            n_shingles=sizes,
            set_digest=[
                xxhash.xxh3_128_digest(shingles)
                for shingles in np.split(hashes, offsets[1:])[:-1]
            ],
            signature=[signature.tobytes() for signature in symbols],
        )

    def symbols(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row per signature."""
        packed = b"".join(signatures.to_pylist())
        return np.frombuffer(packed, self._symbol_type).reshape(-1, self.permutations)

    def probe_keys(self, signatures: pa.Array) -> pa.Array:
        """Hash each chunk once for every way of omitting `chunk_errors` of its symbols."""
        symbols_by_position = np.ascontiguousarray(self.symbols(signatures).T)
        probes = [
            positions
            for chunk in self.chunks
            for positions in combinations(chunk, len(chunk) - self.chunk_errors)
        ]
        keys = np.empty((len(signatures), len(probes)), np.uint64)
        for probe_index, positions in enumerate(probes):
            key = np.full(len(signatures), probe_index, np.uint64)
            for position in positions:
                key = combine_hashes(key, symbols_by_position[position])
            keys[:, probe_index] = key
        return to_list_array(
            keys.view(np.int64).ravel(), np.arange(len(signatures) + 1) * len(probes)
        )

    def link(
        self,
        symbols: np.ndarray,
        shingle_sets: pa.ListArray,
        left_mask: np.ndarray,
        right_mask: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Merge a block's component `labels` for each match between `left_mask` and `right_mask`.

        Pairs within the radius are verified by exact Jaccard similarity, unless already connected.
        """
        labels = labels.copy()
        unvisited = right_mask.copy()
        vocabulary, shingle_ids = np.unique(
            shingle_sets.flatten().to_numpy(), return_inverse=True
        )
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        offsets = counts_to_offsets(sizes)
        in_query = np.zeros(len(vocabulary), bool)
        for query_index in np.flatnonzero(left_mask):
            unvisited[query_index] = False
            candidates = np.flatnonzero(unvisited & (labels != labels[query_index]))
            distances = (symbols[candidates] != symbols[query_index]).sum(
                axis=1, dtype=np.uint16
            )
            candidates = candidates[distances <= self.radius]
            if not len(candidates):
                continue
            query_shingles = shingle_ids[
                offsets[query_index] : offsets[query_index + 1]
            ]
            candidate_offsets = counts_to_offsets(sizes[candidates])
            shifts = np.repeat(
                offsets[candidates] - candidate_offsets[:-1], sizes[candidates]
            )
            in_query[query_shingles] = True
            is_shared = in_query[shingle_ids[np.arange(candidate_offsets[-1]) + shifts]]
            in_query[query_shingles] = False
            intersection = np.add.reduceat(
                is_shared, candidate_offsets[:-1], dtype=np.int64
            )
            union = sizes[query_index] + sizes[candidates] - intersection
            matches = candidates[100 * intersection >= self.min_percent * union]
            if len(matches):
                labels[np.isin(labels, labels[matches])] = labels[query_index]
        return labels

    @property
    def _symbol_type(self) -> str:
        return f"<u{self.bits // 8}"


def jaccard_distances(sets: pa.ListArray, query_index: int) -> np.ndarray:
    """Return each set's exact Jaccard distance to `sets[query_index]`. Sets must be non-empty."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    is_shared = pc.is_in(sets.flatten(), sets[query_index].values).to_numpy(
        zero_copy_only=False
    )
    intersection = np.add.reduceat(
        is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return 1 - intersection / (sizes[query_index] + sizes - intersection)
