"""Document fingerprinting with one-permutation MinHash, using only built-in Spark functions.

Each shingle is hashed once, and the hash's high bits select its bin (Li, Owen and Zhang, 2012). An
empty bin copies the first non-empty bin in its own probe sequence, which is the same for all
documents (optimal densification; Shrivastava, 2017). Only the low bits of each bin's minimum are
stored, and `similarity` corrects for random collisions (Li and Koenig, 2010).

All computation is per row, so fingerprinting requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

# After this many hash probes, fall back to scanning all bins in hash order to ensure termination.
_QUICK_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of `bins` values, `bits` bits each, from `shingle_words`-grams."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.bins < 2 or self.bins.bit_count() != 1:
            raise ValueError("bins must be a power of two, at least 2")
        if self.bits not in range(4, 33, 4):
            raise ValueError("bits must be a multiple of 4, at most 32")
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as a string of `bins * bits / 4` hexadecimal digits.

        Words are case-sensitive and split on ASCII whitespace. A text shorter than one shingle is
        treated as a single shingle. All texts without words, including null, therefore share one
        fingerprint that is dissimilar to all others.
        """

        def encode_bin(value: Column, bin_index: Column) -> Column:
            # Hash in the bin index so that bins filled from the same source collide independently.
            low_bits = xxhash64(bin_index, value).bitwiseAND(2**self.bits - 1)
            return lpad(F.hex(low_bits), self.bits // 4, "0")

        signature = _evaluate_once(
            self.bin_minima(self.shingle_hashes(text)), self.densified
        )
        return array_join(transform(signature, encode_bin), "")

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        digits = self.bits // 4
        collision_prob = 2.0**-self.bits

        def find_matching_bins(pair: Column) -> Column:
            starts = sequence(lit(1), lit(self.bins * digits), lit(digits))
            return F.filter(
                starts,
                lambda pos: substring(pair[0], pos, digits)
                == substring(pair[1], pos, digits),
            )

        binary_pair = array(left.cast("binary"), right.cast("binary"))
        match_rate = size(_evaluate_once(binary_pair, find_matching_bins)) / self.bins
        return greatest((match_rate - collision_prob) / (1 - collision_prob), lit(0.0))

    def shingle_hashes(self, text: Column) -> Column:
        """Return a non-negative 63-bit hash for each shingle, in document order."""

        def hash_shingles(words: Column) -> Column:
            n_shingles = greatest(size(words) - (self.shingle_words - 1), lit(1))
            return transform(
                sequence(lit(1), n_shingles),
                lambda pos: shiftrightunsigned(
                    xxhash64(F.slice(words, pos, self.shingle_words)), 1
                ),
            )

        words = array_remove(split(coalesce(text, lit("")), r"\s+"), "")
        return _evaluate_once(words, hash_shingles)

    def bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Each bin's maximum possible value is added as a sentinel. After sorting, a bin starts right
        after the previous bin's sentinel and is empty if its first value is its own sentinel.
        """
        width = 2**63 // self.bins
        sentinels = sequence(lit(width - 1), lit(2**63 - 1), lit(width))

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(width - 1) == width - 1

        def get_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    value.bitwiseXOR(get(sorted_hashes, index - 1)) >= width
                )

            return F.filter(sorted_hashes, is_bin_start)

        minima = _evaluate_once(
            sort_array(concat(hashes, sentinels)), get_first_per_bin
        )
        return transform(minima, lambda value: when(~is_sentinel(value), value))

    def densified(self, minima: Column) -> Column:
        """Fill each null in `minima` from the first non-empty bin in its probe sequence."""

        def fill_empty_bins(nonempty_bins: Column) -> Column:
            def fill_bin(value: Column, bin_index: Column) -> Column:
                probes = (
                    get(
                        minima,
                        F.hash(bin_index, lit(attempt)).bitwiseAND(self.bins - 1),
                    )
                    for attempt in range(_QUICK_PROBES)
                )
                # Pack the source bin's index into the low bits of its sort key.
                sort_keys = transform(
                    nonempty_bins,
                    lambda source: xxhash64(bin_index, source).bitwiseAND(-self.bins)
                    + source,
                )
                source = array_min(sort_keys).bitwiseAND(self.bins - 1).cast("int")
                return coalesce(value, *probes, get(minima, source))

            return transform(minima, fill_bin)

        all_bins = sequence(lit(0), lit(self.bins - 1))
        return _evaluate_once(
            F.filter(all_bins, lambda i: get(minima, i).isNotNull()), fill_empty_bins
        )


def with_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add each full text's fingerprint as `output_col`, replacing any column of that name.

    Rows are processed independently, so duplicates are preserved and empty input stays empty. Null
    text is treated as empty, and only `text_col` is read.
    """
    return docs.withColumn(
        output_col, fingerprinter.fingerprint(col(text_col).cast("string"))
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return transform(array(expr), lambda value: func(value))[0]
