"""Order-preserving packing of documents into training sequences using dynamic programming.

Documents are concatenated in id order. A sequence may end at a document boundary or, for a penalty,
at a sentence boundary. Cut points minimise padding plus penalties. The best previous cut is a
sliding-window minimum, which a monotonic queue gives in amortised constant time.

The corpus is range-partitioned by id and each range is packed independently, so the text is
shuffled once and only one sequence in several hundred has more padding than necessary.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledger_metrics.llm.ranges import IdRanges
from ledger_metrics.llm.rows import text_or_empty
from ledger_metrics.llm.tokenizing import TOKEN_TYPE, Encoder, Vocabulary
from ledger_metrics.llm.words import counts_to_offsets
from ledger_metrics.llm.workers import add_library_to_worker_path, iter_slices

RANGE_BYTES = 16 * 2**20

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Ranges with more tokens than this are packed in several batches to bound task memory.
_RUN_TOKENS = 2**21
_ENCODED_BYTES = 2**22
_SEQUENCES_PER_RANGE = 2**32
# Spacing, in tokens, of candidate cut points within a long sentence.
_TOKEN_CUT_STRIDE = 8


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the penalties, in padding tokens, for cutting inside a document.

    A sentence may be cut only if it is longer than a sequence or than `token_cut_penalty`, that is,
    when keeping it intact could waste more padding than the cut costs.
    """

    length: int = 4096
    sentence_cut_penalty: int = 32
    token_cut_penalty: int = 128

    def __post_init__(self):
        if (
            self.length < 1
            or min(self.sentence_cut_penalty, self.token_cut_penalty) < 0
        ):
            raise ValueError(
                "length must be positive, and penalties must not be negative"
            )

    def candidates(
        self, document_ends: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cut positions, ascending from 0, and their penalties."""
        penalties = np.full(document_ends[-1] + 1, -1, np.int32)
        penalties[sentence_ends] = self.sentence_cut_penalty
        penalties[document_ends] = penalties[0] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        max_uncut_length = min(self.length, self.token_cut_penalty)
        stride = math.gcd(self.length, _TOKEN_CUT_STRIDE)
        for boundary_index in np.flatnonzero(np.diff(boundaries) > max_uncut_length):
            start, end = boundaries[boundary_index : boundary_index + 2]
            penalties[start + stride : end : stride] = self.token_cut_penalty
        positions = np.flatnonzero(penalties >= 0)
        return positions, penalties[positions]

    def best_cuts(self, positions: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        """Find the minimum-cost cuts from the first position to the last, at most `length` apart.

        Total padding is `length` per sequence minus the fixed token count, so each cut costs
        `length` plus its penalty, regardless of where the previous cut is.
        """
        backpointers = np.zeros(len(positions), np.int64)
        backpointer_view = memoryview(backpointers)
        length = self.length
        queue = deque([(0, 0, 0)])
        candidates = zip(
            memoryview(positions)[1:], memoryview(penalties)[1:], strict=True
        )
        for index, (position, penalty) in enumerate(candidates, start=1):
            while queue[0][1] < position - length:
                queue.popleft()
            min_cost, _, backpointer_view[index] = queue[0]
            cost = min_cost + length + penalty
            while queue[-1][0] >= cost:
                queue.pop()
            queue.append((cost, position, index))
        cut_indices = [len(positions) - 1]
        while cut_indices[-1]:
            cut_indices.append(backpointer_view[cut_indices[-1]])
        return positions[cut_indices[::-1]]


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    A piece holds `length` token `ids` (little-endian 32-bit) from position `start` of document
    `doc_id`, which has `doc_tokens` tokens in total. It is placed at `offset` in sequence
    `sequence_id`. Sequence ids increase with document ids but are not consecutive.

    A null or empty text encodes to just the end-of-document token, and texts are never truncated.
    Every input row is packed, including duplicates; null ids sort first and ties are broken by
    text. If rows sharing an id exceed `range_bytes`, they are spread across several tasks, and only
    then does their order depend on the input partitioning. Other columns are ignored, and empty
    input gives empty output.
    """
    add_library_to_worker_path(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    ranges = IdRanges.of(docs, range_bytes, share_ids=True)
    # Each worker deserializes a broadcast once, so its tasks share the encoder's word cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def pack_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_encoder.value
        for range_id, documents in groupby(
            _encode_documents(batches, encoder), key=itemgetter(0)
        ):
            sequence_id = range_id * _SEQUENCES_PER_RANGE
            for doc_batch in _batch_documents(documents):
                pieces = _pack_batch(
                    doc_batch, encoder.ends_sentence, config, sequence_id
                )
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return (
        docs.withColumn("range", ranges.dealt_number(col("doc_id"), col("text")))
        .repartitionById(ranges.count, "range")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_ranges, PIECE_SCHEMA)
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple]:
    """Yield the range id, document id and token ids of each document."""
    for batch in batches:
        text_slices = iter_slices(batch["text"], _ENCODED_BYTES)
        encoded_docs = (
            token_ids for texts in text_slices for token_ids in encoder.encode(texts)
        )
        yield from zip(
            batch["range"].to_pylist(),
            batch["doc_id"].to_pylist(),
            encoded_docs,
            strict=True,
        )


def _batch_documents(documents: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, n_tokens = [], 0
    for _, doc_id, token_ids in documents:
        batch.append((doc_id, token_ids))
        n_tokens += len(token_ids) // TOKEN_TYPE.itemsize
        if n_tokens >= _RUN_TOKENS:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _pack_batch(
    run: list[tuple],
    ends_sentence: np.ndarray,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_bytes = b"".join(token_ids for _, token_ids in run)
    doc_tokens = np.array(
        [len(token_ids) // TOKEN_TYPE.itemsize for _, token_ids in run]
    )
    doc_offsets = counts_to_offsets(doc_tokens)
    sentence_ends = (
        np.flatnonzero(ends_sentence[np.frombuffer(token_bytes, TOKEN_TYPE)]) + 1
    )
    cuts = config.best_cuts(*config.candidates(doc_offsets[1:], sentence_ends))

    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    byte_offsets = (piece_offsets * TOKEN_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_bytes)]
    return pa.record_batch(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in run], pa.int64()).take(
                doc_indices
            ),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
