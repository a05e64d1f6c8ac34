"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledger_metrics.llm.workers import decode_texts, to_list_array

TOKEN_TYPE = np.dtype("<u4")

# Sentence terminators, and the closing quotes and brackets that may follow them.
SENTENCE_MARKS = (".", "!", "?", "\n", "…", "。", "！", "？")
CLOSING_CHARS = "\"')]’”» "

_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 32
_SEPARATOR = "~"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is shipped to executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a file from `directory`, defaulting to the TOKENIZER_DIR environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)


class Encoder:
    """A lazily initialized tokenizer that adds no special tokens except end-of-document.

    If the vocabulary has an end-of-word suffix and drops whitespace, words encode independently,
    so each distinct word is tokenized once and cached.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget_words()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as little-endian uint32 token ids, appending the end-of-document id."""
        end_bytes = np.array([self._vocabulary.end_id], TOKEN_TYPE).tobytes()
        use_cache = self._word_end and not self._ids(" \t\n\v\f\r")
        encoded = (
            self._ids_by_word(texts)
            if use_cache
            else map(self._ids, decode_texts(texts))
        )
        return [np.asarray(ids, TOKEN_TYPE).tobytes() + end_bytes for ids in encoded]

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """Boolean mask of sentence-ending tokens, indexed by token id."""
        vocab_size = self._tokenizer.get_vocab_size()
        is_sentence_end = np.zeros(max(vocab_size, self._vocabulary.end_id + 1), bool)
        for token_id in range(vocab_size):
            token = self._tokenizer.decode([token_id])
            if token.endswith(self._word_end):
                stripped = token.removesuffix(self._word_end).rstrip(CLOSING_CHARS)
                is_sentence_end[token_id] = stripped.endswith(SENTENCE_MARKS)
        return is_sentence_end

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_end(self) -> str:
        return getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words_by_text = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = words_by_text.flatten().dictionary_encode()
        cache_indices = self._rows_of(words.dictionary)[words.indices]
        ids = self._known_ids.take(cache_indices)
        text_ends = ids.offsets.take(words_by_text.offsets[1:]).to_numpy()
        return np.split(ids.values.to_numpy(), text_ends)[:-1]

    def _rows_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any missing words."""
        if len(self._known_words) > _CACHED_WORDS:
            self._forget_words()
        positions = pc.index_in(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[positions.drop_null()] = np.flatnonzero(positions.is_valid())
        if len(missing := np.flatnonzero(cache_indices < 0)):
            cache_indices[missing] = len(self._known_words) + np.arange(len(missing))
            new_words = distinct_words.take(missing)
            self._known_ids, self._known_words = (
                pa.concat_arrays([self._known_ids, self._tokenize_each(new_words)]),
                pa.concat_arrays([self._known_words, new_words]),
            )
        return cache_indices

    def _tokenize_each(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, batching calls with a separator that is then removed."""
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        batches = decode_texts(pc.binary_join(to_list_array(words, bounds), " "))
        separator_ids = self._ids(_SEPARATOR)
        delimited_ids = array("i")
        for batch in (text.split(" ") for text in batches):
            ids = self._ids(f" {_SEPARATOR} ".join([*batch, ""]))
            if len(separator_ids) == 1 and ids.count(*separator_ids) == len(batch):
                delimited_ids.extend(
                    [-1 if token in separator_ids else token for token in ids]
                )
            else:
                delimited_ids.extend(
                    token for word in batch for token in (*self._ids(word), -1)
                )
        delimited_ids = np.asarray(delimited_ids)
        ends = np.flatnonzero(delimited_ids < 0) - np.arange(len(words))
        return to_list_array(
            delimited_ids[delimited_ids >= 0].astype(np.uint32), np.append(0, ends)
        )

    def _forget_words(self) -> None:
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
