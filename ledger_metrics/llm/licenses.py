"""License detection using a positional inverted index of rare words.

1. Compute the document frequency and IDF of every template word in a single pass.
2. Index each template by its highest-IDF words and their offsets. Enough words are indexed that a
   passage containing none of them cannot reach the minimum score.
3. For each indexed word in a text, the postings give candidate start positions. The remaining
   template words are matched against the text by their position relative to that start.
4. Accept a candidate only if it contains the template's key phrases verbatim.

The index size depends on the templates rather than the corpus, so texts are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, explode

from ledger_metrics.llm.license_templates import TEMPLATES, Template
from ledger_metrics.llm.words import ALPHANUMERIC, Words, distinct_per_text
from ledger_metrics.llm.workers import to_list_array, map_text_batches, to_struct_array

MIN_SCORE = 0.7
MAX_DRIFT = 4

_MATCH_SCHEMA = "template string, label string, word long, start_word long, end_word long, score double"
_UNKNOWN_WORD_ID = -1
_SIEVE_BITS = 16
_CANDIDATES_PER_STEP = 4096


class LicenseVocabulary:
    """Maps the words in a set of templates to integer IDs."""

    def __init__(self, templates: Sequence[Template]):
        texts = pa.array([template.text for template in templates], pa.string())
        self.hashes = np.unique(_tokenize(texts).hashes())
        self._sieve = np.zeros(2**_SIEVE_BITS, bool)
        self._sieve[self.hashes.astype(np.uint16)] = True

    def number(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's ID (`_UNKNOWN_WORD_ID` for most words) and the per-text offsets."""
        words = _tokenize(texts)
        hashes = words.hashes()
        candidates = np.flatnonzero(self._sieve[hashes.astype(np.uint16)])
        vocab_indices = np.searchsorted(self.hashes, hashes[candidates])
        in_vocab = self.hashes.take(vocab_indices, mode="clip") == hashes[candidates]
        word_ids = np.full(len(hashes), _UNKNOWN_WORD_ID, np.int32)
        word_ids[candidates[in_vocab]] = vocab_indices[in_vocab]
        return word_ids, words.offsets

    def present(self, texts: pa.Array) -> pa.Array:
        """Return the distinct in-vocabulary word IDs of each text."""
        word_ids, offsets = self.number(texts)
        known = np.flatnonzero(word_ids != _UNKNOWN_WORD_ID)
        return to_list_array(
            *distinct_per_text(word_ids[known], np.searchsorted(known, offsets))
        )


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template's word IDs, normalized IDF weights and key phrase spans."""

    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[slice]

    def rarest_offsets(self, min_score: float) -> np.ndarray:
        """Return the offsets of the fewest rare words without which `min_score` is unreachable."""
        rarest_first = np.argsort(-self.weights, kind="stable")
        suffix_sums = np.cumsum(self.weights[rarest_first][::-1])[::-1]
        return rarest_first[suffix_sums.round(9) >= min_score]

    def verify(self, passages: np.ndarray, min_score: float) -> tuple[np.ndarray, ...]:
        """Return each passage's match flag, the drift of its first key phrase, and its score.

        A passage is a candidate's words plus MAX_DRIFT words of context on each side.
        """
        word_matches = (
            sliding_window_view(passages, len(self.words), axis=1) == self.words
        )
        scores = (word_matches.any(axis=1) @ self.weights).round(9)
        phrase_hits = [
            word_matches[:, :, span].all(axis=2) for span in self.key_phrases
        ]
        is_match = (scores >= min_score) & np.all(
            [hit.any(axis=1) for hit in phrase_hits], axis=0
        )
        drifts = np.array(sorted(range(-MAX_DRIFT, MAX_DRIFT + 1), key=abs))
        return (
            is_match,
            drifts[phrase_hits[0][:, drifts + MAX_DRIFT].argmax(axis=1)],
            scores,
        )


class LicenseIndex:
    """An inverted index from rare words to (template ID, offset) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        documents: int,
        doc_frequencies: Mapping[int, int],
        min_score: float = MIN_SCORE,
    ):
        if not 0 < min_score <= 1:
            raise ValueError("min_score must be above 0 and at most 1")
        self.templates = templates
        self.min_score = min_score
        self.words = LicenseVocabulary(templates)
        counts = np.array(
            [doc_frequencies.get(i, 0) for i in range(len(self.words.hashes))]
        )
        idf = np.log((1 + documents) / (1 + counts)) + 1
        self._entries = [self._entry(template, idf) for template in templates]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for template_id, entry in enumerate(self._entries):
            for offset in entry.rarest_offsets(min_score).tolist():
                self.postings.setdefault(int(entry.words[offset]), []).append(
                    (template_id, offset)
                )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and license matches for each text."""
        word_ids, offsets = self.words.number(texts)
        best_scores: dict[tuple[int, int, int], float] = {}
        for template_id, candidates in self._candidates(word_ids, offsets).items():
            entry = self._entries[template_id]
            window_offsets = np.arange(-MAX_DRIFT, len(entry.words) + MAX_DRIFT)
            for batch_start in range(0, len(candidates), _CANDIDATES_PER_STEP):
                rows, starts = candidates[
                    batch_start : batch_start + _CANDIDATES_PER_STEP
                ].T
                positions = starts[:, None] + window_offsets
                in_text = (positions >= offsets[rows, None]) & (
                    positions < offsets[rows + 1, None]
                )
                passages = np.where(
                    in_text, word_ids.take(positions, mode="clip"), _UNKNOWN_WORD_ID
                )
                is_match, drifts, scores = entry.verify(passages, self.min_score)
                phrase_starts = (
                    starts + drifts + entry.key_phrases[0].start - offsets[rows]
                )
                for index in np.flatnonzero(is_match):
                    key = int(rows[index]), int(phrase_starts[index]), template_id
                    best_scores[key] = max(
                        best_scores.get(key, 0.0), float(scores[index])
                    )
        n_words = np.diff(offsets)
        matches = [[] for _ in n_words]
        for (row, phrase_start, template_id), score in sorted(best_scores.items()):
            matches[row].append(
                self._describe(template_id, phrase_start, score, int(n_words[row]))
            )
        return to_struct_array(n_words=n_words, matches=matches)

    def _candidates(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Look up each template's distinct (text index, start position) pairs in the postings."""
        known = np.flatnonzero(word_ids != _UNKNOWN_WORD_ID)
        hits = known[np.isin(word_ids[known], list(self.postings))]
        candidates: dict[int, list[np.ndarray]] = {}
        for word_id in np.unique(word_ids[hits]).tolist():
            positions = hits[word_ids[hits] == word_id]
            rows = np.searchsorted(offsets, positions, side="right") - 1
            for template_id, offset in self.postings[word_id]:
                candidates.setdefault(template_id, []).append(
                    np.column_stack([rows, positions - offset])
                )
        return {
            template_id: np.unique(np.vstack(pairs), axis=0)
            for template_id, pairs in candidates.items()
        }

    def _describe(
        self, template_id: int, phrase_start: int, score: float, n_words: int
    ) -> dict:
        template = self.templates[template_id]
        entry = self._entries[template_id]
        start = phrase_start - entry.key_phrases[0].start
        return {
            "template": template.name,
            "label": template.label,
            "word": phrase_start,
            "start_word": max(start, 0),
            "end_word": min(start + len(entry.words), n_words),
            "score": score,
        }

    def _entry(self, template: Template, idf: np.ndarray) -> _IndexedTemplate:
        word_ids, offsets = self.words.number(
            pa.array([template.text, *template.key_phrases])
        )
        words, *phrases = np.split(word_ids, offsets[1:-1])
        spans = [_find_phrase(phrase, words) for phrase in phrases]
        if not spans or None in spans:
            raise ValueError(
                f"template {template.name!r} needs key phrases that occur in its text"
            )
        return _IndexedTemplate(words, idf[words] / idf[words].sum(), spans)


def build_license_index(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> LicenseIndex:
    """Build a template index using IDF weights computed over all of `docs`.

    A match's score is the IDF-weighted fraction of template words found within MAX_DRIFT words of
    their expected positions. It must be at least `min_score`.
    """
    word_ids = map_text_batches(
        docs.sparkSession, LicenseVocabulary(templates).present, "array<int>"
    )
    # Append _UNKNOWN_WORD_ID to every document so that its count is the total document count.
    words = docs.select(explode(array_append(word_ids, _UNKNOWN_WORD_ID)).alias("word"))
    counts = dict(words.groupBy("word").count().collect())
    return LicenseIndex(templates, counts.get(_UNKNOWN_WORD_ID, 0), counts, min_score)


def with_license_matches(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Add `n_words` and license `matches` for each full text, replacing columns of those names.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z are lowercased. Each match
    has a `template`, `label` and `score`, the start position of its first key phrase (`word`), and
    the template's span from `start_word` to `end_word` (exclusive). Positions are zero-based, and
    matches are sorted by `word`, then by template order.

    Null text has no words. Rows are scanned independently, so duplicates are preserved and empty
    input stays empty. Only the text column is read.
    """
    result_schema = f"n_words long, matches array<struct<{_MATCH_SCHEMA}>>"
    result = map_text_batches(docs.sparkSession, index.scan, result_schema)
    return docs.withColumns(
        {"n_words": result["n_words"], "matches": result["matches"]}
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _find_phrase(phrase: np.ndarray, words: np.ndarray) -> slice | None:
    spans = (slice(start, start + len(phrase)) for start in range(len(words)))
    return next(
        (s for s in spans if len(phrase) and np.array_equal(words[s], phrase)), None
    )
