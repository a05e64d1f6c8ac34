"""Text quality classifier using an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary indicators of its hashed word and word-shape n-grams. These are
scaled by the log-count ratio between the two classes, and a linear hinge-loss model is fitted by
dual coordinate descent (Hsieh et al., 2008). Platt scaling (Platt, 1999), fitted on out-of-fold
margins, converts the margin to a probability.

Training uses a bounded sample of the labelled rows. Scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from ledger_metrics.llm.logistic import fit_logistic, sigmoid
from ledger_metrics.llm.rows import row_key
from ledger_metrics.llm.words import Words, hash_ngrams, splitmix64
from ledger_metrics.llm.workers import to_list_array, map_text_batches
from ledger_metrics.scaling.scratch import materialize, scratch_scope

WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)
NUM_WORD_FEATURES = 2**19
NUM_SHAPE_FEATURES = 2**16
NUM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES

_CALIBRATION_FOLDS = 4
_MAX_EPOCHS = 40
_TOLERANCE = 0.1

# Word-shape class per byte: "a" (lowercase or non-ASCII), "A" (uppercase), "0" (digit) or itself.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class Indicators:
    """A binary CSR matrix: `features[offsets[t]:offsets[t + 1]]` are text `t`'s sorted indices."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Indicators":
        words = Words.of(texts)
        hashes = words.hashes()
        feature_groups = (
            (hashes, WORD_NGRAMS, 0, NUM_WORD_FEATURES),
            (
                _hash_word_shapes(words, hashes),
                SHAPE_NGRAMS,
                NUM_WORD_FEATURES,
                NUM_SHAPE_FEATURES,
            ),
        )
        text_starts = np.arange(len(texts) + 1) * NUM_FEATURES
        indices = []
        for tokens, ngram_sizes, feature_offset, num_buckets in feature_groups:
            for size in ngram_sizes:
                ngrams, offsets = hash_ngrams(tokens, words.offsets, size)
                starts = np.repeat(text_starts[:-1] + feature_offset, np.diff(offsets))
                indices.append(starts + (ngrams.view(np.int64) & (num_buckets - 1)))
        indices = np.sort(np.concatenate(indices))
        indices = indices[np.diff(indices, prepend=-1) > 0]
        return cls(
            (indices % NUM_FEATURES).astype(np.int32),
            np.searchsorted(indices, text_starts),
        )

    def rows(self) -> list[np.ndarray]:
        return np.split(self.features, self.offsets[1:])[:-1]


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: log-count `ratios`, SVM `weights` and `bias`, and calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return (
            np.array(
                [
                    _normalize_features(row, self.ratios) @ self.weights[row]
                    for row in rows
                ]
            )
            + self.bias
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality. Texts with no words score 0."""
        indicators = Indicators.of(texts)
        scores = sigmoid(self.slope * self.margins(indicators.rows()) + self.intercept)
        return pa.array(np.where(np.diff(indicators.offsets) > 0, scores, 0.0))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_indicators: int = 20_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Fit a calibrated model on documents whose `quality` in `labels` is 1 (high) or 0 (low).

    Samples up to `max_rows` documents by id hash, or fewer if their total n-gram count exceeds
    `max_indicators`. `cost` is the penalty for a margin violation (the SVM's C parameter).

    Null labels, ids with conflicting labels and texts with no words are ignored, and duplicate rows
    count once. With no negative examples, every text with words is treated as high quality.
    """
    rows, is_positive = _collect_training_sample(docs, labels, max_rows, max_indicators)
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(NUM_FEATURES, np.float32)
        log_odds = np.log(len(is_positive) + 3) * (1 if is_positive.all() else -1)
        return QualityModel(zeros, zeros, 0.0, intercept=log_odds)

    folds = np.empty(len(rows), int)
    folds[np.argsort(is_positive, kind="stable")] = (
        np.arange(len(rows)) % _CALIBRATION_FOLDS
    )
    margins = np.empty(len(rows))
    for fold in np.unique(folds):
        train_indices, val_indices = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        model = fit_nbsvm(
            [rows[index] for index in train_indices], is_positive[train_indices], cost
        )
        margins[val_indices] = model.margins([rows[index] for index in val_indices])
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(rows))])
    slope, intercept = fit_logistic(
        design, targets, prior=np.array([4.0, 1.0]), ridge=0.5
    )

    model = fit_nbsvm(rows, is_positive, cost)
    return QualityModel(
        model.ratios, model.weights, model.bias, max(slope, 0.0), intercept
    )


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a `score` column with the quality score of each document's full text.

    Only the text column is read. Null texts and texts with no words score 0. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output.
    """
    return docs.withColumn("score", _score_column(docs, model))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, with all columns unchanged."""
    return docs.filter(_score_column(docs, model) >= min_score)


def fit_nbsvm(
    rows: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> QualityModel:
    """Compute log-count ratios and fit a linear SVM on the indicators scaled by them.

    Each ratio compares an n-gram's smoothed document frequency in the positive and negative class.
    Unseen n-grams get 0, so that unknown words do not bias scores towards the minority class.
    """
    counts = np.zeros((2, NUM_FEATURES))
    for row, label in zip(rows, is_positive.astype(int), strict=True):
        counts[label, row] += 1
    doc_freqs = (counts + 1) / (np.bincount(is_positive, minlength=2)[:, None] + 2)
    ratios = (np.log(doc_freqs[1] / doc_freqs[0]) * counts.any(axis=0)).astype(
        np.float32
    )
    values = [_normalize_features(row, ratios) for row in rows]
    weights, bias = dual_coordinate_descent(
        rows, values, np.where(is_positive, 1.0, -1.0), cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def dual_coordinate_descent(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    cost: float,
    tolerance: float = _TOLERANCE,
    max_epochs: int = _MAX_EPOCHS,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared norm plus `cost` times the hinge loss."""
    weights, bias = np.zeros(NUM_FEATURES), 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(value @ value) + 1 for value in values]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for index in rng.permutation(len(rows)):
            row, value, label = rows[index], values[index], labels[index]
            gradient = label * (weights.take(row) @ value + bias) - 1
            step = (
                min(max(duals[index] - gradient / hessian_diag[index], 0.0), cost)
                - duals[index]
            )
            if step:
                duals[index] += step
                weights[row] += step * label * value
                bias += step * label
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, float(bias)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_batches(
        docs.sparkSession, lambda texts: model_bc.value.scores(texts), "double"
    )


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash the shape of each word's first two and last bytes, and its consecutive repeat count."""
    positions = np.arange(len(hashes))
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[words.offsets] = True
    repeats = positions - np.maximum.accumulate(positions * is_run_start[:-1])
    shapes = np.minimum(repeats, 7).astype(np.uint64)
    for offsets in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _SHAPES[words.data[offsets]]
    return splitmix64(shapes)


def _normalize_features(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return a text's log-count ratios, L2-normalized separately for word and shape features.

    Otherwise the many word features of a long text would dominate its few shape features.
    """
    values = ratios.take(row)
    shape_start = row.searchsorted(NUM_WORD_FEATURES)
    for group in (values[:shape_start], values[shape_start:]):
        group /= np.sqrt(group @ group) or 1
    return values


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_indicators: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the sampled documents' feature indices and boolean labels to the driver."""

    def extract_features(texts: pa.Array) -> pa.Array:
        indicators = Indicators.of(texts)
        return to_list_array(indicators.features, indicators.offsets)

    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = map_text_batches(docs.sparkSession, extract_features, "array<int>")
    sample_key = xxhash64(row_key()).alias("draw")
    with scratch_scope():
        featurized = examples.select(sample_key, "quality", features.alias("features"))
        deduped = materialize(featurized.dropDuplicates(["draw"])).filter(
            F.size("features") > 0
        )
        sizes = (
            deduped.select("draw", F.size("features"))
            .orderBy("draw")
            .limit(max_rows)
            .toArrow()
        )
        selected_keys = sizes[0].to_numpy()[
            np.cumsum(sizes[1].to_numpy()) <= max_indicators
        ]
        if not len(selected_keys):
            return [], np.zeros(0, bool)
        sample = deduped.filter(col("draw") <= int(selected_keys[-1])).toArrow()
    rows = [row.values.to_numpy() for row in sample["features"]]
    order = np.argsort(sample["draw"].to_numpy())
    return [rows[index] for index in order], sample["quality"].to_numpy()[order] == 1
