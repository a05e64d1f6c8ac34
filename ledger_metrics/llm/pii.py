"""PII detection with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

1. High-recall patterns extract candidate spans, and format, gazetteer and context labelers vote on
   each.
2. Candidates are counted across the corpus, grouped by kind, votes and shape. The labelers bound
   the number of combinations, so the aggregated result is small.
3. Expectation-maximisation uses those counts to estimate each labeler's reliability and the
   probability that each combination is PII.
4. A logistic span classifier is trained on these soft labels and applied to every candidate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, explode, lit, transform

from ledger_metrics.llm.logistic import fit_logistic, logit, sigmoid
from ledger_metrics.llm.pii_labelers import KINDS, LABELERS, RULE_KINDS, Kind
from ledger_metrics.llm.workers import decode_texts, map_text_batches

MIN_PROBABILITY = 0.6

# Priors for PII prevalence among candidates and for labeler accuracy. Each is weighted by a fixed
# pseudo-count plus a fraction of the observed count, which stabilises the estimates when labelers
# rarely overlap.
_PRIOR_PREVALENCE = 0.4
_PRIOR_RELIABILITY = 0.85
_PRIOR_CASES = 20
_PRIOR_SHARE = 0.05
_MAX_ITERATIONS = 200

_SHAPE_FEATURES = (
    "is_long",
    "has_digit",
    "has_letter",
    "has_separator",
    "is_monotonous",
)
_NUM_FEATURES = len(KINDS) + 2 * len(LABELERS) + len(_SHAPE_FEATURES)
_CANDIDATE_SCHEMA = (
    "kind string, start int, end int, by_rule boolean, features array<int>"
)


@dataclass(frozen=True)
class LabelModel:
    """PII prevalence per candidate kind, and vote accuracy as `reliability[kind, labeler]`.

    Assumes that labeler errors are independent and that abstentions carry no information.
    """

    prevalence: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the MAP estimate with EM, given candidate `counts` per kind and vote combination."""
        kind_counts = (kinds == np.arange(len(KINDS))[:, None]) * counts
        num_candidates = kind_counts.sum(axis=1)
        num_votes = kind_counts @ (votes != 0)
        model = cls(
            np.full(len(KINDS), _PRIOR_PREVALENCE),
            np.full(num_votes.shape, _PRIOR_RELIABILITY),
        )
        probs = model.posterior(kinds, votes)
        for _ in range(_MAX_ITERATIONS):
            prob_correct = (votes == 1) * probs[:, None] + (votes == -1) * (
                1 - probs[:, None]
            )
            model = cls(
                _smoothed_rate(kind_counts @ probs, num_candidates, _PRIOR_PREVALENCE),
                _smoothed_rate(
                    kind_counts @ prob_correct, num_votes, _PRIOR_RELIABILITY
                ),
            )
            prev_probs = probs
            probs = model.posterior(kinds, votes)
            if np.allclose(prev_probs, probs, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each candidate is PII."""
        evidence = (votes * logit(self.reliability)[kinds]).sum(axis=1)
        return sigmoid(logit(self.prevalence)[kinds] + evidence)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression weights for candidate features, and the label model used to fit them."""

    weights: np.ndarray
    label_model: LabelModel

    def spans(
        self, candidates: Column, min_probability: float = MIN_PROBABILITY
    ) -> Column:
        """Score candidates and keep those that match a rule or reach `min_probability`."""
        weights = lit(self.weights.tolist())

        def score_candidate(candidate: Column) -> Column:
            log_odds = aggregate(
                candidate["features"], lit(0.0), lambda acc, i: acc + weights[i]
            )
            probability = 1 / (1 + exp(-log_odds))
            return candidate.withField("probability", probability).dropFields(
                "features"
            )

        return F.filter(
            transform(candidates, score_candidate),
            lambda span: span["by_rule"] | (span["probability"] >= min_probability),
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a span classifier on labeler votes from all documents, without ground-truth labels."""
    features_df = docs.select(
        explode(_extract_candidates(docs)["features"]).alias("features")
    )
    rows = sorted(features_df.groupBy("features").count().collect())
    counts = np.array([count for _, count in rows], float)
    design = np.zeros((len(rows), _NUM_FEATURES))
    for indicators, (features, _) in zip(design, rows, strict=True):
        indicators[features] = 1
    kind_flags, vote_flags, _ = np.split(
        design, [len(KINDS), -len(_SHAPE_FEATURES)], axis=1
    )
    kinds = kind_flags.argmax(axis=1)
    votes = (vote_flags[:, 0::2] - vote_flags[:, 1::2]).astype(int)

    label_model = LabelModel.fit(kinds, votes, counts)
    targets = label_model.posterior(kinds, votes)
    weights = fit_logistic(design, targets, counts, prior=_prior_weights())
    return SpanClassifier(weights, label_model)


def with_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add or replace a `spans` column with the PII found in each document's full text.

    Each span has a `kind`, `start` and `end` offsets in code points (end exclusive), a `by_rule`
    flag and a `probability`. Spans of different kinds may overlap. If no classifier is given, one
    is fitted on `docs` first.

    Null text yields no spans. Duplicate rows are preserved and each counts when fitting. Empty
    input gives empty output. Only the text column is read.
    """
    classifier = classifier or fit_span_classifier(docs)
    return docs.withColumn("spans", classifier.spans(_extract_candidates(docs)))


def _extract_candidates(docs: DataFrame) -> Column:
    """Return each text's candidate spans, ordered by kind and then by start offset."""
    return map_text_batches(
        docs.sparkSession, _candidates, f"array<struct<{_CANDIDATE_SCHEMA}>>"
    )


def _candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    any_trigger = "|".join(kind.trigger for kind in KINDS)
    matched_rows = np.flatnonzero(pc.match_substring_regex(texts, any_trigger))
    matched_texts = texts.take(matched_rows)
    for kind in KINDS:
        rows = matched_rows[
            np.flatnonzero(pc.match_substring_regex(matched_texts, kind.trigger))
        ]
        for row, text in zip(rows, decode_texts(texts.take(rows)), strict=True):
            candidates[row] += (
                _describe(kind, text, *span) for span in kind.find(text)
            )
    return pa.array(candidates)


def _describe(kind: Kind, text: str, start: int, end: int) -> dict:
    value = text[start:end]
    votes = kind.votes(text, start, end)
    flags = [
        *(kind is other for other in KINDS),
        *(vote == polarity for vote in votes for polarity in (1, -1)),
        len(value) > 20,
        any(map(str.isdigit, value)),
        any(map(str.isalpha, value)),
        not value.isalnum(),
        len(set(value)) < 4,
    ]
    return {
        "kind": kind.name,
        "start": start,
        "end": end,
        "by_rule": kind in RULE_KINDS and votes[LABELERS.index("format")] == 1,
        "features": [index for index, flag in enumerate(flags) if flag],
    }


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    pseudo_count = _PRIOR_CASES + _PRIOR_SHARE * trials
    return (successes + prior * pseudo_count) / (trials + pseudo_count)


def _prior_weights() -> np.ndarray:
    """Convert the priors to feature weights, the fallback for combinations not in the corpus."""
    vote_weights = np.tile([1, -1], len(LABELERS)) * logit(_PRIOR_RELIABILITY)
    kind_weights = np.full(len(KINDS), logit(_PRIOR_PREVALENCE))
    return np.concatenate([kind_weights, vote_weights, np.zeros(len(_SHAPE_FEATURES))])
