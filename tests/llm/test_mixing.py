import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledger_metrics.llm import jobs, mixing
from ledger_metrics.llm.mixing import (
    Mixture,
    Strata,
    allocate_budget,
    sample_mixture,
    rake,
    with_mixing_decisions,
)
from ledger_metrics.scaling.scratch import materialize, create_small_table
from tests.building import records, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS

TARGET_WEIGHTS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "subject": {"art": 1, "law": 1, "sport": 2},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, f"blog{doc_id}"], [14, 3, 2, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        subject = rng.choices(
            ["art", "law", "sport"], [1, 2, 3 if lang == "en" else 1]
        )[0]
        rows.append((doc_id, "", source, lang, subject, rng.randint(1, 500)))
    schema = "doc_id long, text string, source string, lang string, subject string, size long"
    return materialize(create_small_table(spark, rows, schema))


@pytest.fixture(scope="module")
def strata(spark):
    return Strata(col("size"), {name: col(name) for name in TARGET_WEIGHTS})


def sum_tokens_by(
    rows: list[dict], dimension: str, weight_col: str | None = None
) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row["n_tokens"] * (
            row[weight_col] if weight_col else 1
        )
    return +totals


def compute_proportions(totals: dict) -> dict:
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    levels = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    row_factors, col_factors = rake(
        tokens, levels, [np.array([60.0, 40]), np.array([30.0, 70])]
    )
    fitted = (tokens * row_factors[levels[0]] * col_factors[levels[1]]).reshape(2, 2)
    assert [*fitted.sum(axis=1), *fitted.sum(axis=0)] == pytest.approx([60, 40, 30, 70])
    assert fitted[0, 0] * fitted[1, 1] / (fitted[0, 1] * fitted[1, 0]) == pytest.approx(
        6
    )


def test_allocate_budget_redistributes_unused_share_of_exhausted_level():
    totals = allocate_budget(
        np.array([10.0, 35, 500, 500]), np.array([1.0, 1, 1, 0]), 90
    )
    assert totals == pytest.approx([10, 35, 45, 0])


def test_targets_are_met_in_expectation_and_approximately_in_sample(corpus, strata):
    rows = records(
        with_mixing_decisions(corpus, Mixture(TARGET_WEIGHTS, keep_share=0.3), strata)
    )
    for name, weights in TARGET_WEIGHTS.items():
        assert compute_proportions(
            sum_tokens_by(rows, name, "probability")
        ) == pytest.approx(compute_proportions(weights))
        assert compute_proportions(
            sum_tokens_by(rows, name, "selected")
        ) == pytest.approx(compute_proportions(weights), abs=0.02)
    weighted_tokens = sum_tokens_by(rows, "lang", "probability").total()
    assert weighted_tokens == pytest.approx(0.3 * sum_tokens_by(rows, "lang").total())
    assert all(0 <= row["probability"] <= 1 for row in rows)


def test_each_rare_value_meets_its_token_target(corpus, strata):
    rows = records(with_mixing_decisions(corpus, Mixture(keep_share=0.2), strata))
    for name in TARGET_WEIGHTS:
        totals = sum_tokens_by(rows, name)
        available = np.array(list(totals.values()), float)
        targets = allocate_budget(available, available**0.5, 0.2 * available.sum())
        assert sum_tokens_by(rows, name, "probability") == pytest.approx(
            dict(zip(totals, targets))
        )


@pytest.mark.parametrize("on_cluster", [False, True])
def test_long_tail_sources_have_higher_sampling_rate_than_dominant_source(
    spark, monkeypatch, without_broadcasts, on_cluster
):
    if on_cluster:
        monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 0)
    docs = spark.range(1500).selectExpr(
        "id AS doc_id",
        "'a b' AS text",
        "if(id < 500, 'hot', string(id)) AS source",
        "'en' AS lang",
    )
    tail_probability = 750 / (500**0.5 + 1000)
    expected = [tail_probability / 500**0.5] * 500 + [tail_probability] * 1000
    actual = sorted(
        collect_tuples(with_mixing_decisions(docs), "doc_id", "probability")
    )
    assert [probability for _, probability in actual] == pytest.approx(expected)


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    sizes_by_source = {
        "web": (900, 400, 50),
        None: (200, 100, 7),
        "blog": (2, 1, 0),
        "idle": (0, 0, 9),
    }
    rows = [
        (size, f"{source} {lang}", source, lang, size)
        for source, sizes in sizes_by_source.items()
        for lang, size in zip(("en", None, "fr"), sizes)
    ]
    docs = create_small_table(
        spark, rows, "doc_id long, text string, source string, lang string, n long"
    )
    strata = Strata(col("n"), {name: col(name) for name in ("source", "lang")})
    mixture = Mixture({"lang": {"en": 3, None: 2, "absent": 1}}, keep_share=0.3)

    def compute_probabilities() -> dict:
        return dict(
            collect_tuples(
                with_mixing_decisions(docs, mixture, strata), "text", "probability"
            )
        )

    expected = compute_probabilities()
    assert [expected["blog en"], expected["web fr"]] == pytest.approx([1, 0])
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 0)
    assert compute_probabilities() == pytest.approx(expected, abs=1e-9)


def test_joined_and_inlined_probabilities_match_on_edge_case_rows(
    odd_docs, monkeypatch, without_broadcasts
):
    def collect_results() -> list:
        result_dfs = with_mixing_decisions(odd_docs), sample_mixture(odd_docs)
        return [(df.dtypes, sorted(collect_tuples(df), key=str)) for df in result_dfs]

    expected = collect_results()
    monkeypatch.setattr(mixing, "_VALUES_IN_PLAN", 0)
    assert collect_results() == expected


def test_sample_depends_on_seed_but_not_partitioning(corpus, strata, plan_of):
    def sample_doc_ids(docs, seed: int) -> set:
        return set(
            collect_tuples(
                sample_mixture(docs, Mixture(TARGET_WEIGHTS, 0.3, seed=seed), strata),
                "doc_id",
            )
        )

    assert (
        sample_doc_ids(corpus, 0)
        == sample_doc_ids(corpus.repartition(5), 0)
        != sample_doc_ids(corpus, 1)
    )
    assert "Exchange" not in plan_of(
        sample_mixture(corpus, Mixture(TARGET_WEIGHTS), strata)
    )


def test_conflicting_targets_yield_valid_probabilities():
    targets = np.array([[90.0, 10], [50, 50]])
    factors = rake(np.array([100.0, 100]), [np.arange(2)] * 2, targets)
    assert all(0 < probability <= 1 for probability in factors[0] * factors[1])


def test_mix_sources_applies_square_root_smoothing_to_every_dimension(
    spark, sample_data
):
    rows = records(jobs.mix_sources(spark, str(sample_data / "sf0.01")))
    for name in ("source", "lang", "topic"):
        expected = compute_proportions(
            {value: total**0.5 for value, total in sum_tokens_by(rows, name).items()}
        )
        assert compute_proportions(
            sum_tokens_by(rows, name, "probability")
        ) == pytest.approx(expected, abs=0.005)


def test_handles_edge_case_rows(odd_docs):
    rows = collect_tuples(
        with_mixing_decisions(odd_docs), "doc_id", "probability", "selected"
    )
    assert [row[0] for row in rows] == [row[0] for row in EDGE_CASE_ROWS] and rows[
        4
    ] == rows[5]
    assert {doc_id for doc_id, probability, _ in rows if not 0 < probability <= 1} == {
        1,
        2,
        3,
    }
    sampled_df = sample_mixture(odd_docs)
    assert sampled_df.dtypes == odd_docs.dtypes
    assert collect_tuples(sampled_df, "doc_id") == [
        (doc_id,) for doc_id, _, selected in rows if selected
    ]


def test_handles_empty_input(no_docs):
    assert sample_mixture(no_docs).isEmpty()


def test_rejects_invalid_targets(no_docs):
    with pytest.raises(ValueError, match="unknown dimensions"):
        sample_mixture(no_docs, Mixture({"colour": {"red": 1}}))
    with pytest.raises(ValueError, match="negative"):
        Mixture({"lang": {"en": -1}})
