import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ledger_metrics.llm import jobs, quality
from ledger_metrics.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    with_quality_scores,
)
from ledger_metrics.llm.rows import read_table
from ledger_metrics.scaling.scratch import create_small_table
from tests.building import records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    junk,
    prose,
    read_rows,
    write_corpus,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def training(spark):
    texts = [(prose if seed % 3 else junk)(20 + seed, seed) for seed in range(150)]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(150)]
    return create_documents_df(spark, texts), create_small_table(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3))
    labels = np.sign(features @ [1, -2, 0.5] + 0.5 + rng.normal(size=60))
    weights, bias = quality.dual_coordinate_descent(
        [np.arange(3)] * 60,
        list(features),
        labels,
        cost=0.5,
        tolerance=1e-7,
        max_epochs=5000,
    )

    def objective(params: np.ndarray) -> float:
        margins = labels * (features @ params[:3] + params[3])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    fitted_params = np.array([*weights[:3], bias])
    perturbed_params = fitted_params + rng.normal(size=(2000, 4)) * rng.choice(
        [0.3, 0.01], (2000, 1)
    )
    assert objective(fitted_params) <= min(map(objective, perturbed_params)) + 1e-6


def test_nbsvm_computes_smoothed_log_count_ratios():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = quality.fit_nbsvm(rows, np.array([True, True, False]), cost=1).ratios
    positive_freqs = np.array([3, 2, 1]) / 4
    negative_freqs = np.array([1, 2, 2]) / 3
    assert (
        ratios[:3] == pytest.approx(np.log(positive_freqs / negative_freqs))
        and not ratios[3:].any()
    )


def test_classifies_unseen_texts_of_varying_length(model):
    cases = [(n_words, 1000 + seed) for n_words in (24, 200, 5000) for seed in range(8)]
    assert (
        min(model.scores(pa.array([prose(*case) for case in cases])).to_pylist()) > 0.7
    )
    assert (
        max(model.scores(pa.array([junk(*case) for case in cases])).to_pylist()) < 0.3
    )


def test_model_is_invariant_to_partitioning_and_duplicates(training, model):
    docs, labels = (df.union(df).repartition(5) for df in training)
    assert np.array_equal(fit_quality_model(docs, labels).weights, model.weights)


def test_training_sample_respects_row_and_indicator_limits(training):
    assert (
        len(
            quality._collect_training_sample(
                *training, max_rows=40, max_indicators=10**9
            )[0]
        )
        == 40
    )
    rows, _ = quality._collect_training_sample(
        *training, max_rows=150, max_indicators=3000
    )
    assert 2000 < sum(map(len, rows)) <= 3000


def test_score_quality_is_accurate_on_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    rows = records(jobs.score_quality(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    for label in (0, 1):
        predictions = [
            r["predicted"]
            for r in rows
            if r["held_out"] and true_labels.get(r["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    altered_dir = write_corpus(
        tmp_path, labels=labels.withColumn("quality", flipped_label)
    )
    original, altered = (
        jobs.train_quality_model(docs, data_dir)
        for data_dir in (sample_dir, altered_dir)
    )
    assert (
        np.array_equal(original.weights, altered.weights)
        and original.slope == altered.slope
    )


def test_handles_edge_case_rows(odd_docs, model):
    scores = collect_tuples(with_quality_scores(odd_docs, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score == 0} == {1, 2, 3}
    filtered_df = filter_by_quality_score(odd_docs, model, 0.7)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.7
    ]


@pytest.mark.parametrize(
    ("labels", "is_good"),
    [
        ([], True),
        ([(4, 1), (1, 0), (5, 0), (5, 1), (8, None), (None, 0), (99, 0)], True),
        ([(4, 0)], False),
    ],
)
def test_single_class_labels_produce_constant_prediction(
    spark, odd_docs, labels, is_good
):
    model = fit_quality_model(odd_docs, create_small_table(spark, labels, LABEL_SCHEMA))
    assert (model.scores(pa.array([prose(30, 0)]))[0].as_py() >= 0.7) == is_good


def test_handles_empty_input(no_docs, training):
    assert with_quality_scores(
        no_docs, fit_quality_model(no_docs, training[1])
    ).isEmpty()
