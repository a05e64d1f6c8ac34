from collections import Counter

import pytest

import corpus_pipeline
from ledger_metrics.scaling.scratch import materialize, create_small_table
from tests.building import collect_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    replace_words,
    junk,
    prose,
    write_corpus,
)

CLEAN, JUNK = range(120), range(120, 160)
EXACT_COPIES = range(160, 170)
NEAR_COPIES = range(170, 180)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = [prose(150 + seed, seed) for seed in CLEAN] + [
        junk(150, seed) for seed in JUNK
    ]
    texts += [texts[doc_id % 3].replace(". ", ".\n") for doc_id in EXACT_COPIES]
    texts += [replace_words(texts[doc_id % 5], 1, doc_id) for doc_id in NEAR_COPIES]
    rows = [
        (
            doc_id,
            text,
            "de" if doc_id % 4 == 0 else "en",
            f"source{doc_id % 3}",
            len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK) if doc_id % 5
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=create_small_table(spark, rows, DOCUMENT_SCHEMA),
        labels=create_small_table(spark, labels, "doc_id long, quality int"),
    )


def test_stages_retain_expected_documents_and_match_end_to_end_run(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    schema, ids_by_stage = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = {doc_id for (doc_id,) in collect_tuples(docs, "doc_id")}
    assert ids_by_stage["quality"] == {*CLEAN, *EXACT_COPIES, *NEAR_COPIES}
    assert ids_by_stage["exact_dedup"] == {*CLEAN, *NEAR_COPIES}
    assert ids_by_stage["near_dedup"] == set(CLEAN)
    assert (
        ids_by_stage["packing"] == ids_by_stage["mixing"] < set(CLEAN)
        and 40 < len(ids_by_stage["mixing"]) < 80
    )
    assert sorted(collect_tuples(corpus_pipeline.run(spark, corpus_dir))) == sorted(
        collect_tuples(docs)
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_filters_edge_case_rows_without_modifying_them(
    spark, corpus_dir, odd_docs, name
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, corpus_dir)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert (
        Counter()
        < Counter(collect_tuples(filtered_df, *odd_docs.columns[:5]))
        < Counter(EDGE_CASE_ROWS)
    )


def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path):
    labels = create_small_table(spark, [], "doc_id long, quality int")
    data_dir = write_corpus(tmp_path, documents=no_docs, labels=labels)
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
