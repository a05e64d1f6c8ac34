import random
import re

import pyarrow as pa
import pytest

from ledger_metrics.llm import jobs
from ledger_metrics.llm.license_templates import STANDARD_TEXTS, TEMPLATES, Template
from ledger_metrics.llm.licenses import (
    LicenseIndex,
    build_license_index,
    with_license_matches,
)
from tests.building import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, prose, write_corpus

LICENSE_IDS_BY_NAME = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MIT_GRANT = STANDARD_TEXTS[0].text


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text: str | None) -> tuple:
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_IDS_BY_NAME.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.encode().split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def scan(*texts: str, templates=TEMPLATES) -> list[list[dict]]:
    return (
        LicenseIndex(templates, 0, {})
        .scan(pa.array(texts))
        .field("matches")
        .to_pylist()
    )


def test_scan_licenses_finds_all_occurrences_of_license_names(spark, tmp_path):
    rng = random.Random(0)
    words = "MIT mit Apache general Public license LICENSE licenses é the".split()
    separators = [" ", " ", "\n", "-", "_", "", " ", "!!! "]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(400)
    ]
    texts += ["the mit", "license", "general public license " * 5000, None]
    result_df = jobs.scan_licenses(
        spark, write_corpus(tmp_path, documents=create_documents_df(spark, texts))
    )
    rows = sorted(collect_tuples(result_df))
    assert [row[1:6] for row in rows] == list(map(brute_force, texts))
    assert all(
        labels == base_labels and score == bool(base_labels)
        for *_, base_labels, labels, score in rows
    )


def test_reformatted_notice_matches_at_correct_word_offsets():
    commented_notice = " * " + MIT_GRANT.upper().replace(", ", ",\n * ")
    [[match]] = scan(f"{prose(50, 1)}\n{commented_notice}\n{prose(50, 2)}")
    assert (match["label"], match["score"]) == ("mit", 1)
    assert (match["start_word"], match["end_word"]) == (
        50,
        50 + len(tokenize_words(MIT_GRANT)),
    )


def test_small_edits_lower_score_and_large_edits_prevent_match():
    lightly_edited = MIT_GRANT.replace("any person", "each and every user").replace(
        "associated ", ""
    )
    heavily_edited = (
        "Permission is hereby granted " + "blah " * 23 + "without restriction"
    )
    [match], heavily_edited_matches = scan(lightly_edited, heavily_edited)
    assert 0.8 < match["score"] < 1 and not heavily_edited_matches


def test_match_requires_exact_key_phrases():
    assert scan(MIT_GRANT.replace("is hereby granted", "is hereby not granted")) == [[]]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        ("the GNU Lesser General Public License", {"lgpl", "gpl"}),
        ("// SPDX-License-Identifier: Apache-2.0", {"apache"}),
        ("The general public has a license to read what MIT wrote.", set()),
    ],
)
def test_short_notices_match_expected_labels(text, labels):
    assert {match["label"] for match in scan(text)[0]} == labels


def test_index_postings_contain_only_rare_corpus_words(spark):
    docs = create_documents_df(
        spark, ["the free license"] * 50 + ["the free zlib license"]
    )
    index = build_license_index(
        docs, [Template.phrase("zlib", "the free zlib license")]
    )
    assert list(index.postings.values()) == [[(0, 2)]]
    assert with_license_matches(docs, index).filter("size(matches) = 1").count() == 1


def test_handles_edge_case_rows(odd_docs, plan_of):
    scanned_df = with_license_matches(odd_docs, build_license_index(odd_docs))
    assert collect_tuples(scanned_df, "n_words", "matches") == [
        (len(tokenize_words(r[1])), []) for r in EDGE_CASE_ROWS
    ]
    plan = plan_of(scanned_df.select("n_words", "matches"))
    assert plan.count("apply(") == 1 and "Exchange" not in plan


def test_handles_empty_input(no_docs):
    assert with_license_matches(no_docs, build_license_index(no_docs)).isEmpty()


def test_rejects_key_phrase_missing_from_template():
    with pytest.raises(ValueError, match="key phrases"):
        scan("", templates=[Template("odd", "odd", "some words", ("other words",))])
