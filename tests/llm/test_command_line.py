"""CLI tests. All pages, hosts and URL lists are synthetic."""

import pytest

from ledger_metrics.llm.__main__ import main
from ledger_metrics.llm.jobs import JOBS
from ledger_metrics.scaling.scratch import create_small_table
from tests.building import collect_tuples
from tests.llm.corpora import create_documents_df, write_corpus
from tests.llm.test_main_text import LABELLED_PAGE_SCHEMA, labelled_page
from tests.llm.test_url_filters import (
    CAPTURE_SCHEMA,
    LIST_ENTRY_SCHEMA,
    LIST_ENTRY_HISTORY,
    day_to_timestamp,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(tables: dict, *args: str):
        output_path = str(tmp_path / "result")
        assert (
            main([*args, write_corpus(tmp_path, **tables), "--output", output_path])
            == 0
        )
        return spark.read.parquet(output_path)

    return run_cli


def test_extract_pages_learns_from_labelled_pages(spark, run):
    html, text = labelled_page(100)
    tables = {
        "labelled_pages": create_small_table(
            spark, map(labelled_page, range(20)), LABELLED_PAGE_SCHEMA
        ),
        "pages": create_small_table(spark, [(7, html)], "page_id long, html string"),
    }
    assert collect_tuples(run(tables, "extract_pages")) == [(7, text)]


def test_filter_urls_flags_blocked_captures(spark, run):
    tables = {
        "captures": create_small_table(
            spark, [("http://bad.example/", day_to_timestamp(15))], CAPTURE_SCHEMA
        ),
        "url_lists": create_small_table(spark, LIST_ENTRY_HISTORY, LIST_ENTRY_SCHEMA),
    }
    assert collect_tuples(run(tables, "filter_urls"), "blocked") == [(True,)]


def test_fingerprints_ignore_whitespace(spark, run):
    fingerprints_df = run(
        {"documents": create_documents_df(spark, ["a b", "a\nb", "b a"])},
        "fingerprint_documents",
    )
    first, second, third = (
        fingerprint for _, fingerprint in sorted(collect_tuples(fingerprints_df))
    )
    assert first == second != third


def test_job_kwargs_are_exposed_as_cli_options(spark, run):
    mixed_df = run(
        {"documents": create_documents_df(spark, ["a b"] * 8)},
        "mix_sources",
        "--keep-share",
        "0.25",
    )
    assert set(collect_tuples(mixed_df, "probability")) == {(0.25,)}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())
