"""Tests for main text extraction, using synthetic HTML pages."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledger_metrics.llm.dom import Page
from ledger_metrics.llm.main_text import Forest, fit_content_model, with_main_text
from ledger_metrics.scaling.scratch import create_small_table
from tests.building import collect_tuples
from tests.llm.corpora import prose, with_conflicting_columns

LABELLED_PAGE_SCHEMA = "html string, main_text string"

HTML_TEMPLATES = (
    "<nav>{links}</nav><article>{article}</article><aside>{other}</aside><footer>{line}</footer>",
    '<div class="menu">{links}</div><div class="ad">{line}</div><div class="post">{article}</div>'
    '<div id="comments">{other}</div>',
    "<table><tr><td>{links}<td>{article}</table><div>&copy; {line}</div>",
    '<form><div class="has-sidebar"><div>{article}<div class="share">{links}</div></div>'
    '<div class="sidebar">{other}</div></div></form>',
)


def labelled_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def generate_paragraphs(min_count: int) -> list[str]:
        count = rng.randint(min_count, 6)
        return [prose(rng.randint(3, 60), rng.randrange(10**9)) for _ in range(count)]

    headline, *body = generate_paragraphs(2)
    html = HTML_TEMPLATES[seed % len(HTML_TEMPLATES)].format(
        links="".join(f'<li><a href="/">link {i}</a>' for i in range(4)),
        article=f"<h1>{headline}</h1><p>" + "<p>".join(body),
        other="<p>" + "<p>".join(generate_paragraphs(1)),
        line=prose(12, -seed),
    )
    return html, "\n".join([headline, *body])


@pytest.fixture(scope="module")
def model(spark):
    pages = [*map(labelled_page, range(80)), (None, "no page"), ("<p>no label", None)]
    return fit_content_model(create_small_table(spark, pages, LABELLED_PAGE_SCHEMA))


def test_marginals_match_brute_force_enumeration():
    forest = Forest(
        [6, 1, 2], [0, 0, 1, 1, 0, 3, 0, 0, 0], depths=[0, 1, 2, 2, 1, 3, 0, 0, 1]
    )
    parents = {1: 0, 2: 1, 3: 1, 4: 0, 5: 3, 8: 7}
    fields, couplings = np.random.default_rng(0).normal(size=(2, 9)) * 2
    labellings = np.array(list(product([0, 1], repeat=9)))
    is_orphan_content = np.zeros_like(labellings)
    for child, parent in parents.items():
        is_orphan_content[:, child] = labellings[:, child] * (1 - labellings[:, parent])
    weights = np.exp(labellings @ fields - is_orphan_content @ couplings)
    content_probs, orphan_probs = forest.marginals(fields, couplings)
    assert content_probs == pytest.approx(weights @ labellings / weights.sum())
    assert orphan_probs == pytest.approx(weights @ is_orphan_content / weights.sum())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&amp;lt; &lt;b&gt; &#233;&#x41; &copy; a&nbsp;b AT&T",
            ["&lt; <b> éA © a b AT&T"],
        ),
        ('<script>"</p><p>x"</script><style>p{}</style><!-- <p>y -->z', ["z"]),
        (
            "<title>t</title><div hidden><p>x</div><i style='display: none'>y</i>z",
            ["z"],
        ),
        ("<div>a<div>b</div>c</span></p></div></div>d", ["a", "b", "c", "d"]),
        ('<P CLASS="a>b">1 < 2</P><![odd]><![CDATA[x]]><?pi?>3', ["1 < 2", "3"]),
        ('<p>cut off <a href="x', ["cut off"]),
        ("<p>a &#" + "9" * 5000 + "; b", ["a � b"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in Page.parse(html).nodes if node.text] == blocks


def test_extraction_is_accurate_on_held_out_pages(model):
    htmls, expected = zip(*map(labelled_page, range(1000, 1100)))
    actual = model.main_texts(pa.array(htmls)).to_pylist()
    assert (
        sum(text == expected_text for text, expected_text in zip(actual, expected))
        >= 98
    )
    assert min(model.couplings) > 0


def test_extracts_short_article_despite_long_comment_thread(model):
    comments_html = "".join(f"<div><p>{prose(80, seed)}</div>" for seed in range(500))
    html = f'<article><h1>Short</h1><p>Very short.</article><div id="comments">{comments_html}</div>'
    assert model.main_texts(pa.array([html])).to_pylist() == ["Short\nVery short."]


def test_handles_edge_case_rows(spark, model):
    body = [prose(40, seed) for seed in range(5000)]
    pages = [
        (None, ""),
        ("", ""),
        ("<html><nav><a href='/'>home</a></nav>", ""),
        labelled_page(7),
        labelled_page(7),
        ("<article><h1>Long</h1><p>" + "<p>".join(body), "\n".join(["Long", *body])),
        ("<div>" * 5000 + "<h1>Deep</h1><p>" + body[0], f"Deep\n{body[0]}"),
    ]
    pages_df = with_conflicting_columns(
        create_small_table(spark, pages, "html string, text string")
    )
    extracted_df = with_main_text(pages_df, model)
    assert (
        extracted_df.columns == pages_df.columns
        and collect_tuples(extracted_df, "html", "text") == pages
    )


def test_empty_input_is_accepted_for_extraction_but_rejected_for_training(spark, model):
    empty_df = create_small_table(spark, [], LABELLED_PAGE_SCHEMA)
    assert with_main_text(empty_df, model).isEmpty()
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_content_model(empty_df)
