"""All HTML pages in this module are synthetic test data."""

import math
from itertools import product

import numpy as np
import pytest

from tableloupe.llm.crf import ChainCrf, compute_marginals
from tableloupe.llm.html_extraction import (
    extract_main_text,
    train_on_crawl,
    train_on_labelled_pages,
)
from tableloupe.llm.page_blocks import Page
from tests.llm.corpus import LONG_TEXT, documents, prose
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, html string"
A = prose(1, 50)
B = prose(2, 30)
C = prose(3, 4)
OTHER = prose(4, 40)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/c">Contact us</a></ul>'

LAYOUTS = {
    "landmarks": f"""<head><title>Site</title><style>p {{}}</style><script>var t = "</p>";</script></head>
        <header><h1>Site</h1><p>Our motto.</p><nav>{MENU}</nav></header><div id="cookie-banner"><p>{OTHER}</p></div>
        <main><article><header><h1>Title</h1></header><p>{A}<div class="ad-slot">{OTHER}</div><p>{B}</p>
        <aside><p>{OTHER}</p></aside><blockquote>{C}</blockquote><footer>Filed under news.</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{OTHER}</p></article><article><p>{OTHER * 4}</p></article>
        </section></main><form><p>Sign up for more.</p><input></form><footer><p>{OTHER}</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div class="siteHeader">Site</div><div id="mainNav">{MENU}</div>
        <div class="post"><h1>Title</h1><div class="entry-content"><p>{A}</p><p>{B}</p><ul><li>{C}</ul></div></div>
        <div class="sidebar"><h3>About</h3><p>{OTHER}</p></div><div class="comment-list"><div class="comment">
        <div class="content"><p>{OTHER}</p></div></div></div><div role="contentinfo">{OTHER}</div>""",
    "no hints": f"""<div>{MENU}</div><div><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>
        <div><h3>More</h3>{MENU}</div><div>&copy; Nobody</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1><p>{A}<p>{B}<p>{C}<tr><td>&copy; Nobody. {MENU}</table>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><article><h1>Title</h1><p>{A}<p>{B}<p>{C}</article></form>",
    "tagged article": f"""<nav>{MENU}</nav><article class="post tag-social has-comments"><h1>Title</h1>
        <section><p>{A}</p></section><section><p>{B}</p><p>{C}</p></section></article><p>{prose(5, 12)}</p>""",
    "wrapped paragraphs": f"""<div><h1>Site</h1></div><div>{MENU}</div><div><div class="c3ad9f"><h2>Title</h2>
        <div><p>{A}</p></div><div><p>{B}</p></div><div><p>{C}</p></div></div><div><h3>More</h3>{MENU}</div></div>""",
    "cut off": f'<nav>{MENU}</nav><article><h1>Title</h1><p><b>{A}<br>{B}</span></div><p>{C}<a href="/x',
}


@pytest.fixture(scope="module")
def model(spark):
    return train_on_crawl(
        documents(
            spark, [(n, f"<p>{prose(n, 2 + n)}</p>") for n in range(100)], PAGE_SCHEMA
        )
    )


def extract_texts(spark, model, pages):
    extracted_df = extract_main_text(
        documents(spark, enumerate(pages), PAGE_SCHEMA), model, keep=["page_id"]
    )
    return [row.text for row in sorted(extracted_df.collect())]


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_each_layout(spark, model, name):
    assert extract_texts(spark, model, [LAYOUTS[name]]) == [f"Title {A} {B} {C}"]


def test_handles_edge_case_pages(spark, model):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><!-- {A}": "",
        A: A,
        "<div>" * 5000 + A: A,
        f"<article><p>{A} &#{'9' * 5000};": f"{A} \ufffd",
        "<article><p>" + LONG_TEXT.replace("\n", "<p>"): LONG_TEXT.replace("\n", " "),
    }
    assert extract_texts(spark, model, [*expected_by_html, A]) == [
        *expected_by_html.values(),
        A,
    ]
    assert (
        extract_texts(
            spark, train_on_crawl(documents(spark, [], PAGE_SCHEMA), n_layouts=20), []
        )
        == []
    )


def test_blocks_contain_decoded_visible_text():
    html = "<p>a&amp;b\n <i>c</i>d&#233;&lt;p&gt;<span hidden>x<span>y</span>z</span>"
    html += "<p style='display: none'>y<li>e<br>f"
    assert [block.text for block in Page(html).blocks] == ["a&b cdé<p>", "e f"]


def test_model_learns_main_content_from_labels(spark):
    pages = [
        (
            n,
            f'<article><p>{prose(n)}</article><aside data-main="1">{prose(-n, 9)}</aside>',
        )
        for n in range(30)
    ]
    model = train_on_labelled_pages(documents(spark, pages, PAGE_SCHEMA))
    unseen_df = documents(
        spark,
        [(1, f"<article><p>{A}</article><aside>{B}</aside>", "old")],
        f"{PAGE_SCHEMA}, text string",
    )
    assert_rows(extract_main_text(unseen_df, model).select("text"), [(B,)])


def test_marginals_and_viterbi_match_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=7)
    transitions = rng.normal(size=(6, 2, 2))
    labelings = list(product((0, 1), repeat=7))
    weights = np.array(
        [
            math.exp(emissions @ y + transitions[range(6), y[:-1], y[1:]].sum())
            for y in labelings
        ]
    )
    node_marginals, edge_marginals = compute_marginals(emissions, transitions)
    assert node_marginals == pytest.approx(weights @ labelings / weights.sum())
    assert edge_marginals[2, 1, 0] == pytest.approx(
        weights @ [y[2] > y[3] for y in labelings] / weights.sum()
    )
    crf = ChainCrf(dict(zip("abcdefg", emissions.tolist())), transitions.tolist())
    assert (
        tuple(crf.decode([[feature] for feature in "abcdefg"], list(range(6))))
        == labelings[weights.argmax()]
    )
