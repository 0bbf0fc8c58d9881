"""Tests for main text extraction. The fictional pages here are handwritten, not from generate_synthetic_pages."""

import html
import math
import re
from xml.etree import ElementTree

import numpy as np
import pytest

from slotlens.llm import queries
from slotlens.llm.dom import NODE_KINDS, parse_pages
from slotlens.llm.main_text import (
    _extract_features,
    decode_hierarchy,
    fit_main_text_model,
    extract_main_blocks,
)
from slotlens.llm.starter_pages import generate_synthetic_pages
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.llm.site_layouts import LAYOUTS

TITLE = generate_text(6, 0)
FIRST = generate_text(70, 1)
SECOND = generate_text(45, 2)
THIRD = generate_text(9, 3)
NOISE = generate_text(18, 4, "bb")
MORE_NOISE = generate_text(90, 5, "bb")
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in NOISE.split()[:5])
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"

PAGES = {
    "semantic tags": f"""<header><h1>{NOISE[:20]}</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}
        </article><section id="comments"><article><p>{MORE_NOISE}</p></article></section></main>
        <aside><p>{MORE_NOISE}</p></aside><footer>{NOISE}</footer>""",
    "class names": f"""<div id="topBar"><ul class="mainMenu">{LINKS}</ul></div><div class="cookie-banner">{NOISE}</div>
        <div class="wrap with-sidebar"><div class="post-body">{ARTICLE_HTML}</div><div class="sidebar">{MORE_NOISE}</div></div>
        <div class="comment-list">{f'<div class="comment"><p>{MORE_NOISE}</p></div>' * 4}</div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div class="q7"><div class="z1">{ARTICLE_HTML}</div><div class="z2"><h3>x</h3>
        <ul>{LINKS}</ul></div></div><div>{f'<div class="k"><a href="/u">name</a><p>{NOISE}</p></div>' * 3}</div>
        <div>{NOISE} <a href="/">home</a></div>""",
    "clutter within": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class="ad-slot">{NOISE}</div>
        <aside>{NOISE}</aside><blockquote>{SECOND}</blockquote><form><label>{NOISE}</label><input></form>
        <ul><li>{THIRD}</ul><div class="share"><ul>{LINKS}</ul></div><footer>{NOISE}</footer>
        <div id="comments"><h3>x</h3><p>{MORE_NOISE}</p></div></article>""",
    "a table": f"""<table><tr><td colspan=2><a href="/">{NOISE[:20]}</a><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}
        <tr><td colspan=2>{NOISE}</table>""",
    "tags left open": f"""<HEAD><TITLE>x</TITLE><script>"</p><p>x"</script><nav><ul>{LINKS}</nav></span></div>
        <ARTICLE><h1>{TITLE}</h1><p><b>{FIRST}<br><!-- <p>x --><p>{SECOND}</b><style>p {{}}</style><p>{THIRD}""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_main_text_model(
        with_conflicting_columns(generate_synthetic_pages(spark))
    )


def extract(spark, model, *pages) -> list[list[str]]:
    pages_df = table(spark, "html string", [(page,) for page in pages]).coalesce(1)
    return [
        row[0]
        for row in with_conflicting_columns(pages_df)
        .select(extract_main_blocks(model))
        .collect()
    ]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_the_article(spark, model, layout):
    assert extract(spark, model, PAGES[layout]) == [[TITLE, FIRST, SECOND, THIRD]]


@pytest.mark.parametrize(
    "part",
    [
        '<section id="{id}"><h2>{heading}</h2><p>{text}</p></section>',
        '<section id="s2-{id}"><h2>{heading}</h2><p>{text}</p></section>',
        '<div id="{id}" class="level2"><h3>{heading}</h3><p>{text}</p></div>',
        '<h2 id="{id}">{heading}</h2><p>{text}</p>',
        '<h2><span class="anchor" id="{id}">{heading}</span></h2><p>{text}</p>',
    ],
)
def test_keeps_sections_with_boilerplate_like_ids_and_drops_boilerplate(
    spark, model, part
):
    topics = {
        "Legal history": FIRST,
        "Social impact": SECOND,
        "Side effects": generate_text(40, 6),
    }
    body = "".join(
        part.format(id=name.lower().replace(" ", "-"), heading=name, text=topics[name])
        for name in topics
    )
    page = f"""<nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1><p>{THIRD}</p>{body}<div id="share-bar">{NOISE}</div>
        <div id="legal"><p>{NOISE}</p></div><section id="comments"><h2>Comments</h2><p>{MORE_NOISE}</p></section>
        </article>"""
    assert extract(spark, model, page) == [
        [TITLE, THIRD, *(block for topic in topics.items() for block in topic)]
    ]


KEEP = f"KEEP {generate_text(30, 7)}"
DROP = f"DROP {NOISE}"
EMBEDDED_ELEMENTS = {
    "a table's header row": f'<table><tr class="header"><th>KEEP<th>KEEP</tr><tr><td>KEEP<td>{KEEP}</table>',
    "styling classes": f'<p class="margin-bottom-2">{KEEP}</p><div class="border-top top-0"><p>{KEEP}</p></div>',
    "a paper's discussion": "".join(
        f'<section id="{name.lower()}"><h2>{name}</h2><p>{text}</p></section>'
        for name, text in {
            "Methods": KEEP,
            "Results": KEEP,
            "Discussion": KEEP,
            "Comments": DROP,
        }.items()
    ),
    "a quotation's source": f"<blockquote><p>{KEEP}</p><footer>KEEP</footer></blockquote>",
    "a section's header": f"<section><header><h2>KEEP</h2></header><p>{KEEP}</p></section>",
    "named phrases": f'<p>{KEEP} <a class="related-link">KEEP</a> or <i class="legal-term">KEEP</i> {KEEP}</p>',
    "an advert in a line": f'<p>{KEEP} <span class="ad">DROP it</span> {KEEP}</p>',
    "wordy ids of clutter": f"""<section id="reader-comments"><h2>Reader comments</h2><p>{DROP}</p></section>
        <div id="div-gpt-ad-123">{DROP}</div><section id="newsletter-cta"><p>{DROP}</p><input></section>""",
}


@pytest.mark.parametrize("inset", EMBEDDED_ELEMENTS)
def test_tag_class_and_id_hints_depend_on_context(spark, model, inset):
    [blocks] = extract(
        spark,
        model,
        f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}{EMBEDDED_ELEMENTS[inset]}<p>{SECOND}</p></article>",
    )
    assert re.findall("KEEP|DROP", " ".join(blocks)) == re.findall(
        "KEEP", EMBEDDED_ELEMENTS[inset]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_site_builder_layouts(spark, model, layout):
    [blocks] = extract(spark, model, LAYOUTS[layout])
    assert re.findall("KEEP|DROP", " ".join(blocks)) == re.findall(
        "KEEP", LAYOUTS[layout]
    )


def test_preserves_syntax_highlighted_code(spark, model):
    code = '<pre><code>x = 1 <span class="hljs-comment"># the start</span> <b class="token tag-link">y</b></code></pre>'
    assert (
        extract(spark, model, f"<article>{ARTICLE_HTML}{code}</article>")[0][-1]
        == "x = 1 # the start y"
    )


def test_subtree_features_match_recursive_reference():
    page = "<div><h1>ab</h1><div><p>cde</p><p>f</p><ul><li>gh</li></ul></div><aside><p>ijkl</p></aside></div>"

    def compute_expected_features(element: ElementTree.Element) -> list[tuple]:
        texts = list(element.itertext())
        features = (
            len("".join(texts)),
            len(texts),
            pytest.approx(len("".join(texts)) / 12),
            len(list(element.iter("h1"))),
        )
        return [
            features,
            *(row for child in element for row in compute_expected_features(child)),
        ]

    nodes = parse_pages([page])
    element_features = _extract_features(nodes)[[0, 1, 2, 4]].T[
        nodes.kind > NODE_KINDS.index("text")
    ]
    assert list(map(tuple, element_features.tolist())) == compute_expected_features(
        ElementTree.fromstring(page)
    )


def test_decoding_matches_recursive_reference():
    rng = np.random.default_rng(1)
    parent = np.array([0, *(rng.integers(node) for node in range(1, 200))])
    is_text = ~np.isin(np.arange(200), parent)
    log_odds = np.append(9, rng.normal(2, 2, 199))

    def compute_probability(node: int) -> float:
        return (
            compute_probability(parent[node]) / (1 + math.exp(-log_odds[node]))
            if node
            else 1.0
        )

    max_probability = max(map(compute_probability, np.flatnonzero(is_text)))
    assert list(decode_hierarchy(parent, is_text, log_odds)) == [
        compute_probability(node) > max_probability / 2 for node in range(200)
    ]


def test_html_entities_are_decoded_and_inline_markup_adds_no_spaces(spark, model):
    page = """<article><h1> A&amp;B\n\t&lt;p&gt; </h1><p>un<i>believ</i>able,<br>caf&#233;&nbsp;&#x1F527;
        <span class="text">a</span> <span class="text">b</span>, &amp;amp; 1 < 2 <a title="3 > 2">&#%s65;"""
    expected = ["A&B <p>", "unbelievable, café \U0001f527 a b, &amp; 1 < 2 A"]
    assert extract(spark, model, page % ("0" * 9999)) == [expected]


def test_handles_edge_case_pages(spark, model):
    empty_pages = [
        None,
        "",
        " ",
        "<html></html>",
        "<script>x",
        f"<nav><ul>{LINKS}</ul></nav>",
        "<![x[ y ]]><a b='",
    ]
    long_page = f"<article><h1>x</h1>{f'<p>{FIRST}' * 20_000}"
    nested_page = f"{'<div>' * 5000}<article>{ARTICLE_HTML}"
    result = extract(spark, model, *empty_pages, FIRST, FIRST, long_page, nested_page)
    assert result == [[]] * len(empty_pages) + [
        [FIRST],
        [FIRST],
        ["x", *[FIRST] * 20_000],
        [TITLE, FIRST, SECOND, THIRD],
    ]


def test_keeps_all_text_when_trained_without_labels(spark):
    model = fit_main_text_model(
        table(spark, "html string, blocks array<string>", [("<p>a", None)])
    )
    assert (
        extract(spark, model, "<nav>a</nav>b") == [["a", "b"]]
        and extract(spark, model) == []
    )


def test_decoding_never_keeps_a_node_without_its_parent():
    rng = np.random.default_rng(0)
    parent = np.array(
        [0, *(rng.integers(max(node - 5, 0), node) for node in range(1, 300))]
    )
    is_text = ~np.isin(np.arange(300), parent)
    for _ in range(20):
        keep_mask = decode_hierarchy(
            parent, is_text, np.append(9, rng.normal(3, 3, 299))
        )
        assert (keep_mask <= keep_mask[parent]).all() and 0 < keep_mask[
            is_text
        ].sum() < is_text.sum()


def test_decoding_drops_high_confidence_paragraph_in_sidebar_and_keeps_low_confidence_article():
    parent = np.array([0, 0, 1, 0, 3, 3])
    is_text = np.array([0, 0, 1, 0, 1, 1], bool)
    assert list(
        decode_hierarchy(parent, is_text, np.array([5, -4, 9, -0.5, 3, -3]))
    ) == [1, 0, 0, 1, 1, 0]
    assert not decode_hierarchy(parent, is_text, np.array([-1, 9, 9, 9, 9, 9])).any()


def test_exact_match_rate_is_high_on_held_out_synthetic_pages(spark, model):
    pages = (
        generate_synthetic_pages(spark, count=500, seed=1)
        .select("blocks", extract_main_blocks(model))
        .collect()
    )
    assert np.mean([expected == actual for expected, actual in pages]) > 0.88


def test_query_returns_article_text_for_each_sample_page(spark, large_data):
    pages_df = spark.read.parquet(f"{large_data}/pages.parquet")
    result = (
        queries.page_main_texts(spark, large_data)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(result) == pages_df.count()
    for page in result:
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert page.text == " ".join(
            html.unescape(article).split()
        ) and page.n_chars == len(page.text)
