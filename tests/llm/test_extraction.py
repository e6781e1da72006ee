"""Tests for extracting article text from pages rendered with synthetic site templates."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.dom import parse_html
from dewline.llm.extraction import extract_main_text, extract_host
from dewline.llm.templates import extract_articles, match_trees
from tests.llm.support import make_corpus_df, generate_text

MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport")
)
HTML_FRAGMENTS = [
    *"<>/=\"' a&#;!-",
    *"<p> </p> <div> </div> <li> <td> <h1> <svg>".split(),
]
SITE_TEMPLATES = {
    "semantic": """<!DOCTYPE html><html>
        <head><title>{title}</title><style>p{{}}</style></head><body>
        <header><h1>The Site</h1><nav><ul>{menu}</ul></nav></header><!-- <p>old</p> -->
        <div class="cookieNotice">We use cookies.</div>
        <main><article><header><h1>{title}</h1></header>
        <script>let a = "</p><p>";</script><div class="ad-slot">{advert}</div>{paragraphs}
        <section id="comments"><article>{comment}</article></section></article>
        <aside>{teaser}</aside>
        </main><form><label>Mail</label><input value="a>b"></form><footer>{advert}</footer>""",
    "unnamed": """<div><ul>{menu}</ul></div><div>{advert}</div>
        <div><div><h1>{title}</h1>{paragraphs}
        <p>Tell your friends about this page.</p><div><a href="/n">{teaser}</a></div></div>
        <div>{teaser}</div></div><div>All rights reserved, and a long line to say so.</div>""",
    "opaque": """<div class="x1">{menu}</div><div class="with-sidebar"><h1>{title}</h1>
        <div class="qa">{teaser}</div>
        <div class="qb">{paragraphs}<div class="qc">{advert}</div></div>
        <div class="qd"><h3>What readers say</h3>{comments}</div></div><p>Set in recycled bits.""",
    "talkative": """<div class="c1"><h1>{title}</h1><div class="f3ad9 no-ads">{paragraphs}</div>
        </div><div class="c2"><p>{comment}</div>""",
    "nested": """{teaser}<div class="k1"><h1>{title}</h1>{paragraphs}
        <div class="k2"><h3>What readers say</h3>{comments}</div></div>""",
    "table": """<table><tr><td>{menu}<td class="m"><h1>{title}</h1>{divisions}<td class="r">{advert}
        <tr><td>Imprint and terms of use</table>""",
    "sections": """<div class="t">{menu}</div><div class="c"><h1>{title}</h1>{sections}</div>""",
}


def generate_line(seed: int, n_words: int) -> str:
    return " ".join(generate_text(seed, n_words).split())


def generate_article(seed: int) -> list[str]:
    return [
        generate_line(seed, 5),
        *(generate_line(1_000 * seed + n, 40) for n in range(1, 3 + seed % 9)),
    ]


def render_page(site: str, seed: int) -> str:
    title, *blocks = generate_article(seed)
    comments = (
        f'<div class="qe"><b>reader{n}</b><p>{generate_line(seed + 99 * n + 700, 25)}</div>'
        for n in range(seed % 4)
    )
    return SITE_TEMPLATES[site].format(
        title=title,
        menu=MENU,
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        divisions="".join(f"<div>{block}</div>" for block in blocks),
        sections="".join(f"<section><p>{block}</section>" for block in blocks),
        advert=generate_line(500 + seed % 3, 12),
        teaser=generate_line(seed + 300, 8),
        comment=generate_line(seed + 600, 500),
        comments="".join(comments),
    )


def extract_single_page(html: str) -> str:
    return extract_articles([parse_html(html)])[0]


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_articles_from_shared_template(site):
    seeds = [*range(1, 20), 1, 1, 1, 1]
    texts = extract_articles([parse_html(render_page(site, seed)) for seed in seeds])
    assert texts == ["\n".join(generate_article(seed)) for seed in seeds]


@pytest.mark.parametrize("copies", [1, 2, 9])
def test_extracts_article_when_all_pages_are_identical(copies):
    texts = extract_articles(
        [parse_html(render_page("semantic", 3)) for _ in range(copies)]
    )
    assert texts == ["\n".join(generate_article(3))] * copies


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;lt; <b>c</b>d&#233;&#x1F600; &am</p>",
            "a b &lt; cdé😀 &am",
        ),
        (
            "<p><b>one<br><p>two<br>three<br> <br>four<hr>five",
            "one\ntwo three\nfour\nfive",
        ),
        (
            "<article>a<ul><li>b<li>c<ul><li>d</ul></ul>e<p>e</p></article>",
            "a\nb\nc\nd\ne\ne",
        ),
        ("<P>1 < 2 <SCRIPT>x</SCRIPT> > 0</div></P>", "1 < 2 > 0"),
        ("<p hidden>no</p><p title='>'>cut<a hr", "cut"),
        ("<div>x" * 3_000, "\n".join("x" * 3_000)),
        ("<nav>only a menu</nav><!-- open comment <p>no", ""),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(html, text):
    assert extract_single_page(html) == text


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_extraction_does_not_raise_on_arbitrary_markup(pages):
    assert len(
        extract_articles([parse_html("".join(fragments)) for fragments in pages])
    ) == len(pages)


def test_tree_matching_preserves_order_and_ancestry():
    left = parse_html("<nav>a</nav><div><ul><li>b</ul></div><footer>c</footer>")
    right = parse_html(
        "<footer>c</footer><div><ul><li>b</ul></div><div><nav>a</nav></div>"
    )
    assert [node.tag for _, node in match_trees(left, right)] == [
        "body",
        "div",
        "ul",
        "#text",
    ]


def test_extracts_text_for_every_row_when_large_host_is_split(spark):
    rows = [
        (seed, f"https://big.example/{seed}", render_page("unnamed", seed))
        for seed in range(1, 91)
    ]
    expected = [(*row[:2], "\n".join(generate_article(row[0]))) for row in rows]
    long_article = [generate_line(seed, 30) for seed in range(5_000)]
    edge_cases = {
        (None, None, "<p>no id</p>"): "no id",
        (100, "http://other.example", None): "",
        (101, "not a url", ""): "",
        (102, "http://long.example", "<p>".join(long_article)): "\n".join(long_article),
    }
    pages_df = make_corpus_df(spark, "pages", [*rows, *edge_cases, *edge_cases])
    expected += [(*row[:2], text) for row, text in edge_cases.items()] * 2
    actual = extract_main_text(pages_df, group_pages=30).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_extract_host_ignores_scheme_case_userinfo_and_port(spark):
    urls = [
        "HTTP://A.example:80/x",
        "https://me@a.example?q=//b",
        "//a.example#top",
        "x",
        None,
    ]
    hosts = (
        make_corpus_df(spark, "pages", enumerate(urls))
        .select(extract_host("url"))
        .collect()
    )
    assert [row[0] for row in hosts] == ["a.example"] * 3 + ["", ""]
