"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import itertools
import random
import re
import time

import pytest

from tallyweir.llm import queries
from tallyweir.llm.corpus import read_table
from tallyweir.llm.html_blocks import BlockParser
from tallyweir.llm.main_text import BlockClassifier, extract_main_text
from tallyweir.llm.min_cut import find_source_side
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, read_records

# Each template has a menu and an article (headline and body), surrounded by assorted boilerplate.
HTML_TEMPLATES = {
    "semantic": """<header><h1><a href="/">Site</a></h1><p>{line}</p></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{first}<aside>{line}</aside>{rest}<footer>{line}</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{long}</p></article></section></main>
        <form><label>{line}</label><button>Send</button></form><footer>{line}</footer>""",
    "named": """<body class="has-sidebar"><div id="header">{menu}</div><div class="cookieNotice">{long}</div>
        <div id="content"><div class="post tag-cookies"><h1>{title}</h1><div class="entry-content">{first}
        <div class="ad-slot">{line}</div>{rest}</div></div><div class="comment-list"><p>{long}</p></div></div>
        <div class="sidebar"><p>{long}</p></div><div class="site-footer">{line}</div>""",
    "unnamed": """<div class="x1">{menu}</div><div class="x2"><div class="x3"><h1>{title}</h1>{first}{rest}</div>
        <div class="x4"><div><a href="/u">Ann</a><p>{line}</p></div><div><a href="/v">Bo</a><p>{long}</p></div></div>
        </div><div class="x5"><h3>More</h3>{menu}</div><div class="x6">&copy; {line}</div>""",
    "in parts": """<div>{menu}</div><div><h1>{title}</h1><div class="k1">{first}</div><div class="k2"><a href="/b">
        {line}</a></div><div class="k1">{rest}</div></div><div><a href="/u">Ann</a><p>{line}</p></div>""",
    "unnamed comments in the article": """{menu}<article><h1>{title}</h1>{first}{rest}<div><h3>Comments</h3>
        <div><a href="/u">Ann</a><p>{line}</p></div><div><a href="/v">Bo</a><p>{long}</p></div></div></article>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <tr><td colspan=2>&copy; {line}</table>""",
    "within a form": """<form id="page"><div class="menu">{menu}</div><div class="layout-sidebar"><article>
        <h1>{title}</h1>{first}{rest}</article><aside>{long}</aside></div><div class="footer">{line}</div></form>""",
}


def collect_main_texts(
    spark, pages: list, classifier: BlockClassifier = BlockClassifier()
) -> list[str]:
    pages_df = with_conflicting_columns(
        create_df(spark, [(page, "old") for page in pages], "html string, text string")
    )
    return [row.text for row in extract_main_text(pages_df, classifier).collect()]


def test_page_texts_query_returns_article_text(spark, sample_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page in read_records(sample_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        assert rows_by_page_id.pop(page["page_id"])[1:] == (
            page["url"],
            text,
            len(text),
        )
    assert not rows_by_page_id


@pytest.mark.parametrize("trained", [False, True], ids=["prior", "trained"])
def test_extracts_article_from_every_layout(spark, sample_dir, trained):
    classifier = (
        BlockClassifier.fit(read_table(spark, sample_dir, "pages"))
        if trained
        else BlockClassifier()
    )
    menu = (
        "<ul>"
        + "".join(
            f'<li><a href="/{word}">{word}</a>' for word in generate_text(1, 6).split()
        )
        + "</ul>"
    )
    pages, expected = {}, {}
    for (name, template), sizes in itertools.product(
        HTML_TEMPLATES.items(), [(60, 2, 45, 90, 3), (25, 8)]
    ):
        title, *paragraphs = generate_text(0, 5), *(
            generate_text(size, size) for size in sizes
        )
        first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
        parts = {
            "title": title,
            "first": first,
            "rest": "".join(rest),
            "line": generate_text(4, 12),
            "long": generate_text(5, 70),
        }
        pages[name, sizes], expected[name, sizes] = template.format(
            menu=menu, **parts
        ), "\n".join([title, *paragraphs])
    assert (
        dict(zip(pages, collect_main_texts(spark, list(pages.values()), classifier)))
        == expected
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<P>a&nbsp;&amp;lt;\n <b>b</b>c &#x1F642;&copy<p>d<br>e<br> <br>f",
            ["a &lt; bc 🙂©", "d e", "f"],
        ),
        (
            '<script>"</p><p>x"</script><style>p{}</STYLE ><!-- <p>x --><p title="a>b">1 < 2</i></div>',
            ["1 < 2"],
        ),
        (
            '<p>a<svg><path d="x"/><text>x</text></svg>b<span hidden>x</span><svg/>c<div style="display: none">x',
            ["abc"],
        ),
        (
            "<title>x</title>a<div>b</div>c<ul><li>d<li>e</ul><p>f<!-- never closed",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<p>&#" + "9" * 5000 + ";&#0000000065;<a href='cut", ["\ufffdA"]),
    ],
    ids=["references", "scripts", "hidden", "unclosed", "huge reference"],
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in BlockParser()(page)] == blocks


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<span>x",
        "</p>",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<td><p>x",
        "<br>",
        "&",
    ],
)
def test_parser_runs_in_linear_time(unit):
    start_time = time.process_time()
    BlockParser()(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_min_cut_finds_optimal_labelling():
    rng = random.Random(0)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(8)]
        edges = [
            (*rng.sample(range(8), 2), rng.randint(0, 4))
            for _ in range(rng.randrange(14))
        ]

        def score_labelling(labels: tuple) -> tuple:
            cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
            return sum(itertools.compress(gains, labels)) - cut_weight, -sum(labels)

        assert tuple(find_source_side(gains, edges)) == max(
            itertools.product([False, True], repeat=8), key=score_labelling
        )


def test_handles_edge_case_pages_and_empty_input(spark):
    paragraphs = [generate_text(seed, 12) for seed in range(30_000)]
    long_page = "<div>" * 5_000 + "<article><p>" + "<p>".join(paragraphs)
    pages = [
        None,
        "",
        "<html></html>",
        "<nav>Only a menu</nav>",
        generate_text(0),
        generate_text(0),
        long_page,
    ]
    assert collect_main_texts(spark, pages) == [
        "",
        "",
        "",
        "",
        generate_text(0),
        generate_text(0),
        "\n".join(paragraphs),
    ]
    assert collect_main_texts(spark, []) == []
    assert (
        BlockClassifier.fit(create_df(spark, [(None,)], "html string"))
        == BlockClassifier()
    )
