"""Tests for min-cut labelling against brute force, and text extraction from synthetic pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealcast.llm.corpus import read_corpus_table
from dealcast.llm.html_blocks import extract_blocks
from dealcast.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from dealcast.llm.min_cut import min_cut_labels
from tests.building import table, collect_tuples
from tests.llm.samples import generate_text, with_clashing_columns

FIRST, SECOND, THIRD = (generate_text(seed, 45) + "." for seed in range(3))
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
PAGES_SCHEMA = "page_id bigint, url string, html string"

CASES = {
    f"""<html><head><title>Site</title><style>p{{}}</style><script>s="</p>"</script></head>
    <body class="has-sidebar"><header><h1>Site</h1>{LINKS}</header>
    <div id="cookieNotice"><p>{THIRD}</p></div>
    <main><article><header><h1>Fish &amp; chips</h1></header><p>{FIRST}
    <div class="ad-slot">{THIRD}</div><p>  Yes,<br>quite\n<b>so</b>.<p hidden>Unseen.
    <ul><li>One<li>Two</ul><form><label>Mail</label><button>Send</button></form>
    <section class="comments"><article><p>{THIRD}</p></article></section></article></main>
    <aside><p>{THIRD}</p></aside><footer>&copy; Site</footer>""": [
        "Fish & chips",
        FIRST,
        "Yes, quite so.",
        "One",
        "Two",
    ],
    f"""<div>{LINKS}<div>Log in now</div></div>
    <div><h2>A title</h2><div>{FIRST}</div><div>Short</div><div>{SECOND}</div></div>
    <div><div>© 2020 Site | Terms</div></div>""": [
        "A title",
        FIRST,
        "Short",
        SECOND,
    ],
    f"<form><div id='content'><p>{FIRST}</div></form></b></span><![odd]><!-- x -->": [
        FIRST
    ],
    f"<article><p>{FIRST}</p>{LINKS}</article>": [FIRST],
    f"<div class='sidebar-layout'><main><p>{FIRST}</main><p>{THIRD}</div>": [FIRST],
    f"<article><p>{FIRST}</article><div class='x1'><div>{THIRD}</div></div>": [FIRST],
    f"<nav>{LINKS}</nav>": [],
    FIRST: [FIRST],
}

TITLE = "<h1>Title</h1>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
STORY, OTHER = TITLE + BODY, f"<p>{THIRD}</p>"
COMMENTS_HTML = f"<div class='c'><a href='/ann'>Ann</a>{OTHER}</div>" * 4

# Different HTML layouts of the same article.
LAYOUTS = {
    "misnamed wrapper": f"<div class='layout-sidebar'>{STORY}<div id='sidebar'>{OTHER}</div></div>",
    "misnamed article": f"<article class='post comments-open'>{STORY}</article>",
    "form around all": f"<form><div>{STORY}</div><footer>{OTHER}</footer></form>",
    "comments in main": f"<main><article>{STORY}</article><section>{COMMENTS_HTML}</section></main>",
    "comments by heading": f"<article>{STORY}<h2>4 Comments</h2><h3>Ann</h3>{OTHER}</article>",
    "comments by nesting": f"<article>{STORY}<div><article>{OTHER * 3}</article></div></article>",
    "nameless comments": f"<div class='a'>{STORY}</div><div class='b'>{COMMENTS_HTML}</div>",
    "nameless notices": f"<div>{OTHER}</div><div><div>{STORY}</div><div>{OTHER}</div></div>",
    "beside the article": f"<div id='content'><article>{STORY}</article><div>{OTHER}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{OTHER}</table>",
    "listing": f"<article>{TITLE}<p>{FIRST}<pre><i class='comment'>{SECOND}</i></pre></article>",
    "anchor on the title": f"<article><h1 id='social-media'>Title</h1>{BODY}</article>",
    "linked title": f"<article><h1><a href='/'>Title</a></h1><div>{BODY}</div></article>",
    "lead apart": f"<main><header>{TITLE}<p>{FIRST}</header><div><p>{SECOND}</div></main>",
    "body in an inner article": f"<article>{TITLE}<article>{BODY}</article></article>",
    "site name on top": f"<div><h1><a href='/'>Site</a></h1>{LINKS}</div><h2>Title</h2>{BODY}",
}

TAGS = "article aside code div form h1 h2 header main p span".split()
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *("<div class='sidebar'>", "Comments", FIRST, TITLE, BODY),
]

NODES = st.integers(0, 6)


@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(st.tuples(NODES, NODES, st.integers(0, 5)), max_size=14),
)
def test_min_cut_matches_brute_force(scores, edges):
    def compute_cost(labels: tuple) -> tuple[int, int]:
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert min_cut_labels(scores, edges) == list(
        min(product([False, True], repeat=7), key=compute_cost)
    )


@pytest.fixture(scope="module")
def fitted(spark, medium_data) -> BlockClassifier:
    return fit_block_classifier(read_corpus_table(spark, medium_data, "pages"))


@pytest.mark.parametrize("page", CASES, ids=range(len(CASES)))
def test_extracts_main_text(fitted, page):
    assert fitted != BlockClassifier()
    for classifier in (fitted, BlockClassifier()):
        assert main_text(page, classifier) == "\n\n".join(CASES[page])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(fitted, layout):
    for classifier in (fitted, BlockClassifier()):
        assert main_text(LAYOUTS[layout], classifier).split("\n\n") == [
            "Title",
            FIRST,
            SECOND,
        ]


def test_extraction_continues_after_ads_and_related_stories():
    ad_page = f"<div class='a'>{STORY}{OTHER}</div><div class='ad'>Buy</div><div class='a'>{BODY}"
    assert main_text(ad_page, BlockClassifier()).endswith(
        f"{THIRD}\n\n{FIRST}\n\n{SECOND}"
    )
    related_stories_page = f"<article>{STORY}<h2>Related stories</h2>{OTHER}<h2>Later</h2><p>{FIRST}</article>"
    assert main_text(related_stories_page, BlockClassifier()).endswith(
        f"{SECOND}\n\nLater\n\n{FIRST}"
    )


def test_ignores_masthead_when_page_has_no_article():
    page = f"<div class='masthead'>{TITLE}<p>All the news.</p></div><footer>{OTHER}</footer>"
    assert main_text(page, BlockClassifier()) == ""


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_markup_yields_whole_blocks_in_page_order(page):
    remaining_blocks = (block.text for block in extract_blocks(page))
    content_blocks = filter(None, main_text(page, BlockClassifier()).split("\n\n"))
    assert all(text in remaining_blocks for text in content_blocks)


def test_adjacent_blocks_override_classifier_prediction():
    page = f"<div><div>{FIRST}</div><div>Short line</div><div>{SECOND}</div></div>"
    assert BlockClassifier().log_odds(extract_blocks(page))[1] < 0
    assert "Short line" in main_text(page, BlockClassifier())


def test_extracts_articles_from_sample_pages(spark, medium_data):
    for row in extract_main_text(
        read_corpus_table(spark, medium_data, "pages")
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert row.text == "\n\n".join(filter(None, blocks))


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_html = f"<p>{FIRST}" * 5000
    nested_html = "<div><b>" * 20_000 + FIRST
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", nested_html),
        (3, "u", nested_html),
        (4, "u", long_html),
    ]
    result_df = extract_main_text(
        with_clashing_columns(table(spark, PAGES_SCHEMA, rows), "text", "page")
    )
    expected = [
        (None, ""),
        (1, ""),
        (3, FIRST),
        (3, FIRST),
        (4, "\n\n".join([FIRST] * 5000)),
    ]
    assert collect_tuples(result_df, "page_id", "text") == expected


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
