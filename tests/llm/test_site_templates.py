"""Tests for main text extraction from HTML pages. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import queries
from loanrisk.llm.html_blocks import read_page
from loanrisk.llm.site_templates import extract_main_text
from tests.llm import support
from tests.llm.support import NO_BROADCASTS, prose
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    setting,
    collect_column_values,
)

PAGES_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGES = {
    None: "",
    "": "",
    "just text": "just text",
    "<title>t</title><style>p{}</style><script>x='</p>'</script><p>a<!-- b -->": "a",
    "<p>A &amp;amp; B&nbsp;&#233;&#x41;": "A &amp; B éA",
    "<p> <b>bo</b>ld\n\ttext<br>on<p>next": "bold text on\nnext",
    "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f": "a\nb\nc\nd\ne\nf",
    "<header>Site</header><div><a>Home</a> | <a>Shop</a></div><p>See <a>this</a>.": "See this.",
    "<p>teaser</p><article><header><h1>T</h1></header>a<aside>x</aside>b</article>": "T\na\nb",
    "<main><p class='ad'>x<p>a<span hidden>x</span><div id=user-comments><article>x</main>": "a",
    "<body class=sidebar><div class='has-sidebar'><p class='lead shadow'>a</p><form>x</form>": "a",
    "<div class=page-with-sidebar><p>a</p><div class=left_sidebar>x</div></div>": "a",
    "<form><nav>x</nav><div role=main>a</div><div class=cookie-notice>x</div></form>": "a",
    "<div>" * 5_000 + "deep" + "</span>" * 5_000: "deep",
    f"<p>{prose(1, 50)}</p>" * 2_000: "\n".join([prose(1, 50)] * 2_000),
}


def make_unmarked_page(article: str, banner: str = "Welcome to our site") -> str:
    """Build a page whose boilerplate is identifiable only by its repetition across pages."""
    return f"<div class=a{len(article)}>{banner}</div><div>{article}</div><p>All rights reserved"


def extract_page_texts(spark, pages: list[tuple]) -> list[str]:
    df = frame(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    ).repartition(3)
    df = support.with_clashing_columns(df, "text", "blocks")
    return collect_column_values(extract_main_text(df), "text", "page_id")


def test_single_pages(spark):
    assert extract_page_texts(spark, [(None, page) for page in SINGLE_PAGES]) == list(
        SINGLE_PAGES.values()
    )


@pytest.mark.parametrize("broadcast_limit", [NO_BROADCASTS[1], 1 << 20])
def test_recurring_subtrees_are_removed_per_host(spark, broadcast_limit):
    articles = [
        [prose(n, 12), *["A standard sentence."] * (n % 3 == 0)] for n in range(12)
    ]
    pages = [
        (
            f"https://a.example/{n}",
            make_unmarked_page("<p>".join(["", *blocks]), f"Offer {n % 2}"),
        )
        for n, blocks in enumerate(articles)
    ]
    pages += [("http://www.A.example/copy", pages[0][1])] * 30
    pages += [("https://b.example/", make_unmarked_page("Text", "Offer 0"))]
    expected = ["\n".join(blocks) for blocks in articles + articles[:1] * 30]
    with setting(spark, NO_BROADCASTS[0], broadcast_limit):
        assert extract_page_texts(spark, pages) == [
            *expected,
            "Offer 0\nText\nAll rights reserved",
        ]


def test_removes_rotating_banners_but_keeps_repeated_article(spark):
    articles = [prose(n if n % 3 else 0, 30) for n in range(600)]
    pages = [
        (f"https://a.example/{n}", make_unmarked_page(article, f"Offer {n % 40}"))
        for n, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == articles


def test_removes_template_even_when_longer_than_article(spark):
    articles = [prose(n, 5 * n) for n in range(12)]
    pages = [
        ("//a.example", make_unmarked_page(article, prose(99, 20)))
        for article in articles
    ]
    assert extract_page_texts(spark, pages) == articles


def test_duplicate_rows_and_empty_tables(spark):
    rows = [(None, "//a.example", "<p>a")] * 9
    assert (
        collect_rows(extract_main_text(frame(spark, rows, PAGES_SCHEMA)), "text")
        == [("a",)] * 9
    )
    assert extract_main_text(frame(spark, [], PAGES_SCHEMA)).collect() == []


@given(
    st.lists(
        st.sampled_from([*"<>/![]-&#; x9\"='", "p", "li", "td", "a", "script", "<div>"])
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_parses_arbitrary_markup(fragments):
    page = read_page("".join(fragments))
    assert all(
        0 <= start < end <= len(page["blocks"]) for _, start, end, _ in page["subtrees"]
    )


def test_out_of_range_character_reference_is_replaced():
    assert read_page(f"a&#{'9' * 5000};b&#{'0' * 5000}65;")["blocks"][0][0] == "a�bA"


def test_query_extracts_article_text(spark, medium_dir):
    expected = []
    for page in support.read_sample_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("<br>|<b>", " ", article))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, medium_dir).drop("n_template_blocks"), expected
    )
