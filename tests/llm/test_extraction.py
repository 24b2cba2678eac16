"""Test main-text extraction on synthetic pages in several markup styles."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.extraction import extract_main_text
from airtally.llm.text_density import main_text
from tests.llm.support import collect_column, generate_prose, read_sample_table

RNG = random.Random(0)
FIRST, SECOND, THIRD, REMARK = (
    generate_prose(RNG, n_words) for n_words in (60, 45, 50, 150)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

PAGES = {
    "semantic tags": f"""<html><head><title>T</title><style>p{{}}</style></head><body>
        <header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <aside>{REMARK}</aside><script>var end = "</p>";</script><form><p>Sign up</p></form>
        </article></main><footer>{REMARK}</footer></body></html>""",
    "named divisions": f"""<div id="header">Site</div><div class="cookieNotice">{REMARK}</div>
        <div class="page has-sidebar"><div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy</div></div>
        <div class="sidebar"><p>About us</p></div></div>
        <div id="comments"><div><p>{REMARK}</p><p>{REMARK}</p></div></div>""",
    "meaningless names": f"""<div class="a1">{NAV_LINKS_HTML}</div><div class="a2">We store things.</div>
        <div class="a3"><div class="a4">{ARTICLE_HTML}</div>
        <div class="a5"><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div class="a6"><div><b>Kim</b><p>{THIRD}</p></div></div><div class="a7">© Site</div>""",
    "no names": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>© Site, {THIRD}</div>",
    "layout table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>© <a href=/>Site</a></table>",
    "headline apart": f"""<div>{NAV_LINKS_HTML}</div><div><div class="t"><h1>Title</h1></div>
        <div class="b"><p>{FIRST}</p><p>Short.</p></div><div class="x"><a href=/>Buy now</a></div>
        <div class="b"><p>{SECOND}</p></div></div>""",
    "header of the post": f"""<header>Site</header><div><header class="entry-header"><h1>Title</h1>
        </header><div><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></div></div>""",
    "page in a form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><input name=q></form>",
    "loose in the body": f"{NAV_LINKS_HTML}{ARTICLE_HTML}<footer>© Site</footer>",
    "comments as articles": f"""<article>{ARTICLE_HTML}</article>
        <section><article><p>{REMARK}</p></article><article><p>{THIRD}</p></article></section>""",
    "unclosed menu": f"<nav>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}",
    "teaser with a headline": f"""<article>{ARTICLE_HTML}</article>
        <aside><article><h1>Next</h1><p>{REMARK}</p><p>{REMARK}</p></article></aside>""",
    "teaser in the article": f"""<div class="sidebar-left"><article>{ARTICLE_HTML}
        <aside><article><h1>Next</h1><p>{THIRD}</p></article></aside></article></div>""",
    "sidebar with a headline": f"""<div>{ARTICLE_HTML}</div>
        <div class="sidebar"><h1>About</h1><p>{REMARK}</p><p>{REMARK}</p></div>""",
    "wrapper in the main part": f"""<main><div class="sidebar-left"><article>{ARTICLE_HTML}</article>
        <div id="comments"><article><h1>Re</h1><p>{REMARK}</p></article></div></div></main>""",
    "comments in the article": f"""<article>{ARTICLE_HTML}
        <section><article><p>{REMARK}</p></article></section></article>""",
    "page as an article": f"<article><aside>{REMARK}</aside><article>{ARTICLE_HTML}</article></article>",
}
# Wrappers whose class names or tags look like boilerplate, used around an article with no <h1>.
ARTICLE_WRAPPERS = {
    "topics as classes": '<article class="post tag-social category-cookies">{}</article>',
    "state as a class": '<div class="page has-sidebar"><div>{}</div><p class="sidebar">Us</div>',
    "main role": '<div class="sidebar-left"><div role="main">{}</div><p class="sidebar">Us</div>',
    "form": f"<form><div>{NAV_LINKS_HTML}</div><div>{{}}</div></form>",
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_from_each_markup_style(style):
    assert main_text(PAGES[style]) == EXPECTED_TEXT


@pytest.mark.parametrize("frame", ARTICLE_WRAPPERS)
def test_article_wrapper_is_not_treated_as_boilerplate(frame):
    assert (
        main_text(ARTICLE_WRAPPERS[frame].format(ARTICLE_HTML.replace("h1", "h2")))
        == EXPECTED_TEXT
    )


def test_headline_above_article_is_kept_only_inside_main_element():
    body = f"<article><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></article>"
    assert main_text(f"<h1>Site</h1><main><h1>Title</h1>{body}</main>") == EXPECTED_TEXT
    assert main_text(f"<h1>Site</h1>{body}") == EXPECTED_TEXT.removeprefix("Title\n")


@pytest.mark.parametrize(
    ("block", "wanted"),
    [
        (
            '<pre><code><i>x = 1</i> <span class="comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        (
            '<p>It cost <span class="share-price">12</span> euros.</p>',
            "It cost 12 euros.",
        ),
        ('<p>It was cheap.<span class="ad">Buy now</span></p>', "It was cheap."),
        ('<p><span class="share">Share this</span></p><p>The end.</p>', "The end."),
        (
            "<blockquote>Less is more.<footer>Kim</footer></blockquote>",
            "Less is more.\nKim",
        ),
        ("<p>one</br>two<br/>three</p>", "one\ntwo\nthree"),
    ],
    ids=["code", "phrase", "advert", "button", "quotation", "breaks"],
)
def test_keeps_inline_content_and_removes_inline_ads(block, wanted):
    assert (
        main_text(f"<article>{ARTICLE_HTML}{block}</article>")
        == f"{EXPECTED_TEXT}\n{wanted}"
    )


@pytest.mark.parametrize("frame", ["article", "div"])
def test_preserves_all_article_content(frame):
    page = f"""<nav>{NAV_LINKS_HTML}</nav><{frame}><h1>A&nbsp;&amp; B</h1><p> un<b>bro</b>ken,\n\t<a
        href="/x?a>b">linked</a> &#233;&#x1F600; <!-- <p>no</p> -->1 < 2<br>next<p>{FIRST}
        <h2 id="related-work">Related work</h2><ul><li>one<li>two</ul><p><a href=/>Source</a>
        <blockquote><p>{REMARK}<p>{THIRD}</blockquote>loose
        <table><tr><td>x<td>y</table></{frame}>"""
    assert main_text(page).split("\n") == [
        *[
            "A & B",
            "unbroken, linked é😀 1 < 2",
            "next",
            FIRST,
            "Related work",
            "one",
            "two",
        ],
        *["Source", REMARK, THIRD, "loose", "x", "y"],
    ]


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        ("plain  text", "plain text"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>© Site</footer>", ""),
        (f"<article><p>Tiny.</article><footer>{REMARK}</footer>", "Tiny."),
        ("<article><p>aaa</article><article><p>bbb</article>", "aaa"),
        ('<p>seen<p hidden>no<p style="display: none">no<p>too', "seen\ntoo"),
        ("</div></p><![odd]><p>text</b><script>never closed", "text"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000}; &#xD800;", "A \ufffd \ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>word</p>" * 50_000, "\n".join(["word"] * 50_000)),
    ],
    ids=[
        "no tags",
        "no article",
        "tiny",
        "tie",
        "hidden",
        "broken",
        "numbers",
        "deep",
        "long",
    ],
)
def test_edge_case_pages(page, wanted):
    assert main_text(page) == wanted


def test_random_markup_preserves_word_order_without_duplicates():
    rng = random.Random(1)
    tags = "article main aside div form header footer h1 h2 p pre span a li blockquote br".split()
    attributes = [
        "",
        "",
        ' class="ad"',
        ' class="has-menu comment"',
        " role=main",
        " class",
        " style",
    ]
    for _ in range(2000):
        fragments = (
            rng.choice(
                [f"<{tag}{rng.choice(attributes)}>", f"</{tag}>", f" {position:0200} "]
            )
            for position, tag in enumerate(rng.choices(tags, k=rng.randrange(40)))
        )
        positions = [int(word) for word in main_text("".join(fragments)).split()]
        assert positions == sorted(set(positions))


def test_handles_null_empty_and_duplicate_pages_and_conflicting_columns(spark):
    rows = [(0, None, None), (1, "u", ""), (2, "u", "<p>é😀"), (2, "u", "<p>é😀")]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.withColumns({"text": F.lit(1), "n_chars": F.lit("x")})
    result_df = extract_main_text(pages_df).sort("page_id").select("text", "n_chars")
    assert result_df.collect() == [("", 0), ("", 0), ("é😀", 2), ("é😀", 2)]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_text_from_sample_pages(spark, large_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL).group(1)
        blocks = re.split("</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        extract_article_text(page)
        for page in read_sample_table(large_dir, "pages")["html"]
    ]
    assert (
        collect_column(jobs.run_main_text(spark, large_dir), "text", key="page_id")
        == expected
    )
