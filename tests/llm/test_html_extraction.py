"""Test that article text is extracted exactly from pages generated from known templates. All sites are synthetic."""

import re
import time
from html import unescape

import pyarrow.parquet as pq
import pytest

from tests.llm.support import in_order, prose
from tests.support import assert_rows_equal
from tillwright.llm import queries
from tillwright.llm.html_extraction import infer_templates, extract_main_text
from tillwright.llm.html_pages import Page
from tillwright.llm.html_templates import extract_article_text, match_template

PAGES_SCHEMA = "doc_id bigint, url string, html string"


def make_paragraphs(seed):
    return [prose(f"{seed} {index}", 30) for index in range(2 + seed % 3)]


def unmarked_page(seed):
    """Return HTML and expected text where only position distinguishes the article from the menu, ad and comments."""
    title = prose(seed, 4)
    body = make_paragraphs(seed) if seed else ["Brief."]
    comment = f"<div class=k><div class=w>{prose(seed, 2, 'bb')}</div><p>{prose(seed, 40, 'bb')}</p></div>"
    html = f"""<div class=a><a href=/1>Start</a> <a href=/2>{prose(seed, 1, "cc")}</a></div>
        <div class=b>{prose(seed, 12, "cc")}</div>
        <div class="c n{seed}"><h1>{title}</h1><p>{"<p>".join(body)}<p>Tell your friends about us.</div>
        <div class=d>{comment * (seed % 6)}</div><div class=e>{prose(0, 45, "cc")}</div>"""
    return html, "\n".join([title, *body])


def sectioned_page(seed):
    sections = [(prose(f"{seed} {text}", 3), text) for text in make_paragraphs(seed)]
    body = "".join(
        f"<section><h2>{heading}</h2><p>{text}</p></section>"
        for heading, text in sections
    )
    html = f"<table><tr><td class=l>{prose(seed, 9, 'cc')}<td class=r>{body}</table>"
    return html, "\n".join(text for section in sections for text in section)


def copied_page(seed):
    html = f"<nav>{seed}</nav><article><h1>Same</h1><p>{'<p>'.join(make_paragraphs(1))}</article><footer>{seed}</footer>"
    return html, "\n".join(["Same", *make_paragraphs(1)])


def test_templates_remove_boilerplate_without_semantic_markup(crowded):
    factories = {"one": unmarked_page, "two": sectioned_page, "three": copied_page}
    cases = [
        (f"https://{host}.example/{seed}", *make_page(seed))
        for host, make_page in factories.items()
        for seed in range(12)
    ]
    cases += [
        cases[3],
        ("HTTP://ONE.example:80/x", None, ""),
        ("https://one.example/y", "", ""),
    ]
    cases += [
        (
            "https://one.example/rare",
            "<div class=b>Buy</div><article><p>Own layout.</article>",
            "Own layout.",
        )
    ]
    cases += [(None, "<p>No url.", "No url."), ("nonsense", "Bare text", "Bare text")]
    pages = crowded.createDataFrame(
        [(doc_id, url, html) for doc_id, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    templates = infer_templates(pages)
    assert_rows_equal(
        templates.select("host"), [(f"{host}.example",) for host in factories]
    )
    assert in_order(extract_main_text(pages, templates=templates), "text") == [
        text for *_, text in cases
    ]
    assert extract_article_text(Page(cases[0][1]), [], {}) != cases[0][2]


def make_page_revision(seed, tag="p", beside=0):
    """Return HTML and expected text for an article revision. Revisions differ only in their last paragraph."""
    body = [prose("first", 30), prose("second", 30), prose(seed, 40)]
    blocks = "".join(f"<{tag}>{text}</{tag}>" for text in body)
    html = f"""<div class=a><p>Welcome to our site.</div>
        <article><h1>Title</h1><h2>Part</h2>{blocks}<div class=b>Print this page</div></article>
        <div class=c>{prose(seed, beside, "cc")}</div>"""
    return html, "\n".join(["Title", "Part", *body])


def test_preserves_shared_paragraphs_in_near_duplicate_pages(spark):
    host_options = {"plain": {}, "divs": {"tag": "div"}, "busy": {"beside": 70}}
    cases = [
        (f"//{host}.example/{seed}", *make_page_revision(seed, **host_options[host]))
        for host in host_options
        for seed in range(5)
    ]
    pages = spark.createDataFrame(
        [(doc_id, url, html) for doc_id, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert in_order(extract_main_text(pages), "text") == [text for *_, text in cases]


def test_template_classes_must_be_ordered_and_nested():
    outer_class, inner_class = list("<|>"), list("()")
    nested_match = match_template("<a(b)(c)|d>", [outer_class, inner_class])
    assert nested_match.fits == {0: True, 1: True}
    assert [nested_match.gap_of[position] for position in (1, 3, 6, 9)] == [0, 2, 5, 8]
    for malformed in ("<(|)>", "<)(|>", "<(|>"):
        assert match_template(malformed, [outer_class, inner_class]).fits == {
            0: True,
            1: False,
        }


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;\n  <B>b</B>c&nbsp;&#233;&#x21;<p>1 < 2<br>end",
            "a & bc é!\n1 < 2\nend",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<nav>menu</nav><article><header><h1>T</h1>by me</header><p>a<aside>b</aside></article>c",
            "T\na",
        ),
        (
            "<article>a<div class='ad-slot'>b</div><div id=comments><article>long comment</article></div></article>",
            "a",
        ),
        (
            "<main><ul><li>a<li>b</ul><form>c</form><p>d<button>e</button> f<span hidden>g</span></main>",
            "a\nb\nd f",
        ),
        (
            "<form><div class=menu>m</div><div class='has-sidebar'><h1>Title</h1><p>body</p></div></form>",
            "Title\nbody",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<p>kept</div></p><!-- never closed <p>lost", "kept"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(9),
)
def test_extracts_text_without_template(html, text):
    assert extract_article_text(Page(html), [], {}) == text


@pytest.mark.parametrize(
    ("inside", "blocks"),
    [
        pytest.param(
            "<svg><title/></svg><script src='a.js' />",
            [],
            id="elements that close themselves",
        ),
        pytest.param(
            "<iframe src=//ads.example/>no frames</iframe>",
            [],
            id="an address that ends in a slash",
        ),
        pytest.param(
            "<section><header><h2>Part</h2>by me</header></section>",
            ["Part"],
            id="a section's header",
        ),
        pytest.param(
            "<section><header><hgroup><h2>Part</h2></header></section>",
            ["Part"],
            id="grouped headings",
        ),
        pytest.param(
            "<aside><section><header><h2>Also</h2></header></section></aside>",
            [],
            id="a sidebar's header",
        ),
        pytest.param(
            "<h2 id=related-work>A</h2><h2 class=part-header>B</h2>",
            ["A", "B"],
            id="named headings",
        ),
        pytest.param(
            "<h3 class=comments-title>Replies</h3>", [], id="a heading of furniture"
        ),
        pytest.param(
            "<div><article><header><h3>Ann</h3></header><p>Nice</article></div>",
            [],
            id="a nested comment",
        ),
        pytest.param(
            "<p style='DISPLAY : none'>a<p style='visibility:hidden'>b",
            [],
            id="hidden by style",
        ),
        pytest.param(
            "<p style='backface-visibility:hidden'>Seen",
            ["Seen"],
            id="a style that hides nothing",
        ),
    ],
)
def test_separates_content_from_boilerplate_inside_article(inside, blocks):
    page = Page(f"<article><h1>Title</h1><p>First</p>{inside}<p>Last</p></article>")
    assert extract_article_text(page, [], {}).split("\n") == [
        "Title",
        "First",
        *blocks,
        "Last",
    ]


def test_wrapper_article_preserves_nested_article():
    page = Page(
        "<article><header><h1>Title</h1><p>By me</p></header><article><p>Body</p></article></article>"
    )
    assert extract_article_text(page, [], {}) == "Title\nBody"


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<",
        '<a b="',
        "<!--",
        "<script ",
        "</p>",
        "<p a=b ",
        "<h1>",
        "<article>",
    ],
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_article_text(Page(unit * 30_000), [], {})
    assert time.process_time() - start_time < 10


def test_sample_pages_match_reference(spark, sample_store):
    def extract_expected_article(html):
        blocks = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        return text, len(text)

    pages = pq.read_table(f"{sample_store}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], *extract_expected_article(page["html"]))
        for page in pages
    ]
    assert_rows_equal(queries.html_extraction(spark, sample_store), expected)
