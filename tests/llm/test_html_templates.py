"""Tests for main-text extraction on synthetic websites."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import queries
from flagfall.llm.html_templates import (
    infer_templates,
    extract_main_text,
    select_nested_classes,
)
from flagfall.llm.markup import Page
from flagfall.session import create_local_df
from tests.compare import assert_same_rows, query_arrow_table, collect_sorted_tuples
from tests.llm.texts import LONG_TEXT, prose, with_clashing_columns

# (HTML, expected main text) pairs for pages without a site template.
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
    ("just &lt;text&gt; &amp;amp; 1 < 2", "just <text> &amp; 1 < 2"),
    (
        '<p title="a>b">one\n  <b>tw</b>o<br>three<p>&#x1F642;<!-- <p>no --></i> caf&eacute;',
        "one two\nthree\n🙂 café",
    ),
    (
        "<head><title>no</title><script>'</p>'</script><style>p{}</style><body><p>yes<script>no",
        "yes",
    ),
    (
        "<header><h1>Site</h1></header><nav>menu</nav><div>teaser</div><main><article><header><h1>Title</h1></header>"
        "<p>See <a href=x>this</a><button>Like</button><div class='ad-slot'>buy</div>"
        "<ul><li><a href=y>one</a><li>two</ul>"
        "<table><tr><td>a<td>b</table><form>Subscribe</form><p hidden>no</p><footer>tags</footer></article>"
        "<section id=comments><article>first!</article></section></main><aside>more</aside><div role=dialog>cookies",
        "Title\nSee this\none\ntwo\na\nb",
    ),
    (
        "<form><div class=sidebar>no</div><div class='has-sidebar'><h1>Title</h1><p>The story</div></form>",
        "Title\nThe story",
    ),
    (
        f"<div><section><p>short</section><section><p>{prose(1, 50)}</section></div>",
        f"short\n{prose(1, 50)}",
    ),
    (f"<div>{prose(2, 50)}</div><article><h2>Note</h2>brief</article>", "Note\nbrief"),
    (
        "<div id=header>Site</div><div><div class=post-header><h1>Title</h1></div><p>Story</div>",
        "Title\nStory",
    ),
    ("<article><p>" + LONG_TEXT.replace("\n", "<p>"), LONG_TEXT),
]


def run_extraction(spark, rows: list[tuple]) -> list[tuple]:
    pages = with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )
    return collect_sorted_tuples(
        extract_main_text(pages, infer_templates(pages)), "page_id", "text"
    )


def make_unlabelled_page(page_id: int) -> tuple[str, str]:
    """Return the HTML and expected main text of a page with no semantic markup.

    The article can only be identified by comparing pages from the same site. Page 0 is very short.
    """
    paragraphs = (
        [prose(page_id * 10 + i, 60) for i in range(1 + page_id % 3)]
        if page_id
        else ["Brief."]
    )
    paragraphs += ["A saying that a few articles share."] * (page_id % 4 == 1)
    promo = "<div class=x4><p>Try our app today</p></div>" * (page_id % 2)
    html = f"""<html><body><div class=x1><a href=/>Home</a> <a href=/{page_id}>Story {page_id}</a></div>
        <div class=x2><h2>Heading {page_id}</h2><p>{"<p>".join(paragraphs)}</p>{promo}<p>Thanks for reading.</p></div>
        <div class=x3><h3>Elsewhere</h3><p>{prose(5000 + page_id, 25)}</p></div><div>{prose(9999, 300)}</div>"""
    return html, "\n".join([f"Heading {page_id}", *paragraphs])


def test_extraction_falls_back_to_markup_without_template(spark):
    rows = [
        (page_id, [None, "nowhere"][page_id % 2], html)
        for page_id, (html, _) in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [(None, "https://twice.invalid/", "<p>same")] * 2
    assert run_extraction(spark, rows) == [(None, "same")] * 2 + [
        (n, text) for n, (_, text) in enumerate(SINGLE_PAGE_CASES)
    ]


def test_template_identifies_article_without_semantic_markup(spark):
    site = [make_unlabelled_page(i) for i in range(20)]
    syndicated_html = f"<article><h1>Wire story</h1><p>{prose(1, 40)}</p><p>Filed in town {{}}</p></article>"
    rows = [(i, f"https://Plain.invalid/{i}", html) for i, (html, _) in enumerate(site)]
    rows += [
        (100 + i, f"https://wire.invalid/{i}", syndicated_html.format(i))
        for i in range(8)
    ]
    *actual, (_, standalone_text) = run_extraction(
        spark, [*rows, (200, "https://other.invalid/", site[0][0])]
    )

    assert actual[:20] == [(i, text) for i, (_, text) in enumerate(site)]
    assert actual[20:] == [
        (100 + n, f"Wire story\n{prose(1, 40)}\nFiled in town {n}") for n in range(8)
    ]
    assert standalone_text != site[0][1]


def test_classes_must_be_ordered_and_nested():
    outer = [1, 2, 3]
    inner = [4, 5]
    crossing = [6, 7]
    reversed_ = [9, 8]
    tokens = [1, 4, 5, 4, 5, 6, 2, 7, 8, 9, 3]
    assert select_nested_classes(
        tokens, [outer, inner, crossing, reversed_, [10, 11]]
    ) == [outer, inner]


HTML_FRAGMENTS = '< > / <p> </p> <div> </div> <li> <tr> <td> <a> </a> <svg> </svg> <!-- x = " &#'.split()


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    page = Page("".join(fragments))
    assert all(
        0 <= element.first <= element.end <= len(page.blocks)
        for element in page.elements
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b></div>", '<a x="', "<!--", "</", "<script></script "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    articles_sql = r"""SELECT page_id, array_to_string([
            replace(replace(trim(regexp_replace(block, '\s+', ' ', 'g')), '&quot;', '"'), '&amp;', '&')
            FOR block IN regexp_split_to_array(regexp_extract(html, '(?s)<article>.*</article>'), '<[^>]*>')
            IF trim(block) <> ''
        ], chr(10)) AS text, length(text) AS n_chars FROM pages"""
    actual = queries.page_texts(spark, sample_folder).select(
        "page_id", "text", "n_chars"
    )
    assert_same_rows(actual, query_arrow_table(sample_folder, articles_sql))
