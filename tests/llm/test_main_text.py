"""Tests for main-text extraction on synthetic pages, some of them deliberately malformed."""

import html
import re

import pytest

from hangarcast.llm import jobs
from hangarcast.llm.main_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    reclassify_by_neighbours,
    main_text,
)
from tests.compare import sorted_rows
from tests.llm.samples import table

FIRST_PARAGRAPH = " ".join(
    [
        "The harbour was closed for most of the week, and the boats in it had to wait for the storm."
    ]
    * 3
)
SECOND_PARAGRAPH = " ".join(
    [
        "It is not the first time that this has happened, but it was the longest stop on record."
    ]
    * 3
)
READER_COMMENT = " ".join(
    [
        "I was there at the time and I have to say that it was not as bad as they would have it."
    ]
    * 3
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport"))
    + "</ul>"
)
BODY = f"<h1>Storm</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody was hurt.</p><h2>Before</h2><p>{SECOND_PARAGRAPH}</p>"
SECOND_PART = '</div><div class="part"><h2>'
ARTICLE = (
    f"Storm\n\n{FIRST_PARAGRAPH}\n\nNobody was hurt.\n\nBefore\n\n{SECOND_PARAGRAPH}"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Daily Example</div>{MENU}<div>{BODY}</div><div>Print</div>{MENU}<div>© Daily Example</div>",
        f"<table><tr><td>{MENU}<td>{BODY}<td>{'shoes boots sandals slippers ' * 9}</table>",
        f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article><aside>{READER_COMMENT}</aside></main><p>{READER_COMMENT}",
        f'<div id="cookieNotice">{READER_COMMENT}</div><div>{BODY}</div><div class="user-comments"><article>{READER_COMMENT}</article>',
        f"<article>{BODY.replace('<h2>', f'<div class=ad>{READER_COMMENT}</div><h2>')}{MENU}<form><p>{READER_COMMENT}</form></article>",
        f'<body class="sidebar"><form id="page">{MENU}<div class="post has-comments">{BODY}</div></form>',
        f'<article><header><h1>Storm</h1></header>{BODY[14:]}<p hidden>{READER_COMMENT}<p style="display: none">{READER_COMMENT}',
        f'<h1>Storm</h1><div class="entry">{BODY[14:]}</div>{MENU}',
        f'{MENU}<div class="part">{BODY.replace("<h2>", SECOND_PART)}</div>{MENU}',
        f"<title>{READER_COMMENT}</title><SCRIPT>a = '</p><p>{READER_COMMENT}'</SCRIPT><!-- <p>{READER_COMMENT} -->{BODY}<style>{READER_COMMENT}",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE


def test_non_semantic_container_delimits_article():
    page = f'<div class="a">{READER_COMMENT}</div>{MENU}<div class="b">{BODY}<p>The end.</div><div class="c"><p>{READER_COMMENT}</div>'
    assert main_text(page) == f"{ARTICLE}\n\nThe end."


def test_decodes_entities_once_and_strips_inline_markup():
    page = '<article><p title="a > b"> Fish &amp;amp; <b>ch</b>ips\n\t&#x41;&euro;&nbsp; 1 < 2<br>x<br> <br>y</article>'
    assert main_text(page) == "Fish &amp; chips A€ 1 < 2 x\n\ny"


def test_reclassifies_ambiguous_blocks_by_nearest_classified_neighbours():
    initial_labels = [
        SHORT,
        GOOD,
        SHORT,
        SHORT,
        NEAR_GOOD,
        SHORT,
        BAD,
        NEAR_GOOD,
        BAD,
        SHORT,
        GOOD,
    ]
    expected = [BAD, GOOD, GOOD, GOOD, GOOD, BAD, BAD, BAD, BAD, GOOD, GOOD]
    assert (
        reclassify_by_neighbours(initial_labels, [i == 9 for i in range(11)])
        == expected
    )


@pytest.mark.parametrize(
    "junk",
    ["<", "<a ", "<a b='", "<div>", "</div>", "<!--", "<script ", "<svg>", "&#9", "9"],
)
def test_parses_malformed_markup_in_linear_time(junk):
    assert main_text(f"<article>{BODY}</article>&#" + junk * 100_000).startswith(
        ARTICLE
    )


def test_sample_pages_match_reference_extraction(spark, corpus_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
            for part in re.split("<p>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = jobs.read_table(spark, corpus_dir, "pages").collect()
    expected = sorted(
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    )
    assert sorted_rows(jobs.page_texts(spark, corpus_dir)) == expected


def test_edge_case_rows(spark):
    rows = [
        (1, None, 5),
        (2, "", 5),
        (3, MENU, None),
        *[(None, "<main>𝒜</main>", 5)] * 2,
        (4, BODY * 5000, 5),
    ]
    result_df = extract_main_text(
        table(spark, rows, "page_id long, html string, text int")
    )
    long_text = "\n\n".join([ARTICLE] * 5000)
    expected = [
        *[(None, "𝒜", 1)] * 2,
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (4, long_text, len(long_text)),
    ]
    assert sorted_rows(result_df.drop("html")) == expected
    assert extract_main_text(table(spark, [], "html string")).isEmpty()
