"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_records, collect_row_counts
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from trefoil.llm import queries
from trefoil.llm.html_text import extract_main_text, extract_page_text

FIRST_PARAGRAPH = (
    "The river rose in the night, and by morning it had reached the steps of the old mill. "
    * 3
    + "It fell."
)
SECOND_PARAGRAPH = (
    "Nobody in the village could say when the water had last been so high or so fast. "
    * 3
    + "So it goes."
)
READER_COMMENT = (
    "I think that this is one of the best pieces that I have read on the subject in years. "
    * 3
)
KEYWORDS = "cheap flights hotels deals casino bonus loans insurance crypto " * 5
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short one.</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} Short one. Later {SECOND_PARAGRAPH} The end."

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{READER_COMMENT}</p></aside></main><footer><p>{READER_COMMENT}</p></footer>",
    "class names": f'<body class="has-sidebar"><div id="cookieBanner">{READER_COMMENT}</div><div class="post-body">{ARTICLE_HTML}'
    f"</div><div class=sidebar>{READER_COMMENT}</div><div id='comments'><div><p>{READER_COMMENT}</p></div></div>",
    "no hints": f"<div>Welcome</div><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>Buy now</div><div>{KEYWORDS}</div>"
    f"<div>{LINKS}</div><div>&copy; 2031 by the owners of this site, and of all that is to be found on it</div>",
    "meaningless names": f"<div class=a><p>{READER_COMMENT}</p></div><div class=b>{ARTICLE_HTML}</div><div class=c>"
    + f"<div class=d><b>A reader</b><p>{READER_COMMENT}</p></div>" * 5
    + "</div>",
    "story in parts": f"<div><div><h1>Flood</h1></div><div class=part><p>{FIRST_PARAGRAPH}<p>Short one.</div>"
    f"<div class=part><h2>Later</h2><p>{SECOND_PARAGRAPH}<p>The end.</div></div>",
    "names on title and paragraphs": f"{LINKS}<div>"
    + ARTICLE_HTML.replace("<h1>", "<h1 class=entry-title>").replace(
        "<p>", "<p class=story-text>"
    )
    + "</div>",
    "flat": f"{LINKS}{ARTICLE_HTML}{LINKS}<div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>Advert</table>",
    "comments in the article": f"<article>{ARTICLE_HTML}<section><h3>2 Comments</h3><p>{READER_COMMENT}</p></section></article>",
    "more comments than story": f'<article>{ARTICLE_HTML}</article><div class="comments">'
    + f"<article>{READER_COMMENT}</article>" * 9
    + "</div>",
    "related links": f"<article>{ARTICLE_HTML}<h3>Read on</h3>{LINKS}</article>",
    "teasers": f"<article>{ARTICLE_HTML}</article><div><article><h3>Other news</h3><p>A teaser.</p></article></div>",
    "wrappers": f'<form><div class="content-sidebar-wrap"><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></div></form>',
    "insets": "<article><header><h1>Flood</h1><p>By a writer</p></header>"
    + ARTICLE_HTML.removeprefix("<h1>Flood</h1>").replace(
        "<h2>",
        f'<div class="ad-slot">{READER_COMMENT}</div><form><p>Sign up</p></form><p hidden>{READER_COMMENT}</p><h2>',
    )
    + "<div>Advertisement</div><button>Share</button></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_classifies_short_block_by_its_neighbours():
    assert (
        extract_page_text(
            f"<div>{FIRST_PARAGRAPH}</div><div>Kept.</div><div>{SECOND_PARAGRAPH}</div>"
        )
        == f"{FIRST_PARAGRAPH} Kept. {SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(
            f"<div>{FIRST_PARAGRAPH}</div>{LINKS}<div>Dropped.</div><div>{KEYWORDS}</div>"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>Fish &amp; chips &lt;b&gt; &#233;&#x1F600; &amp;amp; &nosuch;",
            "Fish & chips <b> é😀 &amp; &nosuch;",
        ),
        ("<P>un<B>broken</B>\n\t word<BR>line</P>", "unbroken word line"),
        (
            '<script>var end = "</p>";</script><style>p{}</style><!-- <p>no</p> --><p title="a > b">1 < 2',
            "1 < 2",
        ),
        ("<title>Title</title><p>kept</p><script>never closed <p>lost", "kept"),
        (
            '<article><pre><span class="comment"># note</span> code</pre></article>',
            "# note code",
        ),
        (f"<article><p>{KEYWORDS}</p></article>", KEYWORDS.strip()),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
        ("", ""),
    ],
)
def test_strips_markup_and_decodes_entities(markup, text):
    assert extract_page_text(markup) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<!--",
        "<a b='",
        "<script ",
        "</b>x",
        "<",
        "<h2>Comments",
        "<aside>x",
        "&#1",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    extract_page_text(piece * 50_000 + "1" * 50_000)
    assert time.process_time() - start < 5


@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                FIRST_PARAGRAPH,
                "x",
                "<",
                "Comments",
            ]
        )
    )
)
@settings(deadline=None)
def test_normalizes_whitespace_for_any_tag_order(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_main_texts_query_returns_exact_article_text_for_every_page(spark, data_dir):
    results = collect_by_id(queries.main_texts(spark, data_dir), "page_id")
    for page in read_records(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert list(results[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]


def test_handles_null_long_and_duplicate_pages_with_existing_text_column(spark):
    rows = [
        (None, None, "old"),
        (1, ARTICLE_HTML * 2000, "old"),
        (2, "<p>Hi", None),
        (2, "<p>Hi", None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    expected = {(None, ""): 1, (1, " ".join([ARTICLE_TEXT] * 2000)): 1, (2, "Hi"): 2}
    assert (
        collect_row_counts(extract_main_text(pages_df), "page_id", "text") == expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
