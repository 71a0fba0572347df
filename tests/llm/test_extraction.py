"""Tests for HTML main-text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm.extraction import extract_main_text, extract_article
from smeltery.llm.queries import page_texts, read_table
from tests.comparing import to_multiset
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

_ONE, _TWO, _THREE = (
    f"{generate_text(seed, 20)}, {generate_text(seed + 10, 15)}. {generate_text(seed + 20, 9)}."
    for seed in range(3)
)
_BOILERPLATE_TEXT = f"{generate_text(7, 12)}."
_BODY_HTML = f"<p>{_ONE}</p><h2>More</h2><ul><li>Short<li>list</ul><p>{_TWO}<p>{_THREE}</p><table><tr><td>1<td>2</table>"
_ARTICLE_TEXT = "\n\n".join(
    ["Title", _ONE, "More", "Short", "list", _TWO, _THREE, "1", "2"]
)
_MENU_HTML = "<ul>" + "<li><a href=/x>Some page</a></li>" * 8 + "</ul>"
_COMMENTS_HTML = f"<article><p>{_BOILERPLATE_TEXT * 9}</p></article>" * 12

_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{_BOILERPLATE_TEXT}</header><nav>{_MENU_HTML}</nav><main><article><header><h1>Title</h1>
        </header>{_BODY_HTML}<aside>{_BOILERPLATE_TEXT}</aside><footer>{_BOILERPLATE_TEXT}</footer></article></main><footer>{_BOILERPLATE_TEXT}</footer>""",
    "named": f"""<div id=cookieBanner>{_BOILERPLATE_TEXT}</div><div class="content has-sidebar"><h1>Title</h1>
        <div class=ad-slot>{_BOILERPLATE_TEXT}</div>{_BODY_HTML}</div><div class=sidebar><p>{_BOILERPLATE_TEXT * 20}</div>""",
    "meaningless names": f"""<div class=x1>{_MENU_HTML}</div><div class=x2>{_BOILERPLATE_TEXT}</div><div class=x3><h1>Title</h1>
        <div class=x4>{_BODY_HTML}</div></div><div class=x5><h3>Also</h3>{f"<div><p>{_BOILERPLATE_TEXT}</div>" * 6}</div>""",
    "no names": f"""<div><div><p>{_BOILERPLATE_TEXT}</div><div><h1>Title</h1>{_BODY_HTML}</div>
        <div>{f"<div><p>{_BOILERPLATE_TEXT * 2}</div>" * 8}</div><div><p>{_BOILERPLATE_TEXT}</div></div>""",
    "no names, bare title": f"<div><p>{_BOILERPLATE_TEXT}</div><h1>Title</h1><div>{_BODY_HTML}</div><div><p>{_BOILERPLATE_TEXT}</div>",
    "long comments": f"<article><h1>Title</h1>{_BODY_HTML}</article><section id=comments>{_COMMENTS_HTML}</section>",
    "nested comments": f"<article><h1>Title</h1>{_BODY_HTML}<section>{_COMMENTS_HTML}</section></article>",
    "wrappers": f"""<form><div class=content-sidebar-wrap><div><h1>Title</h1>{_BODY_HTML}</div>
        <div class=sidebar>{_BOILERPLATE_TEXT}</div></div></form>""",
    "form inside": f"<article><h1>Title</h1>{_BODY_HTML}<form><p>{_BOILERPLATE_TEXT}<input><button>Go</button></form></article>",
    "table": f"<table><tr><td>{_MENU_HTML}<td><h1>Title</h1>{_BODY_HTML}<td><p>{_BOILERPLATE_TEXT}</table>",
    "flat": f"<body><div><a href=/>Home</a> | <a href=/a>About</a></div><h1>Title</h1>{_BODY_HTML}<div>{_BOILERPLATE_TEXT}</div>",
    "hidden": f"""<article><h1>Title</h1><p hidden>x<p style="DISPLAY: none">x</p><svg><text>x</text></svg>
        <noscript>x</noscript><template><p>x</template>{_BODY_HTML}{_MENU_HTML.replace("ul", "ol")}</article>""",
}


@pytest.mark.parametrize("layout", _LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article(
            f"<!DOCTYPE html><html><head><title>x</title></head>{_LAYOUTS[layout]}"
        )
        == _ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just text", "just text"),
        ("<p> a\n\tb&nbsp; <b>c</b>d </p>", "a b cd"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233; &#x1F4F1; &bogus; &",
            "<p> &amp; é \U0001f4f1 &bogus; &",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ("<p>1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        (
            "<P title='a>b'>c<SCRIPT>'</p>'</SCRIPT><style>p{}</style><!-- <p>d -->e",
            "ce",
        ),
        ("<p>a<br>b<br> <br/>c", "a b\n\nc"),
        ("<p><b>a<br><p>b</p></b></div>c", "a\n\nb\n\nc"),
        (
            "<p>See <a href=x>this</a> as well.<p><a href=x>x</a>",
            "See this as well.\n\nx",
        ),
        ("<pre><span class=comment># kept</span></pre>", "# kept"),
        (
            f"<div><div><p>{_ONE}</div><div><p>{_TWO}</div><div><p>End</div></div>",
            f"{_ONE}\n\n{_TWO}\n\nEnd",
        ),
        (
            "<main><p>a</p><section id=how-to-search><p>b</section><section id=search><p>c</section>",
            "a\n\nb",
        ),
        ("<p>a<script>never closed", "a"),
        ("<nav>a</nav><div class=ad>b</div><article></article>", ""),
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_article(markup) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</i>", "<", "<a ", '<a b="', "<!--", "<script ", "<table><td>"],
)
def test_parses_deep_nesting_and_unclosed_markup_in_linear_time(piece):
    assert extract_article(f"<p>Kept.</p>{piece * 30_000}").startswith("Kept.")


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> <td> <article> <form> <br> </a> < > & ' x .".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_article(" ".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_edge_case_pages_with_conflicting_columns(frame):
    long_text = generate_text(5, 100_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>\U0001f4f1"),
        (2, "<p>\U0001f4f1"),
        (3, f"<p>{long_text}"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(frame("page_id long, html string", *rows))
    )
    assert_extra_columns_preserved(extracted_df)
    assert to_multiset(
        extracted_df.select("page_id", "text", "n_chars")
    ) == to_multiset(
        [
            (None, "", 0),
            (1, "", 0),
            (2, "\U0001f4f1", 1),
            (2, "\U0001f4f1", 1),
            (3, long_text, len(long_text)),
        ]
    )
    assert extract_main_text(frame("html string")).collect() == []


def test_sample_page_texts_match_article_elements(spark, medium_tables):
    expected = []
    for page in read_table(spark, medium_tables, "pages").collect():
        blocks = re.split(
            "<[^>]*>", page.html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(page_texts(spark, medium_tables)) == to_multiset(expected)
