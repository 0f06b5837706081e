"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings, strategies

from tallylake.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_article_text,
    page_main_texts,
)
from tests.llm.support import make_corpus_df, read_stored_rows
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The harbour was rebuilt after the storm, and the boats returned in the spring of that year."
SECOND_PARAGRAPH = (
    "Nobody had expected the new wall to hold, yet it stood through three more winters."
)
THIRD_PARAGRAPH = (
    "Today a small museum by the quay tells the story to anyone who cares to listen."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE = "\n\n".join(["Harbour", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])
SECTIONS = ("Home", "News", "Sport", "Shop")
NAV_LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a></li>' for name in SECTIONS)
    + "</ul>"
)
USER_COMMENTS = (
    "<div><p>" + "I was there and it was nothing like that at all. " * 9 + "</p></div>"
)
FRAGMENTS = [*"<>/&![- =\"'", "p", "a", "li", "td", "div", "nav", "script", "text"]

LAYOUTS = {
    "no hints at all": f"""<div>{NAV_LINKS}</div><div><div><h1>Harbour</h1>{BODY}</div>
        <div><h3>Most read</h3>{NAV_LINKS}<p>Try our app.</p></div></div><div>All rights reserved. {NAV_LINKS}</div>""",
    "comments longer than the article": f"""<header><h1>The Gazette</h1>{NAV_LINKS}</header><div class="cookieBar">We use
        cookies.</div><div id="story"><h1>Harbour</h1>{BODY}</div><section id="comments">{USER_COMMENTS * 5}</section>""",
    "furniture inside the article": f"""<article class="post has-comments"><header><h1>Harbour</h1></header>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy now</div><script>var p = "</p>";</script><p>{SECOND_PARAGRAPH}</p>
        <aside>See also</aside><div>{NAV_LINKS}</div><p hidden>Draft</p><p>{THIRD_PARAGRAPH}</p><form>Sign up</form></article>""",
    "sections of one article": f"""<article><h1>Harbour</h1><section><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></section>
        <section><p>{THIRD_PARAGRAPH}</p></section></article><footer>Imprint</footer>""",
    "a title beside the text": f"""<div>{NAV_LINKS}</div><div><h1>Harbour</h1><div class="text"><p>{FIRST_PARAGRAPH}</p>
        <p>{SECOND_PARAGRAPH}</p></div><div>{NAV_LINKS}</div><div class="text"><p>{THIRD_PARAGRAPH}</p></div></div>""",
    "unnamed comments that outweigh the article": f"""<div><div class="x1"><h1>Harbour</h1>{BODY}</div>
        <div class="x2">{USER_COMMENTS}</div></div><div>{FIRST_PARAGRAPH.upper()}</div>""",
    "comments as nested articles": f"<article><h1 id='share-prices'>Harbour</h1>{BODY}<article>{USER_COMMENTS}</article>",
    "a title in a box of its own": f"<div>{NAV_LINKS}</div><div><div><h1>Harbour</h1></div><div>{BODY}</div></div>",
    "a site name as the first heading": f"<div><h1>The Gazette</h1>{NAV_LINKS}</div><div><h2>Harbour</h2>{BODY}</div>",
    "mostly a list": f"<div>{NAV_LINKS}</div><div><h2>Harbour</h2><ul>{BODY.replace('p>', 'li>')}</ul></div>",
    "a table for layout": f"<table><tr><td>{NAV_LINKS}<td><h1>Harbour</h1>{BODY}<td>Open daily {NAV_LINKS}</table>",
    "all inside a form": f'<form><div class="with-sidebar"><nav>{NAV_LINKS}</nav><h1>Harbour</h1>{BODY}</div></form>',
    "unclosed tags": f"<html><head><title>Gazette</title><h1>Harbour</h2><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}<P>{THIRD_PARAGRAPH}</i>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE


def test_handles_inline_markup_entities_and_whitespace():
    page = "<article><p>Fish\n &amp; <a href=x>chi</a>ps<br>&lt;b&gt; &#233;<!-- note --></p><ul><li>a<li>b</ul>end"
    assert extract_article_text(page) == "Fish & chips <b> é\n\na\n\nb\n\nend"


def test_links_reduce_text_density():
    no_links, some_links, all_links = (
        composite_density(400, 40 * links, 10, links, 0.2) for links in (0, 2, 10)
    )
    assert no_links > 2 * some_links > 4 * all_links


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.sampled_from(FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("<b>|<br>", " ", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page["page_id"]: extract_expected_text(page["html"])
        for page in read_stored_rows(sample_data, "pages")
    }
    assert (
        dict(
            collect_sorted_rows(
                page_main_texts(spark, sample_data).select("page_id", "text")
            )
        )
        == expected
    )


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{NAV_LINKS}</nav>"),
        *[(None, "u", "<p>📦</p>")] * 2,
    ]
    rows += [(4, "u", "<div>" * 20_000 + "deep"), (5, "u", "<p>word" * 50_000)]
    assert collect_sorted_rows(
        extract_main_text(make_corpus_df(spark, rows, "pages"))
    ) == [
        *[(None, "u", "📦", 1)] * 2,
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        (4, "u", "deep", 4),
        (5, "u", "\n\n".join(["word"] * 50_000), 299_998),
    ]
    assert extract_main_text(make_corpus_df(spark, [], "pages")).count() == 0
