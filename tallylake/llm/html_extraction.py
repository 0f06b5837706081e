"""Main content extraction from web pages using composite text density.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An article has a high
text-to-tag ratio and little link text, so its container has the highest sum of child densities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Container, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    parse_page,
)
from tallylake.llm.tables import read_corpus
from tallylake.llm.texts import arrow_column, text_or_empty

# Tags and class, id or role keywords that identify an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar sponsor sponsored subscribe widget""".split()
)
# Containers that hold only a fragment of an article, never all of it.
_PART_TAGS = frozenset("blockquote dl figure ol table tbody tr ul".split())
# Density sum multiplier that favours containers in the same section as the page title.
TITLE_BOOST = 4
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_article_text(html: str) -> str:
    """Extract the article's text blocks in document order, with whitespace collapsed and blank lines between blocks."""
    elements = parse_page(html)
    _count(elements)
    page_link_ratio = elements[0].link_chars / max(elements[0].chars, 1)
    elements = _remove_boilerplate(elements)
    _count(elements)
    _compute_densities(elements, page_link_ratio)
    title = max(
        (element for element in elements if element.tag == "h1"),
        key=_non_link_chars,
        default=None,
    )
    densest = _find_densest_container(elements, title)
    threshold = min(element.density for element in _path_to_body(densest))
    return "\n\n".join(
        filter(
            None,
            _iter_text_blocks(
                _select_article_parts(densest, title, threshold), threshold
            ),
        )
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. Malformed
    markup is repaired; a null page or a page with no article yields an empty string. Rows are processed independently,
    with no shuffle, so ids may be null or duplicated.
    """

    def extract_batch(batch: pa.Array) -> list[str]:
        return [extract_article_text(html) for html in batch.to_pylist()]

    extracted = pages.select(
        "page_id",
        "url",
        arrow_column(extract_batch, "string", text_or_empty("html")).alias("text"),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every crawled page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalised by the proportion of link characters and link tags."""
    tags = max(tags, 1)
    safe_link_chars = max(link_chars, 1)
    noise = math.log(
        chars / max(chars - link_chars, 1) * safe_link_chars
        + page_link_ratio * chars
        + math.e
    )
    signal = chars / safe_link_chars * tags / max(link_tags, 1)
    return chars / tags * math.log(signal + 1, noise) if chars else 0.0


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _non_link_chars(element: Element) -> int:
    return element.chars - element.link_chars


def _count(elements: list[Element]) -> None:
    """Aggregate character and tag counts bottom-up. Inline formatting tags, such as ``<b>``, are not counted."""
    for element in elements:
        element.chars = sum(
            [len(child.strip()) for child in element.content if isinstance(child, str)]
        )
        element.link_chars = element.tags = element.link_tags = 0
    for element in reversed(elements[1:]):
        parent = element.parent
        is_link = element.tag == "a"
        if is_link:
            element.link_chars = element.chars
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + (is_link or element.tag in BLOCK_TAGS)
        parent.link_tags += element.link_tags + is_link


def _compute_densities(elements: list[Element], page_link_ratio: float) -> None:
    """Set each element's density and sum of child densities. A container's direct text counts as one extra child."""
    for element in elements:
        counts = element.chars, element.link_chars, element.tags, element.link_tags
        element.density = composite_density(*counts, page_link_ratio)
        if element.parent:
            element.parent.density_sum += element.density
        if element.tag in CONTAINER_TAGS:
            direct_chars = element.chars - sum(
                [child.chars for child in element.content if isinstance(child, Element)]
            )
            element.density_sum += composite_density(
                direct_chars, 0, 1, 0, page_link_ratio
            )


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Prune elements marked up as boilerplate, since density cannot tell a long comment or notice from an article.

    A nested ``<article>`` is treated as a comment. Wrappers around the article are preserved regardless of their tag
    or attributes, as are headers that contain the article's own headings.
    """
    with_h1, with_heading, with_main = (
        _find_elements_containing(elements, tags)
        for tags in ({"h1"}, HEADING_TAGS, {"main"})
    )
    remaining = elements[:1]
    in_main = set()
    in_article = set()
    for element in elements[1:]:
        is_nested_article = element.tag == "article" and element.parent in in_article
        for tag, subtree in (("main", in_main), ("article", in_article)):
            if element.tag == tag or element.parent in subtree:
                subtree.add(element)
        if element.parent.hidden:
            element.hidden = True
        elif is_nested_article or _is_boilerplate(element.tag, element.marks):
            is_main_content = element in in_main or 2 * _non_link_chars(
                element
            ) > _non_link_chars(elements[0])
            has_own_heading = element in in_article and element in (
                with_heading if element.tag == "header" else with_h1
            )
            element.hidden = not (
                element in with_main
                or has_own_heading
                or (is_main_content and element in with_h1)
            )
        if element.hidden:
            element.content, element.chars = [], 0
        else:
            remaining.append(element)
    return remaining


def _find_elements_containing(
    elements: list[Element], tags: Container[str]
) -> set[Element | None]:
    """Return the elements that match one of ``tags``, along with their ancestors."""
    found = set()
    for element in reversed(elements):
        if element.tag in tags or element in found:
            found.update((element, element.parent))
    return found


@lru_cache(maxsize=4096)
def _is_boilerplate(tag: str, marks: str) -> bool:
    """Check for a boilerplate tag or keyword. A heading's attributes are ignored, as they often repeat its text."""
    words = () if tag in HEADING_TAGS else _ATTRIBUTE_WORD_PATTERN.findall(marks)
    return tag in BOILERPLATE_TAGS or any(
        word.lower() in BOILERPLATE_KEYWORDS for word in words
    )


def _find_densest_container(elements: list[Element], title: Element | None) -> Element:
    """Find the container with the highest density sum, boosting the smallest subtree with both title and body text."""
    title_section = next(
        (
            node
            for node in _path_to_body(title)
            if _non_link_chars(node) > 2 * title.chars
        ),
        None,
    )
    title_subtree = set()
    for element in elements:
        if element is title_section or element.parent in title_subtree:
            title_subtree.add(element)
    containers = (element for element in elements if element.tag in CONTAINER_TAGS)
    densest = max(
        containers,
        key=lambda node: node.density_sum
        * (TITLE_BOOST if node in title_subtree else 1),
    )
    return next(node for node in _path_to_body(densest) if node.tag not in _PART_TAGS)


def _select_article_parts(
    densest: Element, title: Element | None, threshold: float
) -> list[Element]:
    """Expand the densest subtree to its enclosing ``<article>``, or else to its sibling title and content sections."""
    if articles := [
        element for element in _path_to_body(densest) if element.tag == "article"
    ]:
        return articles[-1:]
    title_path = set(_path_to_body(title))
    parent = densest.parent
    has_title_and_text = densest in title_path and densest.tags - densest.link_tags > 2
    if parent is None or has_title_and_text:
        return [densest]

    def is_article_part(sibling: Element) -> bool:
        if sibling is title or (
            parent.parent and (sibling.tag in TEXT_BLOCK_TAGS or sibling in title_path)
        ):
            return True
        same_markup = (sibling.tag, sibling.marks) == (densest.tag, densest.marks) and (
            sibling.marks or sibling.tag != "div"
        )
        is_continuation = (
            same_markup
            or sibling.tag in TEXT_BLOCK_TAGS
            or 2 * sibling.density_sum >= densest.density_sum
        )
        return is_continuation and sibling.density >= threshold

    return [
        sibling
        for sibling in parent.content
        if isinstance(sibling, Element) and is_article_part(sibling)
    ]


def _is_noise(element: Element, threshold: float) -> bool:
    """Check whether a container is below the density threshold and is either mostly links or a top-level ``<div>``."""
    if (
        element.tag not in CONTAINER_TAGS
        or element.tag in ("td", "tr")
        or element.density >= threshold
    ):
        return False
    return 2 * element.link_chars > element.chars or (
        element.tag == "div" and element.parent.parent is None
    )


def _iter_text_blocks(roots: list[Element], threshold: float) -> Iterator[str]:
    """Yield the text between consecutive block boundaries, which are marked by a ``None`` sentinel on the stack."""
    stack: list[Element | str | None] = [None, *reversed(roots)]
    fragments: list[str] = []
    while stack:
        node = stack.pop()
        if node is None:
            yield " ".join("".join(fragments).split())
            fragments = []
        elif isinstance(node, str):
            fragments.append(node)
        elif node.tag == "br":
            fragments.append(" ")
        elif node.tag in BLOCK_TAGS:
            stack += (
                [None]
                if _is_noise(node, threshold)
                else [None, *reversed(node.content), None]
            )
        else:
            stack += reversed(node.content)
