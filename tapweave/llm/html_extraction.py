"""Extract the main text of web pages by diffing pages with adjacent URLs.

Pages of a host are sorted by path, and each is compared with the previous and next page. Lines in
a longest common subsequence with a neighbour are treated as the site's template and removed. The
remaining lines are unique to the page, and the element where they are concentrated is the article.

Diffing alone makes two kinds of error, which are corrected using the article's position. Ads and
comments vary between pages, so unique lines are still dropped if they are outside the article, are
marked up as boilerplate, or are link-only lines around the text. Two articles can also share a
sentence, so a shared line is kept if it is a paragraph or heading like the others: always in an
`article` element, and elsewhere unless it precedes or follows the body and all neighbours share it.

Adjacent URLs often point to the same article, so a neighbour is ignored if it contains all of the
page's text, or most of it under the same title and headline.

Null HTML is treated as an empty page. A page with no host, or the only page of its host, has no
shared lines. Each input row produces one output row, including duplicate rows and rows without an
id. Other columns are ignored.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.llm.alignment import longest_common_subsequence
from tapweave.llm.batches import Batches, map_batches
from tapweave.llm.html_lines import Element, Line, Page, parse_page
from tapweave.llm.ordering import range_partition_by_key
from tapweave.llm.tables import sanitize_text

# Captures a URL's host (without user info or port) and its path.
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
)
PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Weight multiplier for unique text in an `article` or in the same container as the headline.
HEADLINE_BONUS = 8

PAGES_PER_BATCH = 256
PAGE_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


class _ParsedRow(NamedTuple):
    row: dict
    page: Page


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, with one text block per line.

    Pages are shuffled once into balanced URL range partitions, so a large host is spread over many
    tasks. Each task holds three parsed pages at a time.
    """
    keyed_pages = pages.select(
        F.lower(F.regexp_extract(sanitize_text("url"), URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(sanitize_text("url"), URL_PATTERN, 2).alias("path"),
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    partitioned_pages = range_partition_by_key(
        keyed_pages, ["host", "path", "page_id"]
    ).drop("path", "place")
    return map_batches(
        partitioned_pages, _extract_partition, "page_id long, url string, text string"
    )


def extract_main_lines(page: Page, neighbours: Sequence[Page]) -> list[str]:
    """Return the lines of the page's article, using `neighbours` to detect the site template."""
    content_indices = _non_boilerplate_lines(page)
    if not content_indices:
        return []
    templates = [
        indices
        for neighbour in neighbours
        if (indices := _template_lines(page, content_indices, neighbour))
    ]
    shared_indices = set().union(*templates)
    if shared_indices.issuperset(content_indices):
        # Two near duplicates can together cover the whole page, so use only lines shared with both.
        shared_indices = set.intersection(*templates)
    unique_lines = {
        i: page.lines[i] for i in content_indices if i not in shared_indices
    }
    article = _find_article_element(page, unique_lines)
    article_range = range(article.first, article.end)
    body_indices = [
        i for i in unique_lines if i in article_range and unique_lines[i].weight
    ] or list(unique_lines)
    body_slots = {unique_lines[i].element.slot for i in body_indices}

    def is_main_line(i: int) -> bool:
        element = page.lines[i].element
        if i not in shared_indices and element.tag == "h1":
            return i < article.end
        if i not in shared_indices:
            is_menu = (
                not page.lines[i].weight
                and not body_indices[0] <= i <= body_indices[-1]
            )
            return i in article_range and (article.tag == "article" or not is_menu)
        is_plain_prose = (
            element.tag in PROSE_TAGS
            and element.holder is article
            and not element.has_class
        )
        if i not in article_range or not (is_plain_prose or element.slot in body_slots):
            return False
        is_outer_template = not body_indices[0] < i < body_indices[-1] and all(
            i in template for template in templates
        )
        return article.tag == "article" or not is_outer_template

    return [page.lines[i].text for i in content_indices if is_main_line(i)]


def _extract_partition(batches: Batches) -> Batches:
    results = _with_neighbours(batches)
    while batch_rows := list(islice(results, PAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, PAGE_TEXT_SCHEMA)


def _with_neighbours(batches: Batches) -> Iterator[dict]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    previous, current = None, None
    for following in chain(
        (_ParsedRow(row, parse_page(row.pop("html"))) for row in rows), [None]
    ):
        if current and not current.row["borrowed"]:
            host = current.row["host"]
            neighbours = [
                other.page
                for other in (previous, following)
                if other and host and other.row["host"] == host
            ]
            yield current.row | {
                "text": "\n".join(extract_main_lines(current.page, neighbours))
            }
        previous, current = current, following


def _template_lines(
    page: Page, content_indices: list[int], neighbour: Page
) -> set[int]:
    """Return indices of lines aligned with `neighbour`, or an empty set if it is the same article."""
    aligned_indices = set(
        longest_common_subsequence(
            _line_comparison_keys(page), _line_comparison_keys(neighbour)
        )
    )
    shared_lines = [page.lines[i] for i in content_indices if i in aligned_indices]
    unique_lines = [page.lines[i] for i in content_indices if i not in aligned_indices]
    is_same_article = (
        page.title == neighbour.title
        and any(
            line.element.tag == "h1" and line.text in page.title
            for line in shared_lines
        )
        and sum(line.weight for line in shared_lines)
        > sum(line.weight for line in unique_lines)
    )
    return aligned_indices if unique_lines and not is_same_article else set()


def _line_comparison_keys(page: Page) -> list[tuple[str, str]]:
    return [(line.element.tag, line.text) for line in page.lines]


def _non_boilerplate_lines(page: Page) -> list[int]:
    """Return indices of lines that are not marked up as boilerplate, such as menus or ads.

    Boilerplate markup is ignored on a wrapper that contains most of the page, including its
    headline or main content, and does not apply to the headline in an article's own header.
    """
    cumulative_weights = [0, *accumulate(line.weight for line in page.lines)]
    wrappers = set()
    for element in reversed(page.elements):
        if element in wrappers or element.tag in ("h1", "main", "body"):
            wrappers |= {element, element.parent}
    depth_deltas = [0] * (len(page.lines) + 1)
    for element in page.elements:
        weight = cumulative_weights[element.end] - cumulative_weights[element.first]
        has_most_text = 2 * weight > cumulative_weights[-1]
        is_wrapper_candidate = (
            element in wrappers and element.tag != "header"
        ) or element.tag == "article"
        is_wrapper = is_wrapper_candidate and has_most_text
        depth = int(element.is_furniture and not is_wrapper) - _is_in_article_header(
            element
        )
        depth_deltas[element.first] += depth
        depth_deltas[element.end] -= depth
    return [i for i, depth in enumerate(accumulate(depth_deltas[:-1])) if depth <= 0]


def _is_in_article_header(element: Element) -> bool:
    header = element.parent
    return (
        element.tag == "h1"
        and header.is_furniture
        and header.parent.tag in ("article", "main")
    )


def _find_article_element(page: Page, unique_lines: dict[int, Line]) -> Element:
    """Find the container with the most unique text and expand it to cover the whole article."""
    weights, tags = Counter(), defaultdict(set)
    for line in unique_lines.values():
        container = _line_container(line.element)
        weights[container] += line.weight + 1
        tags[container].add(line.element.tag)

    def has_headline_bonus(container: Element) -> bool:
        return container.tag == "article" or tags[container] > {"h1"}

    best_container = max(
        weights,
        key=lambda container: weights[container]
        * HEADLINE_BONUS ** has_headline_bonus(container),
    )

    # Sections of an article share the same structure, so their paragraphs have the same slots.
    slots = {
        line.element.slot
        for line in unique_lines.values()
        if _line_container(line.element) is best_container
    }
    body_indices = [i for i, line in unique_lines.items() if line.element.slot in slots]
    ancestors = [best_container]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    ancestors = [
        element
        for element in ancestors
        if element.first <= body_indices[0] and body_indices[-1] < element.end
    ]
    return next(
        (element for element in ancestors if element.tag == "article"), ancestors[0]
    )


def _line_container(element: Element) -> Element:
    """Return a line's container. An element with several lines of bare text is its own container."""
    is_container = element.end - element.first > 1 and element.tag not in PROSE_TAGS - {
        "td"
    }
    return element if is_container or not element.holder else element.holder
