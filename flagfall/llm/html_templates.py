"""Extract the main text of web pages by inferring each host's template from token equivalence classes.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003). Tokens
generated by the same part of a template occur equally often on any given page, so Spark groups a host's tokens by
occurrence vector (counts per page) and keeps the large, frequent classes. Ordered, properly nested classes form
the template. The gaps between their tokens are slots, and the slot containing the host's prose is the article.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.markup import PAGE, TextBlock, Element, Page
from flagfall.llm.tasks import as_bytes, make_arrow_udf, map_slices
from flagfall.llm.url_filter import url_host
from flagfall.operators.combine import broadcast_if_small
from flagfall.session import checkpoint


class _TokenRole(NamedTuple):
    """A template token's equivalence class and its element's mean prose length across the host."""

    class_number: int
    prose: float


def infer_templates(
    pages: DataFrame, min_pages: int = 5, min_page_fraction: float = 0.25
) -> DataFrame:
    """Return ``host, template`` for each host with a template. A template lists classes by descending support,
    and each class lists its tokens in page order with their mean ``prose`` length.

    A class must contain a tag and at least one other token, and appear on at least ``min_pages`` pages and
    ``min_page_fraction`` of the host's pages. The fraction also limits a template to a few pages' worth of tokens.
    Occurrence vectors are never materialized: each is fingerprinted as a sum of per-page hashes, which allows
    map-side aggregation for very large hosts.
    """
    host_pages = pages.select(
        url_host("url").alias("host"), F.xxhash64("page_id", "url", "html"), "html"
    )
    schema = "host string, page long, token long, count long, position long, prose long, is_tag boolean"
    occurrences = map_slices(
        host_pages.filter("host != ''"), _extract_token_occurrences, schema
    )
    token_stats = occurrences.groupBy("host", "token").agg(
        F.count("*").alias("support"),
        F.sum(F.hash("page", "count")).alias("vector"),
        F.sum("position").alias("position"),
        (F.sum("prose") / F.sum("count")).alias("prose"),
        F.bool_or("is_tag").alias("is_tag"),
    )
    frequent_tokens = checkpoint(token_stats.filter(F.col("support") >= min_pages))
    page_counts = frequent_tokens.filter(F.col("token") == PAGE).select(
        "host", F.col("support").alias("pages")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("position", "token", "prose")))
    classes = (
        frequent_tokens.join(broadcast_if_small(page_counts), "host")
        .filter(F.col("support") >= min_page_fraction * F.col("pages"))
        .groupBy("host", "support", "vector")
        .agg(sorted_tokens.alias("tokens"), F.bool_or("is_tag").alias("has_tag"))
        .filter(F.col("has_tag") & (F.size("tokens") > 1))
    )
    ranked_classes = F.sort_array(
        F.collect_list(F.struct("support", F.size("tokens"), "tokens")), asc=False
    )
    return classes.groupBy("host").agg(ranked_classes["tokens"].alias("template"))


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract each page's main text, returning ``page_id, url, text, template_classes`` for every row.

    ``text`` contains the article's blocks in page order, joined by ``\\n``, with character references decoded and
    whitespace collapsed. It excludes static template text, content outside the article's slot, and elements that
    are hidden or marked as boilerplate (menus, ads, forms, comments, etc.). No length filter is applied.
    ``template_classes`` is the number of template classes that are valid on the page.

    Extraction falls back to the page's own structure if it has no host or template, or if its article is
    duplicated on most of the host's pages. Null HTML yields empty text. Null and duplicate IDs pass through.
    Other columns are ignored.
    """
    host_pages = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    extract_udf = make_arrow_udf(
        pages.sparkSession,
        _extract_text_batch,
        "struct<text string, template_classes int>",
    )
    joined = host_pages.join(broadcast_if_small(checkpoint(templates)), "host", "left")
    return joined.withColumn("main", extract_udf("html", "host", "template")).select(
        "page_id", "url", "main.*"
    )


def select_nested_classes(
    tokens: list[int], classes: list[list[int]]
) -> list[list[int]]:
    """Return the classes that are ordered and properly nested on a page, keeping the earlier class on conflict.

    A class is *ordered* if its tokens always appear in the listed order. Two classes *nest* if one has no token
    inside an occurrence of the other, so the other lies within one of its slots or next to it.
    """
    class_by_token = {
        token: class_id for class_id, members in enumerate(classes) for token in members
    }
    positions = defaultdict(list)
    for position, token in enumerate(tokens):
        if token in class_by_token:
            positions[class_by_token[token]].append(position)

    def occurs_within(other: int, class_id: int) -> bool:
        class_positions = positions[class_id]
        size = len(classes[class_id])
        spans = zip(
            class_positions[::size], class_positions[size - 1 :: size], strict=True
        )
        return any(
            bisect_left(positions[other], first) < bisect_left(positions[other], last)
            for first, last in spans
        )

    valid_ids: list[int] = []
    for class_id in sorted(positions):
        observed = [tokens[position] for position in positions[class_id]]
        ordered = observed == classes[class_id] * (
            len(observed) // len(classes[class_id])
        )
        if ordered and not any(
            occurs_within(other, class_id) and occurs_within(class_id, other)
            for other in valid_ids
        ):
            valid_ids.append(class_id)
    return [classes[class_id] for class_id in valid_ids]


def _extract_token_occurrences(
    hosts: pa.Array, page_keys: pa.Array, htmls: pa.Array
) -> tuple:
    """Return one row per page and token, with the token's count, first-occurrence rank and prose length."""
    row_indices = []
    tokens = []
    counts = []
    positions = []
    prose_lengths = []
    is_tag = []
    for row_index, html in enumerate(as_bytes(htmls)):
        page = Page(html.decode(errors="replace"))
        prose_sums = [0, *accumulate(block.prose for block in page.blocks)]
        prose_by_token: Counter[int] = Counter()
        for element in page.elements:
            prose_by_token[element.token] += (
                prose_sums[element.end] - prose_sums[element.first]
            )
        token_counts = Counter(page.tokens)
        row_indices += [row_index] * len(token_counts)
        tokens += token_counts
        counts += token_counts.values()
        positions += range(len(token_counts))
        prose_lengths += [prose_by_token.get(token, 0) for token in token_counts]
        is_tag += [token in prose_by_token for token in token_counts]
    signed_tokens = np.array(tokens, np.uint64).view(np.int64)
    return (
        hosts.take(row_indices),
        page_keys.take(row_indices),
        signed_tokens,
        counts,
        positions,
        prose_lengths,
        is_tag,
    )


def _extract_text_batch(
    htmls: pa.Array, hosts: pa.Array, templates: pa.Array
) -> list[tuple[str, int]]:
    cache, results = {}, []
    for row_index, (html, host) in enumerate(
        zip(as_bytes(htmls), as_bytes(hosts), strict=True)
    ):
        if host not in cache:
            template = templates[row_index].as_py() or []
            mean_prose = {
                member["token"] % 2**64: member["prose"]
                for members in template
                for member in members
            }
            cache[host] = [
                [member["token"] % 2**64 for member in members] for members in template
            ], mean_prose
        classes, mean_prose = cache[host]
        page = Page(html.decode(errors="replace"))
        valid_classes = select_nested_classes(page.tokens, classes)
        roles = {
            token: _TokenRole(i, mean_prose[token])
            for i, members in enumerate(valid_classes)
            for token in members
        }
        results.append((_extract_page_text(page, roles), len(valid_classes)))
    return results


def _extract_page_text(page: Page, template: dict[int, _TokenRole]) -> str:
    container = _find_article_container(page, template)
    blocks = [
        block
        for block in page.blocks[container.first : container.end]
        if not block.furniture
    ]
    if template and _is_duplicate_article(blocks, template):
        return _extract_page_text(page, {})
    # Without a semantic <article> or <main> container, treat blocks with high link density as navigation.
    is_semantic = container.tag in ("article", "main")
    blocks = [
        block
        for block in blocks
        if is_semantic or block.tag in ("h1", "p") or 2 * block.prose > len(block.text)
    ]
    return "\n".join(block.text for block in blocks if block.token not in template)


def _is_duplicate_article(
    blocks: list[TextBlock], template: dict[int, _TokenRole]
) -> bool:
    """Detect a duplicated article mistaken for template text: all the prose matches, or most of it and the title."""
    prose_length = sum(block.prose for block in blocks)
    template_length = sum(block.prose for block in blocks if block.token in template)
    title_matches = [block.token in template for block in blocks if block.tag == "h1"]
    return template_length == prose_length or (
        2 * template_length > prose_length
        and bool(title_matches)
        and all(title_matches)
    )


def _find_article_container(page: Page, template: dict[int, _TokenRole]) -> Element:
    """Walk down the container tree and return the innermost container that holds the article.

    Template containers are scored by their mean prose length across the host, minus static template text, so
    short and long articles resolve to the same slot. Other containers are scored on this page alone.
    """
    blocks = page.blocks
    prose_sums = [0, *accumulate(block.prose for block in blocks)]
    template_sums = [
        0,
        *accumulate(block.prose * (block.token in template) for block in blocks),
    ]
    title_sums = [
        0,
        *accumulate(
            b.tag == "h1" and not b.furniture and b.token not in template
            for b in blocks
        ),
    ]

    def range_sum(prefix_sums: list[int], element: Element) -> int:
        return prefix_sums[element.end] - prefix_sums[element.first]

    def content_length(element: Element) -> int:
        return range_sum(prose_sums, element) - range_sum(template_sums, element)

    def score(element: Element) -> float:
        role = template.get(element.token)
        return (role.prose if role else range_sum(prose_sums, element)) - range_sum(
            template_sums, element
        )

    def is_article_section(element: Element, siblings: list[Element]) -> bool:
        """Return whether same-path siblings are sections of one article rather than a fixed template layout."""
        roles = [
            template.get(sibling.token)
            for sibling in siblings
            if sibling.path == element.path
        ]
        is_layout = (
            element.tag != "section"
            and all(roles)
            and len({role.class_number for role in roles}) == 1
        )
        return (
            len(roles) > 1
            and not is_layout
            and (element.tag == "section" or not range_sum(title_sums, element))
        )

    # Prefer semantic markup: an <article> that contains the title or is the only candidate, then <main>.
    articles = [
        el for el in page.elements if el.tag == "article" and content_length(el)
    ]
    candidates = [
        el
        for el in articles
        if range_sum(title_sums, el) or (len(articles) == 1 and not title_sums[-1])
    ]
    if candidates:
        return _find_enclosing_container(
            page.root, candidates[0].first, max(el.end for el in candidates)
        )
    node = next(
        (el for el in page.elements if el.tag == "main" and content_length(el)),
        page.root,
    )
    while node.containers and node.tag != "article":
        best_child = max(node.containers, key=score)
        has_direct_text = (
            content_length(node) > sum(map(content_length, node.containers))
            and best_child.tag != "article"
        )
        keeps_title = range_sum(title_sums, best_child) or not range_sum(
            title_sums, node
        )
        is_dominant = 2 * score(best_child) > score(node)
        if (
            has_direct_text
            or not keeps_title
            or not is_dominant
            or is_article_section(best_child, node.containers)
        ):
            break
        node = best_child
    return node


def _find_enclosing_container(node: Element, first: int, end: int) -> Element:
    """Return the innermost container enclosing ``blocks[first:end]``, or the outermost ``<article>`` that does."""
    while node.tag != "article" and (
        enclosing := [c for c in node.containers if c.first <= first and end <= c.end]
    ):
        node = enclosing[0]
    return node
