"""Extracts the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

Density is high for nodes with many characters per tag and few links, as is typical of articles.
The node with the highest sum of child densities locates the main content, and the minimum density
on the path from the body to that node is the threshold for additional content. Density cannot
distinguish long reader comments or legal notices from article text, so elements marked as
boilerplate are removed first.
"""

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipbook.llm import dom
from slipbook.llm.corpus import text_or_empty
from slipbook.llm.dom import Node
from slipbook.tasks import Batches, map_batches

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies search share sidebar social sponsor sponsored subscribe".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_CONTAINER_TAGS = frozenset(
    {"article", "body", "center", "div", "form", "main", "section", "td"}
)

# A subtree dissimilar to the main container needs this fraction of the top density sum to be kept.
_MIN_PART_RATIO = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row of `pages` (page_id, url, html).

    Returns `page_id`, `url`, `text` and `n_chars`. Null, empty or boilerplate-only HTML yields an
    empty string. Null ids, null URLs and duplicate rows are preserved. No shuffle is required.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = (
                html_to_main_text(html.as_py().decode(errors="replace"))
                for html in batch["html"]
            )
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html = text_or_empty("html").cast("binary").alias("html")
    html_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    extracted_df = map_batches(
        html_df, extract_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def html_to_main_text(html: str) -> str:
    """Return the main text in document order, one block per line.

    Entities are decoded and whitespace is collapsed. Traversal is iterative, so nesting depth is
    unlimited.
    """
    nodes = _remove_boilerplate(dom.parse(html))
    for node in reversed(nodes[1:]):
        _add_counts(node, node.parent)
    densities = {node: composite_density(node, nodes[0]) for node in nodes}
    content_nodes = _find_content_roots(nodes, densities)
    for node in nodes:
        if node.parent in content_nodes and not _is_link_list(node):
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted to favour nodes less link-dense than the page."""
    if not node.chars:
        return 0.0
    n_tags = node.tags or 1
    link_weight = (
        node.chars / (node.chars - node.link_chars or 1) * node.link_chars
        + (body.link_chars or 1) / body.chars * node.chars
    )
    inverse_link_ratio = (
        node.chars / (node.link_chars or 1) * n_tags / (node.link_tags or 1)
    )
    return (
        node.chars
        / n_tags
        * math.log(inverse_link_ratio, math.log(link_weight + math.e))
    )


def _find_content_roots(nodes: list[Node], densities: dict[Node, float]) -> set[Node]:
    scores = {node: sum(densities[child] for child in node.children) for node in nodes}
    containers = _map_nodes_to_containers(nodes)
    best_node = max(nodes, key=scores.get)
    main = containers[best_node]
    if main.link_chars == main.chars:
        return set()
    path = [best_node]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(densities[node] for node in path)

    roots = {main}
    main_path = set(path[path.index(main) :])
    reachable = {nodes[0]}
    for node in nodes[1:]:
        if node.parent in reachable and densities[node] >= threshold:
            reachable.add(node)
            is_part = (
                scores[node] >= _MIN_PART_RATIO * scores[best_node]
                and len(node.children) > 1
            )
            if containers[node] not in main_path and (
                _is_similar_node(node, main) or is_part
            ):
                roots.add(containers[node])
    if main.tag == "article":
        roots = {root for root in roots if root.tag == "article"}
    return roots | _find_preceding_headings(main)


def _map_nodes_to_containers(nodes: list[Node]) -> dict[Node, Node]:
    """Map each node to its enclosing article, falling back to the nearest container element."""
    containers = {}
    for node in nodes:
        outer = containers.get(node.parent)
        is_within_article = outer is not None and outer.tag == "article"
        containers[node] = (
            node if node.tag in _CONTAINER_TAGS and not is_within_article else outer
        )
    return containers


def _is_similar_node(node: Node, main: Node) -> bool:
    """Return whether the nodes share a tag and class, as the parts of a split article do.

    Only `section` elements can match without a class.
    """
    css_class = node.attributes.get("class")
    is_comparable = bool(css_class) or node.tag == "section"
    return (
        is_comparable
        and node.tag == main.tag
        and css_class == main.attributes.get("class")
    )


def _find_preceding_headings(main: Node) -> set[Node]:
    siblings = main.parent.children if main.parent else [main]
    preceding = siblings[: siblings.index(main)][-1:]
    return {
        node for node in preceding if node.tag in _HEADING_TAGS and not node.link_chars
    }


def _is_link_list(node: Node) -> bool:
    is_text_block = node.tag in ("", "p")
    return (
        not is_text_block and node.link_tags > 1 and node.link_chars > 0.8 * node.chars
    )


def _add_counts(node: Node, parent: Node) -> None:
    parent.chars += node.chars
    parent.link_chars += node.link_chars
    parent.tags += node.tags + bool(node.tag)
    parent.link_tags += node.link_tags


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Remove subtrees marked as boilerplate, preserving article headers and content wrappers."""
    wrappers = _find_content_wrappers(nodes)
    in_article = {nodes[0]: False}
    for node in nodes[1:]:
        if node.parent not in in_article:
            continue
        is_title = in_article[node.parent] and any(
            child.tag == "h1" for child in node.children
        )
        if node in wrappers or is_title or not _has_boilerplate_marker(node):
            in_article[node] = in_article[node.parent] or node.tag in (
                "article",
                "main",
            )
    for node in in_article:
        node.children = [child for child in node.children if child in in_article]
    return list(in_article)


def _find_content_wrappers(nodes: list[Node]) -> set[Node]:
    """Return `main` elements, articles with an `h1` child, and all their ancestors."""
    wrappers: set[Node] = set()
    for node in nodes:
        has_title = node.tag == "article" and any(
            child.tag == "h1" for child in node.children
        )
        wrapper = node if has_title or node.tag == "main" else None
        while wrapper and wrapper not in wrappers:
            wrappers.add(wrapper)
            wrapper = wrapper.parent
    return wrappers


def _has_boilerplate_marker(node: Node) -> bool:
    if node.tag in _BOILERPLATE_TAGS:
        return True
    if not node.attributes:
        return False
    names = " ".join(
        node.attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    # Ignore modifiers such as "has-sidebar", which describe the layout around the element.
    base_names = (
        name for name in names if not name.startswith(("has-", "no-", "with-"))
    )
    words = {
        word.lower()
        for name in base_names
        for word in _NAME_TOKEN_PATTERN.findall(name)
    }
    has_keyword = node.tag not in _HEADING_TAGS and not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    return has_keyword or dom.is_hidden(node.attributes)
