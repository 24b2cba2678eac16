"""Extract the main content of an HTML page using composite text density.

See Sun, Song and Liao, "DOM based content extraction via text density" (2011). Prose has many
characters per tag and few links, and the article is the element with the highest sum of child
densities. Density cannot distinguish an article from a long comment or notice, so elements whose
markup identifies them as boilerplate are removed first.
"""

import itertools
from collections import defaultdict

import numpy as np

from airtally.llm.furniture import find_boilerplate, find_main_elements
from airtally.llm.html_tree import BLOCK_TAGS, PROSE_TAGS, Page, parse_page

# Block elements treated as menus or ads when they contain almost only links.
_CONTAINER_TAGS = frozenset("center div section table ul".split())
# Density sum multiplier, applied once for being in an article and once for containing a headline.
_LANDMARK_WEIGHT = 4


def main_text(html: str) -> str:
    """Return the page's main content, one block per line, with whitespace collapsed."""
    page, text_nodes = parse_page(html)
    char_counts = [0] * len(page.elements)
    for element, text in text_nodes:
        char_counts[element] += len(text.strip()) if text else 0
    is_content = _select_content_elements(page, np.array(char_counts)).tolist()
    fragments = (
        text for element, text in text_nodes if text is None or is_content[element]
    )
    groups = itertools.groupby(fragments, lambda text: text is not None)
    blocks = (" ".join("".join(group).split()) for is_text, group in groups if is_text)
    return "\n".join(filter(None, blocks))


def composite_density(
    char_counts: np.ndarray,
    tag_counts: np.ndarray,
    link_char_counts: np.ndarray,
    link_counts: np.ndarray,
) -> np.ndarray:
    """Compute each subtree's characters per tag, penalized for links. Index 0 is the body."""
    counts = (
        char_counts,
        tag_counts,
        link_char_counts,
        link_counts,
        char_counts - link_char_counts,
    )
    chars, tag_counts, link_chars, link_counts, non_link_chars = (
        np.maximum(count, 1.0) for count in counts
    )
    log_base = np.log(
        chars / non_link_chars * link_chars + link_chars[0] / chars[0] * chars + np.e
    )
    return (
        char_counts
        / tag_counts
        * np.log(chars / link_chars * tag_counts / link_counts)
        / np.log(log_base)
    )


def _select_content_elements(page: Page, direct_chars: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose direct text belongs to the main content."""
    in_link = page.within(page.tags == "a")
    is_candidate = ~find_boilerplate(page, direct_chars * ~in_link)
    direct_chars = direct_chars * is_candidate
    char_counts = page.below(direct_chars)
    link_chars = page.below(direct_chars * in_link)
    link_counts = page.below(is_candidate & (page.tags == "a"))
    density = composite_density(
        char_counts, page.below(is_candidate), link_chars, link_counts
    )

    is_block = is_candidate & page.tagged(BLOCK_TAGS)
    child_blocks = np.flatnonzero(page.below(is_block))[1:]
    density_sums = np.bincount(
        page.parents[child_blocks], density[child_blocks], len(density)
    )
    is_article = is_candidate & (page.tags == "article")
    is_headline = is_candidate & (page.tags == "h1")
    has_headline = page.below(is_headline) > 0
    weights = _LANDMARK_WEIGHT ** (page.within(is_article).astype(int) + has_headline)
    path = page.path(int(np.argmax(density_sums * weights)))
    threshold = density[path].min()

    selected = np.zeros(len(density), bool)
    if enclosing_articles := [element for element in path if is_article[element]]:
        article = enclosing_articles[0]
        selected[article] = True
        if not has_headline[article]:
            is_outer_headline = (
                is_headline
                & page.within(find_main_elements(page))
                & ~page.within(is_article)
            )
            selected[np.flatnonzero(is_outer_headline[:article])[-1:]] = True
    else:
        selected[
            _expand_to_siblings(page, path, density >= threshold, has_headline)
        ] = True
    is_menu = (
        page.tagged(_CONTAINER_TAGS)
        & (link_chars > 0.9 * char_counts)
        & (density < threshold)
    )
    return page.within(selected) & is_candidate & ~page.within(is_menu)


def _expand_to_siblings(
    page: Page, path: list[int], is_dense: np.ndarray, has_headline: np.ndarray
) -> list[int]:
    """Return the top-scoring element and the siblings along its path that continue its content.

    A sibling is included if it is dense and has the same signature as the element on the path.
    Until the path reaches an element containing the headline, prose siblings and preceding siblings
    that contain the headline are included too.
    """
    child_tags = defaultdict(set)
    for element in page.elements:
        child_tags[element.parent].add(element.tag)

    def get_signature(element: int) -> tuple:
        css_class = page.elements[element].attributes.get("class")
        return page.tags[element], css_class, "p" in child_tags[element]

    child_on_path = dict(zip(path[1:], path))
    selected = [path[0]]
    for sibling in np.flatnonzero(np.isin(page.parents, path[1:])).tolist():
        parent = page.parents[sibling]
        path_node = child_on_path[parent]
        in_body_text = has_headline[parent] or page.tags[path_node] in PROSE_TAGS
        is_prose = in_body_text and page.tags[sibling] in PROSE_TAGS
        is_header = has_headline[sibling] and sibling < path_node
        is_related = not has_headline[path_node] and (is_header or is_prose)
        if sibling != path_node and (
            is_related
            or is_dense[sibling]
            and get_signature(sibling) == get_signature(path_node)
        ):
            selected.append(sibling)
    return selected
