"""Lenient, non-recursive HTML parsing into flat lists of elements and text nodes."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

from airtally.llm.arrays import lengths_to_offsets

# HTML tags grouped by nesting and layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Block elements that are part of the body text, never its container.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure hgroup ol p pre table ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# For optional end tags: start tag -> (tags it implicitly closes, tags that limit that scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# Python rejects integers with thousands of digits; eight digits already exceed any code point.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element, indexed in document order. Its subtree ends at ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    end: int = 0


class Page:
    """A parsed page, with element properties stored as arrays in document order."""

    def __init__(self, elements: list[Element]):
        self.elements = elements
        self._tags, parents, ends = zip(
            *((element.tag, element.parent, element.end) for element in elements)
        )
        self.tags = np.array(self._tags, object)
        self.parents = np.array(parents)
        self.ends = np.array(ends)

    def tagged(self, tags: frozenset[str]) -> np.ndarray:
        """Return a mask of elements whose tag is in ``tags``."""
        return np.fromiter(map(tags.__contains__, self._tags), bool, len(self._tags))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each element's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each element's ancestors in ``mask``, including the element itself."""
        end_counts = np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        return (mask - end_counts).cumsum()

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the elements in ``mask`` and their descendants."""
        return self.above(mask) > 0

    def path(self, index: int) -> list[int]:
        """Return ``index`` followed by the indices of its ancestors, up to the body."""
        return np.flatnonzero(self.ends[: index + 1] > index)[::-1].tolist()


def parse_page(html: str) -> tuple[Page, list[tuple[int, str | None]]]:
    """Parse HTML into a body-rooted page and (element index, text) pairs; None ends a block."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, whereas the stdlib parser may reject them.
    html = html.removeprefix("\ufeff").replace("<![", "<! [")
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    builder.close_from(0)
    return Page(builder.elements), builder.texts


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", {}, parent=-1)]
        self.texts: list[tuple[int, str | None]] = []
        self._open = [0]
        self._depths: defaultdict[str, list[int]] = defaultdict(list, body=[0])

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if sibling_depth > scope_depth:
                self.close_from(sibling_depth)
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        elif tag == "br":
            self.texts.append((self._open[-1], None))
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self.elements.append(Element(tag, dict(attributes), self._open[-1]))
            self._open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag] and tag not in _DOCUMENT_TAGS:
            self.close_from(self._depths[tag][-1])
        if tag in BLOCK_TAGS or tag == "br":
            self.texts.append((self._open[-1], None))

    def handle_data(self, data: str) -> None:
        self.texts.append((self._open[-1], data))

    def close_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and all of its open descendants."""
        while len(self._open) > depth:
            element = self.elements[self._open.pop()]
            element.end = len(self.elements)
            self._depths[element.tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )
