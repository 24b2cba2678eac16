"""Boilerplate detection based on HTML tags, ARIA roles, classes and ids.

Text density cannot distinguish an article from a long comment or notice, but markup can. Markup
also gives false positives: ``sidebar-left`` may wrap the whole page, and ``comment`` may be code.
"""

import re

import numpy as np

from airtally.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, PROSE_TAGS, Element, Page

# Elements whose content is not rendered as page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion footer gdpr masthead menu menubar "
    "modal nav navbar navigation newsletter notice pager pagination popup related replies reply "
    "search share sharing sidebar signup social subscribe toolbar topbar widget".split()
)
# Modifier classes describe an element's state or (after the first class) its topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:\b(?:has|no|with|without)|\s(?:category|tag))[-_]\S*"
)
# A header inside an element with one of these keywords is an article header, not a site header.
_ARTICLE_KEYWORDS = frozenset(("article", "entry", "post", "story"))
_HEADER_TAGS = frozenset(("header",))
_QUOTE_TAGS = frozenset(("blockquote", "figure"))
_CODE_TAGS = frozenset(("code", "pre"))
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Text length that distinguishes a headline with an article from a site name with a tagline.
_MIN_ARTICLE_CHARS = 300


def find_boilerplate(page: Page, char_counts: np.ndarray) -> np.ndarray:
    """Return a mask of hidden and boilerplate subtrees, ignoring flags on article wrappers.

    ``char_counts`` holds the length of each element's direct text, excluding links.
    """
    hidden = page.within(np.array([_is_hidden(element) for element in page.elements]))
    char_counts = char_counts * ~hidden
    articles = page.tags == "article"
    headlines = (page.tags == "h1") & ~hidden
    main = find_main_elements(page) & ~hidden
    flagged = _flag_boilerplate(page, char_counts, articles | main)
    flagged |= _find_comment_articles(
        page, char_counts * ~page.within(flagged), articles, headlines
    )
    titled_articles = articles & (page.below(headlines) > 0)
    if (main | titled_articles).any():
        wrappers = _find_landmark_ancestors(
            page, char_counts, flagged, main, titled_articles
        )
    else:
        wrappers = _find_headline_ancestors(page, char_counts, flagged, headlines)
    return hidden | page.within(flagged & ~wrappers)


def find_main_elements(page: Page) -> np.ndarray:
    """Return a mask of elements whose tag or ARIA role is ``main``."""
    return np.array(
        [
            "main" in (element.tag, element.attributes.get("role"))
            for element in page.elements
        ]
    )


def _flag_boilerplate(
    page: Page, char_counts: np.ndarray, landmarks: np.ndarray
) -> np.ndarray:
    """Flag boilerplate by tag or keyword. Within a sentence, only ad keywords apply."""
    name_tokens = [_tokenize_names(element) for element in page.elements]

    def has_keyword(keywords: frozenset[str]) -> np.ndarray:
        return ~np.fromiter(
            map(keywords.isdisjoint, name_tokens), bool, len(name_tokens)
        )

    in_sentence = page.within(page.tagged(PROSE_TAGS)) & (char_counts[page.parents] > 0)
    inline = ~page.tagged(BLOCK_TAGS) & (
        in_sentence | page.within(page.tagged(_CODE_TAGS))
    )
    attributions = (page.tags == "footer") & page.tagged(_QUOTE_TAGS)[page.parents]
    headers = page.tagged(_HEADER_TAGS) | has_keyword(_HEADER_TAGS)
    return (
        (page.tagged(_BOILERPLATE_TAGS) & ~attributions)
        | (has_keyword(_BOILERPLATE_KEYWORDS) & ~inline)
        | has_keyword(_AD_KEYWORDS)
        | (headers & ~page.within(landmarks | has_keyword(_ARTICLE_KEYWORDS)))
    )


def _find_comment_articles(
    page: Page, char_counts: np.ndarray, articles: np.ndarray, headlines: np.ndarray
) -> np.ndarray:
    """Find comments, which HTML nests as articles in an article with its own headline and body."""
    article_depth = page.above(articles)
    titled = articles & (page.below(headlines & (article_depth == 1)) > 0)
    full_articles = titled & (
        page.below(char_counts * (article_depth == 1)) > _MIN_ARTICLE_CHARS
    )
    return articles & (article_depth > 1) & page.within(full_articles)


def _find_landmark_ancestors(
    page: Page,
    char_counts: np.ndarray,
    flagged: np.ndarray,
    main: np.ndarray,
    articles: np.ndarray,
) -> np.ndarray:
    """Find the ancestors of main elements and of the articles with the fewest flagged ancestors.

    If the main elements have enough unflagged text, flagged articles are treated as teasers.
    """
    main_ancestors = page.below(main) > 0
    flag_counts = page.above(flagged & ~main_ancestors)
    if char_counts[page.within(main) & (flag_counts == 0)].sum() > _MIN_ARTICLE_CHARS:
        return main_ancestors
    return main_ancestors | (
        page.below(_select_least_flagged(articles, flag_counts)) > 0
    )


def _find_headline_ancestors(
    page: Page, char_counts: np.ndarray, flagged: np.ndarray, headlines: np.ndarray
) -> np.ndarray:
    """Find the ancestors of the least flagged headline with body text, and any page-wide form."""
    flag_counts = page.above(flagged)
    subtree_chars = page.below(char_counts)
    min_chars = min(subtree_chars[0] / 2, _MIN_ARTICLE_CHARS)
    chars_up_to_flag_count = np.bincount(flag_counts, char_counts).cumsum()[flag_counts]
    headlines = _select_least_flagged(
        headlines & (chars_up_to_flag_count > min_chars), flag_counts
    )
    page_forms = (
        (page.tags == "form")
        & (subtree_chars == subtree_chars[0])
        & (subtree_chars > _MIN_ARTICLE_CHARS)
    )
    has_heading = page.below(page.tagged(HEADING_TAGS)) > 0
    return ((page.below(headlines) > 0) & (subtree_chars > min_chars)) | (
        page_forms & has_heading
    )


def _select_least_flagged(
    candidates: np.ndarray, flag_counts: np.ndarray
) -> np.ndarray:
    return candidates & (
        flag_counts == flag_counts.min(where=candidates, initial=len(flag_counts))
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in _HIDDEN_TAGS or "hidden" in attributes:
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )


def _tokenize_names(element: Element) -> list[str]:
    # Skip heading ids, which are anchors generated from the heading text.
    attribute_keys = (
        ("class", "role") if element.tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = filter(None, map(element.attributes.get, attribute_keys))
    return [
        token.lower()
        for name in names
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", name))
    ]
