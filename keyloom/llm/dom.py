"""Parse HTML pages into a block-level DOM stored as flat arrays, and compute per-node features."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable

import numpy as np

# Inline elements, which do not create a node.
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
# Elements without content or end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never body text.
SKIPPED_TAGS = (
    "script style title textarea noscript template svg iframe select button".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that prevent this).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
# Semantic hints derived from tag names and from words in the class, id, role or itemprop attributes.
TAG_HINTS = {
    "article_tag": "article",
    "main_tag": "main",
    "navigation_tag": "nav menu",
    "header_tag": "header",
    "footer_tag": "footer",
    "aside_tag": "aside dialog",
    "form_tag": "form",
    "control_tag": "label fieldset legend",
    "headline_tag": "h1",
    "heading_tag": "h2 h3 h4 h5 h6",
    "paragraph_tag": "p",
    "item_tag": "li dt dd",
    "inset_tag": "blockquote pre figure table",
}
WORD_HINTS = {
    "content_word": "article articlebody content entry main post story prose",
    "navigation_word": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager skip toolbar",
    "header_word": "header masthead topbar logo",
    "footer_word": "footer foot copyright legal colophon contentinfo",
    "sidebar_word": "sidebar side aside widget related recommended popular trending complementary share social tags",
    "advert_word": "ad ads advert adverts advertisement advertising sponsor sponsored promo adsense banner",
    "notice_word": "cookie cookies consent gdpr notice alert modal popup newsletter subscribe signup login search",
    "comment_word": "comment comments reply replies respond responses discussion disqus",
}
HINTS = [*TAG_HINTS, *WORD_HINTS, "text", "hidden"]
BOILERPLATE_HINTS = (
    "navigation",
    "footer",
    "aside",
    "form",
    "control",
    "sidebar",
    "advert",
    "notice",
    "comment",
    "hidden",
)
HINT_BITS = {hint: 1 << i for i, hint in enumerate(HINTS)}
_TAG_BITS = {
    tag: HINT_BITS[hint] for hint, tags in TAG_HINTS.items() for tag in tags.split()
}
_WORD_BITS = {
    word: HINT_BITS[hint]
    for hint, words in WORD_HINTS.items()
    for word in words.split()
}

# Unterminated markup extends to the end of the page, as in a browser. This also keeps the search linear-time.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*"""
_MARKUP_RE = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)|[!?/][^>]*>?)",
    re.DOTALL,
)
_SKIPPED_END_TAG_RES = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in SKIPPED_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_RE = re.compile(
    r"hidden=|aria-hidden=true|style=.*(?:display\s*:\s*none|visibility\s*:\s*hidden)",
    re.DOTALL,
)
# Truncate long numeric references: int() rejects thousands of digits, and no code point needs more than seven.
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Dom:
    """DOM nodes for a batch of pages in document order: one root per page, its block elements, and text leaves.

    The subtree of node ``i`` is ``i:ends[i]``, and a root is its own parent.
    """

    def __init__(self, pages: Iterable[str]):
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.hints: list[int] = []
        self.texts: dict[int, str] = {}
        self.link_chars: dict[int, int] = {}
        for page in pages:
            _PageParser(self).read(page)

    def add(self, parent: int | None, hints: int) -> int:
        node = len(self.parents)
        self.parents.append(node if parent is None else parent)
        self.ends.append(node + 1)
        self.hints.append(hints)
        return node

    def features(self) -> np.ndarray:
        """Return a feature row per node: own, ancestor and descendant hints, subtree densities and sibling context."""
        parents = np.array(self.parents)
        ends = np.array(self.ends)
        n_nodes = len(self.parents)
        nodes = np.arange(n_nodes)
        roots = np.repeat(self.roots, np.diff([*self.roots, n_nodes]))

        def prefix_sum(values: np.ndarray) -> np.ndarray:
            return np.concatenate([[0], np.cumsum(values)])

        def subtree_sum(values: np.ndarray) -> np.ndarray:
            sums = prefix_sum(values)
            return sums[ends] - sums[:-1]

        def ancestor_sum(values: np.ndarray) -> np.ndarray:
            return np.cumsum(values - np.bincount(ends, values, n_nodes + 1)[:-1])

        def page_prefix_sum(values: np.ndarray) -> np.ndarray:
            sums = prefix_sum(values)
            return sums[:-1] - sums[roots]

        def scatter_to_leaves(values: Iterable[int]) -> np.ndarray:
            column = np.zeros(n_nodes, np.int64)
            column[list(self.texts)] = list(values)
            return column

        hints = np.array(self.hints)
        has_hint = {
            hint: (hints & bit != 0).astype(np.int64) for hint, bit in HINT_BITS.items()
        }
        own_chars = scatter_to_leaves(map(len, self.texts.values()))
        chars = subtree_sum(own_chars)
        link_chars = subtree_sum(scatter_to_leaves(self.link_chars.values()))
        punctuation = subtree_sum(
            scatter_to_leaves(
                text.count(".") + text.count(",") for text in self.texts.values()
            )
        )
        link_density = link_chars / np.maximum(chars, 1)
        page_share = chars / np.maximum(chars[roots], 1)

        has_next_sibling = ends < ends[parents]
        next_chars = np.zeros(n_nodes)
        previous_chars = np.zeros(n_nodes)
        next_chars[has_next_sibling], previous_chars[ends[has_next_sibling]] = (
            chars[ends[has_next_sibling]],
            chars[has_next_sibling],
        )
        sibling_chars = chars[parents] - chars
        n_siblings = np.bincount(parents, minlength=n_nodes)[parents]

        # A hint on a page wrapper, such as "has-sidebar" on the body, does not describe its descendants.
        landmarks = ["article_tag", "main_tag", "content_word", "headline_tag"]
        descendant_landmarks = sum(
            subtree_sum(has_hint[hint]) - has_hint[hint] for hint in landmarks
        )
        is_non_wrapper = (chars < chars[roots]) & (
            (page_share < 0.5) | (descendant_landmarks == 0)
        )
        inherited = {
            hint: ancestor_sum(
                has_hint[hint]
                * (is_non_wrapper | (hint in (*landmarks, "comment_word")))
            )
            for hint in HINTS
        }
        # Score nodes by the non-link text in them or their children. The article container usually scores highest.
        non_link_chars = own_chars - scatter_to_leaves(self.link_chars.values())
        text_score = np.bincount(parents, non_link_chars, n_nodes) / 2 + np.bincount(
            parents[parents], non_link_chars, n_nodes
        )
        page_max_score = np.repeat(
            np.maximum.reduceat(text_score, self.roots), np.diff([*self.roots, n_nodes])
        )
        has_title_and_body = (subtree_sum(has_hint["headline_tag"]) > 0) & (
            subtree_sum(non_link_chars)
            > subtree_sum(non_link_chars * inherited["headline_tag"])
        )
        in_title_container = ancestor_sum(
            has_title_and_body & (subtree_sum(has_title_and_body) == 1)
        )
        columns = [
            *inherited.values(),
            *(
                ancestor_sum(text_score == page_max_score),
                in_title_container,
                subtree_sum(in_title_container * own_chars),
            ),
            *(
                text_score[ancestor] / np.maximum(page_max_score, 1)
                for ancestor in (nodes, parents, parents[parents])
            ),
            sum(
                inherited[hint] for hint in HINTS if hint.startswith(BOILERPLATE_HINTS)
            ),
            *(subtree_sum(has_hint[hint]) for hint in landmarks),
            *(subtree_sum(has_hint[hint])[parents] for hint in landmarks),
            *(subtree_sum(has_hint[hint])[roots] for hint in landmarks),
            *(
                chars,
                link_density,
                page_share,
                punctuation / np.maximum(chars, 1),
                chars / (ends - nodes),
            ),
            *(
                link_density[parents],
                link_density[parents[parents]],
                page_share[parents],
                page_share[parents[parents]],
            ),
            *(
                n_siblings,
                sibling_chars / np.maximum(n_siblings - 1, 1),
                previous_chars,
                next_chars,
            ),
            (link_chars[parents] - link_chars) / np.maximum(sibling_chars, 1),
            ancestor_sum(np.ones(n_nodes)),
            ancestor_sum(subtree_sum(has_hint["headline_tag"]) == 0),
            ancestor_sum(
                np.bincount(parents, has_hint["headline_tag"], n_nodes)
                * (link_density < 0.5)
            ),
            ancestor_sum(
                np.bincount(parents, has_hint["paragraph_tag"] * chars, n_nodes)
            )
            / np.maximum(chars[roots], 1),
            page_prefix_sum(has_hint["headline_tag"]),
            page_prefix_sum(own_chars) / np.maximum(chars[roots], 1),
        ]
        return np.array(columns, np.float32).T.copy()


class _PageParser:
    """Parses one page into a :class:`Dom`, tolerating missing and unmatched end tags."""

    def __init__(self, dom: Dom):
        self._dom = dom
        dom.roots.append(dom.add(None, 0))
        self._open = [("", dom.roots[-1])]
        self._depths: dict[str, list[int]] = {}
        self._run: list[str] = []
        self._in_link, self._link_chars = False, 0

    def read(self, page: str) -> None:
        pos = 0
        while markup := _MARKUP_RE.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in INLINE_TAGS:
                self._in_link = not is_end_tag if tag == "a" else self._in_link
            elif is_end_tag:
                self._end_element(tag)
            elif tag not in _SKIPPED_END_TAG_RES:
                self._start_element(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _SKIPPED_END_TAG_RES[tag].search(page, pos).end()
        self._text(page[pos:])
        self._close_from(0)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", text))
        self._run.append(text)
        self._link_chars += len(text.strip()) if self._in_link else 0

    def _start_element(self, tag: str, attributes: str) -> None:
        self._end_run()
        if tag in VOID_TAGS or tag == "head":
            return
        if self._open[-1][0] == "p":
            self._end_element("p")
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(self._depth_of(name) for name in names)
                for names in IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        hints = _TAG_BITS.get(tag, 0) | (
            _parse_attribute_hints(attributes) if attributes else 0
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, self._dom.add(self._open[-1][1], hints)))

    def _end_element(self, tag: str) -> None:
        if depth := self._depth_of(tag):
            self._close_from(depth)

    def _depth_of(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        self._end_run()
        while len(self._open) > depth:
            tag, node = self._open.pop()
            self._dom.ends[node] = len(self._dom.parents)
            if tag:
                self._depths[tag].pop()

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            leaf = self._dom.add(self._open[-1][1], HINT_BITS["text"])
            self._dom.texts[leaf], self._dom.link_chars[leaf] = text, min(
                self._link_chars, len(text)
            )
        self._run, self._link_chars = [], 0


def _parse_attribute_hints(attributes: str) -> int:
    hints = 0
    for name, *values in _ATTRIBUTE_RE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD_RE.findall(value):
                hints |= _WORD_BITS.get(word.lower(), 0)
        elif _HIDDEN_RE.match(f"{name}={value}"):
            hints |= HINT_BITS["hidden"]
    return hints
