"""Parse batches of HTML pages into an array-backed forest of block elements with text leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import cached_property
from html.parser import HTMLParser
from typing import Self

import numpy as np


class Trait(IntFlag):
    """Node flags derived from the tag or from keywords in ``class``, ``id`` or ``role``."""

    TEXT = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    COLLECTION = auto()
    ITEM = auto()
    CONTAINER = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FORM = auto()
    FURNITURE = auto()
    CONTENT_WORD = auto()
    FURNITURE_WORD = auto()


def _index_traits_by_word(words_by_trait: dict[Trait, str]) -> dict[str, int]:
    return {
        word: int(trait)
        for trait, words in words_by_trait.items()
        for word in words.split()
    }


# Block-level HTML elements, grouped by their typical role.
_BLOCK_TAG_TRAITS = _index_traits_by_word(
    {
        Trait.TITLE: "h1",
        Trait.HEADING: "h2 h3 h4 h5 h6 caption summary legend",
        Trait.PARAGRAPH: "p pre blockquote figcaption",
        Trait.COLLECTION: "ul ol dl table thead tbody tfoot tr figure",
        Trait.ITEM: "li dt dd td th",
        Trait.CONTAINER: "body div section center details hgroup address",
        Trait.ARTICLE: "article",
        Trait.MAIN: "main",
        Trait.HEADER: "header",
        Trait.FORM: "form fieldset search",
        Trait.FURNITURE: "nav aside footer menu dialog",
    }
)
# Attribute keywords commonly used to name page sections.
_ATTRIBUTE_WORD_TRAITS = _index_traits_by_word(
    {
        Trait.CONTENT_WORD: "article content entry main post story",
        Trait.HEADER: "header head",
        Trait.FURNITURE_WORD: """
            ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs byline
            comment comments complementary consent contentinfo cookie cookies copyright dialog
            discussion foot footer gdpr legal login masthead menu modal nav navbar navigation
            newsletter notice pager pagination popup promo recommended related replies reply
            responses search share side sidebar signup social sponsor sponsored subscribe toolbar
            topbar widget""",
    }
)
# Void elements, and elements whose content is not rendered as body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript script select style svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True)
class Forest:
    """DOM nodes as parallel arrays in document order. Each page's root is its own parent."""

    parent: np.ndarray
    depth: np.ndarray
    traits: np.ndarray
    characters: np.ndarray
    link_characters: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> Self:
        """Parse pages in full, tolerating malformed HTML. Null pages are treated as empty."""
        nodes: list[tuple[int, ...]] = []
        texts: list[str] = []
        for html in pages:
            _TreeBuilder(nodes, texts).read(html or "")
        return cls(*np.array(nodes, dtype=np.int64).reshape(-1, 5).T.copy(), texts)

    @cached_property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first."""
        ends = np.cumsum(np.bincount(self.depth))
        return np.split(np.argsort(self.depth, kind="stable"), ends[:-1])

    def has(self, traits: Trait) -> np.ndarray:
        """Return a boolean mask of the nodes with any of the given traits."""
        return (self.traits & int(traits)) != 0

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        nearest = np.arange(len(mask))
        for level in self.levels[1:]:
            unmatched = level[~mask[level]]
            nearest[unmatched] = nearest[self.parent[unmatched]]
        return nearest

    def page_texts(self, selected: np.ndarray) -> list[str]:
        """Return each page's selected text nodes, joined with newlines."""
        lines: list[list[str]] = [[] for _ in self.levels[0]]
        nodes = np.flatnonzero(selected & self.has(Trait.TEXT))
        for page, node in zip(self.page[nodes].tolist(), nodes.tolist()):
            lines[page].append(self.texts[node])
        return ["\n".join(page) for page in lines]


class _TreeBuilder(HTMLParser):
    """Parser that appends one page's nodes, closing unclosed elements and ignoring unmatched end tags."""

    def __init__(self, nodes: list[tuple[int, ...]], texts: list[str]) -> None:
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._blocks = [("", len(nodes))]
        self._open: list[tuple[str, bool, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._unseen, self._run, self._linked = 0, [], 0
        nodes.append((len(nodes), 0, 0, 0, 0))
        texts.append("")

    def read(self, html: str) -> None:
        self.feed(html)
        self.close()
        self._end_run()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen:
                self._end_run()
            return
        if tag in _BLOCK_TAG_TRAITS:
            while (
                self._blocks[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",))
                and not self._in_unseen()
            ):
                self.handle_endtag(self._blocks[-1][0])
        traits, hidden = _parse_attributes(attributes)
        is_block = tag in _BLOCK_TAG_TRAITS and not self._in_unseen()
        is_invisible = hidden or tag in _IGNORED_TAGS
        if is_block:
            self._end_run()
            self._add(traits | _BLOCK_TAG_TRAITS[tag])
            self._blocks.append((tag, len(self._nodes) - 1))
        self._open.append((tag, is_block, is_invisible))
        self._open_counts[tag] += 1
        self._unseen += is_invisible

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._open_counts[tag] - 1
        while self._open_counts[tag] > target_open_count >= 0:
            closed_tag, is_block, is_invisible = self._open.pop()
            if is_block:
                self._end_run()
                self._blocks.pop()
            self._open_counts[closed_tag] -= 1
            self._unseen -= is_invisible

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            self._linked += len(data) if self._open_counts["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # The stdlib parser fails on ``<![`` with an unknown keyword. Browsers treat it as a comment.
        return self.parse_bogus_comment(start, report)

    def _in_unseen(self) -> bool:
        return self._unseen > 0 and any(self._open_counts[tag] for tag in _IGNORED_TAGS)

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(Trait.TEXT.value, text, min(self._linked, len(text)))
            self._run, self._linked = [], 0

    def _add(self, traits: int, text: str = "", link_chars: int = 0) -> None:
        self._nodes.append(
            (self._blocks[-1][1], len(self._blocks), traits, len(text), link_chars)
        )
        self._texts.append(text)


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the traits implied by the attributes and whether the element is hidden."""
    traits, hidden = 0, False
    for name, value in attributes:
        if name in ("class", "id", "role"):
            for word in _WORD.findall(value or ""):
                traits |= _ATTRIBUTE_WORD_TRAITS.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE.search(value or "")
        ):
            hidden = True
    return traits, hidden
