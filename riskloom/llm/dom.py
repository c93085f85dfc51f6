"""Parse HTML pages into DOM trees with text runs as leaves, storing many pages in one set of flat arrays.

Every block element gets a node. An inline element gets one only if it has a naming attribute such as a class, in which
case it splits the enclosing block's text into multiple runs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser

import numpy as np

TEXT, INLINE = "#text", "#inline"

# Separators between text runs, in increasing order of precedence.
SEPARATORS = ("", " ", "\n")
_SPACE, NEW_BLOCK = 1, 2

# HTML tag categories: block-level elements, void elements (no end tag), and elements excluded from the page text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes. Every block start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Name tokens are truncated to this length so that "advert" also matches "advertisement".
_NAME_TOKEN_LENGTH = 6


@dataclass(frozen=True)
class DomForest:
    """DOM nodes in document order. Each page's root has parent -1, and only ``TEXT`` leaves have text.

    For each text leaf, ``separators`` holds the index in ``SEPARATORS`` of the separator that precedes it.
    """

    parents: np.ndarray
    depths: np.ndarray
    tags: np.ndarray
    names: tuple[tuple[str, ...], ...]
    texts: tuple[str, ...]
    link_chars: np.ndarray
    separators: np.ndarray
    titles: tuple[str, ...]

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> DomForest:
        """Parse arbitrary strings as HTML, treating null as an empty page."""
        nodes, titles = [], []
        for html in pages:
            parser = _DomParser(nodes)
            # Browsers treat a marked section such as <![if x]> as a comment, but HTMLParser may fail on it.
            parser.feed((html or "").replace("<![", "<!"))
            parser.close()
            titles.append(" ".join(parser.title.split()))
        parents, depths, tags, names, texts, *int_fields = (
            zip(*nodes) if nodes else [()] * 7
        )
        parents, depths, *int_fields = (
            np.array(values, int) for values in (parents, depths, *int_fields)
        )
        return cls(
            parents,
            depths,
            np.array(tags, object),
            names,
            texts,
            *int_fields,
            tuple(titles),
        )

    @cached_property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.parents < 0)

    @cached_property
    def pages(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.parents < 0) - 1

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The node indices grouped by depth, starting at depth 1."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[1:]

    @cached_property
    def containers(self) -> np.ndarray:
        """The nearest block-level ancestor of each node. Roots map to themselves."""
        ancestors = np.where(
            self.parents < 0, np.arange(len(self.parents)), self.parents
        )
        is_inline = self.tags == INLINE
        while (unresolved := is_inline[ancestors]).any():
            ancestors[unresolved] = ancestors[ancestors[unresolved]]
        return ancestors

    def joined(self, leaves: np.ndarray) -> str:
        """Join the text of ``leaves`` (sorted ascending), using the highest-precedence separator between each pair."""
        if not len(leaves):
            return ""
        sep_ids = np.maximum.reduceat(
            self.separators[leaves[0] + 1 : leaves[-1] + 1], leaves[:-1] - leaves[0]
        )
        return "".join(
            SEPARATORS[sep_id] + self.texts[leaf]
            for sep_id, leaf in zip([0, *sep_ids], leaves.tolist())
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums


class _DomParser(HTMLParser):
    """HTML parser that appends one page's nodes to a list, recovering from missing and unmatched end tags."""

    def __init__(self, nodes: list[tuple]):
        super().__init__()
        self.title = ""
        self._nodes = nodes
        self._open: list[tuple[str, int | None]] = [("#page", len(nodes))]
        self._open_tags = Counter()
        self._open_blocks = ["#page"]
        self._separator = NEW_BLOCK
        self._pieces: list[str] = []
        self._line_is_empty = False
        self._link_chars = 0
        self._link_depth = 0
        nodes.append((-1, 0, "#page", (), "", 0, 0))

    @property
    def _unread(self) -> bool:
        """Whether the innermost open element is hidden or skipped, and therefore has no node."""
        return self._open[-1][1] is None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if not self._unread and (
                tag == "hr" or tag == "br" and self._line_is_empty
            ):
                self._end_run()
            elif not self._unread and tag == "br":
                self._pieces.append(" ")
                self._line_is_empty = True
            return
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = (
            "hidden" in attr_map
            or "style" in attr_map
            and _HIDDEN_STYLE_PATTERN.search(attr_map["style"])
        )
        while tag in _BLOCK_TAGS and (
            self._open_blocks[-1] == "p"
            or self._open_blocks[-1] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        if self._unread or is_hidden or tag in _SKIPPED_TAGS:
            return self._push(tag, None)
        tokens = (
            _NAME_TOKEN_PATTERN.findall(
                " ".join(attr_map.get(name, "") for name in _NAMING_ATTRIBUTES)
            )
            if attrs
            else ()
        )
        # An element nested in one with the same tag also needs a node, or its end tag would close the outer element.
        if tag in _BLOCK_TAGS or tokens or self._open_tags[tag]:
            self._end_run(tag in _BLOCK_TAGS)
            names = tuple(
                sorted({token.lower()[:_NAME_TOKEN_LENGTH] for token in tokens})
            )
            self._add(tag if tag in _BLOCK_TAGS else INLINE, names)
            self._push(tag, len(self._nodes) - 1)
        if tag == "a" and "href" in attr_map:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            # An inline end tag never closes a visible block element.
            while (
                tag in _BLOCK_TAGS
                or self._unread
                or self._open[-1][0] not in _BLOCK_TAGS
            ) and self._pop() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p" and not self._unread:
            self._end_run()

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._line_is_empty &= data.isspace()
            self._link_chars += len(data.strip()) if self._link_depth else 0
        elif self._open[-1][0] == "title" and not self.title:
            self.title = data

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _push(self, tag: str, node_index: int | None) -> None:
        self._open.append((tag, node_index))
        self._open_tags[tag] += 1
        self._open_blocks.append(
            tag if tag in _BLOCK_TAGS or node_index is None else self._open_blocks[-1]
        )

    def _pop(self) -> str:
        if not self._unread:
            self._end_run(self._open[-1][0] in _BLOCK_TAGS)
        if self._link_depth == len(self._open):
            self._link_depth = 0
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._open_blocks.pop()
        return tag

    def _end_run(self, ends_block: bool = True) -> None:
        if raw_text := "".join(self._pieces):
            self._separator = max(self._separator, _SPACE * raw_text[0].isspace())
            if text := " ".join(raw_text.split()):
                self._add(TEXT, (), text, self._separator)
                self._separator = _SPACE * raw_text[-1].isspace()
            self._pieces, self._link_chars = [], 0
        if ends_block:
            self._separator = NEW_BLOCK

    def _add(
        self, tag: str, names: tuple[str, ...], text: str = "", separator: int = 0
    ) -> None:
        link_chars = min(self._link_chars, len(text))
        self._nodes.append(
            (
                self._open[-1][1],
                len(self._open),
                tag,
                names,
                text,
                link_chars,
                separator,
            )
        )
