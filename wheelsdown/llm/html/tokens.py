"""Tokenize an HTML page into the start and end tags of its block elements and its text blocks.

A token is a hash that includes the path of ancestor elements, so the same tag or text under a different path produces
a different token. Markup tokens are even and text tokens are odd.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import xxhash

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
NAME_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""",
    re.IGNORECASE,
)
HIDDEN_ATTR_PATTERN = re.compile(
    r"""^(?:"[^"]*"|'[^']*'|[^"'])*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
HREF_ATTR_PATTERN = re.compile(r"(?<![\w-])href\b", re.IGNORECASE)
# Python raises on parsing integers with thousands of digits. Eight digits already exceed the maximum code point.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
# Keywords in class names, ids and ARIA roles that indicate boilerplate.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|footer"
    r"|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share|sidebar"
    r"|social|sponsor[a-z]*|subscribe|widget)(?![a-z])"
)
HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])header(?![a-z])")

BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
# Elements that contain other blocks and can therefore be an article's container.
CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "article body center div header main section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table th tr "
    "ul".split()
)
# Elements that are tracked like blocks but don't close the enclosing paragraph.
INLINE_TAGS = frozenset("audio button canvas select span svg video".split())
BREAK_TAGS = frozenset(["br", "hr"])
# Open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

START, TEXT, END = 0, 1, 2


@dataclass(slots=True, eq=False)
class Element:
    """A block element of a page. ``role`` is the token of its start tag, and ``is_furniture`` flags boilerplate."""

    tag: str
    role: int
    parent: Self | None = None
    is_furniture: bool = False
    outer_frame: Self | None = None
    article: Self | None = None
    """The nearest ``article`` or ``main`` ancestor."""
    wraps_article: bool = False
    n_unnamed: int = 0

    @property
    def frame(self) -> Self:
        """This element if it is a container, otherwise its nearest container ancestor."""
        return self if self.tag in CONTAINER_TAGS else self.outer_frame


class TextBlock(NamedTuple):
    """A run of text between block boundaries. ``n_prose`` is its number of non-link characters."""

    token: int
    text: str
    n_prose: int
    element: Element


@dataclass(slots=True)
class Page:
    """A parsed page, with tokens, elements and text blocks in document order. The first element is the root."""

    tokens: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    headline_frames: set[Element] = field(default_factory=set)

    def blocks_within(self, roots: set[Element]) -> list[TextBlock]:
        """Return the text blocks under any of ``roots``, skipping boilerplate subtrees."""
        included = set(roots)
        for element in self.elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
        return [block for block in self.blocks if block.element in included]


def tokenize(source: str | None) -> Page:
    """Tokenize HTML, tolerating malformed markup. Comments, scripts, styles and the title are skipped."""
    parser = _PageParser()
    parts = MARKUP_PATTERN.split(source or "")
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


def _hash_token(label: str, parent_role: int, kind: int) -> int:
    return xxhash.xxh64_intdigest(label.encode(), parent_role) >> 3 << 2 | kind


class _PageParser:
    """Tracks the open elements of a page and buffers the text of the current block."""

    def __init__(self) -> None:
        self.current = Element("body", _hash_token("body", 0, START))
        self.page = Page([self.current.role], [self.current])
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.n_prose = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        self.pieces.append(
            html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if not self.in_link:
            self.n_prose += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            # An anchor without an href is not a link, and is often left unclosed.
            self.in_link = bool(HREF_ATTR_PATTERN.search(attributes))
        elif tag != "body" and (tag in BLOCK_TAGS or tag == "span"):
            names = (
                " ".join(map("".join, NAME_ATTR_PATTERN.findall(attributes))).lower()
                if attributes
                else ""
            )
            is_boilerplate = self._is_furniture(tag, names, attributes)
            if tag != "span" or is_boilerplate or self.n_open["span"]:
                self._open(tag, names, is_boilerplate)
                if tag == "svg" and attributes.endswith("/"):
                    self._close()

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.n_open[tag]:
            while self._close() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Page:
        while self.current:
            self._close()
        return self.page

    def _is_furniture(self, tag: str, names: str, attributes: str) -> bool:
        # A header inside an article contains its headline; any other header is site boilerplate.
        if tag in BOILERPLATE_TAGS or (
            not self._article()
            and (tag == "header" or HEADER_NAME_PATTERN.search(names))
        ):
            return True
        return bool(
            attributes
            and (
                BOILERPLATE_NAME_PATTERN.search(names)
                or HIDDEN_ATTR_PATTERN.search(attributes)
            )
        )

    def _article(self) -> Element | None:
        return (
            self.current
            if self.current.tag in ("article", "main")
            else self.current.article
        )

    def _open(self, tag: str, names: str, is_boilerplate: bool) -> None:
        self._end_block()
        if tag not in INLINE_TAGS:
            while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        parent, label = self.current, tag
        if names.strip():
            label = f"{tag}.{re.sub(r'[0-9]+', '', names.split()[0])}"
        elif tag in ("div", "td"):
            parent.n_unnamed += 1
            label = f"{tag}#{parent.n_unnamed}"
        role = _hash_token(label, parent.role, START)
        self.current = Element(
            tag, role, parent, is_boilerplate, parent.frame, self._article()
        )
        self.page.elements.append(self.current)
        self.page.tokens.append(role)
        self.n_open[tag] += 1
        if tag == "h1":
            self.page.headline_frames.add(
                parent.outer_frame if parent.tag == "header" else parent.frame
            )

        # The main element, the article with the headline and their ancestors are never boilerplate, regardless of name.
        ancestor = (
            self.current
            if tag == "main"
            else self.current.article if tag == "h1" else None
        )
        while ancestor and not ancestor.wraps_article:
            ancestor.wraps_article, ancestor.is_furniture = True, False
            ancestor = ancestor.parent

    def _close(self) -> str:
        self._end_block()
        closed, self.current = self.current, self.current.parent
        self.page.tokens.append(closed.role | END)
        self.n_open[closed.tag] -= 1
        if closed.tag in BOILERPLATE_TAGS:
            self.in_link = False
        return closed.tag

    def _end_block(self) -> None:
        if not self.pieces:
            return
        text = " ".join("".join(self.pieces).split())
        if text:
            token = _hash_token(text, self.current.role, TEXT)
            self.page.tokens.append(token)
            self.page.blocks.append(TextBlock(token, text, self.n_prose, self.current))
        self.pieces, self.n_prose = [], 0


def iter_container_scores(page: Page) -> Iterator[tuple[TextBlock, Element, int]]:
    """Yield ``(block, container, score)`` for the text blocks outside boilerplate.

    A block's non-link length counts twice toward its own container and once toward the enclosing container.
    """
    for block in page.blocks_within({page.elements[0]}):
        container = block.element.frame
        yield block, container, 2 * block.n_prose
        if container.outer_frame:
            yield block, container.outer_frame, block.n_prose
