"""Tokenize a web page into block-level tags and the text blocks between them."""

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import xxhash

# Matches comments, elements whose content is never rendered as text, tags, and declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Block-level elements, grouped by their effect on text flow. All others are treated as inline.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = _HEADINGS | {"p", "pre"}
_CONTAINERS = {
    "article",
    "main",
    "section",
    "div",
    "center",
    "table",
    "tbody",
    "tr",
    "td",
}
_BOILERPLATE_TAGS = set(
    "nav menu header footer aside form dialog button select svg video audio object canvas".split()
)
_OTHER_BLOCKS = set(
    "ul ol li dl dt dd th thead tfoot caption blockquote figure figcaption details summary".split()
)
_BLOCKS = (
    _PARAGRAPHS | _CONTAINERS | _BOILERPLATE_TAGS | _OTHER_BLOCKS | {"address", "hr"}
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar topbar
    header masthead foot footer contentinfo copyright side sidebar complementary widget related share social
    notice alert disclaimer cookie cookies consent popup modal dialog newsletter subscribe signup login search
    comment comments reply replies""".split()
)
# Prefixes of classes that describe an element's features or topic rather than its purpose.
_IGNORED_LABEL_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Link density above which a block is a menu. Paragraphs have a higher threshold and need more than one link.
_MENU_SHARE, _MENU_SHARE_OF_PARAGRAPH = 0.5, 0.8


@dataclass
class Token:
    """A tag or text block. ``role`` hashes it with its DOM path, distinguishing identical markup at different paths.

    ``prose`` counts the characters of candidate article text in this block or element, and ``links`` counts those
    excluded only for high link density. A start tag also stores the element's ``name``, its class, id and role
    words as ``label``, and the index of its ``end`` tag.
    """

    role: int
    prose: int = 0
    links: int = 0
    text: str = ""
    name: str = ""
    label: str = ""
    end: int = 0

    @property
    def is_container(self) -> bool:
        """Whether this is the start tag of an element that could contain a whole article."""
        return self.name in _CONTAINERS

    @property
    def is_list(self) -> bool:
        """Whether this is the start tag of a list or a table."""
        return self.name in ("ul", "ol", "dl", "table")

    def looks_like(self, other: "Token") -> bool:
        """Return whether two elements have the same name and label."""
        return (self.name, self.label) == (other.name, other.label)


@dataclass
class _Mark:
    """A boilerplate marker on an element. ``withholds`` counts the prose it excludes, not including nested markers.

    ``is_doubtful`` is true if this and all enclosing markers come from labels or forms, which can also wrap whole pages.
    """

    place: int
    outer: "_Mark | None"
    is_doubtful: bool
    has_headline: bool = False
    withholds: int = 0

    def outwards(self) -> Iterator["_Mark"]:
        marker = self
        while marker:
            yield marker
            marker = marker.outer


@dataclass
class _OpenElement:
    start: Token
    mark: _Mark | None
    children: dict[str, int] = field(default_factory=dict)


def _hash_role(parent: Token, content: str) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), parent.role) >> 1


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        if raw_attributes
        else {}
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_display_none = "style" in attributes and bool(
        _NOT_DISPLAYED.search(attributes["style"])
    )
    return (
        has_display_none
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _label_words(name: str, attributes: dict[str, str]) -> list[str]:
    """Return the words in an element's class, id and role. Heading ids are skipped, as they only repeat the text."""
    label_keys = ("class", "role") if name in _HEADINGS else ("class", "id", "role")
    labels = " ".join(attributes.get(key, "") for key in label_keys).split()
    return re.findall(
        "[a-z]+",
        " ".join(
            label for label in labels if not label.startswith(_IGNORED_LABEL_PREFIXES)
        ),
    )


class _PageTokenizer:
    """Tokenizes a page and inserts any missing end tags.

    Boilerplate markers are ignored for elements whose start token index is in ``wrapper_indices``.
    """

    def __init__(self, fragments: list[str], wrapper_indices: Container[int] = ()):
        self.tokens = [Token(0, name="html")]
        self._wrappers = wrapper_indices
        self._open = [_OpenElement(self.tokens[0], None)]
        self._open_names = Counter()
        self._marks: list[_Mark] = []
        self._names_its_article = False
        self._parts: list[str] = []
        self._link_sizes: list[int] = []
        self._in_link = False
        self._skipped_depth = 0
        for text, slash, name, raw_attributes in zip(
            fragments[::5], fragments[2::5], fragments[3::5], fragments[4::5]
        ):
            self._text(text)
            if name:
                self._tag(name.lower(), bool(slash), raw_attributes)
        self._text(fragments[-1])
        self._end_block()
        while self._open:
            self._close()

    def wrappers(self) -> set[int]:
        """Return the token indices of ambiguous markers that wrap a headline and more prose than the rest of the page."""
        candidates = (
            marker
            for marker in self._marks
            if marker.is_doubtful and marker.has_headline
        )
        largest = max(candidates, key=lambda marker: marker.withholds, default=None)
        if (
            self._names_its_article
            or not largest
            or largest.withholds <= self.tokens[0].prose
        ):
            return set()
        return {marker.place for marker in largest.outwards()}

    def _text(self, text: str) -> None:
        if not text or self._skipped_depth:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        if self._in_link:
            self._link_sizes.append(len(text.strip()))

    def _tag(self, name: str, is_end_tag: bool, raw_attributes: str) -> None:
        if name == "a":
            self._in_link = not is_end_tag and "href" in raw_attributes.lower()
        elif name == "br":
            self._parts.append(" ")
        elif name in ("span", "ins"):
            self._inline(name, is_end_tag, _parse_attributes(raw_attributes))
        elif name in _BLOCKS and not (name == "svg" and raw_attributes.endswith("/")):
            self._end_block()
            if is_end_tag:
                self._in_link = False
                while self._open_names[name] and self._close() != name:
                    pass
            elif name != "hr":
                self._start(name, _parse_attributes(raw_attributes))

    def _inline(self, name: str, is_end_tag: bool, attributes: dict[str, str]) -> None:
        """Skip hidden inline elements and inline ads, up to their end tag or the end of the block."""
        if self._skipped_depth:
            self._skipped_depth += -1 if is_end_tag else 1
        elif attributes and (
            _is_hidden(attributes)
            or not _ADVERT_WORDS.isdisjoint(_label_words(name, attributes))
        ):
            self._skipped_depth = 1

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1]
            link_density = sum(self._link_sizes) / len(text)
            is_menu = link_density > _MENU_SHARE
            if parent.start.name in _PARAGRAPHS:
                is_menu = (
                    link_density > _MENU_SHARE_OF_PARAGRAPH
                    and len(self._link_sizes) > 1
                )
            prose_length = 0 if is_menu else len(text)
            if parent.mark and parent.start.name not in _HEADINGS:
                parent.mark.withholds += prose_length
            self.tokens.append(
                block := Token(_hash_role(parent.start, text), text=text)
            )
            if not parent.mark:
                block.prose, block.links = prose_length, len(text) - prose_length
                self._count_in_parent(block)
        self._parts, self._link_sizes, self._skipped_depth = [], [], 0

    def _count_in_parent(self, token: Token) -> None:
        parent = self._open[-1].start
        parent.prose += token.prose
        parent.links += token.links

    def _mark_of(
        self, name: str, words: list[str], attributes: dict[str, str]
    ) -> _Mark | None:
        """Return the innermost boilerplate marker for the element being opened, creating one if needed."""
        parent = self._open[-1]
        token_index = len(self.tokens)
        if name == "main" or token_index in self._wrappers:
            return None
        outer = parent.mark
        if name == "h1" and outer:
            for marker in takewhile(
                lambda marker: not marker.has_headline, outer.outwards()
            ):
                marker.has_headline = True
            # An h1 in an article's own header is its headline, so ignore the header's marker.
            if parent.start.name == "header" and self._open_names["article"]:
                outer = outer.outer
        is_unambiguous = (name in _BOILERPLATE_TAGS and name != "form") or _is_hidden(
            attributes
        )
        if (
            not is_unambiguous
            and name != "form"
            and _BOILERPLATE_WORDS.isdisjoint(words)
        ):
            return outer
        self._marks.append(
            _Mark(
                token_index,
                outer,
                not is_unambiguous and (not outer or outer.is_doubtful),
            )
        )
        return self._marks[-1]

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        while (
            open_tag := self._open[-1].start.name
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(name, ()):
            self._close()
        parent = self._open[-1]
        words = _label_words(name, attributes) if attributes else []
        label = " ".join(words)
        path_segment = f"{name}\n{label}"
        if name in _CONTAINERS:
            # Disambiguate sibling containers with the same name and label by their position.
            parent.children[path_segment] = parent.children.get(path_segment, 0) + 1
            path_segment += str(parent.children[path_segment])
        marker = self._mark_of(name, words, attributes)
        self._names_its_article |= not marker and name in ("article", "main")
        self.tokens.append(
            Token(_hash_role(parent.start, path_segment), name=name, label=label)
        )
        self._open.append(_OpenElement(self.tokens[-1], marker))
        self._open_names[name] += 1

    def _close(self) -> str:
        start_token = self._open.pop().start
        start_token.end = len(self.tokens)
        self.tokens.append(Token(start_token.role ^ 1))
        self._open_names[start_token.name] -= 1
        if self._open:
            self._count_in_parent(start_token)
        return start_token.name


def tokenize_page(source: str) -> list[Token]:
    """Tokenize any text as HTML, wrapping the result in root start and end tokens that represent the whole page."""
    fragments = _MARKUP.split(source)
    tokenizer = _PageTokenizer(fragments)
    return (
        _PageTokenizer(fragments, wrapper_indices)
        if (wrapper_indices := tokenizer.wrappers())
        else tokenizer
    ).tokens
