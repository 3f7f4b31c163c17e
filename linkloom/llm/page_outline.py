"""Parse a page of possibly malformed HTML into a tree of layout elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import batched
from typing import NamedTuple

import xxhash

# Layout tags. Each creates an element in the outline.
CONTAINER_TAGS = frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol section table td ul""".split()
)
# Text block tags. Their text belongs to the container unless they have a class, id or role.
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr".split()
)
# Tags whose content is excluded from text extraction.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open tags it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_TRACKED_TAGS = CONTAINER_TAGS | PROSE_TAGS | IGNORED_TAGS

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?![\w:-]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Numbers this long are not valid code points and can exceed Python's integer parsing limit.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's purpose.
_QUALIFIER = re.compile(
    r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*", re.IGNORECASE
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """A layout element. Character counts and ``texts`` exclude its descendants' blocks.

    ``names`` holds the tokens of its class, id and role, and ``style`` lists its children's labels.
    ``path`` is a hash shared by elements at the same tree position on different pages.
    """

    tag: str
    names: tuple[str, ...]
    parent: int
    path: int = 0
    style: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    characters: int = 0
    linked_characters: int = 0

    @property
    def label(self) -> str:
        """The tag and name tokens. Tokens omit digits, which are usually page or record IDs."""
        return " ".join((self.tag, *self.names))

    def holds(self, *tags: str) -> bool:
        """Return whether this element's tag or a direct child's label is one of ``tags``."""
        return self.tag in tags or any(tag in self.style for tag in tags)


class _OpenTag(NamedTuple):
    """An open tag, the index of the element that owns its text, and whether to extract that text."""

    tag: str
    owner: int
    read: bool


class Outline:
    """A page's ``elements`` (parents first) and (element index, text) ``blocks``, in page order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", (), parent=-1)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenTag("body", 0, True)]
        self._open_counts: defaultdict[str, int] = defaultdict(int)

        leading_text, *parts = _MARKUP.split(_OVERLONG_CHAR_REF.sub("\ufffd", html))
        self._pending = [unescape(leading_text)]
        self._linked = 0
        in_link = False
        for _, closing_slash, tag, attributes, text in batched(parts, 5):
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not closing_slash and "href" in attributes.lower()
            elif tag in _TRACKED_TAGS and closing_slash:
                self._close(tag)
                in_link = False
            elif tag in _TRACKED_TAGS:
                self._start(tag, attributes)
            elif tag == "br":
                self._pending.append(" ")
            elif tag == "hr":
                self._end_block()
            if text and self._open[-1].read:
                self._pending.append(unescape(text))
                self._linked += len(text) if in_link else 0
        self._end_block()
        self._assign_paths()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in IGNORED_TAGS:
            if not attributes.endswith("/"):
                self._push(tag, self._open[-1].owner, read=False)
            return
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        _, owner, is_visible = self._open[-1]
        name_tokens = _extract_name_tokens(attributes) if attributes else ()
        if not is_visible or name_tokens is None:
            self._push(tag, owner, read=False)
        elif tag in PROSE_TAGS and not name_tokens:
            self.elements[owner].style.append(tag)
            self._push(tag, owner)
        else:
            self.elements.append(Element(tag, name_tokens, owner))
            self.elements[owner].style.append(self.elements[-1].label)
            self._push(tag, len(self.elements) - 1)

    def _close(self, tag: str) -> None:
        if tag not in IGNORED_TAGS:
            self._end_block()
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, owner: int, read: bool = True) -> None:
        self._open.append(_OpenTag(tag, owner, read))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_counts[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append((self._open[-1].owner, text))
            element = self.elements[self._open[-1].owner]
            element.texts.append(text)
            element.characters += len(text)
            element.linked_characters += min(self._linked, len(text))
        self._pending, self._linked = [], 0

    def _assign_paths(self) -> None:
        """Set each path to a hash of the parent path, label and rank among same-label siblings."""
        sibling_keys = [
            (element.parent, element.label) for element in self.elements[1:]
        ]
        totals, ranks = Counter(sibling_keys), Counter()
        for element, key in zip(self.elements[1:], sibling_keys):
            ranks[key] += 1
            path_key = f"{self.elements[element.parent].path} {key[1]} {ranks[key]}/{totals[key]}"
            element.path = text_hash(path_key)


def text_hash(text: str) -> int:
    """Return a 63-bit hash of ``text`` that fits in Spark's ``bigint``."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _extract_name_tokens(attributes: str) -> tuple[str, ...] | None:
    """Return the tokens in a tag's class, id and role, or None if the tag is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _HIDING_STYLE.search(values.get("style", "")):
        return None
    raw_names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    return tuple(
        token.lower() for token in _NAME_PART.findall(_QUALIFIER.sub("", raw_names))
    )
