"""Parse HTML pages into flat arrays of DOM nodes: block elements and their text runs, in document order."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Block-level elements, grouped by node kind. All other elements are treated as inline.
_BLOCK_TAGS = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "inset": "blockquote pre figure figcaption details summary",
    "article": "article",
    "main": "main",
    "landmark": "nav header footer aside form fieldset legend dialog address search",
    "division": "div section center hgroup",
}
NODE_KINDS = ("page", "text", "inline", *_BLOCK_TAGS)
_KIND_BY_TAG = {
    tag: NODE_KINDS.index(kind)
    for kind, tags in _BLOCK_TAGS.items()
    for tag in tags.split()
}
# Signature of a <section> with no class attribute.
PLAIN_SECTION_SIGNATURE = zlib.crc32(b"section")

# Keywords in an element's tag name, id, class or role that hint at its purpose, grouped by cue.
_CUE_WORDS = {
    "story": "article entry post prose story",
    "content": "body content main text",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination skip toolbar",
    "header": "brand hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad adbox ads adslot adv advert advertisement advertising banner promo promoted sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe",
    "comment": "comment commentlist comments discussion feedback replies reply respond responses thread",
    "social": "follow share sharing social tags",
    "hidden": "hidden",
    "widget": "widget",
    "paywall": "paywall",
}
CUES = tuple(_CUE_WORDS)
_CUE_BIT_BY_WORD = {
    word: 1 << CUES.index(cue)
    for cue, words in _CUE_WORDS.items()
    for word in words.split()
}
# Cue words that are also common in headings, followed by generic layout words that accompany cues in element names.
_AMBIGUOUS_CUE_WORDS = frozenset("""
    alert article body bottom brand consent content cookies copyright dialog discussion entry feedback foot form head
    legal links main notice popular post rail responses search side skip social story text thread top
    """.split())
_LAYOUT_WORDS = frozenset("""
    area articles bar block box buttons col column container global inner item items left list mobile outer page panel
    posts primary right secondary section site slot stories user wrap wrapper
    """.split())
_NAMING_ATTRIBUTES = ("class", "role", "itemprop", "aria-label")
# CSS utility classes such as "margin-top" or "bottom-0" only affect styling, so they are not cues.
_STYLE_CLASS_PATTERN = re.compile(
    r"(?:align|border|margin|padding|rounded|text)-(?:top|bottom)|(?:top|bottom)-[0-9]"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# HTML void elements, elements whose content is not body text, and form controls.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Inside code elements, class names such as "comment" or "link" come from syntax highlighting, so they are not cues.
_CODE_TAGS = ("pre", "code")
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Open block elements that each start tag implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Matches a comment, declaration or tag. As in a browser, unclosed markup extends to the end of the page, so parsing
# never fails and never rescans input. The standard library's parser guarantees neither.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?|"
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}(?![^\s/>])|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Nodes(NamedTuple):
    """Columnar DOM nodes. Node `i`'s descendants are at indices [`i + 1`, `end[i]`); a page root is its own parent.

    `signature` is a hash of the tag and class. `id_cues` is stored separately from `cues` because ids are often
    generated from headings. `slug` is a hash of the id's letters. `id_may_be_topic` is set if all of the id's cue words
    are ambiguous, and `id_is_wordy` if the id contains words that are neither cue words nor layout words.

    `text` runs with the same `block` number form one contiguous block of text.
    """

    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    cues: np.ndarray
    signature: np.ndarray
    id_cues: np.ndarray
    slug: np.ndarray
    id_may_be_topic: np.ndarray
    id_is_wordy: np.ndarray
    block: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    text: list[str]


class _ElementAttributes(NamedTuple):
    cues: int = 0
    signature: int = 0
    id_cues: int = 0
    slug: int = 0
    id_may_be_topic: bool = False
    id_is_wordy: bool = False


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_level: int
    in_link: bool
    unread: bool


_END, _CONTROL_COUNT = (Nodes._fields.index(name) for name in ("end", "controls"))


def parse_pages(pages: Iterable[str | None]) -> Nodes:
    """Parse one or more HTML pages into nodes, tolerating unclosed tags and unmatched end tags."""
    rows, texts = [], []
    for html in pages:
        _PageParser(rows, texts).read(html or "")
    return Nodes(*np.array(rows, np.int64).T.copy(), texts)


def hash_slug(text: str) -> int:
    """Hash only the lowercased letters, so a heading matches an id generated from it. Returns 0 if there are none."""
    return zlib.crc32("".join(filter(str.isalpha, text.lower())).encode())


class _PageParser:
    def __init__(self, rows: list[list[int]], texts: list[str]):
        self._rows, self._texts = rows, texts
        root = len(rows)
        rows.append([root, 0, NODE_KINDS.index("page"), *_ElementAttributes(), 0, 0, 0])
        texts.append("")
        self._open = [_OpenElement("", root, 0, False, False)]
        self._levels = defaultdict(list, {"": [0]})
        self._run = []
        self._link_chars = 0
        self._block = 0
        self._last_text = None

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, name, attributes = markup.groups("")
            if closing_slash:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(tag := name.lower(), attributes)
                if attributes.endswith("/") and tag in _SKIPPED_TAGS:
                    self._end_tag(tag)
                elif tag in _RAW_TEXT_END_PATTERNS:
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                    )
        self._add_text(html[position:])
        self._close_from(0)

    def _add_text(self, data: str) -> None:
        current = self._open[-1]
        if data and not current.unread:
            data = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", data))
                if "&" in data
                else data
            )
            self._run.append(data)
            self._link_chars += len(data.strip()) if current.in_link else 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self._rows[self._open[-1].node][_CONTROL_COUNT] += 1
        if tag in ("br", "hr"):
            self._add_text(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        is_skipped = tag in _SKIPPED_TAGS or self._open[-1].unread
        is_block = tag in _KIND_BY_TAG and not is_skipped
        while is_block and self._open[level := self._open[-1].block_level].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(level)
        _, node, block_level, in_link, _ = self._open[-1]
        parsed_attrs = _parse_attributes(
            tag, "" if any(map(self._levels.get, _CODE_TAGS)) else attributes
        )
        if is_block or (parsed_attrs.cues | parsed_attrs.id_cues and not is_skipped):
            self._end_run(is_block)
            node = self._add_node(
                _KIND_BY_TAG.get(tag, NODE_KINDS.index("inline")), parsed_attrs
            )
        self._levels[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                node,
                len(self._open) if is_block else block_level,
                in_link or tag == "a",
                is_skipped,
            )
        )

    def _end_tag(self, tag: str) -> None:
        if not self._levels[tag]:
            self._add_text(" " if tag in ("p", "br") else "")
        elif (
            (level := self._levels[tag][-1]) > self._open[-1].block_level
            or tag in _KIND_BY_TAG
            or tag == "a"
        ):
            self._close_from(level)

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            current = self._open[-1]
            if len(self._open) == 1 or current.node != self._open[-2].node:
                self._end_run(current.tag in _KIND_BY_TAG)
                self._rows[current.node][_END] = len(self._rows)
            self._levels[self._open.pop().tag].pop()

    def _end_run(self, ends_block: bool) -> None:
        text = "".join(self._run)
        if text.strip():
            self._add_node(NODE_KINDS.index("text"), text=text)
            self._last_text = len(self._texts) - 1
        elif text and self._last_text is not None:
            self._texts[self._last_text] += " "
        self._run, self._link_chars = [], 0
        self._block += ends_block

    def _add_node(
        self,
        kind: int,
        parsed_attrs: _ElementAttributes = _ElementAttributes(),
        text: str = "",
    ) -> int:
        node = len(self._rows)
        parent = self._open[-1].node
        self._rows.append(
            [parent, node + 1, kind, *parsed_attrs, self._block, self._link_chars, 0]
        )
        self._texts.append(text)
        return node


def _parse_attributes(tag: str, attributes: str) -> _ElementAttributes:
    if not attributes and tag.isalnum():
        return _ElementAttributes(
            _CUE_BIT_BY_WORD.get(tag, 0), zlib.crc32(tag.encode())
        )
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    cue_sources = [
        tag,
        *(values[name] for name in _NAMING_ATTRIBUTES if name in values),
    ]
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        cue_sources.append("hidden")
    cues = _encode_cues(_words(_STYLE_CLASS_PATTERN.sub("", " ".join(cue_sources))))
    signature = zlib.crc32((tag + values.get("class", "")).encode())
    if "id" not in values:
        return _ElementAttributes(cues, signature)
    id_words = _words(values["id"])
    may_be_topic = _AMBIGUOUS_CUE_WORDS.issuperset(
        word for word in id_words if word in _CUE_BIT_BY_WORD
    )
    has_other_words = any(
        word not in _CUE_BIT_BY_WORD and word not in _LAYOUT_WORDS for word in id_words
    )
    return _ElementAttributes(
        cues,
        signature,
        _encode_cues(id_words),
        hash_slug(values["id"]),
        may_be_topic,
        has_other_words,
    )


def _words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(text)]


def _encode_cues(words: list[str]) -> int:
    """Encode the cues found in `words` as a bitmask."""
    return sum({_CUE_BIT_BY_WORD.get(word, 0) for word in words})
