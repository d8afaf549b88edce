"""Parsing of possibly malformed HTML into text blocks within nested containers."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role. Containers can hold an article and form the segments of its path.
LAYOUT_TAGS = {"div", "td"}
CONTAINER_TAGS = LAYOUT_TAGS | {
    "article",
    "main",
    "section",
    "table",
    "ul",
    "ol",
    "center",
}
BOILERPLATE_TAGS = {
    *("nav", "menu", "header", "footer", "aside", "form", "dialog", "button", "select"),
    *("noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video"),
}
AUTO_CLOSED_TAGS = {"li", "dt", "dd", "td", "th", "tr"}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | AUTO_CLOSED_TAGS
    | {
        *(
            "p",
            "h1",
            "h2",
            "h3",
            "h4",
            "h5",
            "h6",
            "br",
            "hr",
            "pre",
            "blockquote",
            "address",
            "dl",
        ),
        *("figure", "figcaption", "caption", "details", "summary", "fieldset"),
        *("nav", "menu", "header", "footer", "aside", "form", "dialog"),
    }
)
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
IMPLIED_TAGS = {"html", "head", "body"}

# Words that mark a class, id or role as boilerplate, unless it only describes the layout.
BOILERPLATE_WORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
        "banner",
    ),
    *("nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination"),
    *(
        "header",
        "masthead",
        "footer",
        "contentinfo",
        "sidebar",
        "complementary",
        "related",
    ),
    *("cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "dialog"),
    *("newsletter", "subscribe", "share", "social", "comment", "comments", "replies"),
}
LAYOUT_WORDS = {"has", "with", "without", "no", "tag", "category"}

# Containers nested deeper than this are merged into their parent.
MAX_PATH_DEPTH = 48

MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | [!?][^>]*+>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
TITLE_RE = re.compile(r"<title(?:\s[^<>]*+)?>([^<]*+)", re.IGNORECASE)
OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Container:
    """A container element with its normalised ``path`` and statistics for its direct text."""

    path: tuple[str, ...]
    characters: int = 0
    linked_characters: int = 0
    links: int = 0
    unnamed_children: int = 0

    def child(self, tag: str, name: str) -> Container:
        """Create a child container. Unnamed layout elements are identified by position."""
        if not name and tag in LAYOUT_TAGS:
            self.unnamed_children += 1
            name = str(self.unnamed_children)
        return Container((*self.path, f"{tag}.{name}" if name else tag))

    @property
    def is_menu(self) -> bool:
        return self.links > 1 and self.linked_characters > 0.8 * self.characters


class Block(NamedTuple):
    """A text block. ``is_headline`` is true for an ``h1`` that is a prefix of the page title."""

    container: Container
    text: str
    is_headline: bool


class Page(NamedTuple):
    """A page's text ``blocks`` in order and the ``paths`` of all containers, even empty ones."""

    blocks: list[Block]
    paths: set[tuple[str, ...]]


class _Element(NamedTuple):
    tag: str
    block_tag: str
    container: Container
    skipped: bool


def parse_page(html: str) -> Page:
    """Parse HTML, removing boilerplate and menus, decoding entities and collapsing whitespace."""
    html = OVERLONG_CHARREF_RE.sub("�", html)
    title_match = TITLE_RE.search(html)
    parser = _PageParser(
        " ".join(unescape(title_match[1]).split()) if title_match else ""
    )
    parts = MARKUP_RE.split(html)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return Page(
        [block for block in parser.blocks if not block.container.is_menu], parser.paths
    )


class _PageParser:
    def __init__(self, title: str) -> None:
        self.blocks: list[Block] = []
        self.paths: set[tuple[str, ...]] = set()
        self._title = title
        self._open = [_Element("", "", Container(()), False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.skipped:
            self._texts.append(text := unescape(text))
            element.container.characters += len(text.strip())
            if self._open_tags["a"]:
                element.container.linked_characters += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            is_headline = element.block_tag == "h1" and self._title.startswith(text)
            self.blocks.append(Block(element.container, text, is_headline))
        self._texts.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
            if tag in AUTO_CLOSED_TAGS and self._open[-1].block_tag == tag:
                self.close(tag)
        if (
            tag in VOID_TAGS
            or tag in IMPLIED_TAGS
            or (tag != "a" and attributes.endswith("/"))
        ):
            return
        _, block_tag, container, skipped = self._open[-1]
        name, is_excluded = (
            _parse_attributes(attributes) if attributes and not skipped else ("", False)
        )
        skipped = (skipped and tag != "main") or is_excluded or tag in BOILERPLATE_TAGS
        if (
            tag in CONTAINER_TAGS
            and not skipped
            and len(container.path) < MAX_PATH_DEPTH
        ):
            container = container.child(tag, name)
            self.paths.add(container.path)
        container.links += tag == "a" and not skipped
        self._open.append(
            _Element(tag, tag if tag in BLOCK_TAGS else block_tag, container, skipped)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self._texts and tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's first class or id without digits, and whether it is boilerplate or hidden."""
    values = {
        name: "".join(value)
        for name, *value in ATTRIBUTE_RE.findall(attributes.lower())
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    label_words = [re.findall("[a-z]+", label) for label in labels]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = any(
        BOILERPLATE_WORDS & {*words} and LAYOUT_WORDS.isdisjoint(words)
        for words in label_words
    )
    return "-".join(label_words[0]) if label_words else "", is_hidden or is_boilerplate
