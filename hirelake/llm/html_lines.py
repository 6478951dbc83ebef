"""Strip HTML markup, producing one line per text block and the gaps between the lines.

Source line breaks are meaningless on a minified page, so gaps are derived from the markup instead:
the further apart two blocks are in the DOM tree, the more blank lines separate them. Siblings that
continue the same text have no gap. Every visible block yields a line, weighted by the hints of its
enclosing elements (``html_hints``).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from hirelake.llm.html_hints import DECLARED, BOILERPLATE_TAGS, NAMED, parse_tag_hints

# Matches a comment, an element whose content is never rendered as text, a tag, or a declaration.
_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|template|iframe|svg|select|button)(?=[\s>])
      [^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?
    """,
    re.IGNORECASE | re.ASCII | re.DOTALL | re.VERBOSE,
)
# Python refuses to parse integers with thousands of digits, and no valid code point is this long.
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0{8,}+([0-9]*+)")

# Flow elements hold body text; layout elements structure the page.
_FLOW_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "pre",
    "blockquote",
    "figure",
    "figcaption",
    "address",
    "details",
    "summary",
    "hgroup",
    "caption",
    "table",
    "thead",
    "tbody",
    "tfoot",
    "tr",
    "th",
    "td",
}
_LAYOUT_TAGS = {"div", "section", "article", "main", "center", "fieldset", "form"}
_BLOCK_TAGS = _FLOW_TAGS | _LAYOUT_TAGS | BOILERPLATE_TAGS
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that one continuous text may be split across.
_TEXT_PART_TAGS = {
    "div",
    "section",
    "p",
    "pre",
    "blockquote",
    "figure",
    "ul",
    "ol",
} | _HEADING_TAGS
# Void elements, and elements whose end tag has no effect.
_NON_NESTING_TAGS = {
    "html",
    "head",
    "body",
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
    "track",
    "wbr",
}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "a": {"a"},
}

# Weight of text outside the article when the page marks one up explicitly.
_OUTSIDE_WEIGHT = 0.05
# Fraction of link text counted in a paragraph or article. Elsewhere, e.g. in menus, none counts.
_LINK_SHARE = 0.05
# Minimum effective length of a heading that matches the page title, equal to a full paragraph.
_TITLE_LENGTH = 400
# A heading in a region with this much text can be the article's, however long other regions are.
_BODY_LENGTH = 200


class Line(NamedTuple):
    """A block's text, effective length, weight, and number of preceding blank lines."""

    text: str
    length: float
    weight: float
    gap: int


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    # ``hint`` is the element's own weight; ``weight`` combines it with those of its ancestors.
    hint: float = 1.0
    weight: float = 1.0
    # Nesting depth in layout elements, excluding those inside an article.
    level: int = 0
    in_article: bool = False
    hides_text: bool = False
    in_link: bool = False
    in_heading: bool = False
    holds_main: bool = False
    holds_title: bool = False
    length: int = 0
    # Effective text length, excluding descendants marked as boilerplate.
    own_length: float = 0
    blocks: int = 0

    def reweigh(self) -> None:
        """Recompute the weight. Boilerplate hints multiply, but ``SUSPECTED`` applies only once."""
        parent_weight = self.parent.weight
        self.weight = (
            parent_weight * self.hint
            if self.hint <= NAMED
            else min(parent_weight, self.hint)
        )


class _Block(NamedTuple):
    """A block's text and element, and the minimum level reached since the previous block.

    The block takes the weight of its highest-weighted fragment (``weightiest``), so an inline
    boilerplate span does not remove text from a sentence.
    """

    text: str
    length: float
    element: _Element
    weightiest: _Element
    lowest_before: int


def extract_text_lines(html: str) -> list[Line]:
    """Return the visible text blocks, with entities decoded and whitespace collapsed."""
    parser, pos = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[pos : match.start()])
        pos = match.end()
        if match["tag"] and match["closing"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"])
        elif match[1] and match[1].lower() == "title" and not parser.title:
            parser.title = " ".join(
                _decode_entities(match[0].partition(">")[2].rpartition("<")[0]).split()
            )
    parser.add_text(html[pos:])
    return parser.finish()


class _PageParser:
    """Tracks open elements as a browser does, to the extent needed to find block boundaries."""

    def __init__(self):
        self.root = self.current = _Element("", None)
        self.elements: list[_Element] = []
        self.open_tags: Counter[str] = Counter()
        self.title = ""
        self.blocks: list[_Block] = []
        self.parts: list[str] = []
        self.weightiest: _Element | None = None
        self.counted = self.lowest_level = 0
        self.after_break = False

    def add_text(self, raw: str) -> None:
        element = self.current
        if not raw or element.hides_text:
            return
        self.parts.append(text := _decode_entities(raw))
        if length := len(text.strip()):
            self.after_break = False
            if not element.in_link or element.in_heading:
                self.counted += length
            elif self.open_tags["p"] or self.open_tags["article"]:
                self.counted += length * _LINK_SHARE
            if not self.weightiest or element.weight > self.weightiest.weight:
                self.weightiest = element

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr" or tag == "br" and self.after_break:
            self._end_block()
        if tag == "br":
            self.parts.append(" ")
            self.after_break = True
        if tag in _NON_NESTING_TAGS or attributes.endswith("/") and tag != "a":
            return
        if tag in _BLOCK_TAGS:
            self.end("p")
        while self.current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()

        # A table cell that contains blocks is a layout cell, so separate it from its siblings.
        parent = self.current
        if tag in _BLOCK_TAGS and parent.tag == "td" and not parent.in_article:
            parent.level = parent.parent.level + 2

        hints = parse_tag_hints(tag, attributes, parent.in_article)
        self.current = _Element(
            tag,
            parent,
            hints.weight,
            level=parent.level
            + (tag in _BLOCK_TAGS and tag not in _FLOW_TAGS and not parent.in_article),
            in_article=parent.in_article or hints.is_main or tag == "article",
            hides_text=parent.hides_text or hints.is_hidden,
            in_link=parent.in_link or tag == "a" and "href" in attributes.lower(),
            in_heading=parent.in_heading or tag in _HEADING_TAGS,
            holds_main=hints.is_main,
            holds_title=tag == "h1",
        )
        self.current.reweigh()
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            self._close()

    def finish(self) -> list[Line]:
        self._end_block()
        while self.current.parent:
            self._close()
        heading = self._article_heading()
        self._excuse_wrappers(heading)
        has_article_markup = any(
            block.element.in_article
            and block.length
            and block.weightiest.weight > NAMED
            for block in self.blocks
        )
        lines = []
        for block, gap in zip(self.blocks, self._gaps()):
            length = block.length
            weight = block.weightiest.weight
            if weight <= NAMED:
                # Use the full length so link-only boilerplate does not drop the sums mid-article.
                length = len(block.text)
            elif block is heading and self._opens_title(block):
                length = max(length, _TITLE_LENGTH)
            if not block.element.in_article:
                is_copyright = block is self.blocks[-1] and block.text.startswith("©")
                weight *= (
                    NAMED
                    if is_copyright
                    else _OUTSIDE_WEIGHT if has_article_markup else 1
                )
            lines.append(Line(block.text, length, weight, gap))
        return lines

    def _opens_title(self, block: _Block) -> bool:
        return self.title.startswith(block.text)

    def _article_heading(self) -> _Block | None:
        """Return the most likely heading in the unmarked text or a larger boilerplate region."""
        regions = {self.root: self.root}
        for element in self.elements:
            regions[element] = (
                element if element.hint <= NAMED else regions[element.parent]
            )
        min_length = min(
            _BODY_LENGTH, max(region.own_length for region in regions.values()) / 2
        )
        headings = (
            block
            for block in self.blocks
            if block.element.tag in _HEADING_TAGS
            and block.element.weight > DECLARED
            and regions[block.element].own_length
            >= max(min_length, self.root.own_length)
        )

        def sort_key(block: _Block) -> tuple:
            return (
                not self._opens_title(block),
                block.element.tag,
                -block.element.weight,
            )

        return min(headings, key=sort_key, default=None)

    def _excuse_wrappers(self, heading: _Block | None) -> None:
        """Reset the hints of article wrappers, which may be forms or be named after a sidebar."""
        wrapper = heading and heading.element
        while wrapper:
            wrapper.hint, wrapper.holds_title = 1.0, True
            wrapper = wrapper.parent
        for element in self.elements:
            is_page_form = (
                element.tag == "form" and element.length > 0.9 * self.root.length
            )
            if element.holds_main or is_page_form:
                element.hint = 1.0
            element.reweigh()

    def _gaps(self) -> list[int]:
        """Count the blank lines before each block. Embedded boilerplate does not split a text."""
        gaps, previous, after_title = [], self.root, False
        last_content = self.root
        boilerplate_count = 0
        min_level = 0
        for block in self.blocks:
            gaps.append(
                _level_distance(
                    previous, block.element, block.lowest_before, after_title
                )
            )
            previous = block.element
            min_level = min(min_level, block.lowest_before)
            if block.weightiest.weight <= NAMED:
                boilerplate_count += 1
                continue
            if boilerplate_count:
                gaps[-1] = _level_distance(
                    last_content, block.element, min_level, after_title
                )
                if not gaps[-1]:
                    gaps[-1 - boilerplate_count : -1] = [0] * boilerplate_count
            last_content = block.element
            boilerplate_count = 0
            min_level = block.element.level
            after_title |= block.element.in_heading and block.element.holds_title
        return gaps

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            element = self.current
            length = min(self.counted, len(text))
            self.blocks.append(
                _Block(text, length, element, self.weightiest, self.lowest_level)
            )
            element.length += len(text)
            element.own_length += length
            element.blocks += 1
            self.lowest_level = element.level
        self.parts, self.counted, self.weightiest, self.after_break = [], 0, None, False

    def _close(self) -> None:
        closed, parent = self.current, self.current.parent
        if closed.tag in _BLOCK_TAGS:
            self._end_block()
        parent.length += closed.length
        parent.own_length += closed.own_length * (closed.hint > NAMED)
        parent.blocks += closed.blocks
        parent.holds_main |= closed.holds_main
        parent.holds_title |= closed.holds_title
        self.open_tags[closed.tag] -= 1
        self.current, self.lowest_level = parent, min(self.lowest_level, parent.level)


def _decode_entities(raw: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub(r"&#0\1\2", raw)) if "&" in raw else raw


def _level_distance(
    first: _Element, second: _Element, min_level: int, after_title: bool
) -> int:
    """Return the tree distance between two blocks via ``min_level``, or 0 for a continuation."""
    distance = first.level + second.level - 2 * min_level
    if distance and _is_continuation(
        _outermost_ancestor(first, min_level),
        _outermost_ancestor(second, min_level),
        after_title,
    ):
        return 0
    return distance


def _outermost_ancestor(element: _Element, level: int) -> _Element:
    """Return the outermost ancestor deeper than ``level``, or the element itself if none is."""
    while element.parent and element.parent.level > level:
        element = element.parent
    return element


def _is_continuation(first: _Element, second: _Element, after_title: bool) -> bool:
    """Check whether two siblings form one text: as paragraphs, as sections, or under one title.

    If the longer sibling contains the title, it is treated as a standalone article.
    """
    parent = first.parent
    tags = {first.tag, second.tag}
    if parent is not second.parent or not tags <= _TEXT_PART_TAGS:
        return False
    if first.blocks == second.blocks == 1:
        return True
    if max(first, second, key=lambda element: element.length).holds_title:
        return False
    return tags == {"section"} or after_title and parent.holds_title
