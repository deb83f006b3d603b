"""Extract one text line per HTML block, skipping what the markup identifies as boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

# HTML element categories.
_NON_RENDERED_TAGS = "iframe noscript script style template textarea title".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark q s "
    "samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_OPTIONAL_END_TAGS = set("dd dt li option td th tr".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply search share sidebar social sponsor sponsored subscribe".split()
)
# After one of these, a boilerplate keyword describes the page, not the element, e.g. "has-sidebar".
_STATE_WORDS = {"category", "has", "is", "no", "tag", "with"}
_CONTENT_PREFIXES = {"article", "entry", "post", "story"}

# A line is mostly links if its ratio of link to non-link characters exceeds this.
_MAX_LINK_TO_PROSE_RATIO = 3
_SEPARATORS = " \t\r\n\xa0|·•»/,-"

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<unshown>{"|".join(_NON_RENDERED_TAGS)})(?=[\s/>]) .*? (?:</(?P=unshown)\s*>|\Z)
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)
              (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
            | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# Page zones, from least likely (boilerplate) to most likely to contain the main content.
FURNITURE, PLAIN, MAIN, ARTICLE = range(4)
# A section with less than this fraction of the page's text is not treated as the whole article.
MIN_ARTICLE_FRACTION = 1 / 3


class Line(NamedTuple):
    """The text and `tag` of an HTML block. `slot` is a hash of its DOM path (tags and classes), and
    `bond` is the number of ancestors it shares with the previous line."""

    text: str
    tag: str
    zone: int
    slot: int
    bond: int
    is_mostly_links: bool

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in _HEADING_TAGS


class _Element(NamedTuple):
    tag: str
    block: str
    zone: int
    slot: int


def extract_content_lines(html: str) -> list[Line]:
    """Return candidate content lines, with character references decoded and whitespace collapsed.

    Prefers `<article>`, then `<main>`, if it contains the title or enough of the text, and falls
    back to all non-boilerplate lines. The title is always included; link lists never are.
    """
    lines = filter_lines(list(_parse_lines(html)), _is_prose)
    total_chars = sum(len(line.text) for line in lines)
    for zone in (ARTICLE, MAIN):
        zone_lines = [line for line in lines if line.zone >= zone]
        if any(line.tag == "h1" for line in zone_lines):
            return filter_lines(lines, lambda _, line: line.zone >= zone)
        if (
            sum(len(line.text) for line in zone_lines)
            > MIN_ARTICLE_FRACTION * total_chars
        ):
            return filter_lines(
                lines, lambda _, line: line.zone >= zone or line.tag == "h1"
            )
    return lines


def filter_lines(
    lines: list[Line], predicate: Callable[[int, Line], bool]
) -> list[Line]:
    """Filter lines by `predicate(index, line)` and recompute `bond` between the remaining lines."""
    filtered, shared_depth = [], math.inf
    for index, line in enumerate(lines):
        shared_depth = min(shared_depth, line.bond)
        if predicate(index, line):
            filtered.append(
                line if shared_depth == line.bond else line._replace(bond=shared_depth)
            )
            shared_depth = math.inf
    return filtered


def _is_prose(_: int, line: Line) -> bool:
    return (
        not line.is_mostly_links
        or line.zone == ARTICLE
        and (line.tag == "p" or line.is_heading)
    )


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is end tag, raw attributes) for each tag."""
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        tag, end, attributes = match.group("tag", "end", "attributes")
        yield html[position : match.start()], (tag or "").lower(), bool(end), attributes
        position = match.end()
    yield html[position:], "html", True, ""


def _parse_lines(html: str) -> Iterator[Line]:
    """Parse HTML into lines in one pass, tolerating errors like missing end tags as browsers do."""
    stack, n_open = [_Element("", "", PLAIN, 0)], Counter()
    fragments, context, shared_depth, link_excess, after_break = [], None, 0, 0, False

    def close_tag(tag: str) -> None:
        nonlocal shared_depth
        target_count = n_open[tag] - 1
        while n_open[tag] > target_count >= 0:
            n_open[stack.pop().tag] -= 1
        shared_depth = min(shared_depth, len(stack))

    for text, tag, is_end, attributes in _tokenize(html):
        top = stack[-1]
        if text and top.zone != FURNITURE:
            fragments.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if not fragments[-1].isspace():
                context = context or (top.block, top.zone, top.slot, shared_depth)
                n_chars = len(fragments[-1].strip(_SEPARATORS))
                link_excess += (
                    n_chars if n_open["a"] else -_MAX_LINK_TO_PROSE_RATIO * n_chars
                )
                shared_depth, after_break = len(stack), False

        if tag == "br" and not after_break:
            fragments.append(" ")
            after_break = True
        elif tag and tag not in _INLINE_TAGS and fragments:
            if block_text := " ".join("".join(fragments).split()):
                yield Line(block_text, *context, is_mostly_links=link_excess > 0)
            fragments, context, link_excess = [], None, 0

        if is_end:
            close_tag(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            if tag not in _INLINE_TAGS:
                close_tag("p")
            if tag == "a" or tag in _OPTIONAL_END_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            # Inside <pre>, a class such as "comment" is only syntax highlighting.
            stack.append(
                _build_element(tag, "" if n_open["pre"] else attributes, stack[-1])
            )
            n_open[tag] += 1


def _build_element(tag: str, raw_attributes: str, parent: _Element) -> _Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    zone = parent.zone
    if tag == "main" or attributes.get("role") == "main":
        zone = max(zone, MAIN)
    elif _is_boilerplate(tag, attributes, zone):
        zone = FURNITURE
    elif zone != FURNITURE and (
        tag == "article" or attributes.get("itemprop") == "articlebody"
    ):
        zone = ARTICLE
    if tag in _INLINE_TAGS:
        return _Element(tag, parent.block, zone, parent.slot)
    return _Element(tag, tag, zone, hash((parent.slot, tag, attributes.get("class"))))


def _is_boilerplate(tag: str, attributes: dict[str, str], zone: int) -> bool:
    """Return whether an element is boilerplate, matching classes and ids by first and last word.

    An article's own header is exempt because it contains the title.
    """
    if tag in _BOILERPLATE_TAGS:
        return (tag, zone) != ("header", ARTICLE)
    if not attributes or tag in ("html", "body"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    # Ignore a heading's id, which is just a slug of its text.
    attribute_keys = ("class",) if tag in _HEADING_TAGS else ("class", "id", "role")
    for name in " ".join(attributes.get(key, "") for key in attribute_keys).split():
        words = re.findall("[a-z]+", name) or [""]
        is_title = words[-1] == "header" and (
            zone == ARTICLE or words[0] in _CONTENT_PREFIXES
        )
        if _STATE_WORDS.isdisjoint(words[:-1]) and not is_title:
            if not _BOILERPLATE_NAMES.isdisjoint((words[0], words[-1])):
                return True
    return False
