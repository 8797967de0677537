"""Strip HTML markup and return a page's text as one line per block element.

The parser runs in linear time and tolerates unclosed and unmatched tags. Boilerplate elements,
identified by tag, role, class or id, are removed along with their content. A class or id is only a
hint, and is ignored if applying it would leave the page without an article.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# Tags, grouped by how the parser handles them.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer menu nav object select svg template
    video""".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1
    h2 h3 h4 h5 h6 header hgroup hr html legend li menu nav ol p pre summary table tbody tfoot th
    thead tr ul""".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Class, id and role keywords that indicate boilerplate, the page header or the main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr login menu menubar modal
    nav navbar navigation newsletter notice notification pager pagination popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_HEADER_WORDS = frozenset("banner header masthead topbar".split())
_CONTENT_WORDS = frozenset("article entry post story".split())
# A word from each set, as in "content-sidebar-wrap", may mark a wrapper around article and sidebar.
_SIDEBAR_WORDS = frozenset("aside side sidebar".split())
_WRAPPER_WORDS = frozenset("container content main page wrap wrapper".split())
# Classes with these modifiers, such as "has-sidebar", describe the surrounding layout.
_LAYOUT_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|and|layout|tag|category)[-_]\S*"
)
# Subheadings that start a comment section. A bare "Comments" may be part of the article.
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d+ (?:comments?|responses?|reply|replies)|comments? ?\(\d+\)"
    r"|(?:reader|user)s?['’]? comments|(?:add|leave|post) a (?:comment|reply)",
    re.IGNORECASE,
)
# Text shorter than this, excluding the title, may be just a caption or tagline.
_MIN_BODY_CHARS = 120

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CAMEL_CASE_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Limit the digits in character references, since Python rejects integers with thousands of digits.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate."""

    NONE = 0
    HOLDS_TITLE = 1
    FRAMES_PAGE = 2
    HINTED = 3
    CERTAIN = 4


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, numbered in start tag order."""

    tag: str
    parent: "Element | None"
    number: int
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    may_frame: bool = False
    in_content: bool = False
    container: "Element | None" = None
    article: "Element | None" = None
    main: "Element | None" = None
    lines: int = 0
    descendants: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return 0 <= other.number - self.number <= self.descendants


@dataclass(slots=True)
class Line:
    """The text of a block element. ``weight`` is its length excluding link text."""

    text: str
    weight: int
    is_title: bool
    element: Element


def extract_lines(page: str) -> list[Line]:
    """Return the page's lines in order, populating each element's line and descendant counts."""
    parser = _PageParser()
    parser.read(page)
    for element in parser.elements[1:]:
        element.doubt = max(element.doubt, element.parent.doubt)
    for element in reversed(parser.elements[1:]):
        element.parent.descendants += element.descendants + 1
    lines = list(_remove_comment_sections(_remove_boilerplate(parser.lines)))
    for line in lines:
        line.element.lines += 1
    for element in reversed(parser.elements[1:]):
        element.parent.lines += element.lines
    return lines


def _remove_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop boilerplate lines, relaxing the filter only as far as needed to find an article."""
    strict_lines, with_titles, with_wrappers = (
        [line for line in lines if line.element.doubt <= max_level]
        for max_level in (
            BoilerplateLevel.NONE,
            BoilerplateLevel.HOLDS_TITLE,
            BoilerplateLevel.FRAMES_PAGE,
        )
    )
    if any(line.is_title for line in strict_lines) and _has_body(strict_lines):
        return strict_lines
    return (
        with_titles
        if _has_body(with_titles) or not _has_body(with_wrappers)
        else with_wrappers
    )


def _has_body(lines: list[Line]) -> bool:
    body = [line for line in lines if line.weight and not line.is_title]
    title_containers = {line.element.container for line in lines if line.is_title}
    return sum(line.weight for line in body) >= _MIN_BODY_CHARS or any(
        line.element.main or line.element.container in title_containers for line in body
    )


def _remove_comment_sections(lines: list[Line]) -> Iterator[Line]:
    """Drop headings like "3 comments" that follow body text, and the rest of their parent."""
    comment_section, body_chars = None, 0
    for line in lines:
        if (
            comment_section
            and comment_section.holds(line.element)
            and not line.is_title
        ):
            continue
        is_heading_after_body = (
            body_chars >= _MIN_BODY_CHARS and line.element.tag in _SUBHEADING_TAGS
        )
        if is_heading_after_body and _COMMENTS_HEADING_PATTERN.fullmatch(line.text):
            comment_section = line.element.parent
        else:
            comment_section = None
            body_chars = 0 if line.is_title else body_chars + line.weight
            yield line


class _PageParser:
    """Single-pass HTML parser that tracks the open element stack and buffers the current line."""

    def __init__(self) -> None:
        self.elements = [Element("", None, 0)]
        self.lines = []
        self._open = self.elements[0]
        self._depth = Counter()
        # Open elements with a boilerplate hint, keyed by the level they could be downgraded to.
        self._suspects = {
            BoilerplateLevel.NONE: [],
            BoilerplateLevel.HOLDS_TITLE: [],
            BoilerplateLevel.FRAMES_PAGE: [],
        }
        self._pieces = []
        self._linked = 0
        self._muted = None

    def read(self, page: str) -> None:
        pos = 0
        while markup := _MARKUP_PATTERN.search(page, pos):
            self._text(page[pos : markup.start()])
            pos, (closing, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if closing:
                self._close(tag)
            elif attributes.endswith("/") and tag not in _VOID_TAGS and tag != "a":
                self._start(tag, attributes)
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
            elif tag:
                self._start(tag, attributes)
        self._text(page[pos:])
        self._end_line()

    def _text(self, raw: str) -> None:
        if raw and not self._muted:
            text = (
                html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._depth["a"]:
                self._linked += len(" ".join(text.split())) + 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_title = self._depth["h1"] > 0
            non_link_chars = len(text) - self._linked
            weight = (
                len(text)
                if is_title
                else non_link_chars if 3 * non_link_chars > len(text) else 0
            )
            self.lines.append(Line(text, weight, is_title, self._muted or self._open))
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._muted:
            self._end_line()
            self._close("p")
        while self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open.tag)
        if tag in _VOID_TAGS:
            self._text(" " if tag == "br" else "")
            return
        parent = self._open
        element = self._open = Element(tag, parent, len(self.elements))
        self.elements.append(element)
        self._depth[tag] += 1
        _classify(element, attributes)
        if element.doubt and tag not in _BLOCK_TAGS:
            self._muted = self._muted or parent
        elif element.doubt:
            self._excuse(BoilerplateLevel.FRAMES_PAGE)
            for level, candidates in (
                self._suspects.items()
                if element.doubt == BoilerplateLevel.HINTED
                else ()
            ):
                if element.may_frame or level != BoilerplateLevel.FRAMES_PAGE:
                    candidates.append(element)
        elif element.main is element:
            self._excuse(BoilerplateLevel.NONE)
        elif tag == "h1":
            self._excuse(BoilerplateLevel.HOLDS_TITLE)

    def _excuse(self, level: BoilerplateLevel) -> None:
        """Downgrade open boilerplate candidates to ``level`` based on a descendant just parsed."""
        while self._suspects[level]:
            candidate = self._suspects[level].pop()
            candidate.doubt = min(candidate.doubt, level)

    def _close(self, tag: str) -> None:
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            if self._open.tag in _BLOCK_TAGS and not self._muted:
                if tag not in _BLOCK_TAGS and tag != "a":
                    return
                self._end_line()
            for candidates in self._suspects.values():
                if candidates and candidates[-1] is self._open:
                    candidates.pop()
            self._depth[self._open.tag] -= 1
            self._open = self._open.parent
            if self._open is self._muted:
                self._muted = None


def _classify(element: Element, attributes: str) -> None:
    """Set an element's boilerplate level and its enclosing container, article and main elements."""
    tag, parent = element.tag, element.parent
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role, words = attr_values.get("role", ""), set()
    if names := " ".join(
        attr_values[name] for name in ("class", "id", "role") if name in attr_values
    ):
        names = _LAYOUT_MODIFIER_PATTERN.sub(
            "", _CAMEL_CASE_PATTERN.sub("-", names).lower()
        )
        words = set(re.findall("[a-z]+", names))

    is_main = tag == "main" or role == "main"
    is_article = tag == "article" or role == "article"
    element.container = element if tag in _CONTAINER_TAGS else parent.container
    element.main = parent.main or (element if is_main else None)
    element.article = element if is_article else parent.article

    element.in_content = parent.in_content or is_main or is_article
    element.in_content |= tag not in ("html", "body") and bool(words & _CONTENT_WORDS)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" or words & _HEADER_WORDS)
        and not element.in_content
        or "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )
    hints = words & _BOILERPLATE_WORDS
    has_hint = tag == "form" or "banner" in words or hints
    if tag not in ("html", "body") and not is_main and (is_boilerplate or has_hint):
        element.doubt = (
            BoilerplateLevel.CERTAIN if is_boilerplate else BoilerplateLevel.HINTED
        )
        element.may_frame = hints <= _SIDEBAR_WORDS and (
            tag == "form" or bool(words & _WRAPPER_WORDS)
        )
