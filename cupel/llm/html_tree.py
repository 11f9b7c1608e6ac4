"""A lenient HTML parser that builds an element tree and infers omitted tags.

It implements the parts of the HTML standard's tree construction that affect text placement.
"""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape

MAX_DEPTH = 200


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID = tag_set(
    "area base br col embed frame hr img input keygen link meta param source track wbr"
)
RAW_TEXT = tag_set("iframe noembed noframes noscript script style textarea title xmp")
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("thead tbody tfoot")
FORMATTING = tag_set("a b big code em font i nobr s small strike strong tt u")
BLOCKS = (HEADINGS | LISTS) | tag_set("""
    address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li listing main nav p pre search section summary table xmp
""")

_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption colgroup tr")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | tag_set("applet caption marquee object")
_ITEM_SCOPE = _SCOPE | (BLOCKS - tag_set("address div p"))
_INLINE_SCOPE = _SCOPE | BLOCKS

# Maps a start tag to the open elements it implicitly closes and the scope that bounds the search.
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _ITEM_SCOPE),
    "a": (tag_set("a"), _INLINE_SCOPE),
    "button": (tag_set("button"), _SCOPE),
    "option": (tag_set("option"), _INLINE_SCOPE),
    "optgroup": (tag_set("optgroup"), _INLINE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _INLINE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
}

# Matches a tag, comment or declaration. If unterminated, it consumes the rest of the input.
_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    declared: dict[str, str] = field(default_factory=dict)


def parse(page: str) -> Element:
    """Parse HTML and return its ``body`` with entities decoded. Malformed input never raises."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, pos):
        builder.text(_unescape_entities(page[pos : markup.start()]))
        pos = markup.end()
        closing_slash, tag, raw_attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag:
            element = builder.start(
                tag, _parse_attributes(raw_attributes), raw_attributes.endswith("/")
            )
            if tag in RAW_TEXT and builder.is_current(element):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
                content = page[pos : end_match.start()]
                builder.text(
                    _unescape_entities(content) if tag == "textarea" else content
                )
                builder.end(tag)
                pos = end_match.end()
    builder.text(_unescape_entities(page[pos:]))
    return builder.body


def _unescape_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate attribute."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _unescape_entities("".join(value)) for name, *value in matches
    }


class _TreeBuilder:
    """Builds the tree with a stack of open elements. Like browsers, it caps the nesting depth."""

    def __init__(self):
        self.body = Element("body")
        self._stack = [self.body]
        self._open = Counter()

    def is_current(self, element: Element | None) -> bool:
        return self._stack[-1] is element

    def text(self, text: str) -> None:
        if text:
            self._stack[-1].children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool
    ) -> Element | None:
        # No head element is needed because the tags that belong in it are already invisible.
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PARTS and not self._open["table"]
        ):
            return None
        if tag in _TABLE_PARTS:
            self._enter_table(tag)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS and self._open["p"]:
            self._close({"p"}, _SCOPE)
        element = self._push(Element(tag, attributes))
        if tag in VOID or (self_closing and (self._open["svg"] or self._open["math"])):
            self._pop_to(len(self._stack) - 1)
        return element

    def end(self, tag: str) -> None:
        if tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        elif tag in ("br", "p") and not self._find({tag}, _SCOPE):
            self._stack[-1].children.append(Element(tag))
        elif tag == "template":
            self._close({tag}, frozenset())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif self._open[tag] and not self._close(
            {tag}, _SCOPE if tag in BLOCKS else _INLINE_SCOPE
        ):
            # Closing a formatting element from inside a nested block leaves that block open.
            if tag in FORMATTING and (depth := self._find({tag}, _SCOPE)):
                self._open[self._stack.pop(depth).tag] -= 1

    def _enter_table(self, tag: str) -> None:
        """Close the cell, row or row group that precedes ``tag`` and insert any missing parents."""
        parent_tags = {"table"}
        if tag == "tr" or tag in CELLS:
            parent_tags |= ROW_GROUPS | ({"tr"} if tag in CELLS else set())
        if depth := self._find(parent_tags, _TABLE_SCOPE):
            self._pop_to(depth + 1)
            if "tbody" in parent_tags and self._stack[-1].tag == "table":
                self._push(Element("tbody"))
            if "tr" in parent_tags and self._stack[-1].tag != "tr":
                self._push(Element("tr"))

    def _push(self, element: Element) -> Element:
        self._pop_to(MAX_DEPTH)
        self._stack[-1].children.append(element)
        self._stack.append(element)
        self._open[element.tag] += 1
        return element

    def _find(self, tags: Set[str], scope: Set[str]) -> int:
        """Return the depth of the innermost element in scope that matches ``tags``, or 0."""
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth].tag in tags:
                return depth
            if self._stack[depth].tag in scope:
                break
        return 0

    def _close(self, tags: Set[str], scope: Set[str]) -> bool:
        if depth := self._find(tags, scope):
            self._pop_to(depth)
        return bool(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1
