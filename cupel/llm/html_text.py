"""Render the visible content of HTML pages as plain text.

All visible text is kept, including menus and footers. Block elements start new lines, paragraphs
are separated by a blank line, list items get markers and hanging indents, and table cells are
aligned in columns. Visibility is determined by tags, the ``hidden`` attribute, inline styles and
embedded stylesheets.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame

from cupel.llm.html_style import apply_styles
from cupel.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
    tag_set,
)
from cupel.llm.workers import text_or_empty, text_udf

HIDDEN_TAGS = tag_set("""
    audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script
    style template title video
""")
PREFORMATTED = tag_set("listing pre textarea xmp")
MARGIN_TAGS = (
    HEADINGS | LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
)
INDENTS = {"blockquote": "> ", "dd": "  "}
GUTTER = 2
# Cap the column width so that one long paragraph in a cell does not pad every row.
MAX_COLUMN_WIDTH = 60

_LINE_BREAKING_TAGS = BLOCKS | CELLS | tag_set("caption optgroup option textarea tr")
_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")


def visible_text(page: str) -> str:
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    body = parse(page)
    apply_styles(body)
    return "\n".join(_render_all(body.children, _TextFlow(), _Style()).finish())


def extract_text(df: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, without a shuffle.

    Null or empty HTML produces an empty string. Malformed or truncated HTML produces whatever text
    it contains. Each row is rendered independently, including duplicates.
    """
    render_udf = text_udf(df.sparkSession, lambda: visible_text, "string")
    return df.withColumn("text", render_udf(text_or_empty(html_col)))


@dataclass(frozen=True, slots=True)
class _Style:
    """Inherited rendering state. ``numbering`` holds an ordered list's next number and its step."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbering: list[int] | None = None


class _TextFlow:
    """A buffer of rendered lines that collapses the margins of adjacent blocks."""

    def __init__(self):
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.new_line()
        else:
            text = _SPACES.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def new_line(self) -> None:
        line, self._pieces = "".join(self._pieces), []
        self.add_lines([line.replace("\xa0", " ").rstrip()])

    def end_block(self, margin: bool = False) -> None:
        if self._pieces:
            self.new_line()
        self._margin |= margin

    def add_lines(self, lines: Iterable[str]) -> None:
        for line in lines:
            if line and self._margin and self._lines and self._lines[-1]:
                self._lines.append("")
            if line or (self._lines and not self._margin):
                self._lines.append(line)
                self._margin = False

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _compute_style(element: Element, parent_style: _Style) -> _Style | None:
    """Return the style of an element's content, or None if its whole subtree is hidden."""
    tag = element.tag
    attributes = element.attributes
    declared = element.declared
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    if (
        tag in HIDDEN_TAGS
        or declared.get("display", "none" if is_hidden else "") == "none"
    ):
        return None
    if not declared and tag not in PREFORMATTED and tag not in LISTS:
        return parent_style
    visibility = {"visible": True, "hidden": False, "collapse": False}
    default_white_space = (
        "pre" if parent_style.preformatted or tag in PREFORMATTED else "normal"
    )
    return _Style(
        visibility.get(declared.get("visibility"), parent_style.visible),
        declared.get("white-space", default_white_space).startswith("pre"),
        parent_style.in_list or tag in LISTS,
        _init_list_numbering(element) if tag in LISTS else parent_style.numbering,
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _init_list_numbering(element: Element) -> list[int] | None:
    if element.tag != "ol":
        return None
    if "reversed" in element.attributes:
        return [
            _get_int_attribute(element, "start", len(_find_children(element, "li"))),
            -1,
        ]
    return [_get_int_attribute(element, "start", 1), 1]


def _find_children(element: Element, tag: str) -> list[Element]:
    return [
        node
        for node in element.children
        if isinstance(node, Element) and node.tag == tag
    ]


def _render_all(
    nodes: Iterable[Element | str], flow: _TextFlow, style: _Style
) -> _TextFlow:
    for node in nodes:
        if isinstance(node, str):
            flow.write(node if style.visible else " ", style.preformatted)
        elif node_style := _compute_style(node, style):
            display = node.declared.get("display", "")
            is_block = display in ("block", "flex", "grid") or (
                node.tag in _LINE_BREAKING_TAGS and not display.startswith("inline")
            )
            has_margin = node.tag in MARGIN_TAGS and not (
                node.tag in LISTS and style.in_list
            )
            if is_block:
                flow.end_block(has_margin)
            _render(node, flow, node_style)
            if is_block:
                flow.end_block(has_margin)
    return flow


def _render(element: Element, flow: _TextFlow, style: _Style) -> None:
    tag, attributes = element.tag, element.attributes
    if tag == "br":
        flow.new_line()
    elif tag == "table":
        _render_table(element, flow, style)
    elif tag == "li" or tag in INDENTS:
        initial_indent = INDENTS.get(tag) or _next_list_marker(element, style.numbering)
        subsequent_indent = INDENTS.get(tag) or " " * len(initial_indent)
        lines = _render_all(element.children, _TextFlow(), style).finish()
        flow.end_block()
        flow.add_lines(
            ((subsequent_indent if i else initial_indent) + line).rstrip()
            for i, line in enumerate(lines)
        )
    elif tag == "details" and "open" not in attributes:
        _render_all(_find_children(element, "summary")[:1], flow, style)
    elif tag == "input":
        if attributes.get("type", "text").lower() in (
            "button",
            "reset",
            "submit",
            "text",
        ):
            _render_all([f" {attributes.get('value', '')} "], flow, style)
    else:
        _render_all(element.children, flow, style)


def _next_list_marker(item: Element, numbering: list[int] | None) -> str:
    if numbering is None:
        return "- "
    number = _get_int_attribute(item, "value", numbering[0])
    numbering[0] = number + numbering[1]
    return f"{number}. "


@dataclass(slots=True)
class _Cell:
    lines: list[str]
    columns: int
    rows: int
    first_column: int = 0


def _render_table(table: Element, flow: _TextFlow, style: _Style) -> None:
    """Render a table, placing captions and any content outside the cells before the rows."""
    row_groups: dict[str, list[list[_Cell]]] = {"thead": [], "tbody": [], "tfoot": []}

    def collect_rows(
        parent: Element, parent_style: _Style, rows: list[list[_Cell]]
    ) -> None:
        for node in parent.children:
            tag = "" if isinstance(node, str) else node.tag
            if not (tag in ROW_GROUPS or tag == "tr" or (tag in CELLS and rows)):
                _render_all([node], flow, parent_style)
            elif (node_style := _compute_style(node, parent_style)) and tag in CELLS:
                lines = _render_all(node.children, _TextFlow(), node_style).finish()
                colspan = min(max(_get_int_attribute(node, "colspan", 1), 1), 1000)
                rows[-1].append(
                    _Cell(lines, colspan, _get_int_attribute(node, "rowspan", 1))
                )
            elif node_style:
                if tag == "tr":
                    rows.append([])
                collect_rows(node, node_style, row_groups.get(tag, rows))

    collect_rows(table, style, row_groups["tbody"])
    rows = [row for group in row_groups.values() for row in group]
    offsets = _place_cells(rows)
    flow.end_block()
    flow.add_lines(line for row in rows for line in _render_row(row, offsets))


def _place_cells(rows: Sequence[Sequence[_Cell]]) -> list[int]:
    """Set ``first_column`` on every cell and return the start offset of each column."""
    occupied_until: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        col_index = 0
        for cell in row:
            while occupied_until.get(col_index, 0) > row_index:
                col_index += 1
            cell.first_column, col_index = col_index, col_index + cell.columns
            occupied_until.update(
                dict.fromkeys(
                    range(cell.first_column, col_index), row_index + cell.rows
                )
            )
    widths = [0] * len(occupied_until)
    non_empty_cells = (cell for row in rows for cell in row if cell.lines)
    for cell in sorted(non_empty_cells, key=lambda cell: cell.columns):
        end = cell.first_column + cell.columns
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + GUTTER
        )
        widths[end - 1] += max(required_width - sum(widths[cell.first_column : end]), 0)
    return list(accumulate(widths, initial=0))


def _render_row(row: Sequence[_Cell], offsets: Sequence[int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    line_parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        for i, line in enumerate(cell.lines):
            padding = max(
                offsets[cell.first_column] - line_widths[i],
                GUTTER if line_widths[i] else 0,
            )
            line_parts[i] += " " * padding, line
            line_widths[i] += padding + _display_width(line)
    return ["".join(line).rstrip() for line in line_parts]


def _display_width(line: str) -> int:
    """Return the terminal width: wide East Asian characters count as 2, combining marks as 0."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(char) else 1 + (east_asian_width(char) in "WF") for char in line
    )
