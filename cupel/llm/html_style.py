"""Resolve the CSS cascade of embedded and inline styles for properties that affect visible text.

Selectors may combine tags, classes and ids with the descendant and child combinators. Rules that
depend on browser state or use any other feature, such as ``:hover`` and ``@media``, are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from cupel.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SIMPLE = re.compile(r"[.#]?[\w-]++")
_COMPOUND = rf"(?:\*|{_SIMPLE.pattern})++"
_SELECTOR = re.compile(rf"\s*+{_COMPOUND}(?:\s*+>?\s*+{_COMPOUND})*+\s*+")
_SELECTOR_STEP = re.compile(rf"(>?)\s*+({_COMPOUND})")
_SCREEN_MEDIA = ("", "all", "screen")

# The simple selectors that match an element: its ``tag``, each ``.class`` and its ``#id``.
type Names = frozenset[str]
type Declaration = tuple[str, str, str]


@dataclass(frozen=True, slots=True)
class _Rule:
    """A CSS rule. Each step holds a compound selector and whether it follows a child combinator."""

    steps: list[tuple[Names, bool]]
    precedence: tuple[int, ...]
    declarations: list[Declaration]

    def fits(self, path: Sequence[Names]) -> bool:
        matched_depths = {-1}
        for required_names, is_child in self.steps:
            descendant_depths = range(
                min(matched_depths, default=len(path)) + 1, len(path)
            )
            candidate_depths = (
                depth
                for depth in descendant_depths
                if not is_child or depth - 1 in matched_depths
            )
            matched_depths = {
                depth for depth in candidate_depths if required_names <= path[depth]
            }
        return len(path) - 1 in matched_depths


def apply_styles(body: Element) -> None:
    """Populate ``declared`` with the cascaded style values for every descendant of ``body``."""
    elements = list(_descendants(body))
    rules_by_name = defaultdict(list)
    for rule in _parse_rules(
        "\n".join(_get_stylesheet(element) for element, _ in elements)
    ):
        rules_by_name[min(rule.steps[-1][0], default="*")].append(rule)
    path = [frozenset({"html"}), _element_selector_names(body)]
    for element, depth in elements:
        declarations = _DECLARATION.findall(element.attributes.get("style", "").lower())
        if rules_by_name:
            path[depth:] = [_element_selector_names(element)]
            candidates = (
                rule
                for name in (*path[-1], "*")
                for rule in rules_by_name.get(name, ())
            )
            matching_rules = sorted(
                (r for r in candidates if r.fits(path)), key=lambda r: r.precedence
            )
            declarations[:0] = (
                decl for rule in matching_rules for decl in rule.declarations
            )
        for name, value, _ in sorted(declarations, key=lambda decl: bool(decl[2])):
            element.declared[name] = value


def _descendants(body: Element) -> Iterator[tuple[Element, int]]:
    """Yield each descendant element and its depth in document order, skipping template subtrees."""
    stack = [(node, 2) for node in reversed(body.children)]
    while stack:
        node, depth = stack.pop()
        if isinstance(node, Element) and node.tag != "template":
            yield node, depth
            stack += ((child, depth + 1) for child in reversed(node.children))


def _get_stylesheet(element: Element) -> str:
    is_stylesheet = element.tag == "style"
    applies_to_screen = (
        is_stylesheet
        and element.attributes.get("media", "").strip().lower() in _SCREEN_MEDIA
    )
    return "".join(element.children) if applies_to_screen else ""


def _element_selector_names(element: Element) -> Names:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return frozenset((element.tag, f"#{element.attributes.get('id', '')}", *classes))


def _parse_rules(stylesheet: str) -> Iterator[_Rule]:
    for source_order, (selectors, block) in enumerate(
        _iter_top_level_blocks(stylesheet)
    ):
        if not (declarations := _DECLARATION.findall(block.lower())):
            continue
        for selector in filter(_SELECTOR.fullmatch, selectors.split(",")):
            matches = _SELECTOR_STEP.findall(" ".join(selector.split()))
            steps = [
                (_parse_compound_selector(compound), bool(combinator))
                for combinator, compound in matches
            ]
            prefixes = [
                name[0] for required_names, _ in steps for name in required_names
            ]
            precedence = (
                prefixes.count("#"),
                prefixes.count("."),
                len(prefixes),
                source_order,
            )
            yield _Rule(steps, precedence, declarations)


def _parse_compound_selector(compound: str) -> Names:
    return frozenset(
        n if n[0] in ".#" else n.lower() for n in _SIMPLE.findall(compound)
    )


def _iter_top_level_blocks(stylesheet: str) -> Iterator[tuple[str, str]]:
    depth, selectors = 0, ""
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", stylesheet)):
        if brace == "{":
            selectors = selectors if depth else text.rpartition(";")[2]
            depth = depth + 1
        elif depth:
            depth -= 1
            if not depth:
                yield selectors, text
