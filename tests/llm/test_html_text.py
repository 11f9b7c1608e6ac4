"""Tests for HTML text extraction, using synthetic pages and hand-written expected layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.html_text import extract_text, visible_text
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

LAYOUTS = {
    "inline spacing": ("a <b> b</b><i>c</i>\n\td", "a bc d"),
    "blocks and margins": (
        "<h1>T</h1><div>a</div><div>b</div><p>c<p>d",
        "T\n\na\nb\n\nc\n\nd",
    ),
    "line breaks": ("a<br>b<br><br>c<br><p>d", "a\nb\n\nc\n\nd"),
    "references": ("&lt;a&gt;&nbsp;&nbsp;&#x1F600; &copy &nope;", "<a>  😀 © &nope;"),
    "preformatted": ("x<pre>\n a\n\n  b </pre>y", "x\n\n a\n\n  b\n\ny"),
    "head": ("<head><title>T</title><style>p{}</style>text", "text"),
    "script": ('a<script>if (1<2) t="</p><!--"</SCRIPT >b', "ab"),
    "comments": ("a<!-- <p>x --><!DOCTYPE x><?pi?>b<!-- open", "ab"),
    "attributes": ('<a title="1>2" href=/x/>link</a> 1 < 2', "link 1 < 2"),
    "hidden": ("<p hidden>x<p style='color:red; DISPLAY: none'>y<p>z", "z"),
    "visibility": (
        "<i style='visibility:hidden'>x<b style='visibility:visible'>y</b></i>",
        "y",
    ),
    "style sheet": (
        "<p class='a b'>x<p class=a>y<style>/* } */ P.a.b,#n{display:none}",
        "y",
    ),
    "specificity": (
        "<style>#i{display:block} .a{display:none} b{display:inline}</style>"
        "<b class=a>x</b>w<b class=a id=i>y</b><b class=a style=display:inline>z</b>",
        "w\ny\nz",
    ),
    "important": (
        "<style>i{display:none !important}</style><i style=display:inline>x</i>y",
        "y",
    ),
    "combinators": (
        "<style>nav > i, body .a u{display:none}</style>"
        "<nav><i>x</i><b class=a><i>y<u>x</u></i></b><u>z</u></nav>",
        "yz",
    ),
    "conditional rules": (
        "<style>@import 'a{';@media print{i{display:none}} i:hover{display:none} b{display:none}"
        "</style><style media=print>i{display:none}</style><i>y</i><b>x</b>",
        "y",
    ),
    "closed widgets": (
        "<details><summary>s</summary>x</details><dialog>y</dialog>",
        "s",
    ),
    "template": ("<template><table><td>x</template>y", "y"),
    "misnested": ("<b hidden><p>x</b></p>y", "y"),
    "self-closing vector": ("<svg><title/><text>x</text></svg>", "x"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e",
        "- a\n  9. b\n  10. c\n      d\n- e",
    ),
    "reversed list": ("<ol reversed><li>a<li>b<li value=7>c</ol>", "3. a\n2. b\n7. c"),
    "definitions": (
        "<dl><dt>t<dd>d<dt>u</dl><blockquote>q<p>r",
        "t\n  d\nu\n\n> q\n>\n> r",
    ),
    "implied cells": (
        "<table><td>a<td>bb<tr><td>cccc<td>d</table>e",
        "a     bb\ncccc  d\n\ne",
    ),
    "spans": (
        "<table><tr><td rowspan=2>r<td colspan=2>wide one<td>z<tr><td>a<td>b<td>c",
        "r  wide one  z\n   a  b      c",
    ),
    "cell lines": (
        "<table><tr><td>a<br>bbb<td>漢字<td>x<tr><td><td>c<td>y",
        "a    漢字  x\nbbb\n     c     y",
    ),
    "table order": (
        "<table>stray<tfoot><td>f<tbody><td>b<caption>c</table>",
        "stray\nc\nb\nf",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<tr><td>c</table><td>d",
        "a  b  d\n   c",
    ),
    "cut off": ("<p>kept<a href='never", "kept"),
}
HTML_TAGS = "p li ul ol table tr td th caption tbody b a div pre dd h1 h2 br blockquote option".split()
MARKUP = st.sampled_from(
    [f"<{slash}{tag}>" for tag in HTML_TAGS for slash in ("", "/")] + ["§"] * 9
)


@pytest.mark.parametrize("case", LAYOUTS)
def test_layout(case):
    page, expected = LAYOUTS[case]
    assert visible_text(page) == expected


@settings(max_examples=500)
@given(st.lists(MARKUP, max_size=40).map("".join))
def test_malformed_html_does_not_drop_or_duplicate_text(page):
    assert visible_text(page).count("§") == page.count("§")


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<blockquote>"]
)
def test_very_deep_nesting(opening):
    assert visible_text(f"{opening}§" * 3000).count("§") == 3000


def test_edge_case_rows(spark):
    pages = [None, "", "<p>x", "<p>x", f"&#{'9' * 5000};", "<p>word " * 50_000]
    pages_df = with_conflicting_columns(
        make_documents(spark, pages).toDF("page_id", "html")
    )
    rows = collect_sorted_by_id(extract_text(pages_df))
    assert [row.text for row in rows] == [
        "",
        "",
        "x",
        "x",
        "�",
        "\n\n".join(["word"] * 50_000),
    ]
    assert preserves_conflicting_columns(rows)
    assert extract_text(pages_df.limit(0)).collect() == []
