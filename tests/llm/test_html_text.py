"""Tests for HTML-to-text rendering. All pages, including malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_dataframe
from wardcast.llm.html_text import extract_text, render

CASES = {
    "inline spacing": ("a <b> b</b>c\n\t<i>d </i> e&nbsp;&nbsp;f", "a bc d e  f"),
    "blocks": ("<h1>T</h1><div><p>a<p>b</div><div>c</div>d", "T\n\na\n\nb\n\nc\nd"),
    "line breaks": ("d<br>e<br><br>f", "d\ne\n\nf"),
    "entities": ("&lt;p&gt; &amp &#x41;&copy; &bogus; 1 < 2", "<p> & A© &bogus; 1 < 2"),
    "raw text": (
        '<script>"</p><b>"</script><style>p{}</STYLE >a<!-- <p>b -->c<!-->d',
        "acd",
    ),
    "quoted brackets": ("""<a title="x > y" b='>' c=it's>a</a>""", "a"),
    "hidden": ('a<p hidden>x<p style="DISPLAY: none !important">y</p>b', "ab"),
    "template": ("a<template><p>z</template>b", "ab"),
    "visibility": (
        '<p style="visibility:hidden">x<b style="visibility:visible">a</b>',
        "a",
    ),
    "closed details": (
        "<details><summary>a</summary>x</details><details open>b</details>",
        "a\nb",
    ),
    "display": (
        'a<div style="display:inline">b</div><i style="display:block">c</i>',
        "ab\nc",
    ),
    "preformatted": ("<pre>\n a  b\n\n  c</pre>d", " a  b\n\n  c\n\nd"),
    "lists": (
        "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li><li>e</ul>",
        "* a\n  b\n  9. c\n  10. d\n* e",
    ),
    "numbering": ("<ol reversed><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n6. c"),
    "table": (
        "<table><caption>T<tr><th>Name<th>n<tr><td>a<br>b<td>1<tr><td><td>22</table>x",
        "T\nName  n\na     1\nb\n      22\n\nx",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<td>e</table>",
        "a  wide cell  b\n   c  d       e",
    ),
    "wide characters": (
        "<table><tr><td>日本<td>a<tr><td>abcd<td>b</table>",
        "日本  a\nabcd  b",
    ),
    "nested table": (
        "<table><td><table><td>a<tr><td>b</table><td>c</table>",
        "a  c\nb",
    ),
    "stray tags": ("</div>a</span><td>b</td></p>c</br>d", "ab\n\nc\nd"),
    "drawing": ("<svg><style/><path/><desc>x</desc></svg><b>a</b>", "a"),
    "misnested": ("<b hidden><p>x</b></p>a", "a"),
    "cut off": ('a<p>b<a href="x', "a\n\nb"),
}


@pytest.mark.parametrize("case", CASES)
def test_layout(case):
    html, text = CASES[case]
    assert render(html) == (None, text)


TAGS = "p div b a ul ol li dl dd table tbody caption tr td th h1 h2 pre br select option".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([f"<{end}{tag}>" for tag in TAGS for end in ("", "/")]))
)
def test_renders_each_word_once_for_any_tag_sequence(tags):
    _, text = render("".join(f"{tag} w{n}w " for n, tag in enumerate(tags)))
    assert [text.count(f"w{n}w") for n in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "</i><p>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render(f"{opening}x" * 5000)[1].count("x") == 5000


def test_extract_text_renders_every_row(spark):
    page = "<title> A &amp;\n B</title><p>" + "word " * 100_000 + "&#" + "9" * 5000
    rows = [(1, "u", page, "extra")] * 2 + [(None, None, None, ""), (2, "", "", "")]
    pages = make_dataframe(
        spark, "page_id long, url string, html string, text string", rows
    )
    rendered = (1, "u", "A & B", "word " * 100_000 + "�")
    expected = [rendered, rendered, (None, None, None, ""), (2, "", None, "")]
    assert_same_rows(extract_text(pages), expected)
