"""Main text of pages whose markup is made up here."""

import random

import pytest

from starmart.llm import main_text
from starmart.llm.markup import ARTICLE, BOILERPLATE, LOOSE, page_lines

SCHEMA = "page_id int, url string, html string, text string, host string"


def _longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_lines_are_a_longest_subsequence():
    rng = random.Random(1)
    for _ in range(800):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 13))] for _ in range(2))
        found = sorted(main_text.common_lines(a, b))
        rest = iter(b)
        assert len(found) == _longest(a, b) and all(a[i] in rest for i in found)


@pytest.mark.parametrize(
    ("html", "lines", "places"),
    [
        ("<p>a<b>b</b>c<br>d \n e<p>f</p> g", ["abc d e", "f", "g"], [LOOSE] * 3),
        ("<div class='top AdBox'>x</div>y<div id=main>&eacute;&nbsp;&amp;", ["x", "y", "é &"], [BOILERPLATE, LOOSE, LOOSE]),
        ("<article><header><h1>T</h1></header>x<nav>n</nav>y</article><footer>f", list("Txnyf"), [1, 1, 2, 1, 2]),
        ("<article>x<div class=comments><p>c</div><p>z", ["x", "c", "z"], [ARTICLE, BOILERPLATE, ARTICLE]),
        ("<title>t</title><script>var a='</p>'</SCRIPT>x<!-- > y --><a title='>'>z", ["xz"], [LOOSE]),
        ("a < b <", ["a < b <"], [LOOSE]),
        ("x<!-- never closed", ["x"], [LOOSE]),
        ("", [], []),
    ],
)
def test_page_lines(html, lines, places):
    assert page_lines(html) == (lines, places)


@pytest.mark.parametrize("part", ["<", "<!--", "<a ", "<a href=\"", "<div>", "</p>", "<b><p>", "&"])
def test_broken_markup_takes_linear_time(part):
    page_lines(part * 100_000)


def _page(i, extra=""):
    return f"<div>Site</div><div>Home | News</div><h2>Title {i}</h2><p>Body {i}.</p>{extra}<div>Our rules.</div>"


def _texts(spark, rows):
    rows = [(i, url, html, "clash", "kept") for i, url, html in rows]
    found = main_text.main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows) and all(r.host == "kept" for r in found)
    return {r.page_id: r.text for r in found}


def test_lines_shared_with_neighbours_go(spark):
    site = [(i, f"https://A.example/n/{i}?q={i}", _page(i, "<p>Quoted by two.</p>" if i in (4, 5) else "")) for i in range(1, 9)]
    others = [
        (20, "http://a.example/n/3.html", _page(3)),  # A copy of page 3 is no neighbour of it.
        (21, "https://b.example/", "<p>Alone on its host"),
        (22, None, None),
        (23, "no host", "<p>Site"),
        (24, "https://a.example/n/7", ""),
        (25, "https://c.example/n/6a", "<div>Site</div><article><p>Site</p><p>Own</p></article>"),
    ]
    found = _texts(spark, site + others)
    for i in range(1, 9):
        assert found[i] == f"Title {i}\nBody {i}." + ("\nQuoted by two." if i in (4, 5) else "")
    assert [found[i] for i in range(20, 26)] == ["Title 3\nBody 3.", "Alone on its host", "", "Site", "", "Site\nOwn"]


def test_empty_table(spark):
    assert _texts(spark, []) == {}
