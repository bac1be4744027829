"""Main text of pages: markup, differencing against the neighbour, odd rows."""

from __future__ import annotations

import random

from kantor.llm.html_text import extract_main_text, page_lines, shared_lines

SCHEMA = "page_id long, url string, html string, text string"


def _texts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "another column") for i, (u, h) in enumerate(rows)], SCHEMA)
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_markup_decides(spark):
    page = ("<!DOCTYPE html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><ul><li>Menu</ul></nav>"
            "<div class='ad'>Buy</div><article><header><h1>Head &amp; shoulders</h1></header><p><b>One \n two<br>three<p>x<i>y</i>z&nbsp;&copy;</p>"
            "<div id='comments'>Nice!</div></article><footer>End</footer>")
    assert _texts(spark, [("http://a.b/1", page)]) == {0: "Head & shoulders\none two three\nxyz ©".replace("one", "One")}


def test_class_words_never_drop_the_article():
    for page in ("<div class='content-sidebar-wrap'><main>{}</main></div>", "<main class='has-sidebar'>{}</main>", "<article class='post no-comments'>{}</article>",
                 "<article class='related'>{}</article>", "<div class='sidebar widget'><div class='menu'>Menu</div><article>{}</article></div>"):
        kept = [line for line, state in page_lines(page.format("<p>Text</p><div class='comments'>Nice!</div>")) if state == 1]
        assert kept == ["Text"]
    assert page_lines("<article>Text<div class='comments'><article>Nice!</article></div></article>") == [("Text", 1), ("Nice!", -1)]


def test_lines_shared_with_the_neighbour_go(spark):
    site = "<div>Welcome</div><div>{}</div><p>Imprint</p>"
    rows = [("http://h.x/a/1", site.format("first")), ("https://H.x/a/2?q=1", site.format("second")),
            ("http://other.x/a", site.format("alone")), (None, None), ("", ""), ("http://h.x/a/1", site.format("first"))]
    found = _texts(spark, rows)
    assert found[1] == "second"
    assert found[2] == "Welcome\nalone\nImprint"
    assert found[3] == found[4] == ""
    assert found[0] == found[5] == "first"  # a page is not compared with its own copy


def test_copies_and_near_copies_are_passed_over(spark):
    # Made-up pages: one crawled three times with an edit, one under a second URL with another, and a different one.
    lines = [f"Sentence {i} of the report" for i in range(20)]
    pages = [["Welcome", *text, "Imprint"] for text in (lines, [*lines[:19], "edited"], lines, ["changed", *lines[1:]], ["Other text"])]
    urls = ["http://h/a", "http://h/a", "http://h/a", "http://h/a?print=1", "http://h/b"]
    found = _texts(spark, [(u, "".join(f"<p>{line}</p>" for line in page)) for u, page in zip(urls, pages, strict=True)])
    assert found == {i: "\n".join(page[1:-1]) for i, page in enumerate(pages)}
    assert _texts(spark, [("http://h/a", "<p>Only</p>")] * 3) == dict.fromkeys(range(3), "Only")


def test_the_nearest_url_may_come_after(spark):
    rows = [(f"http://h/{section}/{i}", f"<p>Menu {section}</p><p>{section} text {i}</p>") for section in "ab" for i in range(1, 4)]
    assert _texts(spark, rows) == {at: f"{section} text {i}" for at, (section, i) in enumerate((s, i) for s in "ab" for i in range(1, 4))}


def test_article_lines_stay_when_shared(spark):
    page = "<p>Site</p><main><p>Quoted</p><p>{}</p></main>"
    assert _texts(spark, [("http://h/1", page.format(1)), ("http://h/2", page.format(2))]) == {0: "Quoted\n1", 1: "Quoted\n2"}


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_lines_is_a_longest_common_subsequence():
    rnd = random.Random(4)
    for _ in range(300):
        a, b = ([rnd.choice("abcd") for _ in range(rnd.randrange(12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        places = sorted(shared_lines(a, b))
        rest = iter(b)
        assert len(places) == table[-1][-1] and all(a[i] in rest for i in places)
