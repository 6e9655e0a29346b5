"""Main text of web pages: blocks of small made-up pages, and accuracy on pages that were not trained on."""

import os
import re
from html import unescape

import numpy as np

from loglens.llm.pages import examples, features, fit_labeller, leaves, main_text
from loglens.sources.tables import read_table


def test_blocks():
    page = "<nav><ul><li><a href='>'>A<li>B</ul></nav><script>x('</p>')</script><p>One<b> t&amp;wo</b>\n three<br>four<!-- <p> --><p class=\"Note x\">five"
    got = [(x.text, x.path) for x in leaves(page)]
    assert got == [("A", ("nav", "ul", "li", "a")), ("B", ("nav", "ul", "li")), ("One t&wo three", ("p",)), ("four", ("p",)), ("five", ("p", "note", "x"))]
    assert leaves("") == leaves(" <div> </div> ") == []


def test_all_words_and_blocks_count():
    long = "<p>" + "same " * 200
    plain, other = features(leaves(long + "same " * 50)), features(leaves(long + "other " * 50))
    assert (plain != other).any()
    page = leaves("<nav>" + "<p>menu" * 650 + "</nav><article><p>story</article>")
    parts = examples(page)
    assert sum(len(x) for x, _ in parts) == sum(len(y) for _, y in parts) == len(page) == 651
    assert (np.concatenate([x for x, _ in parts]) == features(page)).all() and parts[-1][1][-1] == 1


def test_held_out_pages(spark):
    table = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages").filter("html IS NOT NULL")
    train, rest = table.filter("page_id % 2 = 0"), table.filter("page_id % 2 = 1")
    model = fit_labeller(train, sample=60)
    right = total = 0
    for r in main_text(rest, model).collect():
        article = re.search(r"<article>(.*?)(?:</article>|$)", r.row.html, re.S)
        want = " ".join(unescape(re.sub(r"<(?!/?b>)[^>]*>", " ", article[1]).replace("<b>", "").replace("</b>", "")).split())
        right, total = right + (r.main_text == want), total + 1
    assert total > 50 and right / total >= 0.98
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p", "x")], "page_id long, html string, main_text string")
    assert [r.main_text for r in main_text(odd, model).collect()][:2] == ["", ""]
    assert main_text(odd.limit(0), model).count() == 0
