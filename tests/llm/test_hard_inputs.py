"""Inputs that are legal but unusual take time in step with their size. All texts are made up."""

import time

import pytest

from loglens.llm.benchmarks import Items, leaks
from loglens.llm.hashing import Words, letters
from loglens.llm.licenses import detect
from loglens.llm.pages import leaves


def seconds(run, *args):
    start = time.perf_counter()
    run(*args)
    return time.perf_counter() - start


@pytest.mark.parametrize("piece", ["<a href ", "<a title='x' ", "<a \" ", "x", "<!-- ", "<script "])
def test_pages_with_unclosed_markup(piece):
    page = "<p>One</p><a " + piece * 40_000
    assert seconds(leaves, page) < 3
    assert leaves(page)[0].text == "One"


def test_text_behind_the_last_tag():
    texts = lambda html: [x.text for x in leaves(html)]
    assert texts("<p>a</p> b < c") == ["a", "b < c"]
    assert texts("<p>a</p> b <!-- c") == ["a", "b"]
    assert texts("<p>a</p><!-- <b>c</b> d") == ["a"]
    assert texts("<p>a</p><script>if (x > 1) y") == ["a"]
    assert texts("<p>a</p><script>x</script> b") == ["a", "b"]


def test_a_text_of_many_notices():
    notices = b" released under the mit license" * 20_000 + b" "
    assert seconds(detect, notices) < 10
    assert len(detect(notices[: 31 * 50] + b" ")) == 50


def test_ordinary_words_are_no_notice():
    for text in ("published by the mit press", "the tests run under python 3", "it works under ruby"):
        assert detect(f" {text} ".encode()) == []


def test_items_that_repeat_their_words():
    """Questions that repeat a phrase are compared by fingerprint too, and those that a text holds are found."""
    texts = [f"say it again {i} {i % 7} now and say it again {i} {i % 7} now and say it again {i}".encode() for i in range(1500)]
    items = Items(list(range(1500)), texts)
    words = Words([letters(b" and then ".join(texts[::3]))])
    start = time.perf_counter()
    found = {i for i, _, _ in leaks(words.ids, items, 80)}
    assert time.perf_counter() - start < 20
    assert found >= set(range(0, 1500, 3))
