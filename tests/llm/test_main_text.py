"""Main text of made-up pages with layouts that are common on the web, and of broken markup."""

from __future__ import annotations

import time

import pytest

from hirescope.llm.main_text import extract_main_text, main_text

TITLE = "Rivers of the north"
LONG = "The quick study of rivers shows that water moves slowly through the wide plains every single year of the record."
SHORT = "It rained again."
BODY = f"<h1>{TITLE}</h1><p>{LONG}</p><p>{LONG}</p>"
MENU = "<div class=menu><a href=/>Home</a> <a href=/about>About us</a></div>"
TEXT = [TITLE, LONG, LONG]

PAGES = {
    "links follow an article": (f"<article>{BODY}<ul><li><a href=x>One more</a></li><li><a href=y>Two more</a></li></ul></article>", TEXT),
    "no article element": (f"<body>{MENU}<h1>{TITLE}</h1><p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p><p>{SHORT}</p><div>Copyright 2024</div>",
                           [TITLE, LONG, SHORT, LONG, SHORT]),
    "one form around the page": (f"<body><form id=page>{BODY}</form></body>", TEXT),
    "one form around menu and article": (f"<body><form id=page>{MENU}<article>{BODY}</article></form></body>", TEXT),
    "a form inside the article": (f"<article>{BODY}<form>Your address <input></form></article>", TEXT),
    "header and comments by class": (f'<article><div class="header"><h1>{TITLE}</h1></div><p>{LONG}</p><p>{LONG}</p>'
                                     f'<ol class="commentlist"><li>{LONG}</li></ol></article>', TEXT),
    "white space and references": (f"<article><p>{LONG[:50]}&amp;\n\t {LONG[50:]}</p></article>", [f"{LONG[:50]}& {LONG[50:]}"]),
    "stray quotes in a tag": (f"<article><p don't>{LONG}</p><p title='>'>{LONG}</p></article>", [LONG, LONG]),
}


@pytest.mark.parametrize("page", PAGES)
def test_layouts(page):
    markup, text = PAGES[page]
    assert main_text(markup).split("\n") == text


@pytest.mark.parametrize("piece", ["<a ", "<p '", "<p a='", '<p a="', "<!-- ", "<script ", "<", "<!", "&", "</"])
def test_broken_markup_takes_linear_time(piece):
    def seconds(size: int) -> float:
        start = time.process_time()
        main_text(piece * (size // len(piece)))
        return time.process_time() - start

    assert seconds(1_000_000) < 5  # some hundredths of a second; many minutes if a page were read again from each piece


def test_null_repeated_and_empty_rows(spark):
    page = PAGES["links follow an article"][0]
    rows = [(1, "u", page, "kept"), (1, "u", page, "kept"), (2, None, None, "kept"), (None, "v", "", "kept"), (3, "w", "<p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    text = "\n".join(TEXT)
    assert found == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).isEmpty()
