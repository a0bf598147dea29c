"""Main text of hand-made pages."""

from __future__ import annotations

import pytest

from ledgerwatch.llm.html_text import extract_text, main_text

STORY = "<p>Tea came late to the north, and people drank it with salt &amp; butter.</p><p>Later ships\n brought   sugar,<br>which changed the habit.</p>"
LINES = "Tea came late to the north, and people drank it with salt & butter.\nLater ships brought sugar, which changed the habit."
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sport</a></li></ul>"
LONG = "Something that somebody else has written at some length about all this. " * 30

PAGES = {
    "article": (f"<html><body><nav>{MENU}</nav><div class=ad>Buy this</div><article><h1>Tea</h1>{STORY}</article><footer>(c) us</footer>", f"Tea\n{LINES}"),
    "no article element": (f"<body><div id=top>{MENU}</div><div class='page with-sidebar'><div><h1>Tea</h1>{STORY}</div>"
                           f"<div class=sidebar><p>{LONG}</p></div></div><p class=copyright>(c) us</p>", f"Tea\n{LINES}"),
    "longer comments": (f"<main><h1>Tea</h1>{STORY}<section id=comments><article><p>{LONG}</article></section></main>", f"Tea\n{LINES}"),
    "page in a form": (f"<form id=aspnet><h1>Tea</h1>{STORY}<input value=x><button>Send</button></form>", f"Tea\n{LINES}"),
    "menu without a name": (f"<article>{MENU}{STORY}</article>", LINES),
    "header with the title": (f"<header><h1>Our paper</h1></header><article><header><h2>Tea</h2></header>{STORY}</article>", f"Tea\n{LINES}"),
    "scripts": (f"<article><script>if (a < b) x = '</p>';</script><style>p {{}}</style><!-- <p>no</p> -->{STORY}<noscript>Turn it on</noscript></article>", LINES),
    "unclosed tags": ("<article><h2>Tea<p>One <b>bold<p>Two</i> words<li>three</article>", "Tea\nOne bold\nTwo words\nthree"),
    "attributes with brackets": ("<article><p title='a > b' data-x=\"<p>\">Text</p></article>", "Text"),
    "references": ("<p>&lt;b&gt; &#233;&nbsp;&euro; &unknown; a&b</p>", "<b> é € &unknown; a&b"),
    "plain text": (" just\ttext ", "just text"),
    "empty": ("", ""),
    "null": (None, ""),
    "no text": ("<html><body><img src=x></body></html>", ""),
    "open comment": ("<p>Text</p><!-- never closed <p>hidden</p>", "Text"),
    "lone bracket": ("<p>1 < 2 and 3 <4</p>", "1 < 2 and 3 <4"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    source, expected = PAGES[name]
    assert main_text(source) == expected


def test_long_and_deep_pages():
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert len(main_text(f"<article>{STORY * 5_000}</article>").split("\n")) == 10_000
    assert main_text("<a " * 100_000) == ("<a " * 100_000).strip()


def test_pages_keep_their_rows_and_columns(spark):
    rows = [(1, PAGES["article"][0], "old"), (1, PAGES["article"][0], "old"), (None, None, None)]
    got = extract_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, f"Tea\n{LINES}"), (1, f"Tea\n{LINES}")]
    assert extract_text(spark.createDataFrame([], "html string")).columns == ["text"]
