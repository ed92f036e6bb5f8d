"""Extraction from made-up pages of several layouts, broken markup included."""

from __future__ import annotations

import time

import pytest

from event_tally.llm.html_text import extracted, main_text

LONG = "One long sentence, with commas, that says something about nothing in particular, at some length."
PAGES = {
    "plain": (f"<html><body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>{LONG}<br>more\n text<p><b>{LONG}</article><footer>&copy; us</footer>", f"A & B\n\n{LONG} more text\n\n{LONG}"),
    "divs": (f"<div id=top class='site-header'>Name</div><div><div class=content><h2>T</h2><p>{LONG}</p><ul><li>a<li>b</ul></div><div class='sidebar'><p>{LONG}</p></div></div><div id=comments><p>{LONG} {LONG}</p></div>", f"T\n\n{LONG}\n\na\n\nb"),
    "links": (f"<body><div><p>{LONG}</p></div><div>" + "<a href=y>Other story, with commas, and words</a> " * 30 + "</div>", LONG),
    "hidden": (f"<main><form>Your name, please</form><script>var t='</p>'</script><div class=cookie-notice>We use cookies</div><p>{LONG}</p><div hidden>x</div></main>", LONG),
    "layout names": (f"<div class='content with-sidebar'><p>{LONG}</p><p>{LONG}</p><div class=sidebar><p>Aside</p></div></div><div>Small print</div>", f"{LONG}\n\n{LONG}"),
    "named around an article": (f"<div id=nav-page><article><p>{LONG}</p></article></div><div id=comments><article><p>Yes, {LONG[:50]}</p></article><article><p>No, {LONG[:60]}</p></article></div>", LONG),
    "advert longer than the article": (f"<div class=ad>{LONG}</div><div class=ad><p>{LONG[:60]}</p></div><article><h1>T</h1><p>Short, but whole.</article>", "T\n\nShort, but whole."),
    "named inside main": (f"<main><div class=no-sidebar><p>{LONG}</p></div><div class=comments><p>{LONG[:60]}</p></div></main>", LONG),
    "short section": (f"<article><header><h1>T</h1></header><section>{f'<p>{LONG}</p>' * 10}</section><section><p>Short.</p></section><h3>U</h3><ul><li>a</ul><pre>b</pre><table><tr><td>c</table></article>", "\n\n".join(["T", *[LONG] * 10, "Short.", "U", "a", "b", "c"])),
    "short division": (f"<div><div><div>{f'<p>{LONG}</p>' * 10}</div><div><p>Short.</p></div></div><div><a href=x>More</a></div></div>", "\n\n".join([*[LONG] * 10, "Short."])),
    "short parts of a body": (f"<body><h3>U</h3><section>{f'<p>{LONG}</p>' * 10}</section><section><p>Short.</p></section><ul><li><a href=x>More</a></ul>", "\n\n".join(["U", *[LONG] * 10, "Short."])),
    "anchors": (f"<article><h2 id=search>Search</h2><p>{LONG}</p><section id=related-work><h3>Related work</h3><p>{LONG}</p></section><section id=comments><p>{LONG[:40]}</p></section></article>", f"Search\n\n{LONG}\n\nRelated work\n\n{LONG}"),
    "page-wide form": (f"<body><form action=x><div class=nav><a href=y>Home</a></div><div><p>{LONG}</p><p>{LONG}</p></div></form><form><p>Your mail</p></form>", f"{LONG}\n\n{LONG}"),
    "bare": ("just text", "just text"),
    "cut off": (f"<article><p>{LONG}</p><p>The end &am", f"{LONG}\n\nThe end &am"),
    "empty": ("", ""),
    "none": (None, ""),
    "markup only": ("<html><body><div></div>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_deep_and_long_pages():
    assert main_text("<div>" * 2000 + f"<p>{LONG}</p>") == LONG
    assert main_text("<article>" + f"<p>{LONG}</p>" * 3000 + "</article>") == "\n\n".join([LONG] * 3000)


def test_time_grows_with_the_page():
    """Made-up pages of elements that are never closed."""
    for tag in ("<div>x", "<div class=nav>x", "<span>x", "<article><p>x", "<li><a href=x>x"):
        started = time.process_time()
        main_text(tag * 8000)
        assert time.process_time() - started < 2, tag


def test_as_a_column(spark):
    pages = spark.createDataFrame([(i, h, "x") for i, (h, _) in enumerate(PAGES.values())], "page_id long, html string, text string")
    assert [r[1] for r in pages.select("page_id", extracted("html")).orderBy("page_id").collect()] == [t for _, t in PAGES.values()]
