"""The pages here are made up for the tests."""

import time

import pytest

from orderlake.llm.main_text import extract_main_text, main_text

PARAGRAPHS = [f"Paragraph {i} tells at some length, with commas and stops, what happened on day {i} of the trip." for i in range(4)]
P = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "\n".join(PARAGRAPHS)
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(8)) + "</ul>"
LONG_NOISE = "<p>" + "We use cookies and partners to make this site better for everyone who reads it. " * 3 + "</p>"


@pytest.mark.parametrize("page, want", [
    (f"<html><body><nav>{MENU}</nav><article><h1>Trip</h1>{P}</article><footer>&copy; us</footer></body></html>", f"Trip\n{TEXT}"),
    (f"<body><div id=top>{MENU}</div><div class=content><h1>Trip</h1>{P}</div><div>{MENU}</div></body>", f"Trip\n{TEXT}"),
    (f"<body><div class='cookie-notice'>{LONG_NOISE}</div><main><h2>A</h2>{P}<section class=comments>{LONG_NOISE * 4}</section></main>", f"A\n{TEXT}"),
    (f"<body><header><h1>Site</h1></header><article><header><h1>Trip</h1></header>{P}<aside>{LONG_NOISE}</aside></article>", f"Trip\n{TEXT}"),
    (f"<body><div class=article><h1>Trip</h1><section><h2>One</h2>{P}</section><section><h2>Two</h2>{P[:-30]}</section></div><div>{MENU}</div>",
     f"Trip\nOne\n{TEXT}\nTwo\n{TEXT[:-26]}"),
    (f"<body class='has-sidebar'><div id=sidebar>{LONG_NOISE}</div><article>{P}<form><p>Name</p><input></form></article><div class=adBox>{LONG_NOISE}</div>", TEXT),
    ("<article>One\n  <b>bold</b>&nbsp;word<br>next &lt;tag&gt; &amp;amp; &#233;</article>", "One bold word next <tag> &amp; é"),
    ("<p>open<p><b>bold <i>deep<p>third</b></i> end<div>block</div>tail", "open\nbold deep\nthird end\nblock\ntail"),
    ("<body><article><p>a < b and 1<2</p><!-- <p>no</p> --><script>'</p><p>x'</script><p>c</p></article>", "a < b and 1<2\nc"),
    ("just words", "just words"), ("", ""), (None, ""), ("<", "<"), ("<div", ""), ("<nav>menu</nav>", ""),
    ("<p title='a>b'>t</p><p title=\"never closed>u", "t\nu"), ("<article><p>Of.</p></article>", "Of."),
])
def test_layouts(page, want):
    assert main_text(page) == want


SIDE = f"<div class=sidebar>{LONG_NOISE * 2}</div>"


@pytest.mark.parametrize("page, want", [
    (f"<body><form id=aspnetForm><div>{MENU}</div><div class=content><h1>Trip</h1>{P}</div></form></body>", f"Trip\n{TEXT}"),
    (f"<body><main><form action=/>{P}<section class=comments>{LONG_NOISE * 9}</section></form></main></body>", TEXT),
    (f"<body><h1>Site</h1><div class='content-sidebar-wrap'><div class=content>{P}</div>{SIDE}</div><footer>us</footer>", TEXT),
    (f"<body><div class='page-with-sidebar'><div>{P}</div>{SIDE}</div>", TEXT),
    (f"<body><form><div class='nav-wrapper'><div>{P}</div>{SIDE}</div></form>{MENU}", TEXT),
    (f"<body><div class=footer-push><article>{P * 3}</article></div><p>{'Prices may change. ' * 14}</p>", f"{TEXT}\n{TEXT}\n{TEXT}"),
    (f"<body><article class='post comments-open'>{P}</article><footer>us</footer>", TEXT),
    (f"<body><nav>{MENU}<main>{P}</main>", TEXT),
    (f"<body><div id=comments>{P}</div><footer>us</footer>", TEXT),
    (f"<body><div>{P}</div>{SIDE}<div id=comments>{LONG_NOISE * 20}</div><div class=cookie-consent>{LONG_NOISE * 9}</div>", TEXT),
])
def test_frames_around_the_page_stay_and_their_children_are_judged(page, want):
    assert main_text(page) == want


@pytest.mark.parametrize("page, want", [
    (f"<body>{MENU}<div><article class='post category-promotion tag-banner'><h1>Trip</h1>{P}</article><div class=column>{LONG_NOISE * 6}</div></div>",
     f"Trip\n{TEXT}"),
    (f"<body>{MENU}<article><header class='entry-header'><h1>Trip</h1></header>{P}</article>", f"Trip\n{TEXT}"),
    (f"<body>{MENU}<article><div class='article-header'><h1>Trip</h1></div>{P}</article>", f"Trip\n{TEXT}"),
    (f"<body>{MENU}<div><h2 id=login>Login</h2><section id='market-share'>{P}</section><section id='related-work'>{P}</section><p id=search>Find it.</p></div>",
     f"Login\n{TEXT}\n{TEXT}\nFind it."),
    (f"<body>{MENU}<div class=row><div>{P}</div><div>{P}</div>{SIDE}</div>", f"{TEXT}\n{TEXT}"),
    (f"<body><div>{P}</div><div>{P}</div>{SIDE}<div>{MENU}</div>", f"{TEXT}\n{TEXT}"),
    (f"<body><div>{MENU}</div><h1>Trip</h1><div id=text>{P}</div><div>{MENU}</div>", f"Trip\n{TEXT}"),
])
def test_titles_and_sections_belong_to_the_article(page, want):
    assert main_text(page) == want


@pytest.mark.parametrize("page", ["<div>" * 20000 + "deep", "<p><b>" * 20000 + "x", "<" * 50000, "<!--" * 20000, "<a href='" * 20000,
                                  "<ul>" + "<li>x" * 20000, "<script>" * 5000, "<p class='" + "a " * 50000 + "'>x"])
def test_hostile_pages_end_soon(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 5


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", f"<article>{P}</article>", "old"), (2, None, None, None), (2, None, None, None)],
                                  "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "text_"]
    assert sorted(r.text_ for r in found.collect()) == ["", "", TEXT]
    assert extract_main_text(pages.limit(0)).count() == 0
