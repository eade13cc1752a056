from __future__ import annotations

import pytest

from namesieve.llm.page_text import main_text, page_text

LONG = "Plain words of an article that goes on for quite a while, as articles do, and then some more."

#: Pages made up for the test, with the text that their article has.
PAGES = [
    (None, ""),
    ("", ""),
    ("no markup at all", "no markup at all"),
    ("<nav><a href='/'>Home</a></nav><footer>&copy; us</footer>", ""),
    ("<p>One &amp; two&nbsp;three<br>four\n\t five</p><p></p><p>Six.</p>", "One & two three four five\nSix."),
    (
        "<head><title>T</title><style>p{}</style></head><script>var t='</p>';</script><header><h1>Site</h1></header>"
        "<article><header><h1>Head</h1></header><p><b>Bold<br><p>Of.<div class='ad'>Buy <p>now</p></div>"
        "<p>a <i>b</i>c</p><form>Name <input></form><section class='comments'><p>First!</p></section></article>"
        "<aside>More</aside>",
        "Head\nBold\nOf.\na bc",
    ),
    (
        f"<div class='site-header'>Site</div><div class='page has-sidebar'><article><p>{LONG}</p></article></div>"
        f"<div id='comments'><article class='comment'><p>{LONG}</p></article></div>",
        LONG,
    ),
    (
        f"<div>Home</div><div></div><ul><li><a href=x>{LONG}</a></li><li><a href=y>{LONG}</a></li><li><a href=z>Z</a></li>"
        f"</ul><div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div>",
        f"{LONG}\nYes.\n{LONG}",
    ),
    (f"<div class=cookie-notice>We use cookies<p>{LONG}</p><p>End", f"{LONG}\nEnd"),
    (f"<!-- <p>not this</p> --><p title='a > b'>{LONG}</p><!-- open", LONG),
    ("<article><p>x &lt;p&gt; &#233; &bogus; 1 < 2 <3</p></article>", "x <p> é &bogus; 1 < 2 <3"),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_main_text(page, text):
    assert main_text(page) == text


def test_hostile_pages_take_linear_time():
    for page in ("<div class='ad'>" * 50_000, "<a b=\"" * 50_000, "<" * 200_000, "<p>x" * 50_000, "&" * 200_000):
        main_text(page)


def test_column_over_a_table(spark):
    rows = spark.createDataFrame([(i, page) for i, (page, _) in enumerate(PAGES)], "page_id int, html string")
    found = rows.select("page_id", page_text("html").alias("text")).collect()
    assert {r.page_id: r.text for r in found} == {i: text for i, (_, text) in enumerate(PAGES)}
    assert rows.limit(0).select(page_text("html")).count() == 0


def test_linked_blocks_of_a_marked_article_stay():
    links = "".join(f"<li><a href=r{i}>Reference {i}</a></li>" for i in range(5))
    page = f"<article><h1><a href=x>Title</a></h1><p>Text</p><ul>{links}</ul></article>"
    assert main_text(page).split("\n") == ["Title", "Text", *[f"Reference {i}" for i in range(5)]]


def test_long_quoted_attributes_are_markup():
    value = "<b>shown on hover</b> " * 50
    assert main_text(f"<article><p data-note=\"{value}\">Text</p><p title='{value}'>More</p></article>") == "Text\nMore"


def test_article_parts_with_telling_words_in_longer_names_stay():
    page = (
        '<article><header class="entry-header"><h1>Title</h1></header><h2 id="search-algorithms">Search</h2>'
        '<section id="discussion"><p>Of results</p></section><p class="share-price">Up</p>'
        '<div class="share-buttons">Share</div><div class="related-posts"><p>More</p></div><div id="comments">First!</div></article>'
    )
    assert main_text(page).split("\n") == ["Title", "Search", "Of results", "Up"]


def test_text_between_two_articles_goes():
    assert main_text("<article><p>One</p></article><p>Between</p><article><p>Two</p></article>") == "One\nTwo"


def test_a_linked_title_stays_without_a_marked_article():
    assert main_text(f"<div><h1><a href=x>Title</a></h1><p>{LONG}</p><p>{LONG}</p></div>") == f"Title\n{LONG}\n{LONG}"
