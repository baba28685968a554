"""Articles survive whatever their wrappers are called; pages made up for the test."""

from __future__ import annotations

import time

import pytest

from playmart.llm.main_text import main_text

TEXTS = ["How rivers bend", *[f"Paragraph {i} tells at some length how the water moves, and what it leaves behind on its way." for i in range(4)]]
ARTICLE = f"<h1>{TEXTS[0]}</h1>" + "".join(f"<p>{t}</p>" for t in TEXTS[1:])
MENU = '<nav><a href="/">Start</a> <a href="/b">Books</a></nav>'
END = "<footer>Imprint and contact</footer>"


@pytest.mark.parametrize("around", [
    "<div>{}</div>", "<form action='/' method='post'><input name='state'>{}</form>", '<div class="content-sidebar-wrap">{}</div>',
    '<article class="post category-comment">{}</article>', '<article class="post comments-open">{}</article>', '<div class="sidebar">{}</div>',
    '<form><div class="content-sidebar-wrap"><article class="post tag-search">{}</article></div></form>', '<main class="has-sidebar promo">{}</main>',
])
def test_no_wrapper_hides_the_article(around):
    for page in (f"<body>{MENU}{around.format(ARTICLE)}{END}", f"<body>{around.format(MENU + ARTICLE + END)}"):
        assert main_text(page).split("\n\n") == TEXTS


@pytest.mark.parametrize("part", ['<div class="share-price">{}</div>', '<section id="search-and-rescue">{}</section>', '<div class="menu-of-the-day">{}</div>'])
def test_parts_of_an_article_stay(part):
    text = "The price of a share rose by four per cent."
    page = f"<body>{MENU}<article>{ARTICLE}{part.format(f'<p>{text}</p>')}</article>{END}"
    assert main_text(page).split("\n\n") == [*TEXTS, text]


@pytest.mark.parametrize("beside", [
    '<div class="comments"><p>{0}</p><p>{0}</p></div>', '<section id="comment-list"><article class="comment comment-12"><p>{0}</p></article></section>',
    '<div class="cookie-notice">{0}</div>', '<form>{0}<input></form>', '<div id="siteSidebar"><p>{0}</p></div>', "<aside>{0}</aside>",
    '<div class="ad">{0}</div>', '<div role="navigation">{0}</div>', '<div hidden>{0}</div>', '<div class="related-posts"><a href="/x">{0}</a></div>',
])
def test_surroundings_are_left_out(beside):
    other = beside.format("I liked reading this a lot, and will come back for the next part of it soon.")
    for page in (f"<article>{ARTICLE}</article>{other}", f"{other}<div>{ARTICLE}</div>", f"<article>{ARTICLE}{other}</article>"):
        assert main_text(f"<body>{MENU}{page}{END}").split("\n\n") == TEXTS


def test_long_comments_do_not_replace_a_short_article():
    comments = "".join(f'<div class="comment"><p>{t}</p></div>' for t in TEXTS[1:] * 5)
    assert main_text(f'<body><article><h1>News</h1><p>{TEXTS[1]}</p></article><div class="comments">{comments}</div>') == f"News\n\n{TEXTS[1]}"


def test_time_grows_with_the_page_even_when_nested():
    def seconds(n: int) -> float:
        page = "".join(f"<div>Line {i} of a page that never closes anything.</i></b>" for i in range(n))
        start = time.process_time()
        assert main_text(page).count("\n\n") == n - 1
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 10 * seconds(4_000) + 0.5
