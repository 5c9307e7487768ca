"""Main text of pages with careless markup and telling class names. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from incidentscope.llm.html_text import main_text

PROSE = "The council met on Tuesday to discuss the new bridge over the river, and most members agreed with the plan after a long debate."


@pytest.mark.parametrize("names", ["site-content has-sidebar", "post category-social tag-menu", "layout-sidebar"])
def test_names_of_traits_do_not_hide_an_article(names):
    page = f'<nav>Home News</nav><div class="{names}"><p>{PROSE}</p><p>{PROSE}</p></div><div class="sidebar"><p>{PROSE}</p></div>'
    assert main_text(page) == f"{PROSE}\n{PROSE}"


@pytest.mark.parametrize("tag", ['<img alt="5" tall">', "<img alt='a > b'>", '<br title = "x>y" / >', "<img alt=it's>", "<!-- > <p> -->"])
def test_tags_end_as_in_browsers(tag):
    assert main_text(f"<article><p>{PROSE}</p>{tag}<p>{PROSE}</p></article>") == f"{PROSE}\n{PROSE}"


def test_a_page_cut_off_inside_a_comment():
    assert main_text(f"<article><p>{PROSE}</p>1 < 2 and more of it, in a text that ends here<!-- never closed") == (
        f"{PROSE}\n1 < 2 and more of it, in a text that ends here")


@pytest.mark.parametrize("start", ["<div>", "<div>x", '<a "', "<i>", "<!x", "</b>"])
def test_work_grows_with_the_page_and_not_with_its_depth(start):
    began = time.process_time()
    main_text(start * 100_000 + PROSE)
    assert time.process_time() - began < 20
