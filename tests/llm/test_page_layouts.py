"""Pages whose wrappers carry telling class names, and very long pages; all made up for the test."""

from __future__ import annotations

import time

import pytest

from touchcredit.llm.html_extraction import main_text

PROSE = "A sentence of running text about nothing at all. " * 9


@pytest.mark.parametrize("wrapper", ['<div class="site has-sidebar">', '<div class="content layout-sidebar-right">', '<div class="page search-enabled">',
                                     '<article class="post comments-open">'])
def test_a_class_that_mentions_a_sidebar_keeps_the_page(wrapper):
    comments = '<div class="comments">' + "<p>Nice one, thank you very much for it.</p>" * 20 + "</div>"
    page = f"<body><nav>Home</nav>{wrapper}<p>{PROSE}</p><div class='left-sidebar'>Tags</div><p>{PROSE}</p></{wrapper[1:].split()[0]}>{comments}</body>"
    assert main_text(page) == f"{PROSE.strip()}\n{PROSE.strip()}"


@pytest.mark.parametrize("piece", ['<a title="x>w</a> ', "<form>", "<p title='>", "<div class='ad'>x"])
def test_time_grows_with_the_length_of_a_page(piece):
    start = time.perf_counter()
    main_text(piece * 16_000)
    assert time.perf_counter() - start < 5
