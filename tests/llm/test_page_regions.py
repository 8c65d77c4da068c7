"""Which part of a page is the article. All pages are made up."""

import time

import pytest

from quaywise.llm.page_text import main_text

ARTICLE = [f"This paragraph number {n} tells a part of the story, and it is long enough to count as text." for n in range(3)]
REMARKS = [f"I have read this {n} times and still think that the author should have asked somebody who knows." for n in range(8)]


def blocks(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


@pytest.mark.parametrize("name", ["comments", "related", "comment-list", "post has-comments replies"])
@pytest.mark.parametrize("inside_main", [True, False])
def test_longer_comments_never_replace_the_article(name, inside_main):
    page = f"<div>{blocks(ARTICLE)}</div><div class='{name}'>{blocks(REMARKS)}</div>"
    page = f"<main>{page}</main>" if inside_main else page
    assert main_text(f"<html><body>{page}</body></html>") == "\n\n".join(ARTICLE)


def test_comments_that_are_articles_of_their_own():
    remarks = "".join(f"<article class='comment-body'><p>{t}</p></article>" for t in REMARKS)
    assert main_text(f"<article>{blocks(ARTICLE)}</article><ol>{remarks}</ol>") == "\n\n".join(ARTICLE)


@pytest.mark.parametrize("name", ["layout has-sidebar", "with-comments", "page widget", "noSidebar"])
def test_frames_named_after_what_stands_beside_the_article(name):
    page = f"<div class='{name}'><div>{blocks(ARTICLE)}</div><div class='sidebar'><p>Menu</p></div></div>"
    assert main_text(page) == "\n\n".join(ARTICLE)


@pytest.mark.parametrize("declaration", ["<![foo[bar]]>", "<![CDATA[x]]>", "<![ x>", "<![>", "<!x>", "<!-- a --!>"])
def test_malformed_declarations_are_comments(declaration):
    assert ARTICLE[1] in main_text(f"<body>{declaration}{blocks(ARTICLE)}</body>")
    main_text(f"{blocks(ARTICLE)}{declaration[:-1]}")
    main_text(declaration[:-1])


@pytest.mark.parametrize("tag", ["<div>", "<span>", "<div class=widget>", "<p><b>", "<li><i>", "</section><div>"])
def test_deep_nesting_takes_linear_time(tag):
    start = time.process_time()
    assert main_text(tag * 50_000 + ARTICLE[0]) == ARTICLE[0]
    assert time.process_time() - start < 10
