"""Main text of made-up pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardline.llm.page_text import extract_pages, main_text

LONG = "The river rose over night and the old bridge had to be closed for a week, as the council said on Monday. "

PAGE = f"""<!DOCTYPE html><html><head><title>Paper</title><style>p {{ color: red }}</style></head><body>
<div class="site-header"><a href="/">Home</a> <a href="/news">News</a></div><nav><ul><li><a href="/a">A</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><h1>Bridge &amp; river</h1><p>{LONG}</p><p>Second   part,<b>bold</b> and
 <a href="/x">linked</a>.<script>var a = "<p>no</p>";</script></p><ul><li>one<li>two &lt;b&gt;</ul>
<div class="comments"><p>{LONG} says a reader</p></div></article>
<aside><p>Advert {LONG}</p></aside><form><label>Mail</label><input></form><footer>Imprint</footer></body></html>"""


def test_article_without_surroundings():
    assert main_text(PAGE) == "\n".join(
        ["Bridge & river", LONG.strip(), "Second part,bold and linked.", "one", "two <b>"])


def test_article_without_article_element():
    page = PAGE.replace("<article>", '<div class="content">').replace("</article>", "</div>")
    assert main_text(page) == main_text(PAGE)


def test_labels_that_only_resemble_boilerplate():
    parts = [f'<section id="discussion"><p>1 {LONG}</p></section>', '<h2 id="related-work">Related work</h2>',
             f'<div class="prose overflow-hidden"><p>2 {LONG}</p></div>', f'<section class="discussion">3 {LONG}</section>',
             f'<div class="content no-header"><p>4 {LONG}</p></div>', f'<div data-header="x"><p>5 {LONG}</p></div>']
    links = '<div class="my-related-posts"><a href="/a">Another page</a> <a href="/b">One more page</a></div>'
    wanted = [f"1 {LONG}".strip(), "Related work", *(f"{i} {LONG}".strip() for i in range(2, 6))]
    for start, end in (("<article>", "</article>"), ('<div class="entry-content no-sidebar">', "</div>")):
        page = f"<html><body><nav><a href='/'>Home</a></nav>{start}{''.join(parts)}{links}{end}</body></html>"
        assert main_text(page).split("\n") == wanted


def test_reader_comments_written_as_articles():
    said = f"<p>{LONG} says a reader. {LONG}</p>"
    comments = [f'<ol class="comment-list"><li><article id="div-comment-7" class="comment-body">{said}</article></li></ol>',
                f'<div class="comments"><article>{said}</article><article>{said}</article></div>',
                f'<section id="comments"><article>{said}</article></section>', f'<article itemprop="comment">{said}</article>']
    for part in comments:
        for page in (f"<article><h1>Title</h1><p>{LONG}</p>{part}</article>", f"<article><h1>Title</h1><p>{LONG}</p></article>{part}",
                     f"<div class='comments-open'><article><h1>Title</h1><p>{LONG}</p></article></div>{part}"):
            assert main_text(f"<html><body>{page}</body></html>") == f"Title\n{LONG.strip()}"
    unlabelled = f"<article><h1>Title</h1><p>{LONG}</p><section><article>{said}</article><article>{said}</article></section></article>"
    assert main_text(unlabelled) == f"Title\n{LONG.strip()}"
    wrapped = f"<article><h1>Title</h1><article><p>{LONG * 5}</p></article></article>"
    assert LONG.strip() in main_text(wrapped)


def test_attributes():
    for attribute in ("title=Bob's", "title='a > b'", 'title="the hidden gem"', 'title = "it\'s" data-x=\'"\'', 'a="b" c=d"e'):
        assert main_text(f"<p {attribute}>One</p><p>two's</p>") == "One\ntwo's", attribute
    assert main_text("<p x='>One</p><p>two</p>") == "One\ntwo"
    assert main_text("<p>One</p><p hidden>two</p><p HIDDEN=''>three</p>") == "One"


@pytest.mark.parametrize("part", ["<a ", "<b></i>", "<b><div></div>", "<a href='", '<a href="x>', "<!-- ", "<p><b>", "<li><b>", "</p", "<b><article></article>",
                                  "<script></script", "<ul><li>", "x = <", "<article>", "<div class='comment'>", "&lt;<i>"])
def test_broken_markup_is_read_once(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 15


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + LONG + "</div>" * 20_000
    rows = [(1, "u", None, 0), (2, None, "", 0), (3, "u", "just text", 0), (3, "u", "just text", 0), (None, "u", "<p>x", 0),
            (4, "u", "<a href='x", 0), (5, "u", deep, 0), (6, "u", "<html><body></body></html>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {(r.page_id, r.url): r for r in extract_pages(pages).collect()}
    assert extract_pages(pages).count() == len(rows)
    assert found[1, "u"].text == found[2, None].text == found[6, "u"].text == ""
    assert found[3, "u"].text == "just text" and found[3, "u"].n_chars == 9
    assert found[None, "u"].text == "x" and found[5, "u"].text == LONG.strip()
    assert extract_pages(pages.limit(0)).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<div>", "</div>", "<li>", "<a href=x>", "</a>", "<!--", "-->", "<", ">", "text",
                                 " ", "&amp;", "&#0;", "<script>", "</script>", "<article>", "</body>", '"', "<td", "="]), max_size=25))
def test_broken_markup_never_fails(parts):
    assert main_text("".join(parts)) is not None
