import random
import time

import pytest

from fxlake.llm.html_text import extract_text, page_blocks
from tests.llm.rows import sentence

# made-up pages of one host
FRAME = "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div>Welcome to our site, read the house rules first</div>"


def page(body: str) -> str:
    return f"<html><head><title>t</title><style>p {{}}</style></head><body>{FRAME}{body}<footer>(c) us</footer></body></html>"


def test_articles_and_unique_blocks_stay(spark):
    rows = [
        (1, "http://a/1", page("<article><h1>Head &amp; tail</h1><p>One\n  <b>bold</b> word&#33;</p><script>x()</script></article>")),
        (2, "http://a/2", page("<div><p>This page has a text of its own that no other page holds.</p></div>")),
        (3, "http://a/3", page("<article><p>Text</p><aside>advert</aside><div class='comments'><p>me too</p></div><p>End</p></article>")),
        (4, None, None), (5, "http://a/5", ""), (6, "http://b/1", "no markup, 1 &lt; 2"), (7, "http://b/2", "<p>unclosed <b>tags<p>here"),
        (7, "http://b/2", "<p>unclosed <b>tags<p>here"),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, blocks string")
    got = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    assert got == [
        (1, "Head & tail\n\nOne bold word!"), (2, "This page has a text of its own that no other page holds."), (3, "Text\n\nEnd"),
        (4, ""), (5, ""), (6, "no markup, 1 < 2"), (7, "unclosed tags\n\nhere"), (7, "unclosed tags\n\nhere")]
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(("html", "text"), [
    ("<div class='layout has-sidebar'><article><p>Text</p></article></div>", "Text"),
    ("<div class='no-comments'><article><p>Text</p></article></div>", "Text"),
    ("<div class='sidebar'><main><p>Text</p></main></div><div class='sidebar'>Menu</div>", "Text"),
    ("<form id='page'><main><div class='modal'><article><p>Text</p></article></div></main></form>", "Text"),
    ("<article><h2 id='cookie'>Cookies</h2><section id='related-work'><p>Bake</p></section></article>", "Cookies|Bake"),
    ("<article><pre><code>x = 1 <span class='comment'># one</span></code></pre></article>", "x = 1 # one"),
    ("<article><p data-role='menu' title='class=ad'>Text</p><div class='big ad'>Buy</div></article>", "Text"),
    ("<article><svg class='icon' viewBox='0 0 1 1'/><p>Text</p><svg><path d=''/>drawn</svg><p>End</p></article>", "Text|End"),
    ("<article><p>Text</p></article><div class='comments'><article><p>me too</p></article></div>", "Text"),
    ("<main><article><p>Text</p><article class='comment'><p>me too</p></article></article></main><article class='comment'>me</article>", "Text"),
    ("<article class='comment'><p>Text</p></article>", "Text"),
    ("<article><p title=it's>First</p><p class=\"x\"\">Second isn't lost</p><p title='a > b'>Third</p></article>", "First|Second isn't lost|Third"),
])
def test_names_of_elements(html, text):
    assert "|".join(t for kind, t in page_blocks(f"<body>{html}</body>") if kind == "article") == text


def test_long_malformed_pages_take_no_longer():
    start = time.process_time()
    assert page_blocks("Text" + "<a " * 300_000 + "'") == [("loose", "Text")]
    assert page_blocks("<svg " * 300_000 + "\"") == []
    assert time.process_time() - start < 20


def test_only_what_many_pages_of_a_host_hold_goes(spark):
    rng = random.Random(4)
    # made-up prose of few words, so that any two pages share short runs
    prose = [" ".join(sentence(rng, 30, 12)) for _ in range(400)]
    legal = "All prices are given without tax and may change at any time"
    quote = "the quick brown fox jumps over the lazy dog and then sleeps"
    rows = [(i, f"http://big/{i}", f"<p>{text}</p>{f'<p>{quote}</p>' if i < 3 else ''}<p>{legal}</p>") for i, text in enumerate(prose)]
    copies = [(1000 + i, f"http://small/{i}", f"<nav>Page {i}</nav><p>{prose[0]}</p>") for i in range(5)]
    pages = spark.createDataFrame(rows + copies, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {i: f"{text}\n\n{quote}" if i < 3 else text for i, text in enumerate(prose)} | {
        1000 + i: prose[0] for i in range(5)}


def test_notices_inside_articles_go_and_shared_passages_stay(spark):
    rng = random.Random(5)
    # made-up articles: an advert on most pages, under a name that says nothing, and a passage on some
    advert, shared = "Order now and save ten percent on all of our books", " ".join(sentence(rng, 20))
    prose = [" ".join(sentence(rng, 30)) for _ in range(30)]
    rows = [(i, f"http://big/{i}", f"<article><h1>Head</h1><p>{text}</p>{f'<div class=x1>{advert}</div>' if i % 4 else ''}"
             f"{f'<p>{shared}</p>' if i < 12 else ''}</article>") for i, text in enumerate(prose)]
    rows += [(100 + i, f"http://small/{i}", f"<article><p>{prose[i]}</p><p>{shared}</p></article>") for i in range(5)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n\n".join(["Head", text, *[shared][: i < 12]]) for i, text in enumerate(prose)} | {
        100 + i: f"{prose[i]}\n\n{shared}" for i in range(5)}
