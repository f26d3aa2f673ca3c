"""Archives read back byte for byte, and main text without its surroundings; the pages are made up."""

import hashlib
import tempfile
import time

import pytest

from spinlog.llm import styletree, warc

BODY = "<p>" + "long text " * 200
PAGES = [(1, "http://a.example/1", BODY), (2, None, BODY), (3, "http://a.example/3 \r\nX: y", "\r\n\r\nshort é"),
         (4, "u", "\r\n\r\nshort é"), (5, "u", None), (6, "u", ""), (None, "u", BODY), (7, "u", "z" * 300_000)]


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "page_id long, url string, html string, digest string, archive int").repartition(2)


def test_archive_round_trip(spark):
    index = warc.write_archives(pages(spark, PAGES), tempfile.mkdtemp())
    got = warc.read_records(index, gap=0, most=1000).collect()
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    assert len(got) == len(PAGES)
    for row in got:
        payload = payloads[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if row.page_id == 1 else ("response", None))
        assert row.payload is None if row.page_id == 1 else bytes(row.payload) == payload
    some = warc.read_records(index.where("page_id in (3, 7)")).collect()
    assert {row.page_id for row in some} == {3, 7}
    assert warc.read_records(warc.write_archives(pages(spark, []), tempfile.mkdtemp())).count() == 0


def test_neighbouring_ranges_are_read_together():
    ranges = [("a", 0, 10), ("a", 10, 10), ("a", 25, 5), ("a", 100, 50), ("b", 0, 5)]
    assert warc.joined_ranges(ranges, gap=5, most=40) == [("a", 0, 30, [0, 1, 2]), ("a", 100, 50, [3]), ("b", 0, 5, [4])]


@pytest.mark.parametrize(("page", "text"), [
    ("", []), ("just text &amp; more", ["just text & more"]),
    ("<nav>menu</nav><p>One<br>two <b>th</b>ree<p>Four<div class='side sidebar-left'>no</div>", ["One two three", "Four"]),
    ("<header>Site</header><article><header><h1>Title</h1></header>Text<div id=comments><p>hi</div></article>later", ["Title", "Text"]),
    ("<script>var a='</p>';</script><!-- <p>x --><ul><li>a<li>b<ul><li>c</ul></ul><form>f</form><p hidden>h", ["a", "b", "c"]),
    ("<body><a class='skip-link' href='#main'>Skip</a><article><p>One <span class=share>x <span>y</span> z</span> two</p></article>", ["One two"]),
    ("<a class=skip>Skip<p>menu <a href=x>One</a> two<p>Three<i class=ad>x</p>Four", ["One two", "Three", "Four"]),
    ("<head><title>T</title><meta name=a><style>b</style><body><p>Text", ["Text"]),
    ("<html><head><title>T</title><link href=a><p>Text", ["Text"]), ("<head><title>T</head><p>Text", ["Text"]),
    ("<article><h2 id=related-work>Related work</h2><p>A<section id=comments-on-b><p>B</section><section class=comments>c</section></article>",
     ["Related work", "A", "B"]),
    ("<section id=discussion><h2 id=search>Search</h2><p>A</section><section id=comments>c</section>", ["Search", "A"]),
    ("<div><p>The long main text</div><article>Teaser</article>", ["The long main text", "Teaser"]),
    ("<main><p>The long main text<article>Teaser</article></main><div>more</div>", ["The long main text", "Teaser"]),
    ("<div class=cookie-notice><p>We use</div><td>1<td>2<p title='a > b'>3", ["1", "2", "3"]),
])
def test_blocks(page, text):
    assert [block for _, block in styletree.page_blocks(page)] == text


def test_repeated_styles_are_template_and_copies_are_not(spark):
    rows = [(i, f"http://site.example/{i}", f"<div class=top><p>Welcome to our site</p></div><p>story number {i}</p>") for i in range(20)]
    rows += [(100 + i, "http://copy.example/", "<p>one story, many copies</p>") for i in range(20)]
    rows += [(200, None, None), (201, "no url", "<p>alone</p>"), (None, "http://[bad", "")]
    got = {r.page_id: r for r in styletree.extract_text(pages(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == f"story number {i}" for i in range(20))
    assert all(got[i].text == "one story, many copies" for i in range(100, 120))
    assert (got[200].text, got[201].text, got[201].n_chars, got[None].text) == ("", "alone", 5, "")
    assert styletree.extract_text(pages(spark, [])).count() == 0


ARTICLE = "<article class='post share-buttons-on'><h1>Title</h1><p>One <b>two</b> three.</p></article>"


@pytest.mark.parametrize("page", [
    f"<body class='single-post sidebar-right'><nav>Menu</nav>{ARTICLE}</body>",
    f"<body class='has-sidebar no-comments'>{ARTICLE}<article class='comment' id='comment-3'>Nice</article></body>",
    f"<body><form id='page'><div class='menu'>Menu</div>{ARTICLE}</form></body>",
])
def test_classes_around_an_article_do_not_remove_it(page):
    assert [text for _, text in styletree.page_blocks(page)] == ["Title", "One two three."]


def test_headings_that_articles_share_stay(spark):
    page = "<body><p>Ad of the site</p><article><h2>Ingredients</h2><p>Salt {0}</p><h2>Method</h2><p>Boil {0}</p></article></body>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(i)) for i in range(20)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in styletree.extract_text(pages).collect()}
    assert texts == {i: f"Ingredients\nSalt {i}\nMethod\nBoil {i}" for i in range(20)}


@pytest.mark.parametrize("part, blocks", [("<a ", 0), ("<a \"", 0), ("</x ", 0), ("<div>x", 160_000)])
def test_broken_pages_take_time_in_proportion(part, blocks):
    start = time.process_time()
    assert len(styletree.page_blocks(part * 160_000)) == blocks
    assert time.process_time() - start < 30
