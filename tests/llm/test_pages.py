"""Page text, web archives and URL rules on pages made up for the tests."""

import hashlib
import re
import zipfile

import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from barwise.llm import archives, html, urls

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p {}</style></head><body>
<header><a href="/">Site</a></header><div id="main-menu"><a href="a">One</a> <a href="b">Two</a></div>
<div class="row"><div class="post"><h1>Title &amp; more</h1><p>First paragraph,  with
words, and a <b>bold</b> one.<br>Next line.</p><script>var a = "<p>no</p>";</script><p>Short</p>
<ul><li>one<li>two</ul><div class="ad">Buy now, cheap, fast.</div><table><tr><td>a<td>b</table></div>
<div class="sidebar">Other, stories, here, and there.</div></div>
<section id="comments"><p>I think, that, this is far too long, really, a very long comment.</p></section>
<form>Mail: <input></form><footer>(c) nobody</footer></body></html>"""


ARTICLE = "\n".join(["Title & more", "First paragraph, with words, and a bold one. Next line.", "Short", "one", "two", "a b"])


def test_article_without_its_surroundings():
    assert html.main_text(PAGE) == ARTICLE


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("<!-- open", ""), ("plain text, only", "plain text, only"), ("<p>a.<p>b.", "a.\nb."),
    ("<article><p>x &lt; y &#233;.</p></article>", "x < y é."), ("<nav>menu</nav>", "")])
def test_small_pages(page, text):
    assert html.main_text(page) == text


LONG = "A long paragraph, with many words, and so on. " * 200


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_text_around_the_longest_part_stays(outer):
    page = f"""<body><div><a href="a">One</a></div><{outer}><h1>Title</h1><p>Intro.</p><div class="entry-content"><p>{LONG}</p></div>
<section id="b"><h2>Part</h2><p>Short one.</p></section><p>Closing.</p></{outer}></body>"""
    assert html.main_text(page).split("\n") == ["Title", "Intro.", LONG.strip(), "Part", "Short one.", "Closing."]


@pytest.mark.parametrize("start,end", [
    ('<div class="content with-sidebar"><article>', "</article></div>"), ('<div class="post no-comments">', "</div>"),
    ('<div class="widget">', "</div>"), ('<div class="banner"><main>', "</main></div>"), ('<span class="widget">', "</span>")])
def test_layout_wrappers_keep_their_text(start, end):
    page = f"""<body><p class="ad">Buy now, cheap, fast.</p>{start}<p>{LONG}</p><p>Short <i class="share">Share</i> one.</p>
<div class="sidebar">Other, stories, here.</div>{end}<div id="comments"><article><p>I think, that, this is long.</p></article></div></body>"""
    assert html.main_text(page) == f"{LONG.strip()}\nShort one."


@pytest.mark.parametrize("part", [
    '<p><a href="/blog/hidden-gems">Some gems</a>, and more, of them.</p>', '<p title="a hidden gem">Text, of some length.</p>',
    '<p data-role="search">Text, of some length.</p>', '<p data-class="comments" data-hidden>Text, of some length.</p>',
    '<h2 id="market-share">Market share</h2>', '<h2 class="h" id="related-work">Related work</h2>',
    f'<section id="social-policy"><h2>Social policy</h2><p>{LONG.strip()}</p></section>'])
def test_attributes_that_only_mention_a_part_keep_their_text(part):
    page = f"<body><article><p>{LONG}</p>{part}<p>{LONG}</p></article></body>"
    want = [re.sub("<[^>]+>", "", x).strip() for x in re.sub(r"</h2><p>", "</h2>\n<p>", part).split("\n")]
    assert html.main_text(page).split("\n") == [LONG.strip(), *want, LONG.strip()]


@pytest.mark.parametrize("part", [
    '<p hidden>Text, of some length.</p>', "<p aria-hidden='true'>Text, of some length.</p>", '<div role=search>Text, of some length.</div>',
    '<div id="share-facebook">Share on that page</div>', '<div class="cookie-bar">We use cookies, as all do. Go on, or leave.</div>',
    f'<div id="comment-12"><p>{LONG}</p></div>'])
def test_parts_that_say_so_are_left_out(part):
    assert html.main_text(f"<body><article><p>{LONG}</p>{part}<p>{LONG}</p></article></body>") == f"{LONG.strip()}\n{LONG.strip()}"


def test_a_site_name_in_a_heading_brings_no_menu():
    menu = '<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>'
    article = f"<div><h2>Title</h2><p>{LONG}</p></div>"
    assert html.main_text(f"<body><div><h1>Site name</h1>{menu}</div>{article}</body>") == f"Title\n{LONG.strip()}"
    assert html.main_text(f"<body>{menu}<div><h1>Head</h1>{article}</div></body>") == f"Head\nTitle\n{LONG.strip()}"


def test_links_inside_the_article_stay():
    page = f"""<body><ul><li><a href="/">Menu</a></ul><div class="post"><h1><a href="a">Title</a></h1><p>{LONG}</p>
<h2><a href="b">Names</a></h2><ul><li><a href="c">Ada</a><li><a href="d">Bo</a></ul><p>{LONG}</p></div></body>"""
    assert html.main_text(page).split("\n") == ["Title", LONG.strip(), "Names", "Ada", "Bo", LONG.strip()]
    assert html.main_text('<article><ul><li><a href="c">Ada</a><li><a href="d">Bo</a></ul></article>') == "Ada\nBo"


def test_text_in_many_widgets_stays():
    parts = [f"Part {k}, with some words, and so on." for k in range(9)]
    page = "".join(f'<div class="widget" id="w{k}"><p>{part}</p></div>' for k, part in enumerate(parts))
    assert html.main_text(f"<body>{page}</body>") == "\n".join(parts)


@pytest.mark.parametrize("part", ["<div>", "<a \"", "<!--", "</b>", "<li>x", "&amp", "<b class=ad>x", "<div class=ad>x, y"])
def test_broken_markup_takes_linear_time(part):
    html.main_text(part * 30_000)


def test_extract_keeps_rows_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "own"), (1, PAGE, "own"), (2, None, None)], "page_id long, html string, text string")
    found, name = html.extract(pages)
    assert found.columns == ["page_id", "html", "text", name]
    assert [(r.page_id, r.text, r[name]) for r in found.orderBy("page_id").collect()] == [
        (1, "own", ARTICLE), (1, "own", ARTICLE), (2, None, "")]
    assert html.extract(pages.limit(0))[0].count() == 0


def test_archives_give_every_payload_back(spark, scratch):
    shared = "same payload é " * 100
    texts = {1: shared, 2: "small", 3: "small", 4: shared, 5: None, 6: "", 7: shared, 8: "long " * 200_000, 9: "\r\n\r\nWARC/1.1\r\n\r\n" * 99}
    pages = spark.createDataFrame([(k, f"http://a.example/{k}\r\nx" if k % 2 else None, t) for k, t in texts.items()],
                                  "page_id long, url string, html string")
    packages = archives.write_packages(pages, f"file://{scratch}/packages").collect()
    found = archives.read_packages(spark.createDataFrame(packages)).collect()
    assert sorted(r.page_id for r in found) == sorted(texts)
    for row in found:
        payload = (texts[row.page_id] or "").encode()
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()
        if row.page_id in (1, 4):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", 7, None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
    # pages without an id, in a package of their own
    many = packages + archives.write_packages(pages.selectExpr("CAST(null AS long) AS page_id", "url", "html"), f"file://{scratch}/many").collect()
    found = archives.read_packages(spark.createDataFrame(many))
    assert found.rdd.getNumPartitions() == len(many) > 1
    assert found.where("page_id IS NULL AND record_type = 'response'").count() == len(texts) == found.where("page_id IS NOT NULL").count()
    with zipfile.ZipFile(packages[0].path.removeprefix("file://")) as package:
        assert package.testzip() is None and package.namelist() == [archives.RECORDS, archives.INDEX]
    assert archives.write_packages(pages.limit(0), f"file://{scratch}/none").count() == 0


def test_archives_keep_payloads_of_repeated_ids(spark, scratch):
    shared, other = "same payload " * 100, "other payload " * 100
    pages = spark.createDataFrame([(k, "http://a.example/", t) for k, t in [(1, shared), (1, shared), (1, other), (2, shared)]],
                                  "page_id long, url string, html string")
    packages = archives.write_packages(pages, f"file://{scratch}/repeated").collect()
    found = archives.read_packages(spark.createDataFrame(packages)).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in found) == [
        (1, 0, other), (1, 2, ""), (1, 2, ""), (2, 0, shared)]


def test_directory_with_zip64_sizes(scratch):
    path = f"{scratch}/many.zip"
    with zipfile.ZipFile(path, "w") as package:
        for k in range(66_000):
            package.writestr(f"{k}", b"%d" % k)
    with pafs.LocalFileSystem().open_input_file(path) as file:
        found = archives.members(file, file.size())
        at, size = found["65999"]
        assert len(found) == 66_000 and file.read_at(size, at) == b"65999"


RULES = [urls.Rule("block", "net/"), urls.Rule("allow", "example.net/en/"), urls.Rule("block", "example.com/de/")]


def test_hosts_paths_and_longest_rule(spark):
    cases = {None: ("", "", None), "no scheme": ("", "", None), "HTTP://A.Net/x?b/c": ("a.net", "/x", "net/"),
             "http://www.EXAMPLE.net/en/a#d": ("www.example.net", "/en/a", "example.net/en/"), "http://example.net?x": ("example.net", "", None),
             "a://b://c/d": ("b:", "//c/d", None), "http://badexample.com/de/": ("badexample.com", "/de/", None),
             "http://example.com/de/": ("example.com", "/de/", "example.com/de/"), "http://É.org/É": ("É.org", "/É", None)}
    pages = spark.createDataFrame([(u,) for u in [*cases, *cases]], "url string")
    judged, name = urls.judge(pages, RULES)
    rows = judged.select("url", f"{name}.*").collect()
    assert len(rows) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == cases
    assert {r.verdict for r in rows if r.rule is None and not r.host} == {"allow"}
    assert urls.judge(pages.limit(0), RULES)[0].count() == 0


def test_models_learn_from_ruled_urls(spark):
    good = [f"http://news.example.net/en/story-{k}" for k in range(200)] + [f"http://paper.org/story-{k}" for k in range(50)]
    bad = [f"http://casino{k}.net/win-777-bonus" for k in range(200)] + [f"http://bonus{k}.biz/casino-777-win" for k in range(50)]
    pages = spark.createDataFrame([(u, u in good) for u in good + bad], "url string, good boolean")
    judged, name = urls.judge(pages, RULES)
    right = (F.col(f"{name}.verdict") == "allow") == F.col("good")
    assert judged.where(F.col(f"{name}.rule").isNull()).agg(F.avg(right.cast("int"))).first()[0] > 0.95
