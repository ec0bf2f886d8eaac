"""Operators over web pages: main text, url rules and archives, on small rows that the tests make up."""

import hashlib
import time
import zipfile

from pyarrow import fs
from pyspark.sql import functions as F

from sigflow.llm import html_text, urls, warc

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("", "/ads/", "block"),
         ("net", "/fr/", "block"), ("net", "/fr/ok", "allow")]


def test_rules_match_a_plain_search(spark):
    hosts = ["com", "example.com", "www.example.com", "a.b.example.com", "badexample.com", "example.net", "net", "EXAMPLE.com", "localhost", "x-example.com"]
    addresses = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/fr/", "/en", "/fr/ok#x", "/fr/no", "/ads/1")] + [None, "no address", "x://"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages.unionAll(pages.limit(1)), spark.createDataFrame(RULES, urls.RULE_SCHEMA)).collect()}
    assert len(got) == len(addresses)
    for i, address in enumerate(addresses):
        rest = (address or "").partition("://")[2].partition("?")[0].partition("#")[0]
        host, path = rest.partition("/")[0].lower(), rest[len(rest.partition("/")[0]):]
        fitting = [(len(h + p), h + p, a) for h, p, a in RULES if (not h or f".{host}".endswith(f".{h}")) and path.startswith(p)]
        expected = max(fitting, default=(0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *expected[1:]), address


def test_urls_without_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(pages, spark.createDataFrame([], urls.RULE_SCHEMA), default="block").collect()] == ["block"]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><div class="menu-3"><a href=x>Home</a></div><p class="notice">We use cookies<p>
<div id="post-12" class="post post-12"><h1>Title</h1><p><b>Bold<br><p>One&nbsp;two   <a href="#">link</a>ed &amp; &lt;b&gt;</p>
<ul class=share><li>Tweet<li>Share</ul><!-- x <p>no</p> --><form><input name="a">Search</form><p>Last 1 < 2</p></div>
<section class="comments"><p>A reader's comment, which is longer than the whole of the article above it.</p></section><footer>&copy; F</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "http://a.com/1", PAGE), (2, "http://a.com/2", PAGE.replace("12", "345")), (3, None, None), (4, "http://b.com", ""),
            (5, "http://c.com", "only text"), (6, "http://a.com/3", "<body><p>Other layout</body>")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Title Bold One two linked & <b> Last 1 < 2"
    assert got == {1: article, 2: article, 3: "", 4: "", 5: "only text", 6: "Other layout"}


def test_main_text_spread_over_containers(spark):
    long, links = "Long text of the body. " * 20, "<div><ul><li><a href=a>Other page</a><li><a href=b>One more</a> (3)</ul></div>"
    pages = {f"<body><div class=page><article><h1>Title</h1><p>The <a href=x>lead</a> text</p><div class=body><p>{long}</p></div></article>{links}</div></body>":
             f"Title The lead text {long}",
             f"<body>{links}<div class=first>{long}</div><div class=second><p>Second part</p></div><footer>F</footer></body>": f"{long}Second part",
             f"<body><h1>Title</h1><div class=a>{links}<div class=b><div class=c>{long}<a href=x>more</a></div></div></div></body>": f"Title {long}more"}
    rows = [(i, f"http://{i}.com/", page) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: text.strip() for i, text in enumerate(pages.values())}


def test_names_of_side_parts():
    body, side = "Long text of the article. " * 9, "<div class='{}'>Other words</div>"
    for opening in ("<main class='content has-sidebar'>", "<div id=search-engines>", "<form id=page-form>", "<div class=widget>", "<div class='layout sidebar-right'>"):
        page = f"<body>{opening}<h2 id=related-work>Related work</h2><h2 id=search>Search</h2><p>{body}</p>"
        for name in ("sidebar", "comment-list", "related-posts", "site-footer", "menu-3", "ad-container", "x widget"):
            assert html_text.text_within(page + side.format(name) + opening.replace("<", "</").split()[0] + ">", None) == f"Related work Search {body}".strip(), (opening, name)
    assert html_text.text_within(f"<body><p>Short</p><div class=comments-area>{body}</div>", None) == "Short"


def test_hosts_vote_on_parts_without_a_telling_name(spark):
    """Four articles, each on three pages with one word changed: a lead repeats with its own article only, the box of the site with all."""
    words = lambda i: " ".join(f"w{i}x{k}" for k in range(60)) + f" subject{i}" * 2
    lead = lambda i: f"Lead of article {i}."
    page = "<body><div class=box>About this site and its owner.</div><main><div class=lead>{}</div><div class=text><p>{}</p></div></main></body>"
    rows = [(i, f"http://a.com/{i}", page.format(lead(i % 4), words(i % 4) + f" n{i}")) for i in range(12)]
    rows += [(20, "http://b.com/", page.format(lead(0), words(0))), (21, "http://a.com/about", "<body><div class=box>About this site and its owner.</div></body>")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{lead(i % 4)} {words(i % 4)} n{i}" for i in range(12)} | {
        20: f"About this site and its owner. {lead(0)} {words(0)}", 21: "About this site and its owner."}


def test_tags_inside_a_word_give_no_space():
    page = "<body><p>un<ins>do</ins>ne <dfn>Term</dfn>, a<img src=x>b <label>c</label>.<p>Next<div id=disqus_thread>Reader</div><p class=copyright>Owner</p>"
    assert html_text.text_within(page, None) == "undone Term, ab c. Next"


def test_time_grows_with_the_length_of_nested_pages():
    def seconds(depth):
        start = time.process_time()
        assert html_text.text_within("<div class=widget>" * depth + "text", None) == "text"
        return time.process_time() - start

    seconds(1000)
    assert seconds(100_000) < 40 * max(seconds(10_000), 0.02)


def test_archives_round_trip(spark, tmp_path):
    long_page, other = "<p>é" + "x" * 1000, "y" * 1000
    rows = [(1, "http://a/ b\n", long_page), (2, None, long_page), (3, "u", long_page), (3, "u", long_page), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (None, "u", other), (7, "u", other), (8, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(warc.with_revisits(pages), f"file://{tmp_path}/archives")
    got = sorted(warc.read_archives(archives).withColumn("sha", F.sha1("payload")).collect(), key=lambda r: r.page_id or 0)
    full = lambda page: (page or "").encode()
    assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
        (None, "revisit", 7), (1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (3, "response", None), (4, "response", None),
        (5, "response", None), (6, "response", None), (7, "response", None), (8, "response", None)]
    for r in got:
        page = full(next(h for i, _, h in rows if i == r.page_id))
        assert (r.payload_bytes, r.payload_digest) == (len(page), hashlib.sha1(page).hexdigest())
        assert r.record_type == "revisit" or bytes(r.payload) == page


def test_central_directory_with_64_bit_fields(tmp_path):
    path = str(tmp_path / "many.zip")
    with zipfile.ZipFile(path, "w") as package:
        for i in range(66_000):  # more members than the plain directory can count
            package.writestr(f"{i}", b"x" * (i % 3))
        package.writestr("packed", b"z" * 100, compress_type=zipfile.ZIP_DEFLATED)
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = warc.stored_members(file)
        assert len(members) == 66_000
        start, length = members["65999"]
        file.seek(start - 5)
        assert file.read(5 + length) == b"65999xx"


def test_spark_names_of_stores_are_known(monkeypatch):
    monkeypatch.setattr(warc, "fs", type("Files", (), {"FileSystem": type("Named", (), {"from_uri": staticmethod(lambda uri: uri)})}))
    assert [warc.located(uri) for uri in ("s3a://bucket/x", "s3://bucket/x", "/tmp/s3a:/x")] == ["s3://bucket/x", "s3://bucket/x", "/tmp/s3a:/x"]
