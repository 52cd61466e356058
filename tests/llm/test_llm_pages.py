"""Tests of the web-page steps on stored pages and on pages made up for the test."""

import hashlib
import io
import math
import random
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.llm import extraction, jobs, urls, warc
from carelake.sources.tables import read_table

RULES = (urls.UrlRule("allow", "org/"), urls.UrlRule("block", "example.org/es/"), urls.UrlRule("block", "com/de/"))


def test_hosts_paths_and_rules(spark):
    cases = {
        "https://A.Example.ORG/es/1?x=/y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en#/es/": ("example.org", "/en", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://example.org": ("example.org", "", None, None),
        "x://y/http://z/": ("y", "/http://z/", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "own", "own") for u in cases] * 2, "url string, Host string, ratio string")
    for r in urls.judge(pages, RULES).collect():
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert urls.judge(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in urls.judge(pages, ()).collect()} == {"allow"}


def test_language_model_follows_the_ruled_urls(spark):
    rows = [(f"http://site{i}.com/de/bonus-win-{i}",) for i in range(300)] + [(f"http://site{i}.org/news/report-{i}",) for i in range(300)]
    rows += [(f"http://other{i}.net/bonus-win-{i}",) for i in range(50)] + [(f"http://other{i}.net/news/report-{i}",) for i in range(50)]
    judged = urls.judge(spark.createDataFrame(rows, "url string"), RULES).where("rule is null").collect()
    right = sum((r.verdict == "block") == ("bonus" in r.path) for r in judged)
    assert len(judged) == 100 and right >= 95


def test_language_model_holds_with_millions_of_contexts(spark):
    letters, rows = random.Random(5), []
    for i in range(24_000):
        noise = "".join(letters.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40))
        kind, end = (("com/de", "win"), ("org/news", "doc"))[i % 2]
        rows.append((f"http://s.{kind if i >= 400 else 'net/x'}/{noise}/{end}",))
    judged = urls.judge(spark.createDataFrame(rows, "url string"), RULES).where("rule is null").collect()
    assert len(judged) == 400 and sum((r.verdict == "block") == r.path.endswith("win") for r in judged) >= 380


def test_joined_contexts_count_like_shared_ones(spark):
    rows = [(f"http://site{i}.com/de/bonus-{i * i}",) for i in range(300)] + [(f"http://site{i}.org/news/{i * 7}",) for i in range(300)]
    examples = spark.createDataFrame(rows, "address string").withColumn("rejected", F.col("address").contains(".com/"))
    asked = spark.createDataFrame(rows[::9] * 2 + [("new/bonus-5",), ("",), (None,)], "address string")
    whole, joined = urls.train(examples), urls.train(examples, shared=500)
    assert whole.rare is None and len(joined.frequent.keys) <= 500 < joined.rare.count()
    first, second = ([(r.address, round(r.ratio, 9)) for r in urls.with_ratio(asked, m).collect()] for m in (whole, joined))
    assert sorted(first, key=str) == sorted(second, key=str) and whole.threshold == pytest.approx(joined.threshold)


def test_few_new_urls_are_blocked_without_cause(spark):
    letters = random.Random(7)
    noise = lambda: "".join(letters.choices("abcdefghijklmnop", k=24))
    rows = [(f"http://s.{k}/{noise()}",) for k in ("com/de", "org/fr") for _ in range(6000)] + [(f"http://s.org/fr/{noise()}", ) for _ in range(6000)]
    examples = spark.createDataFrame(rows[:12_000], "url string").selectExpr("substring(url, 19) as address", "url like '%com/de%' as rejected")
    model = urls.train(examples, wrongly_rejected=0.05)
    asked = spark.createDataFrame(rows[12_000:], "url string").selectExpr("substring(url, 19) as address")
    blocked = urls.with_ratio(asked, model).where(F.col("ratio") > model.threshold).count() / 6000
    assert 0.02 < blocked < 0.09


def test_ratio_equals_plain_counts(spark):
    examples = [(f"site{i % 7}.com/de/{i * i}", True) for i in range(40)] + [(f"site{i % 5}.org/news/{i}", False) for i in range(60)]
    seen = {True: Counter(), False: Counter()}

    def steps(url):
        text = "\0" * 5 + url + "\0"
        return [[(text[at - k:at], text[at]) for k in range(6)] for at in range(5, len(text))]

    for url, rejected in examples:
        for context, character in (pair for step in steps(url) for pair in step):
            seen[rejected][context, ""] += 1
            seen[rejected][context, character] += 1

    def plain(url):
        total = 0
        for step in steps(url):
            for rejected, sign in ((True, 1), (False, -1)):
                p = 1 / 256
                for context, character in step:
                    p = (seen[rejected][context, character] + 4 * p) / (seen[rejected][context, ""] + 4)
                total += sign * math.log(p)
        return total / len(steps(url))

    counts = urls.count_contexts(spark.createDataFrame(examples, "address string, rejected boolean"))
    model = urls.UrlModel(urls.Counts.of(counts.toArrow()), None, 0.0)
    asked = spark.createDataFrame([("site1.com/de/49",), ("site9.org/news/1",), ("",), ("x",)], "address string")
    for r in urls.with_ratio(asked, model).collect():
        assert r.ratio == pytest.approx(plain(r.address)), r.address


def page_rows():
    big, other = "<p>" + "big ü " * 400 + "</p>", "x" * 1000
    return [(1, "http://a/1", big), (2, "http://a/2", big), (9, None, big), (3, "http://a/3\r\nX: y", "small"), (4, "http://a/4", "small"),
            (5, "http://a/5", None), (6, "http://a/6", ""), (7, "http://a/7", other), (8, "http://a/8", other), (10, "http://a", "a\r\n\r\nWARC/1.1\r\n\r\n")]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_round_trip(spark, tmp_path, compression):
    rows = page_rows()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "warc")
    warc.write_archive(warc.plan_records(pages), path, records_per_file=3, compression=compression)
    read = {int(r.record_id): r for r in warc.resolve_revisits(warc.read_archive(spark, path)).collect()}
    assert len(read) == len(rows)
    last = {}
    for i, _, html in rows:
        last[html] = max(i, last.get(html, 0))
    for i, url, html in rows:
        data = (html or "").encode()
        again = len(data) >= 1000 and last[html] != i
        r = read[i]
        assert (r.record_type, r.refers_to) == (("revisit", str(last[html])) if again else ("response", None))
        assert bytes(r.payload) == data and r.payload_bytes == len(data)
        assert r.payload_digest == hashlib.sha1(data).hexdigest()
        if url and "\r" not in url:
            assert r.target_uri == url


def test_packed_records_can_be_read_by_their_offset(spark, tmp_path):
    # Made-up pages; the one of 17 MB has a length whose highest byte isn't zero.
    rows = page_rows() + [(11, "http://a/11", "long " * 3_500_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(warc.plan_records(pages), str(tmp_path / "warc"), compression="gzip")
    found = []
    for file in (tmp_path / "warc").glob("part-*"):
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(31)
            record, data = member.decompress(data), member.unused_data
            assert member.eof
            if record:
                (fields, block), = warc.records_in(io.BytesIO(record))
                assert record.endswith(block + b"\r\n\r\n")
                found.append(int(fields["warc-record-id"][10:-1]))
    assert sorted(found) == sorted(r[0] for r in rows)


def test_archive_of_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_archive(warc.plan_records(spark.createDataFrame([], "page_id long, url string, html string")), path)
    assert warc.resolve_revisits(warc.read_archive(spark, path)).count() == 0


MADE_UP = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
<body class="page-7"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div>
<div class="layout"><div class="post-%d content"><h2>Head &amp; line</h2><p>First   par&shy;<b>agr</b>aph<br>goes on, with <a href="x">a link</a>.
<p>Second one &lt;here&gt; is long enough to count as text.<div class="ad">Buy now</div><ul><li>item one<li>item two</ul>
<form><input name=q><label>Search</label></form><table><tr><td>cell</td><td>next</td></tr></table></div>
<aside>Other stories</aside><div id="comments"><p>Reader: %s</p></div></div>
<footer>&copy; all</footer></body></html>"""
TEXT = ("Head & line\nFirst par\xadagraph goes on, with a link.\nSecond one <here> is long enough to count as text.\n"
        "item one\nitem two\ncell\nnext")


def test_main_text_of_made_up_pages(spark):
    rows = [(i, "http://H.example/1", MADE_UP % (i, "I disagree. " * (40 if i == 3 else 1)), "own") for i in range(6)]
    rows += [(10, None, None, "own"), (11, "http://h.example/", "", "own"), (12, "x", "just text &am", "own"), (13, "x", "<p>a < b</p><p>cut <a hre", "own"),
             (14, "http://deep/", "<div>" * 5000 + "deep text" + "</div>" * 5000, "own"), (15, "http://h.example/", "<b>bold</b> <!-- no <p>x</p> --> end", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, Text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.extract_text(pages).collect()}
    expected = {i: TEXT for i in range(6)} | {10: "", 11: "", 12: "just text &am", 13: "a < b\ncut", 14: "deep text", 15: "bold end"}
    assert got == {i: (t, len(t)) for i, t in expected.items()}
    assert extraction.extract_text(pages.limit(0)).count() == 0


def test_main_text_of_stored_pages(spark, smallest):
    pages = {r.page_id: r.html for r in read_table(spark, smallest, "pages").collect()}
    for r in jobs.extract_main_text(spark, smallest).collect():
        html = pages[r.page_id]
        article = html[html.index("<article>"):].split("</article>")[0]
        assert r.text.count("\n") + 1 >= article.count("<p>") and "©" not in r.text
        assert Counter(r.text.split())[""] == 0


BODY = "<p>" + "Some text of the article. " * 20 + "</p>"
PLAIN = ("Some text of the article. " * 20).strip()


@pytest.mark.parametrize("html, text", [
    ('<div id="content" class="with-sidebar">' + BODY + "</div>", PLAIN),
    ('<div class="post comments-open"><p>Short.</p></div>', "Short."),
    ('<form id="form1"><div class="ad">Buy now</div><h2 id="search-results">Found</h2>' + BODY + '<p id="alert">End</p></form>', f"Found\n{PLAIN}\nEnd"),
    ("<article>" + BODY + '<div id="comments">' + BODY * 3 + "</div><form><label>Search</label></form></article>", PLAIN),
    ('<div><div class="comment">' + BODY + '</div><div class="comment">' + BODY + "</div></div>", f"{PLAIN}\n{PLAIN}"),
    ('<p>One <span class="notice">' + PLAIN + "</span>, two</p>", f"One {PLAIN}, two"),
])
def test_names_and_forms_alone_drop_no_articles(html, text):
    assert extraction.Page(html).text(None) == text


@pytest.mark.parametrize("html", [
    "<header>Site</header><article><h1>Headline</h1><p>Lead.</p><div><div>" + BODY + "</div></div></article>",
    '<div id="header">Site</div><div class="wrap"><h1>Headline</h1><div class="share">Share</div><div><p>Lead.</p></div><div><div>' + BODY
    + '</div></div></div><div id="footer"><p>All rights reserved</p></div>',
    '<div class="page"><div><h1>Headline</h1><p>Lead.</p><div>' + BODY + '</div></div><div><a href="/">Other stories</a></div><p>Imprint</p></div>',
])
def test_headline_and_lead_above_the_body_are_kept(spark, html):
    pages = spark.createDataFrame([("http://h.example/1", html), ("http://h.example/2", html)], "url string, html string")
    assert {r.text for r in extraction.extract_text(pages).collect()} == {f"Headline\nLead.\n{PLAIN}"}


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td>Moby Dick</td><td class='author'>Melville</td></tr></table>", "Moby Dick\nMelville"),
    ("<p class='share-price'>Shares rose 3% to $41.</p>", "Shares rose 3% to $41."),
    ("<ul class='search-tips'><li>Use quotes</li></ul>", "Use quotes"),
    ("<ul class='share-links'><li><a href='/x'>Share this</a></li></ul><p class=ad>Buy now</p>", ""),
    ("<p title=it's>Hello there</p><p>We don't know</p>", "Hello there\nWe don't know"),
    ("<p title='a > b' data-x = \"c > d\">In quotes</p>", "In quotes"),
    ("<p>So <math><mi>E</mi><mo>=</mo><msup><mi>mc</mi><mn>2</mn></msup><annotation>mc^2</annotation></math> holds</p>", "So E=mc2 holds"),
    ("<p>Press <button>OK</button> now</p><button>Share</button><div><button type='x'>Like</button></div>", "Press OK now"),
])
def test_short_parts_of_an_article_are_kept(html, text):
    assert extraction.Page(f"<body><article>{BODY}{html}</article></body>").text(None) == f"{PLAIN}\n{text}".strip()


def test_open_elements_take_linear_time():
    start = time.process_time()
    assert extraction.Page("<div>" * 100_000 + BODY + "<li>x" * 20_000).text(None).startswith(PLAIN)
    assert time.process_time() - start < 20


def test_many_hosts_give_the_same_text(spark, smallest):
    pages = read_table(spark, smallest, "pages")
    few, many = (sorted((r.page_id, r.text) for r in extraction.extract_text(pages, broadcast_hosts=n).collect()) for n in (10**6, 0))
    assert few == many
