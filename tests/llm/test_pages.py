"""Page operators on small made-up pages."""

import base64
import glob
import hashlib
import time

import pytest
import zstandard

from coverwise.llm import html_text, url_rules, warc

RUNNING = "This is the long text of the page, and it has all the words that one would expect in a text of this kind."


def test_furniture_is_dropped_and_the_article_is_whole():
    page = f"""<html><head><title>T</title><script>if (a < b) x("</p>")</script></head><body class="has-sidebar">
    <header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
    <div class="cookie-notice">{RUNNING}</div><form><p>{RUNNING}</p></form>
    <article><h1>Short &amp; sweet</h1><p>{RUNNING}<p><b>Two</b>\n  words<br>more &#233;<ul><li>One<li>Two</ul>
    <div class="ad">{RUNNING}</div><p>x | y | z</p><section id="comments"><p>{RUNNING}</p></section></article>
    <aside>{RUNNING}</aside><footer>{RUNNING}</footer>"""
    assert html_text.main_text(page).split("\n") == [
        "Short & sweet", RUNNING, "Two words more é", "One", "Two", "x | y | z"]


def test_pages_without_an_article_go_by_their_blocks():
    page = f"<div>Menu</div><div><a href=/x>{RUNNING}</a></div><h1>Head</h1><p>{RUNNING}</p><p>Short.</p><p>{RUNNING}</p>"
    assert html_text.main_text(page).split("\n") == ["Head", RUNNING, "Short.", RUNNING]
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_single_links_belong_to_the_article_and_lists_of_links_do_not():
    menu = "".join(f"<li><a href=/{i}>Page {i}</a>" for i in range(5))
    page = f"""<article><h1><a href=/1>Linked headline</a></h1><ul>{menu}</ul><p>{RUNNING}</p><ul><li>One<li><a href=/2>Two</a></ul>
    <p>{RUNNING}</p><p><a href=/s>The source of it all</a></p></article><p><a href=/next>Next page</a></p>"""
    assert html_text.main_text(page).split("\n") == ["Linked headline", RUNNING, "One", "Two", RUNNING, "The source of it all"]


def test_names_made_from_headings_do_not_hide_an_article():
    page = f"""<div class="content-wrapper page search-page"><article><h2 id="how-search-works">How search works</h2><p>{RUNNING}</p>
    <section id="advertising-revenue"><h2>Revenue</h2><p class="lead promoter">{RUNNING}</p></section>
    <div class="page-footer"><p>{RUNNING}</p></div><div class="cookieContent">{RUNNING}</div>
    <div class="comment-content">{RUNNING}</div><div role="search">{RUNNING}</div></article></div>"""
    assert html_text.main_text(page).split("\n") == ["How search works", RUNNING, "Revenue", RUNNING]


@pytest.mark.parametrize("count", [3, 4, 40])
def test_lists_of_references_stay_at_any_length(count):
    short = "".join(f"<li><a href=/{i}>Source {i}</a>" for i in range(count))
    long = "".join(f"<li><a href=/{i}>A book on the history of matters, volume {i}</a>" for i in range(count))
    page = f"<article><p>{RUNNING}</p><ul>{long}</ul><h2>References</h2><ul>{short}</ul></article>"
    assert len(html_text.main_text(page).split("\n")) == 2 + 2 * count


@pytest.mark.parametrize("junk", ["<x ", "<div>", "</p>", "<div></p>", "<!", "<x '", '<x ">" ', "<head>", "<a<", "<li><p>", "&amp;<", "<b class=ad>",
                                  "<x class=", "<!--", "<title>", '<p id="', "< "])
def test_broken_pages_are_read_in_linear_time(junk):
    begun = time.process_time()
    text = html_text.main_text(f"<article><p>{RUNNING}</p>" + junk * (2_000_000 // len(junk)))
    assert text.startswith(RUNNING) and time.process_time() - begun < 30


def test_markup_inside_quotes_and_comments_is_no_text():
    page = f"""<p title="a > b" id='<p>'>{RUNNING}</p><!-- <p>{RUNNING}</p> --><!--><p>1 < 2 <3 {RUNNING}</p><?x y?><!doctype z>"""
    assert html_text.main_text(page).split("\n") == [RUNNING, f"1 < 2 <3 {RUNNING}"]


def test_long_blocks_with_few_stop_words_follow_the_text_around_them():
    names = "Members: " + ", ".join(["Anna Berg", "Carl Dahl", "Emil Frost", "Greta Holm", "Ivar Jensen", "Karin Lund", "Mats Nilsson"]) + "."
    page = f"<nav>Menu</nav><p>{names}</p><p>{names}</p><p>{RUNNING}</p><div class=ad>Buy</div><p>{names}</p><div class=ad>Buy</div><p>{RUNNING}</p>"
    assert html_text.main_text(page).split("\n") == [names, names, RUNNING, names, RUNNING]


def test_pages_in_any_language_have_a_text():
    texts = ["La casa era in fondo alla strada, e nessuno dei vicini sapeva da quanto tempo le finestre fossero rimaste chiuse.",
             "Maja seisis tänava lõpus ja keegi naabritest ei teadnud, kui kaua olid selle aknad juba suletud olnud.",
             "那座房子在街道的尽头，邻居们谁也不知道它的窗户已经关了多久。"]
    for text in texts:
        page = f"<nav><a href=/>Menu</a></nav><p>{text}</p><p>{text}</p><footer>{RUNNING}</footer>"
        assert html_text.main_text(page).split("\n") == [text, text]


def test_extract_text_keeps_every_row(spark):
    rows = [(1, "u", "<p>" + RUNNING + "</p>", "x"), (2, None, None, "x"), (2, None, None, "x"), (None, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = html_text.extract_text(pages).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found) == [(0, "", 0), (1, RUNNING, len(RUNNING)), (2, "", 0), (2, "", 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_longest_rule_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("b.example.org", "", "block"),
             ("com", "/de/", "block"), (None, "/", "block"), ("", "/", "block")]
    urls = ["http://Example.ORG/es/1?q", "http://a.example.org/es/ok/2", "http://x.b.example.org", "http://notexample.org/es/1", "http://org",
            "https://a.com/de/#x", "https://a.com.de/de/", None, "no url", "http://example.org-x/es/", "http://a/x://example.org/es/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, table).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        host, path = "", ""
        url = urls[r.page_id]
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
            host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits) if fits else (0, None, "allow")
        assert (r.host, r.path, r["rule"], r.verdict) == (host, path, *best[1:])
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_archives_round_trip(spark, scratch_dir):
    rows = [(i, f"http://a/{i} x", f"<p>{i % 150}</p>" * 40, "x") for i in range(300)] + [(900, None, None, "x"), (901, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archives(pages, f"{scratch_dir}/a")
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{scratch_dir}/a").collect()}
    assert len(found) == len(rows)
    for i, _, page, _ in rows:
        body = (page or "").encode()
        r = found[i]
        assert r.error is None and r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        newest = i + 150 if i < 150 else 901 if i == 900 else i
        assert (r.record_type, r.refers_to) == (("response", None) if newest == i else ("revisit", str(newest)))
        assert r.payload is None if newest != i else bytes(r.payload) == body


def test_damaged_archives_are_reported(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", f"<p>{i}</p>" * 50) for i in range(20)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{scratch_dir}/a")
    data = max((open(f, "rb").read() for f in glob.glob(f"{scratch_dir}/a/part-*")), key=len)
    whole = list(warc.parse_archive(data))
    cut = list(warc.parse_archive(data[:-40]))
    assert all("error" not in r for r in whole)
    assert "error" in cut[-1] and cut[:-1] == whole[:-1]
    assert list(warc.parse_archive(b"")) == []


def _record(kind, block, content_type="text/plain", **more):
    """One record as other crawlers write it, in a frame of its own; all of it is made up."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{kind}>", "WARC-Date": "2024-01-01T00:00:00Z", "Content-Type": content_type,
              "Content-Length": len(block), **{k.replace("_", "-"): v for k, v in more.items()}}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return zstandard.ZstdCompressor().compress(head.encode() + b"\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_crawlers_are_read(spark, scratch_dir):
    http = "application/http;msgtype=response"
    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    chunked = b"4;x=1\r\nWiki\r\n6\r\npedia.\r\n0\r\n\r\n"
    folded = b"HTTP/1.1 200 OK\r\nX-Long: one\r\n  two\r\nnonsense\r\n\r\npage"
    frames = [
        _record("warcinfo", b"software: made up"), _record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "application/http;msgtype=request"),
        _record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked, http, WARC_Payload_Digest=sha1(b"Wikipedia.")),
        _record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked, http, WARC_Payload_Digest=sha1(chunked)),
        _record("response", folded, http), _record("metadata", b""), _record("revisit", b"", WARC_Payload_Digest="md5:0"),
        _record("response", folded, http, WARC_Payload_Digest=sha1(b"other")), _record("response", chunked, http, WARC_Payload_Digest="sha256:00")]
    with open(f"{scratch_dir}/crawl.warc.zst", "wb") as file:
        file.write(b"".join(frames))
    found = sorted(warc.read_archives(spark, scratch_dir).collect(), key=lambda r: r.offset)
    assert [(r.record_type, r.payload and bytes(r.payload)) for r in found if not r.error] == [
        ("warcinfo", b"software: made up"), ("request", b""), ("response", b"Wikipedia."), ("response", b"Wikipedia."), ("response", b"page"),
        ("metadata", b""), ("revisit", None), ("response", b"")]
    assert [r.error for r in found if r.error] == ["ValueError: the payload does not match its digest"]
    assert found[0].warc_id == "<urn:warcinfo>" and found[4].payload_digest == sha1(b"page")[5:]


def test_a_damaged_record_costs_only_itself():
    frames = [_record("resource", f"Text {i} {i * 7919} ".encode() * 300) for i in range(10)]
    whole = list(warc.parse_archive(b"".join(frames)))
    at = sum(map(len, frames[:3]))
    for harm in (b"", b"\0" * 12, b"\x28\xb5\x2f\xfd", b"\xff" * 30):  # cut, or overwritten, also with the start of a frame
        broken = frames[3][:20] + harm + frames[3][20 + max(len(harm), 5):]
        found = list(warc.parse_archive(b"".join([*frames[:3], broken, *frames[4:]])))
        assert [r.get("payload") for r in found if "error" not in r] == [r["payload"] for i, r in enumerate(whole) if i != 3]
        assert [r["offset"] for r in found if "error" in r] == [at]


def test_archives_keep_repeated_rows_and_empty_tables(spark, scratch_dir):
    kinds = "page_id long, url string, html string, record_type string"
    rows = [(1, "u", "same", "x"), (1, "u", "same", "x"), (2, None, "same", "x"), (3, "a b", None, "x"), (None, "u", "", "x")]
    warc.write_archives(spark.createDataFrame(rows, kinds), f"{scratch_dir}/a")
    found = warc.read_archives(spark, f"{scratch_dir}/a").collect()
    assert sorted((r.record_id or "", r.record_type, r.payload_bytes, r.refers_to) for r in found) == [
        ("", "revisit", 0, "3"), ("1", "revisit", 4, "2"), ("1", "revisit", 4, "2"), ("2", "response", 4, None), ("3", "response", 0, None)]
    warc.write_archives(spark.createDataFrame([], kinds), f"{scratch_dir}/b")
    assert warc.read_archives(spark, f"{scratch_dir}/b").count() == 0
