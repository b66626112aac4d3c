import base64
import hashlib

from leasegrid.llm import web_archive
from leasegrid.session import new_work_dir

SCHEMA = "page_id long, url string, html string, key string, file string, refers_to int"


def made_up():
    html = [None, "", "<p>é\r\n\r\nWARC/1.1\r\n", "<p>twin", "<p>twin", "x" * 300_000, "<p>twin", ""]
    urls = ["http://a.example/x", None, "https://b.a.example:8443/?q=1 2\n3", "http://[bad", "http://a.example/x", "", "HTTP://A.example/x", "ü"]
    rows = [(i * 3, u, h, "clash", "x", 1) for i, (u, h) in enumerate(zip(urls, html))]
    return rows + [(100 + i, "http://a.example/many", f"<p>{i % 40}", None, None, None) for i in range(120)]


def expected(rows, least=0):
    first, out = {}, []
    for page_id, _, html, *_ in sorted(rows):
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        response = first.setdefault(digest, page_id) if len(data) >= least else page_id
        out.append((page_id, len(data), digest, "response" if response == page_id else "revisit", None if response == page_id else response))
    return out


COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def test_every_page_comes_back_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK", 7)
    for least in (0, 5):
        folder = new_work_dir(spark, "archive-test")
        captures = web_archive.write_archive(spark.createDataFrame(made_up(), SCHEMA), folder, least)
        files = web_archive.write_index(captures, folder)
        out = web_archive.look_up(captures, folder, files)
        assert sorted(map(tuple, out.select(*COLUMNS).collect())) == expected(made_up(), least)


def test_lookup_reads_only_the_asked_urls(spark):
    folder = new_work_dir(spark, "archive-test")
    captures = web_archive.write_archive(spark.createDataFrame(made_up(), SCHEMA), folder)
    files = web_archive.write_index(captures, folder)
    keys = spark.createDataFrame([(web_archive.url_key("http://a.example/x"),), ("zz)/",), ("",)], "key string")
    out = web_archive.look_up(keys, folder, files).collect()
    assert sorted(r.page_id for r in out) == [0, 12, 18]
    assert {r.page_id: r.payload for r in out}[12] is None


def test_url_keys_put_a_site_together():
    assert web_archive.url_key("https://www.Shop.example/a?b=1") == "example,shop,www)/a?b=1"


def test_empty_table(spark):
    folder = new_work_dir(spark, "archive-test")
    captures = web_archive.write_archive(spark.createDataFrame([], SCHEMA), folder)
    assert web_archive.look_up(captures, folder, web_archive.write_index(captures, folder)).count() == 0
