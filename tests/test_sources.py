"""Sources and sinks on small made-up tables: item feed, dump text, blocklist."""

import datetime as dt

import pytest

from leasegrid.operators.blocklist import block_resources
from leasegrid.session import new_work_dir
from leasegrid.sources import copy_text, feed

RUN = dt.datetime(2026, 7, 4, 1, 2, 3)


def test_feed_round_trip_refuses_overwrite_and_skips_empty(spark):
    df = spark.createDataFrame(
        [(1, "Café – 2 bed", None), (2, "plain", "x"), (2, "plain", "x")],
        "record_id BIGINT, text STRING, note STRING")
    root = new_work_dir(spark, "test-feed")
    folder = feed.write_feed(df, root, "crawl", RUN)
    assert folder.endswith("/crawl_data_2026-07-04T01-02-03")
    lines = [r.value for r in spark.read.text(folder).collect()]
    assert any("Café – 2 bed" in line for line in lines)
    assert all("note" not in line for line in lines if '"record_id":1' in line)
    back = feed.read_feed(spark, folder, "record_id BIGINT, text STRING, note STRING")
    good, bad = feed.split_corrupt(back)
    assert sorted(tuple(r) for r in good.collect()) == sorted(tuple(r) for r in df.collect())
    assert bad.count() == 0
    with pytest.raises(Exception):
        feed.write_feed(df, root, "crawl", RUN)
    assert feed.write_feed(df.limit(0), root, "empty", RUN) is None


def test_copy_text_round_trip_with_escapes(spark):
    ddl = "company_id INT, name STRING, website STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
    t = dt.datetime(2026, 1, 5, 8, 0, 0)
    df = spark.createDataFrame(
        [(1, "Tab\there", "https://a.example", t, t), (2, "Two\nlines\\end", None, t, t)], ddl)
    path = new_work_dir(spark, "test-dump") + "/companies"
    copy_text.write_copy_text(df, path)
    back = copy_text.read_copy_text(spark, path, ddl)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_blocklist_types_patterns_and_look_alikes(spark):
    rules = spark.createDataFrame(
        [(1, "resource_types", " Image "), (2, "resource_types", "# fonts"),
         (3, "url_patterns", "*://cdn.heatmapr.example/*"), (4, "url_patterns", "   "),
         (5, "url_patterns", "*://cdn.heatmapr.example/*")],
        "rule_id INT, list_name STRING, line STRING")
    requests = spark.createDataFrame(
        [(1, 1, "https://cdn.heatmapr.example/t.js", "script"),
         (2, 1, "https://cdn.heatmapr.example.net/t.js", "script"),
         (3, 1, "https://a.example/p.png", "image"),
         (4, 1, "HTTPS://CDN.HEATMAPR.EXAMPLE/x", "xhr"),
         (5, 1, "https://a.example/font.woff", "font")],
        "request_id BIGINT, snapshot_id BIGINT, url STRING, resource_type STRING")
    kept = sorted(r.request_id for r in block_resources(requests, rules).collect())
    assert kept == [2, 5]
