"""Blocked sub-requests against patterns with and without a word of their own; all urls are made up."""

from fnmatch import fnmatchcase

from leasegrid.operators.blocklist import block_resources


def test_every_pattern_form_blocks_whole_urls(spark):
    patterns = ["*://*.track.example/*", "*pixel*", "https://ads.example/a+b?c", "*.GIF", "*//", "*-AD-*", "*é/x*"]
    urls = ["https://a.example/-ad-", "https://a.example/ad", "https://a.example/é/x", "https://x.track.example/p", "https://xtrack.example/p", "https://track.example/", "https://a.example/MyPixels",
            "https://ads.example/a+b?c", "https://ads.example/aab", "https://a.example/x.gif", "https://a.example/x.gift",
            "https://a.example/?u=//", None, "https://a.example/?to=http://q.track.example/", "https://x.track.example/p"]
    rules = spark.createDataFrame([(i, "url_patterns", p) for i, p in enumerate(patterns)] + [(99, "resource_types", "Font")],
                                  "rule_id int, list_name string, line string")
    requests = spark.createDataFrame(
        [(i, 1, u, "image") for i, u in enumerate(urls)] + [(50, 1, "https://ok.example/", "font"), (51, 1, "https://ok.example/", None)],
        "request_id long, snapshot_id long, url string, resource_type string")
    kept = {r.request_id for r in block_resources(requests, rules).collect()}
    assert kept == {i for i, u in enumerate(urls) if u is None or not any(
        fnmatchcase(u.lower(), p.lower().replace("?", "[?]")) for p in patterns)} | {51}
