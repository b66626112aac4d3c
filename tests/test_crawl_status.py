"""The last crawl of each property, on rows made up for the test and against a plain recount."""

import datetime as dt

from leasegrid.operators.crawl_status import last_crawl_status
from leasegrid.schemas import TABLE_DDL

CARD = '<div class="rracFloorplan" data-id="{}"></div>'
MODEL = 'window.crest.jsonObjPropertyViewModel = {"floorPlans": [{"units": [{}, {}]}, {"units": null}]};'


def _page(number, kind, home, hour, body="", plan=None):
    start = f"https://{home}.example/floor-plans/"
    return number, kind, start if kind == "listing" else "https://cdn.example/api", start, plan, dt.datetime(2026, 3, 1, hour), None, body


def _cards(*plans):
    return f'<div id="all_available_tab">{"".join(map(CARD.format, plans))}</div>'


def _units(many):
    return '{"str": "<table>' + "<tr class='unitlisting'><td>1</td></tr>" * many + '</table>"}'


def test_status_of_last_crawl(spark):
    pages = [
        # An early crawl that found much, then one that lacks the list of plan "b".
        _page(1, "listing", "full", 1), _page(2, "vendor_script", "full", 1), _page(3, "floorplan_list", "full", 1, _cards("a")),
        _page(4, "unit_list", "full", 1, _units(9), "b"),
        _page(5, "listing", "full", 5), _page(6, "vendor_script", "full", 5), _page(7, "floorplan_list", "full", 6, _cards("a", "b", "a")),
        _page(8, "unit_list", "full", 7, _units(2), "a"), _page(9, "unit_list", "full", 8, _units(1), None),
        # The newest listing was answered by nothing, so the earlier script is not part of its crawl.
        _page(10, "listing", "stopped", 1), _page(11, "vendor_script", "stopped", 2), _page(12, "listing", "stopped", 3),
        _page(13, "listing", "embedded", 1, MODEL), _page(14, "listing", "broken", 1, MODEL.replace("{", "", 1)),
        _page(15, "listing", "tied", 1, MODEL), _page(16, "listing", "tied", 1),
    ]
    homes = ["full", "stopped", "embedded", "broken", "tied", "unseen"]
    urls = [(i, f"https://{h}.example/") for i, h in enumerate(homes)] + [(6, ""), (7, None)]
    properties = spark.createDataFrame(urls, "property_id BIGINT, url STRING")
    got = {r[0]: tuple(r)[1:] for r in last_crawl_status(spark.createDataFrame(pages, TABLE_DDL["page_snapshots"]), properties).collect()}
    hour = lambda h: dt.datetime(2026, 3, 1, h)
    assert got == {
        0: (hour(5), "unit_list", 3, 1, 3), 1: (hour(3), "listing", 0, 0, 0), 2: (hour(1), "view_model", 2, 0, 2),
        3: (hour(1), "listing", 0, 0, 0), 4: (hour(1), "listing", 0, 0, 0), 5: (None, "none", 0, 0, 0)}


def test_no_pages(spark):
    properties = spark.createDataFrame([(1, "https://a.example")], "property_id BIGINT, url STRING")
    none = spark.createDataFrame([], TABLE_DDL["page_snapshots"])
    assert [tuple(r) for r in last_crawl_status(none, properties).collect()] == [(1, None, "none", 0, 0, 0)]
