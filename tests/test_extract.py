"""Extractors on small inline pages, one case per page shape and quirk.

All pages, urls and values below are made up for the tests.
"""

import base64
import datetime as dt
import json
import re
import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F

from leasegrid.functions import html, urls
from leasegrid.operators import listings as L
from leasegrid.operators import property_pages as P
from leasegrid.operators import site_links
from leasegrid.plans import property_pages
from leasegrid.schemas import TABLE_DDL

FETCHED = dt.datetime(2026, 3, 10, 12, 0, 0)


def snapshots(spark, rows):
    full = []
    for i, r in enumerate(rows):
        full.append((r.get("snapshot_id", i + 1), r["kind"], r.get("url", "https://a.example/p/"),
                     r.get("start_url", "https://a.example/p/"), r.get("floorplan_id"),
                     r.get("fetched_at", FETCHED), r.get("date_header"), r["body"]))
    return spark.createDataFrame(full, TABLE_DDL["page_snapshots"])


UNIT_ROW = (
    '<tr class="unitlisting">'
    '<td><span>Unit Number</span><div>K-38</div></td>'
    '<td><span>Starting At</span>$1,875</td>'
    '<td><span>Deposit</span>$340</td>'
    '<td><span>Availability</span>{avail}</td>'
    '<td><span>Building Number</span>4</td>'
    '<td><a id="goto_lease_K38" href="/lease?BuildingID=9&amp;Term=15">Apply</a></td>'
    '</tr>'
)


def unit_list_body(*avail):
    rows = "".join(UNIT_ROW.format(avail=a) for a in avail)
    return json.dumps({"str": f"<table>{rows}</table>"})


def test_unit_row_labels_lease_link_and_availability(spark):
    df = snapshots(spark, [{"kind": "unit_list", "floorplan_id": "fp1",
                            "body": unit_list_body("10-17-2025", "available NOW", "3-9-2026",
                                                   "soon", "")}])
    rows = L.normalize_availability(L.unit_rows(df)).orderBy("row_pos").collect()
    assert len(rows) == 5
    first = rows[0]
    assert (first.unit_number, first.rent_usd, first.deposit_usd) == ("K-38", "1875", "340")
    # The lease link's BuildingID overrides the labelled building cell.
    assert (first.building_name, first.min_lease_term_months) == ("9", "15")
    assert first.available_date == dt.date(2025, 10, 17) and first.is_available is True
    assert rows[1].available_date == FETCHED.date() and rows[1].is_available is True
    assert rows[2].available_date == dt.date(2026, 3, 9) and rows[2].availability_ok
    assert rows[3].available_date is None and not rows[3].availability_ok
    assert rows[4].available_date is None and rows[4].availability_ok


def test_floorplan_cards_attributes_replace_text(spark):
    # One plan with all attributes, one without any, one outside the tab; all made up for the test.
    body = (
        '<section id="all_available_tab">'
        '<div class="rracFloorplan" data-id="heron-07" data-fpname="Heron" data-bed="1" data-size="640">'
        '<div class="decp"><p>2 Bed | 1.5 Bath | 700 Sq. Ft. | 9 Units Available</p></div>'
        '<div class="right-sec"><a onclick="getUnitListByFloor(this,\'heron-07\',1)">Units</a></div></div>'
        '<div class="rracFloorplan"><div class="decp"><p>Loft | 2 Bath</p></div></div>'
        '</section><div class="rracFloorplan" data-id="elsewhere"></div>')
    cards = L.floorplan_cards(snapshots(spark, [{"kind": "floorplan_list", "body": body}])).orderBy("card_pos").collect()
    fields = ["floorplan_id", "floorplan_name", "num_bedrooms", "num_bathrooms", "square_footage"]
    # Missing attributes still replace the card text.
    assert [tuple(card[f] for f in fields) for card in cards] == [("heron-07", "Heron", "1", "1.5", "640"), (None, None, None, "2", None)]
    assert cards[0].onclick == "getUnitListByFloor(this,'heron-07',1)"


def test_view_model_units_promos_and_dates(spark):
    model = {
        "allSpecials": [{"id": "s1", "floorplanId": "10", "content": "One month free",
                         "hasAvailableUnits": True}],
        "floorPlans": [{"id": "10", "applicationFee": 50.0, "units": [
            {"rent": 1500, "deposit": 300, "earliestMoveInDate": "/Date(1773446400000+0000)/",
             "isAvailable": True, "leaseTerm": 12, "building": "N/A", "floorNumber": 3,
             "IsOnTopFloor": False, "floorplanName": "A1", "floorplanId": "10",
             "bedrooms": 1, "bathrooms": 1, "sqFt": 700, "marketingName": "305"},
            {"rent": 1600, "earliestMoveInDate": "/Date(1773446400000-0500)/",
             "building": "B", "marketingName": "306"},
            {"rent": 1700, "earliestMoveInDate": "next week", "marketingName": "307"}]}],
    }
    line = f"  {L.VIEW_MODEL_VARIABLE} = {json.dumps(model)};  "
    body = f"<html><script>\nvar x = 1;\n{line}\n</script></html>"
    bad = f"<script>\n{L.VIEW_MODEL_VARIABLE} = {{not json;\n</script>"
    df = snapshots(spark, [{"kind": "listing", "body": body, "snapshot_id": 1},
                           {"kind": "listing", "body": bad, "snapshot_id": 2}])
    models = L.view_models(df)
    assert {r.snapshot_id: r.vm_ok for r in models.collect()} == {1: True, 2: False}
    units = L.view_model_units(models).orderBy("unit_pos").collect()
    assert [u.unit_number for u in units] == ["305", "306", "307"]
    u0, u1, u2 = units
    assert u0.building_name is None and u1.building_name == "B"
    assert u0.admin_fee == "10" and u0.application_fee == 50.0
    assert u0.available_date == dt.date(2026, 3, 14) == u1.available_date
    assert u2.available_date is None and not u2.date_ok
    promos = L.view_model_promos(models).collect()
    assert [(p.ext_promo_id, p.text, p.property_url) for p in promos] == [
        ("s1", "One month free", "https://a.example/p/")]


def test_widget_promo_decoding_and_rejects(spark):
    config = {"sliderTitle": "<h2> Spring  special </h2>",
              "sliderDescription": "<p>\n</p><p>Half off first month</p>",
              "sliderDisclaimer": ""}
    encoded = base64.b64encode(json.dumps(config).encode("utf-8")).decode("ascii")

    def page(attr):
        return f'<div {attr}><div class="headerWrapper">x</div></div>'

    df = snapshots(spark, [
        {"kind": "listing", "snapshot_id": 1, "body": page(f'data-widget-config="{encoded}"')},
        {"kind": "listing", "snapshot_id": 2, "body": page('data-widget-config="%%%"')},
        {"kind": "listing", "snapshot_id": 3, "body": page('class="plain"')},
    ])
    promos, rejects = L.widget_promos(df)
    assert [(r.snapshot_id, r.text) for r in promos.collect()] == [
        (1, "Spring  special\nHalf off first month")]
    assert [r.snapshot_id for r in rejects.collect()] == [2]


def test_script_vars_first_match_or_empty(spark):
    body = "var site_id = '7306';\nvar site_id = '9';\nvar desiredMoveinDate='03/01/2026';"
    df = snapshots(spark, [{"kind": "vendor_script", "body": body},
                           {"kind": "vendor_script", "body": "var other = 'x';"}])
    got = sorted((r.site_id, r.desired_movein_date) for r in L.script_vars(df).collect())
    assert got == [("", ""), ("7306", "03/01/2026")]


def test_pick_jsonld_last_accepted_block_wins(spark):
    blocks = [
        '{"@type": "ApartmentComplex", "name": "First", "address": {"streetAddress": "1 A St"}}',
        '{"name": "no type"}',
        '[1, 2]',
        '{"@type": ["Thing", "LocalBusiness"], "name": "Second", '
        '"address": {"streetAddress": "2 B St", "addressLocality": "Springfield", '
        '"addressRegion": "VA", "postalCode": "22150"}}',
        '{"@type": "Person", "name": "Not accepted"}',
    ]
    body = "".join(f'<script type="application/ld+json">{b}</script>' for b in blocks)
    df = P.pick_jsonld(P.with_tree(snapshots(spark, [{"kind": "property", "body": body}])))
    j = df.select("jsonld.*").first()
    assert (j.name, j.street_address, j.locality, j.region, j.postal_code) == (
        "Second", "2 B St", "Springfield", "VA", "22150")


def test_jsonld_by_priority_prefers_the_closest_type(spark):
    def page(i, *blocks):
        return {"kind": "property", "snapshot_id": i, "body": "".join(
            f'<script type="application/ld+json">{json.dumps(b)}</script>' for b in blocks)}

    home, site = {"@type": "Apartment", "name": "Home"}, {"@type": ["WebSite", "Thing"], "name": "Site"}
    pages = snapshots(spark, [page(1, home, site), page(2, site, home), page(3, site), page(4, {"@type": "Person"}),
                              page(5, home, {**home, "name": "Later"}), page(6)])
    got = P.jsonld_by_priority(P.with_tree(pages)).collect()
    assert sorted((r.snapshot_id, r.name, r.differs) for r in got) == [
        (1, "Home", True), (2, "Home", False), (3, "Site", False), (5, "Later", False)]


def test_location_links_show_the_latest_page(spark):
    search = snapshots(spark, [{"kind": "search", "url": "https://a.example/find/", "body": (
        '<a href="/out">x</a><div class="location-list__item"><a href="../va/">VA</a><a href="/va/">again</a></div>'
        '<div class="location-list__item"><a href="https://b.example/md/">MD</a><a href="/never-fetched">?</a></div>')}])
    card = '<div class="community-card"></div>'
    places = snapshots(spark, [
        {"kind": "location", "snapshot_id": 1, "url": "https://a.example/va/", "body": card},
        {"kind": "location", "snapshot_id": 2, "url": "https://a.example/va/", "body": card * 2},
        {"kind": "location", "snapshot_id": 3, "url": "https://b.example/md/", "body": "none"}])
    got = P.follow_location_links(search, places).collect()
    assert sorted((r.location_url, r.snapshot_id, r.n_cards) for r in got) == [
        ("https://a.example/va/", 2, 2), ("https://b.example/md/", 3, 0)]
    only_a = P.follow_location_links(search, places, ["a.example"]).collect()
    assert [r.location_url for r in only_a] == ["https://a.example/va/"]


def test_footer_lines_contacts_and_address(spark):
    body = (
        '<div class="dmFooterResp"><div class="dmRespColsWrapper">'
        '<div class="dmRespCol">left</div>'
        '<div class="dmRespCol"><p>120 Main St</p><p> </p><p>Springfield, VA 22150</p>'
        '<p>(555) 123-4567</p><p>leasing@a.example</p><p>120 Main St</p></div>'
        '</div></div>'
    )
    df = P.footer_lines(P.with_tree(snapshots(spark, [{"kind": "property", "body": body}])))
    lines = df.first().footer
    assert lines == ["120 Main St", "Springfield, VA 22150", "(555) 123-4567",
                     "leasing@a.example"]
    c = df.select(P.contacts(F.col("footer")).alias("c")).first().c
    assert (c.phone, c.email) == ("(555) 123-4567", "leasing@a.example")


def test_location_cards_need_link_and_exact_city_line(spark):
    def card(link, city):
        a = f'<a class="community-card__title" href="{link}">t</a>' if link else ""
        return (f'<div class="community-card">{a}<span class="community-card__title-link">'
                f' Name </span><span class="community-card__number-street">1 A St</span>'
                f'<span class="community-card__city-state">{city}</span></div>')

    body = (card("/apts//one", "Springfield, VA 22150") + card(None, "Springfield, VA 22150")
            + card("/apts/three", "Springfield VA 22150") + card("/apts/four", "Reston, VA"))
    df = snapshots(spark, [{"kind": "location", "url": "https://www.b.example/va/", "body": body}])
    good, bad = P.location_cards(df)
    rows = good.collect()
    assert [(r.card_pos, r.url, r.city, r.state, r.postal_code) for r in rows] == [
        (0, "https://www.b.example/apts/one/apartments-pricing", "Springfield", "VA", "22150")]
    assert sorted(r.card_pos for r in bad.collect()) == [2, 3]


def test_classify_template_domain_map_then_markers(spark):
    df = snapshots(spark, [
        {"kind": "property", "snapshot_id": 1, "url": "https://www.crestmark-living.example/x",
         "body": '<script src="https://rentwidget360.example/w.js"></script>'},
        {"kind": "property", "snapshot_id": 2, "url": "https://c.example/",
         "body": '<script src="https://cdn.rentwidget360.example/w.js"></script>'},
        {"kind": "property", "snapshot_id": 3, "url": "https://d.example/",
         "body": '<div class="crest-component"></div>'},
        {"kind": "property", "snapshot_id": 4, "url": "https://e.example/", "body": "<p>x</p>"},
    ])
    got = {r.snapshot_id: r.template_engine
           for r in P.classify_pages(P.with_tree(df)).collect()}
    assert got == {1: "udr", 2: "repli360", 3: "udr", 4: None}
    lazily = P.classify_unparsed(df).collect()
    assert {r.snapshot_id: r.template_engine for r in lazily} == got
    assert [r.snapshot_id for r in lazily if r.nodes is None] == [1]  # its host decides


def test_resolve_url_forms(spark):
    base = "https://h.example/a/b/page?q=1#f"
    refs = ["https://x.example/y", "//cdn.example/z", "/root", "rel/x", "", "?k=2", "#top"]
    df = spark.createDataFrame([(r,) for r in refs], "ref STRING")
    got = [r.u for r in df.select(urls.resolve_url(F.lit(base), F.col("ref")).alias("u")).collect()]
    assert got == ["https://x.example/y", "https://cdn.example/z", "https://h.example/root",
                   "https://h.example/a/b/rel/x", "https://h.example/a/b/page?q=1",
                   "https://h.example/a/b/page?k=2", "https://h.example/a/b/page?q=1#top"]


def test_listing_url_per_template(spark):
    df = spark.createDataFrame(
        [("https://a.example/apartments/oak/", "repli360"),
         ("https://b.example/communities/the-elm", "bespark"),
         ("https://c.example/x/", None)], "url STRING, engine STRING")
    got = [r.u for r in df.select(P.listing_url(F.col("url"), F.col("engine")).alias("u")).collect()]
    assert got == ["https://a.example/apartments/oak/floor-plans/",
                   "https://b.example/communities/the-elm-floor-plans/",
                   "https://c.example/x/floor-plans/"]


def test_unit_row_value_fallbacks(spark):
    row = ('<tr class="unitlisting">'
           '<td><span>Unit Number</span><b> </b><div><i>B-12</i></div></td>'
           '<td><span>Starting At</span><span class="term_plan_matrix_wrapper">$1,300</span></td>'
           '<td><span>Deposit</span><span class="term_plan_matrix_wrapper">$2,0</span>'
           '<span class="term_plan_matrix_wrapper">50</span></td>'
           '<td><span>Availability</span></td>'
           '</tr>')
    body = json.dumps({"str": f"<table>{row}</table>"})
    df = snapshots(spark, [{"kind": "unit_list", "floorplan_id": "fp1", "body": body}])
    r = L.unit_rows(df).first()
    # The value is the first text of a non-span child; that text is blank
    # here (the <b>), and a blank value is null.
    assert r.unit_number is None
    assert (r.rent_usd, r.deposit_usd, r.availability) == ("1300", "20 50", None)


def test_resolved_urls_follow_dot_steps(spark):
    refs = ["../x", "./y?q=../z", "../../../w", "/r/./s/..", ".."]
    df = spark.createDataFrame([(r,) for r in refs], "ref STRING")
    got = [r.u for r in df.select(urls.resolve_url(F.lit("https://h.example/a/b/page"), F.col("ref")).alias("u")).collect()]
    assert got == ["https://h.example/a/x", "https://h.example/a/b/y?q=../z", "https://h.example/w",
                   "https://h.example/r/", "https://h.example/a/"]


def _card_list(*ids):
    cards = "".join(
        f'<div class="rracFloorplan" data-id="{i}"><div class="right-sec">'
        f'<a onclick="getUnitListByFloor(this,\'{i}\',2);">See</a></div></div>' for i in ids)
    return f'<p>head</p><div id="all_available_tab">{cards}</div>'


def _two_crawls(spark):
    """Two made-up crawls of one start url; in the second, two scripts came at the same instant."""
    def at(hour, minute=0):
        return FETCHED.replace(hour=hour, minute=minute)

    script = "var site_id = '{}'; var desiredMoveinDate='03/01/2026';"
    return snapshots(spark, [
        {"snapshot_id": 1, "kind": "listing", "fetched_at": at(1), "body": ""},
        {"snapshot_id": 2, "kind": "vendor_script", "fetched_at": at(1, 1), "body": script.format(2)},
        {"snapshot_id": 3, "kind": "floorplan_list", "fetched_at": at(1, 2), "body": _card_list("A", "B")},
        {"snapshot_id": 4, "kind": "unit_list", "fetched_at": at(1, 3), "floorplan_id": "B", "body": "{}"},
        {"snapshot_id": 5, "kind": "listing", "fetched_at": at(5), "body": ""},
        {"snapshot_id": 7, "kind": "vendor_script", "fetched_at": at(5, 1), "body": script.format(7)},
        {"snapshot_id": 6, "kind": "vendor_script", "fetched_at": at(5, 1), "body": script.format(6)},
        {"snapshot_id": 8, "kind": "floorplan_list", "fetched_at": at(5, 2), "body": _card_list("B", "B", "C")},
        {"snapshot_id": 9, "kind": "listing", "fetched_at": at(5, 3), "body": ""},
        {"snapshot_id": 10, "kind": "unit_list", "fetched_at": at(5, 4), "floorplan_id": "B", "body": "{}"},
        {"snapshot_id": 11, "kind": "unit_list", "fetched_at": at(5, 4), "floorplan_id": "A", "body": "{}"},
        {"snapshot_id": 12, "kind": "unit_list", "fetched_at": at(0), "floorplan_id": "B", "body": "{}"},
    ])


def test_chain_links_responses_of_one_crawl(spark):
    pages = _two_crawls(spark)
    kinds = [pages.filter(F.col("kind") == k) for k in ("listing", "vendor_script", "floorplan_list", "unit_list")]
    got = sorted(tuple(r)[:5] for r in L.link_chain(*kinds).collect())
    assert got == [(4, 1, 2, 3, 1), (10, 5, 7, 8, 0), (10, 5, 7, 8, 1)]


def test_unit_list_requests_use_their_own_crawls_script(spark):
    pages = _two_crawls(spark)
    got = L.unit_list_requests(pages.filter("kind = 'floorplan_list'"), pages.filter("kind = 'vendor_script'"))
    assert sorted((r.snapshot_id, r.card_pos, r.floorplan_code, r.bedrooms_arg, r.site_id) for r in got.collect()) == [
        (3, 0, "A", "2", "2"), (3, 1, "B", "2", "2"),
        (8, 0, "B", "2", "7"), (8, 1, "B", "2", "7"), (8, 2, "C", "2", "7")]


def test_discover_links_only_in_the_list_and_on_allowed_domains(spark):
    body = ('<a href="/menu">m</a><div class="community-list"><article data-comp="property"><a href="oak/">Oak</a>'
            '<a>no link</a></article><article data-comp="advert"><a href="/ad">ad</a></article>'
            '<article data-comp="property"><a href="https://www.b.example/elm">Elm</a>'
            '<a href="https://notb.example/x">X</a></article></div>')
    pages = snapshots(spark, [{"kind": "index", "url": "https://a.example/homes/", "body": body}])
    assert [r.url for r in P.discover_links(pages).orderBy("link_pos").collect()] == [
        "https://a.example/homes/oak/", "https://www.b.example/elm", "https://notb.example/x"]
    assert [r.url for r in P.discover_links(pages, ["b.example"]).collect()] == ["https://www.b.example/elm"]


def test_address_comes_whole_from_one_source(spark):
    def page(i, postal_code, marker="rentwidget360.example"):
        block = {"@type": "Apartment", "name": "Oak", "address": {
            "streetAddress": "9 Meta Rd", "addressLocality": "Metaville", "addressRegion": "MD", "postalCode": postal_code}}
        return {"kind": "property", "snapshot_id": i, "url": "https://a.example/oak/", "body": (
            f'<script src="https://{marker}/w.js"></script><script type="application/ld+json">{json.dumps(block)}</script>'
            '<div class="dmFooterResp"><div class="dmRespColsWrapper"><div class="dmRespCol">x</div><div class="dmRespCol">'
            '<p>Oak Homes</p><p>120 N Main St, Apt 4</p><p>Reston, VA 20190</p><p>(555) 010-4477</p></div></div></div>')}

    pages = snapshots(spark, [page(1, "20001"), page(2, ""), page(3, None), page(4, "", "other.example")])
    got = {r.snapshot_id: r for r in P.merge_address(P.property_page_fields(pages)).collect()}
    assert (got[1].address, got[1].city, got[1].state, got[1].postal_code, got[1].from_footer) == (
        "9 Meta Rd", "Metaville", "MD", "20001", False)
    for i in (2, 3):
        assert (got[i].address, got[i].city, got[i].state, got[i].postal_code, got[i].address_ok) == (
            "120 N Main St, Apt 4", "Reston", "VA", "20190", True)
    assert not got[4].address_ok
    tagged = got[2].tagged
    assert (tagged.address_number, tagged.street_pre_directional, tagged.street_name, tagged.street_post_type,
            tagged.occupancy_type, tagged.occupancy_identifier) == ("120", "N", "Main", "St", "Apt", "4")


def test_addresses_in_any_form(spark):
    lines = {
        "numbered name first": ["55 West Apartments", "45 N. Oak St.", "Reston, VA 20190"],
        "one line": ["120 Main St, Reston, VA 20190"],
        "unit between commas": ["120 Main St, Apt 4, Reston, VA. 20190-1234"],
        "no comma": ["9 Elm Ave North Vale, MD 20001"],
        "several": ["1 A St", "Reston, VA 20190", "Suite 9, 2 B Rd, Vale, MD 20001", "Ashgrove, AZ 85001"],
        "no street type": ["7 Broadway Vale, MD 20001"],
        "none": ["12 Oak Homes", "Open daily"],
        "empty": [],
    }
    df = spark.createDataFrame([(k, v) for k, v in lines.items()], "key string, lines array<string>")
    found = df.select("key", F.posexplode(P.addresses(F.col("lines"))).alias("address_pos", "found")).select(
        "key", "address_pos", "found.*")
    cities = spark.createDataFrame([("Vale",), ("NORTH VALE",), ("Reston",), (None,), ("",)], "city string")
    got = P.known_cities(found, cities, ["key", "address_pos"]).orderBy("key", "address_pos")
    assert [tuple(r) for r in got.collect()] == [
        ("no comma", 0, "9 Elm Ave", "North Vale", "MD", "20001"),
        ("no street type", 0, "7 Broadway", "Vale", "MD", "20001"),
        ("numbered name first", 0, "45 N. Oak St.", "Reston", "VA", "20190"),
        ("one line", 0, "120 Main St", "Reston", "VA", "20190"),
        ("several", 0, "1 A St", "Reston", "VA", "20190"),
        ("several", 1, "Suite 9, 2 B Rd", "Vale", "MD", "20001"),
        ("several", 2, None, "Ashgrove", "AZ", "85001"),
        ("unit between commas", 0, "120 Main St, Apt 4", "Reston", "VA", "20190-1234")]
    unknown = P.known_cities(found, cities.limit(0), ["key", "address_pos"]).filter("key = 'no comma'").first()
    assert (unknown.address, unknown.city) == ("9 Elm Ave", "North Vale")
    tagged = {r.key: r.t for r in df.select("key", P.tag_address(F.col("lines")).alias("t")).collect()}
    assert (tagged["one line"].city, tagged["one line"].address_number, tagged["one line"].street_name) == ("Reston", "120", "Main")
    assert (tagged["none"].address, tagged["none"].city) == ("12 Oak Homes", None)


def test_cells_with_spans_cover_their_slots():
    def cell(row, text, rowspan=1, colspan=1):
        return {"row": row, "text": text, "rowspan": rowspan, "colspan": colspan}

    cells = [cell(0, "a", rowspan=2), cell(0, "b", colspan=2), cell(1, "c"), cell(1, "d", rowspan=9), cell(2, "e", colspan=2)]
    assert html.place_cells(cells) == [(0, 0, "a"), (0, 1, "b"), (0, 2, "b"), (1, 0, "a"), (1, 1, "c"), (1, 2, "d"),
                                       (2, 0, "e"), (2, 1, "e"), (2, 2, "d")]
    assert html.place_cells([cell(0, "a", rowspan=0), cell(1, "b")]) == [(0, 0, "a"), (1, 0, "a"), (1, 1, "b")]
    assert html.place_cells([]) == html.place_cells(None) == []


def test_rent_matrix_gives_one_rent_per_term_and_month(spark):
    matrix = ('<table><tr><th></th><th>March 2026</th><th>April 2026</th><th>May 2026</th></tr>'
              '<tr><th>6 months</th><td colspan="2">$1,250.50</td><td></td></tr>'
              '<tr><th>12 months</th><td>$900</td><td>Call</td><td>$1</td></tr></table>')
    page = ('<table><tr class="unitlisting"><td><span>Unit Number</span>7</td><td><span>Starting At</span>'
            f'<span class="term_plan_matrix_wrapper">{matrix}</span></td></tr>'
            '<tr class="unitlisting"><td><span>Unit Number</span>8</td><td><span>Starting At</span>$5</td></tr></table>')
    got = L.rent_matrix(snapshots(spark, [{"kind": "unit_list", "body": json.dumps({"str": page})}])).collect()
    assert sorted((r.unit_number, r.min_lease_term_months, str(r.movein_month), float(r.rent_usd)) for r in got) == [
        ("7", 6, "2026-03-01", 1250.5), ("7", 6, "2026-04-01", 1250.5), ("7", 12, "2026-03-01", 900), ("7", 12, "2026-05-01", 1)]


def test_rent_matrix_is_searched_once_for_its_table(spark):
    plan = L.rent_matrix(snapshots(spark, [{"kind": "unit_list", "body": "{}"}]))._jdf.queryExecution().optimizedPlan().toString()
    # Once among the row's cells and once for the table, not again for every cell.
    assert plan.count("term_plan_matrix_wrapper") == 2


def test_links_are_followed_once_through_cycles(spark):
    pages = spark.createDataFrame([
        ("https://a.example/", '<a href="b">B</a><a href="/c#top">C</a><a>none</a>'),
        ("https://a.example/b", '<a href="/">Home</a><a href="https://a.example/d">D</a><a href="b">B</a>'),
        ("https://a.example/d", '<a href="/e">E</a>'), ("https://a.example/d", '<a href="/">Home</a>'),
        ("https://a.example/alone", None)], "url string, body string")
    starts = spark.createDataFrame([("https://a.example/",), ("https://a.example/d",), ("https://a.example/gone",), (None,)], "url string")
    got = sorted((r.start_url[18:], r.url[18:], r.depth, r.fetched) for r in site_links.follow_links(pages, starts).collect())
    assert got == [
        ("", "", 0, True), ("", "b", 1, True), ("", "c#top", 1, False), ("", "d", 2, True), ("", "e", 3, False),
        ("d", "", 1, True), ("d", "b", 2, True), ("d", "c#top", 2, False), ("d", "d", 0, True), ("d", "e", 1, False),
        ("gone", "gone", 0, False)]
    assert site_links.follow_links(pages, starts.limit(0)).count() == 0


def test_tags_are_counted_as_written(spark, tmp_path):
    body = ("<!DOCTYPE html><HTML><p>one<p>two<br><br/><script>if (a<b) document.write('<p>')</script><!-- <p> -->"
            "<ul><li>a<li>b</ul></zz><td>&lt;p&gt;")
    snapshots(spark, [{"kind": "listing", "snapshot_id": 1, "body": body}, {"kind": "property", "snapshot_id": 2, "body": None},
                      {"kind": "vendor_script", "snapshot_id": 3, "body": "<p>"}, {"kind": "index", "snapshot_id": 4, "body": "text"}]
              ).write.parquet(str(tmp_path / "page_snapshots.parquet"))
    got = {(r.snapshot_id, r.tag): r.n for r in property_pages.page_tag_counts(spark, str(tmp_path)).collect()}
    assert got == {(1, "html"): 1, (1, "p"): 2, (1, "br"): 2, (1, "script"): 1, (1, "ul"): 1, (1, "li"): 2, (1, "td"): 1}


def test_nodes_keep_their_place_texts_and_attributes():
    first, missing, second = html.node_arrays(pa.array([
        '<div class="a b" id=x id=y hidden>one<b>two</b>three<i></i></div>', None, "tail<p>end"])).to_pylist()
    assert missing is None
    assert [(n["pre"], n["post"], n["parent"], n["pos"], n["anc"], n["tag"], n["text"], n["own_texts"]) for n in first] == [
        (0, 5, -1, 1, [], "div", None, ["one", "three"]), (1, 1, 0, None, [0], "#text", "one", None),
        (2, 3, 0, 1, [0], "b", None, ["two"]), (3, 3, 2, None, [0, 2], "#text", "two", None),
        (4, 4, 0, None, [0], "#text", "three", None), (5, 5, 0, 2, [0], "i", None, [])]
    assert (dict(first[0]["attrs"]), first[0]["classes"]) == ({"class": "a b", "id": "x", "hidden": ""}, ["a", "b"])
    assert (first[1]["attrs"], first[1]["classes"], first[5]["classes"]) == (None, None, [])
    assert [(n["pre"], n["tag"], n["own_texts"]) for n in second] == [(0, "#text", None), (1, "p", ["end"]), (2, "#text", None)]
    assert html.node_arrays(pa.array([], pa.string())).to_pylist() == []
    assert html.node_arrays(pa.array([None, ""])).to_pylist() == [None, []]


def test_view_model_is_read_once_for_all_its_uses(spark):
    pages = snapshots(spark, [{"kind": "listing", "body": b} for b in (
        None, "", f"a\n ;{L.VIEW_MODEL_VARIABLE} = {{\"allSpecials\": [{{\"id\": 7, \"content\": \" b \"}}, null]}};; \n{L.VIEW_MODEL_VARIABLE} = 1",
        f"{L.VIEW_MODEL_VARIABLE} = [1]", f"{L.VIEW_MODEL_VARIABLE} = {{", f"{L.VIEW_MODEL_VARIABLE} = {{}}", L.VIEW_MODEL_VARIABLE)])
    models = L.view_models(pages)
    assert {r.snapshot_id: (r.vm_ok, r.vm is None) for r in models.collect()} == {
        3: (True, False), 4: (False, True), 5: (False, True), 6: (True, False), 7: (False, True)}
    promos = L.view_model_promos(models)
    assert sorted((p.snapshot_id, p.special_pos, p.ext_promo_id, p.text) for p in promos.collect()) == [
        (3, 0, "7", " b "), (3, 1, None, None)]
    plan = promos._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("split("), plan.count("from_json(")) == (1, 1)


def test_usual_markup_reads_as_the_library_parser_does(monkeypatch):
    """Tag soup made up for the test, read with one match for each usual tag and without."""
    soup = ["<DIV Class='a  b' id=x ID=y hidden>1 &lt; 2 &amp; 3</Div >", "<p>a<p/>b<li>c<li/>d</li><br/><hr />", "<a href=/x/>k</a><a href=/x/ >l",
            '<i a="1"b="2"><i a = "3"><i a==4><i a=5"6><i a="&amp;&copy=7"><i "8"><i/a=9>', "<td a=''>\xa0<td\xa0b>x<my-tag x:y='>'>y</my-tag>",
            "a<!-- - b -->c<!-->d--><!-- e -- >f--><!---->g", "<script>if (a<b) '<p>'</SCRIPT >h<style><b></style><title><b>i</title>",
            "<!DOCTYPE html><b>1 < 2 <3></ b><>j</></zz>", "<b>k<div l='", "<b>m &amp", "<b", "n", "", None]
    pages = pa.array([*soup, "".join(filter(None, soup)), "".join(filter(None, soup[::-1]))])
    quick = html.node_arrays(pages)
    monkeypatch.setattr(html, "USUAL_MARKUP", re.compile("(?!)"))
    assert quick.to_pylist() == html.node_arrays(pages).to_pylist()


def test_usual_pages_need_one_match_for_each_tag(monkeypatch):
    def unexpected(self, i):
        raise AssertionError(self.rawdata[i:])

    monkeypatch.setattr(HTMLParser, "parse_starttag", unexpected)
    page = "<html><body class='a'><!-- b --><p id=c>d &amp; e<br/><img src=\"f\" hidden></p></body></html>"
    assert [n["tag"] for n in html.node_arrays(pa.array([page])).to_pylist()[0]] == ["html", "body", "p", "#text", "br", "img"]


def test_memory_of_the_parse_does_not_grow_with_the_batch():
    page = "<div class='unit'><p>one <b>two</b></p></div>" * 2000

    def peak(pages):
        tracemalloc.start()
        sizes = [len(part) for part in html.parse_nodes.func(iter([pages]))]
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return sum(sizes), top

    (few, of_few), (many, of_many) = peak(pa.array([page] * 12)), peak(pa.array([page] * 24))
    assert (few, many) == (12, 24)
    assert of_many < 1.5 * of_few


def test_pages_parsed_in_parts_keep_their_order():
    pages = pa.array(["<p>a", None, "", "<b>" + "x" * html.PARSED_BYTES, "<i>c", None])
    parts = list(html.parse_nodes.func(iter([pages, pages[:0], pages[4:]])))
    assert len(parts) > 2
    assert [page for part in parts for page in part.to_pylist()] == html.node_arrays(pages).to_pylist() + html.node_arrays(pages[4:]).to_pylist()
