"""Company index, location and property pages into property records.

Index pages list property links; location pages hold one community card
per property; property pages carry JSON-LD metadata and a footer with the
address and contacts. All selection is done with array expressions over the
page's node array (``functions.html``); the only per-row Python is the
parse and the Unicode NFKD of footer lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasegrid.functions import html as H
from leasegrid.functions.text import nfkd_all, strip_ws
from leasegrid.functions.urls import collapse_path_slashes, host, resolve_url

# Host domain -> template engine, tried in order.
DOMAIN_TEMPLATES = {
    "crestmark-living.example": "udr",
    "brightspan-living.example": "bespark",
}


def _script_src_contains(text: str):
    return H.all_of(H.tag_is("script"), H.attr_contains("src", text))


# Template engine -> page markers (node predicates), tried in order.
MARKER_TEMPLATES = {
    "repli360": [_script_src_contains("rentwidget360.example")],
    "udr": [H.all_of(H.tag_is("div"), H.has_class("crest-component"))],
}

# JSON-LD types that identify a property block.
JSONLD_TYPES = ["Apartment", "ApartmentComplex", "LocalBusiness", "WebSite"]
# The same types by how closely they describe the property, best first.
JSONLD_RANKS = [["Apartment", "ApartmentComplex", "LocalBusiness"], ["WebSite"]]

# Templates whose footer layout has an address rule.
FOOTER_TEMPLATES = ["repli360"]

# First phone number or e-mail address in a text line.
# A number of ten digits, grouped 3-3-4, with an optional country code; not part of a longer one.
PHONE_PATTERN = r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
# A local part and a host with a top-level name, both without white space or separators.
EMAIL_PATTERN = r"[^\s@<>(),;:]+@[^\s@<>(),;:]+\.\p{Alpha}{2,}"

# The line that ends an address: '[street,] city, ST 12345[-6789]'. The part before the
# last comma may also run street and city together.
ADDRESS_END = r"^(?:(.*\S)\s*,\s*)?([^,]+?)\s*,\s*([A-Za-z]{2})\.?\s+(\d{5}(?:-\d{4})?)$"
# A numbered street with optional directionals, street type and unit.
DIRECTIONS = r"N|S|E|W|NE|NW|SE|SW|North|South|East|West"
STREET_TYPES = (r"St|Street|Ave|Avenue|Blvd|Boulevard|Dr|Drive|Rd|Road|Ln|Lane|Way|Ct|Court|"
                r"Pl|Place|Pkwy|Parkway|Cir|Circle|Ter|Terrace|Hwy|Highway|Trl|Trail|Sq|Square|Loop|Row")
UNIT = r"(?:,?\s+(Apt|Unit|Suite|Ste|#)\.?\s*([\w-]+))?"
STREET_LINE = (rf"^(\d+[A-Za-z]?)\s+(?:({DIRECTIONS})\.?\s+)?(.+?)(?:\s+({STREET_TYPES})\.?)?"
               rf"(?:\s+({DIRECTIONS})\.?)?{UNIT}$")
# Street and city run together: the city starts after the last street type.
RUN_TOGETHER = rf"^(\d.*\s(?:{STREET_TYPES})\b\.?{UNIT})\s+(\S.*)$"

_ADDRESS = "address STRING, city STRING, state STRING, postal_code STRING, together STRING"


def with_tree(df: DataFrame) -> DataFrame:
    """Add the node array of the body and drop the body."""
    return H.with_nodes(df)


def engine_of_host(url: Column, domains: dict | None = None) -> Column:
    """Engine of the first domain of ``domains`` contained in the url's host, else null."""
    domains = DOMAIN_TEMPLATES if domains is None else domains
    h = host(url)
    return F.coalesce(*(F.when(h.contains(domain), F.lit(engine)) for domain, engine in domains.items()),
                      F.lit(None).cast("string"))


def template_engine(url: Column, nodes: Column, domains: dict | None = None,
                    markers: dict | None = None) -> Column:
    """First domain of ``domains`` contained in the url's host, else first engine
    of ``markers`` with a marker node in the page, else null."""
    markers = MARKER_TEMPLATES if markers is None else markers
    marked = [F.when(F.exists(nodes, pred), F.lit(engine)) for engine, preds in markers.items() for pred in preds]
    return F.coalesce(engine_of_host(url, domains), *marked)


def classify_pages(pages: DataFrame, domains: dict | None = None,
                   markers: dict | None = None) -> DataFrame:
    """Template engine of each page (pages carry ``nodes``)."""
    return pages.withColumn("template_engine",
                            template_engine(F.col("url"), F.col("nodes"), domains, markers))


def classify_unparsed(pages: DataFrame, domains: dict | None = None,
                      markers: dict | None = None) -> DataFrame:
    """Template engine of each page (pages carry ``body``); only pages that their
    host leaves open are parsed, the others have null ``nodes``."""
    undecided = F.when(engine_of_host(F.col("url"), domains).isNull(), F.col("body"))
    return classify_pages(H.with_nodes(pages, undecided), domains, markers)


def in_community_list(nodes: Column):
    """Predicate: a property's article in the community list of an index page."""
    return H.all_of(H.tag_is("article"), H.attr_equals("data-comp", "property"),
                    H.has_ancestor(nodes, H.has_class("community-list")))


def in_location_list(nodes: Column):
    """Predicate: an entry of a search page's list of locations."""
    return H.has_class("location-list__item")


def discover_links(index_pages: DataFrame, allowed_domains: list[str] | None = None,
                   place=in_community_list) -> DataFrame:
    """Links inside elements that ``place`` accepts, resolved against the page's url.

    With ``allowed_domains``, only links to these domains and those below them.
    """
    n = F.col("nodes")
    pred = H.all_of(H.tag_is("a"), H.has_attr("href"), H.has_ancestor(n, place(n)))
    links = (with_tree(index_pages)
             .select("snapshot_id", "url", F.posexplode(H.select(n, pred)).alias("link_pos", "a"))
             .select("snapshot_id", F.col("link_pos").cast("int"),
                     resolve_url(F.col("url"), H.attr(F.col("a"), "href")).alias("url")))
    if allowed_domains:
        h = host(F.col("url"))
        ok = F.lit(False)
        for d in allowed_domains:
            d = d.lower()
            ok = ok | (h == d) | h.endswith("." + d)
        links = links.filter(F.coalesce(ok, F.lit(False)))
    return links


def follow_location_links(search_pages: DataFrame, location_pages: DataFrame,
                          allowed_domains: list[str] | None = None) -> DataFrame:
    """Each location page that a search page links to, with the cards it last showed.

    Only the latest snapshot of each location url is parsed.
    """
    links = discover_links(search_pages, allowed_domains, in_location_list).select(
        "snapshot_id", F.col("url").alias("location_url"))
    links = links.join(search_pages.select("snapshot_id", F.col("url").alias("search_url")), "snapshot_id").select(
        "search_url", "location_url").distinct()
    latest = location_pages.groupBy("url").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("_last"))
    pages = location_pages.join(latest.select("_last.snapshot_id"), "snapshot_id", "left_semi")
    cards = with_tree(pages).select(
        F.col("url").alias("location_url"), "snapshot_id", "fetched_at",
        F.coalesce(F.size(H.select(F.col("nodes"), H.has_class("community-card"))), F.lit(0)).cast("long").alias("n_cards"))
    return links.join(cards, "location_url").select("search_url", "location_url", "snapshot_id", "fetched_at", "n_cards")


def jsonld_blocks(n: Column, accepted: list[str]) -> Column:
    """The accepted JSON-LD blocks of a page in document order.

    Blocks that are not JSON objects or lack ``@type`` are skipped; ``@type``
    may be a string or a list. ``rank`` is the block's best place in
    ``JSONLD_RANKS``, 0 for the best.
    """
    scripts = H.select(n, H.all_of(H.tag_is("script"),
                                   H.attr_equals("type", "application/ld+json")))
    blocks = F.transform(scripts, lambda s: F.array_join(s.own_texts, ""))

    def has_type(types: Column, names: list[str]) -> Column:
        return F.coalesce(F.arrays_overlap(types, F.array(*[F.lit(a) for a in names])), F.lit(False))

    def block_info(text: Column, pos: Column) -> Column:
        is_obj = strip_ws(text).startswith("{") & F.try_parse_json(text).isNotNull()
        t = F.get_json_object(text, "$['@type']")
        types = F.when(strip_ws(t).startswith("["), F.from_json(t, "array<string>")) \
            .otherwise(F.array(t))
        ok = is_obj & t.isNotNull() & has_type(types, accepted)
        rank = F.coalesce(*(F.when(has_type(types, names), F.lit(i)) for i, names in enumerate(JSONLD_RANKS)),
                          F.lit(len(JSONLD_RANKS)))
        return F.struct(
            ok.alias("ok"), rank.alias("rank"), pos.alias("pos"),
            F.get_json_object(text, "$.name").alias("name"),
            F.get_json_object(text, "$.address.streetAddress").alias("street_address"),
            F.get_json_object(text, "$.address.addressLocality").alias("locality"),
            F.get_json_object(text, "$.address.addressRegion").alias("region"),
            F.get_json_object(text, "$.address.postalCode").alias("postal_code"),
        )

    return F.filter(F.transform(blocks, block_info), lambda b: b.ok)


def pick_jsonld(pages: DataFrame, accepted: list[str] | None = None) -> DataFrame:
    """Metadata of the last accepted JSON-LD block per page (pages carry ``nodes``)."""
    return pages.withColumn("jsonld", H.last(jsonld_blocks(F.col("nodes"), accepted or JSONLD_TYPES)))


def jsonld_by_priority(pages: DataFrame) -> DataFrame:
    """The block of the best-ranked type per page, the last one if several share it.

    ``differs`` tells whether :func:`pick_jsonld` takes another block. Pages
    without an accepted block give no row (pages carry ``nodes``).
    """
    found = pages.select("snapshot_id", jsonld_blocks(F.col("nodes"), JSONLD_TYPES).alias("blocks")).filter(
        F.size("blocks") > 0)
    best = F.array_min(F.transform("blocks", lambda b: b["rank"]))
    return found.withColumn("best", best).withColumn(
        "block", H.last(F.filter("blocks", lambda b: b["rank"] == F.col("best")))).select(
        "snapshot_id", "block.name", "block.street_address", "block.locality", "block.region", "block.postal_code",
        (F.col("block.pos") != H.last(F.col("blocks")).pos).alias("differs"))


def footer_texts(pages: DataFrame) -> DataFrame:
    """Stripped NFKD text lines of the second footer column (``footer``), in page order.

    Node: .dmFooterResp .dmRespColsWrapper > .dmRespCol:nth-child(2).
    """
    n = F.col("nodes")
    col_pred = H.all_of(
        H.has_class("dmRespCol"), H.nth_child(2),
        H.parent_matches(n, H.all_of(H.has_class("dmRespColsWrapper"),
                                     H.has_ancestor(n, H.has_class("dmFooterResp")))))
    columns = H.select(n, col_pred)
    raw = F.flatten(F.transform(columns, lambda c: H.texts(H.subtree(n, c))))
    cleaned = F.filter(F.transform(nfkd_all(raw), lambda x: strip_ws(x)), lambda x: x != "")
    return pages.withColumn("footer", F.when(F.size(columns) > 0, cleaned))


def footer_lines(pages: DataFrame) -> DataFrame:
    """Distinct lines of :func:`footer_texts`, in order of first appearance."""
    return footer_texts(pages).withColumn("footer", F.array_distinct("footer"))


def contacts(lines: Column) -> Column:
    """Phone, e-mail and the remaining address lines of footer lines.

    A line is tried for a phone first, else an e-mail; it yields at most one
    kind and leaves the address lines when it matches. The last line of each
    kind wins.
    """
    kinds = F.transform(lines, lambda l: F.struct(
        F.when(l.rlike(PHONE_PATTERN), F.regexp_extract(l, PHONE_PATTERN, 0)).alias("phone"),
        F.when(~l.rlike(PHONE_PATTERN) & l.rlike(EMAIL_PATTERN),
               F.regexp_extract(l, EMAIL_PATTERN, 0)).alias("email"),
        l.alias("line")))
    phones = F.filter(F.transform(kinds, lambda k: k.phone), lambda x: x.isNotNull())
    emails = F.filter(F.transform(kinds, lambda k: k.email), lambda x: x.isNotNull())
    rest = F.transform(F.filter(kinds, lambda k: k.phone.isNull() & k.email.isNull()), lambda k: k.line)
    return F.struct(H.last(phones).alias("phone"), H.last(emails).alias("email"),
                    rest.alias("address_lines"))


def _part(text: Column, pattern: str, i: int) -> Column:
    v = F.regexp_extract(text, pattern, i)
    return F.when(v != "", v)


def addresses(lines: Column) -> Column:
    """All addresses in text lines, in order: street, city, state and postal code.

    Lines are read from first to last. One that ends in 'city, ST ZIP' completes an
    address, whose street stands on the same line or is the last numbered line since
    the address before it. So numbered names further up are no streets. Where street
    and city run together without a comma, ``together`` holds both, and they are
    parted after the last street type; :func:`known_cities` knows better.
    """
    def read(found: Column, line: Column) -> Column:
        street, place = _part(line, ADDRESS_END, 1), _part(line, ADDRESS_END, 2)
        whole = street.isNull() & place.rlike(r"^\d")
        address = F.struct(
            F.when(whole, _part(place, RUN_TOGETHER, 1)).otherwise(F.coalesce(street, found.street)).alias("address"),
            F.when(whole, _part(place, RUN_TOGETHER, 4)).otherwise(place).alias("city"),
            _part(line, ADDRESS_END, 3).alias("state"), _part(line, ADDRESS_END, 4).alias("postal_code"),
            F.when(whole, place).alias("together"))
        numbered = F.when(line.rlike(r"^\d"), line).otherwise(found.street)
        return F.when(place.isNull(), F.struct(numbered.alias("street"), found.addresses.alias("addresses"))).otherwise(
            F.struct(F.lit(None).cast("string").alias("street"), F.concat(found.addresses, F.array(address)).alias("addresses")))

    start = F.struct(F.lit(None).cast("string").alias("street"), F.array().cast(f"array<struct<{_ADDRESS}>>").alias("addresses"))
    return F.aggregate(lines, start, read, lambda found: found.addresses)


def known_cities(found: DataFrame, cities: DataFrame, key: list[str]) -> DataFrame:
    """Part street and city that run together at the longest city of ``cities`` they end in.

    ``found`` has the fields of :func:`addresses`, one address per row and ``key``.
    Without a known city the row stays as it is. Case does not count.
    """
    words = F.split("together", " ")
    ends = found.where("together IS NOT NULL").select(*key, F.explode(F.transform(
        F.sequence(F.lit(1), F.size(words)), lambda i: F.array_join(F.slice(words, i, F.size(words)), " "))).alias("end"))
    names = cities.select(F.lower("city").alias("name")).where("name <> ''").distinct()
    best = ends.join(names, F.lower("end") == F.col("name")).groupBy(*key).agg(F.max_by("end", F.length("end")).alias("known"))
    street = F.rtrim(F.expr("left(together, length(together) - length(known))"))
    return found.join(best, key, "left").withColumns({
        "address": F.when(F.col("known").isNull(), F.col("address")).when(street != "", street),
        "city": F.coalesce("known", "city")}).drop("known", "together")


def footer_addresses(pages: DataFrame, cities: DataFrame, key: str) -> DataFrame:
    """Every postal address in the footers of ``pages``, numbered from 0 in page order."""
    lines = contacts(F.col("footer")).address_lines
    found = footer_texts(with_tree(pages)).select(key, F.posexplode(addresses(lines)).alias("address_pos", "found"))
    return known_cities(found.select(key, F.col("address_pos").cast("int").alias("address_pos"), "found.*"), cities,
                        [key, "address_pos"])


def tag_address(lines: Column) -> Column:
    """Parts of the first address in text lines.

    Without a line that ends an address, the first numbered line is its street.
    The street's number, pre-directional, name, type, post-directional, unit type
    and id are told apart by its shape.
    """
    first = H.first(addresses(lines))
    street = F.when(first.isNotNull(), first.address).otherwise(H.first(F.filter(lines, lambda l: l.rlike(STREET_LINE))))
    names = ["address_number", "street_pre_directional", "street_name", "street_post_type", "street_post_directional",
             "occupancy_type", "occupancy_identifier"]
    return F.struct(*(_part(street, STREET_LINE, i).alias(name) for i, name in enumerate(names, 1)),
                    street.alias("address"), first.city.alias("city"), first.state.alias("state"),
                    first.postal_code.alias("postal_code"))


def property_page_fields(pages: DataFrame, domains: dict | None = None,
                         markers: dict | None = None) -> DataFrame:
    """All per-page fields of property pages: template, JSON-LD, footer, contacts, tags."""
    tree = classify_pages(with_tree(pages), domains, markers)
    tree = footer_lines(pick_jsonld(tree))
    return (tree.drop("nodes")
            .withColumn("contact", F.when(F.col("footer").isNotNull(), contacts(F.col("footer"))))
            .withColumn("tagged", tag_address(F.col("contact.address_lines"))))


def merge_address(fields: DataFrame, footer_templates: list[str] | None = None) -> DataFrame:
    """JSON-LD address if all four parts are non-empty, else all four from the footer.

    Pages needing the footer whose template has no footer rule are marked
    rejected (``address_ok`` false).
    """
    footer_templates = FOOTER_TEMPLATES if footer_templates is None else footer_templates
    j = F.col("jsonld")
    parts = [j.street_address, j.locality, j.region, j.postal_code]
    complete = F.lit(True)
    for p in parts:
        complete = complete & F.coalesce(p != "", F.lit(False))
    t = F.col("tagged")
    has_rule = F.coalesce(F.col("template_engine").isin(footer_templates), F.lit(False))
    return fields.select(
        "*",
        F.when(complete, j.street_address).otherwise(t.address).alias("address"),
        F.when(complete, j.locality).otherwise(t.city).alias("city"),
        F.when(complete, j.region).otherwise(t.state).alias("state"),
        F.when(complete, j.postal_code).otherwise(t.postal_code).alias("postal_code"),
        (~complete).alias("from_footer"),
        (complete | has_rule).alias("address_ok"),
    )


def listing_url(url: Column, engine: Column) -> Column:
    """Listing-page url: 'floor-plans/' relative to the page, or for bespark
    '<last non-empty segment of the url>-floor-plans/'."""
    segment = H.last(F.filter(F.split(url, "/"), lambda x: x != ""))
    ref = F.when(engine == "bespark", F.concat(segment, F.lit("-floor-plans/"))) \
        .otherwise(F.lit("floor-plans/"))
    return resolve_url(url, ref)


def property_items(fields: DataFrame, company_name: str | None) -> DataFrame:
    """Property records of pages with a known template and an accepted address."""
    merged = merge_address(fields)
    return (merged.filter(F.col("template_engine").isNotNull() & F.col("address_ok"))
            .select("snapshot_id", "fetched_at", "template_engine",
                    F.lit(company_name).cast("string").alias("company_name"),
                    F.col("jsonld.name").alias("property_name"),
                    listing_url(F.col("url"), F.col("template_engine")).alias("url"),
                    "address", "city", "state", "postal_code"))


def location_cards(location_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Property records from community cards; returns (records, rejected cards).

    Cards without a link or a city line are skipped; a city line that is not
    exactly 'City, ST ZIP' rejects the card.
    """
    n = F.col("nodes")
    cards = (with_tree(location_pages)
             .select("snapshot_id", "url", "fetched_at",
                     F.posexplode(H.cut_out(n, H.has_class("community-card"))).alias("card_pos", "part")))
    part = F.col("part")

    def first_in_card(pred):
        return H.first(H.within(part, part[0], pred))

    link = first_in_card(H.all_of(H.tag_is("a"), H.has_class("community-card__title"), H.has_attr("href")))
    href = H.attr(link, "href")
    city_line = H.first_own_text(first_in_card(H.has_class("community-card__city-state")))
    title = H.first_own_text(first_in_card(H.has_class("community-card__title-link")))
    street = H.first_own_text(first_in_card(H.has_class("community-card__number-street")))
    kept = cards.select(
        "snapshot_id", F.col("card_pos").cast("int"), "url", "fetched_at",
        href.alias("href"), strip_ws(city_line).alias("city_line"),
        strip_ws(title).alias("property_name"), street.alias("address"),
    ).filter(F.coalesce(F.col("href") != "", F.lit(False))
             & F.coalesce(F.col("city_line") != "", F.lit(False)))
    halves = F.split(F.col("city_line"), ", ", 2)
    rest = F.split(F.try_element_at(halves, F.lit(2)), " ")
    valid = (F.size(halves) == 2) & F.coalesce(F.size(rest) == 2, F.lit(False))
    page_link = resolve_url(F.col("url"), F.col("href"))
    records = kept.filter(valid).select(
        "snapshot_id", "card_pos", "fetched_at", "property_name",
        collapse_path_slashes(F.concat(page_link, F.lit("/apartments-pricing"))).alias("url"),
        "address", halves[0].alias("city"), rest[0].alias("state"), rest[1].alias("postal_code"),
        F.lit("udr").alias("template_engine"))
    rejects = kept.filter(~valid).select("snapshot_id", "card_pos", "city_line",
                                         F.lit("city_line").alias("reason"))
    return records, rejects
