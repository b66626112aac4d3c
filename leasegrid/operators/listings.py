"""Listing-page extraction: embedded view models, the rent-widget chain and promotions.

Two listing templates exist. View-model pages embed one script line
``<variable> = {...};`` holding floor plans with their units and the
specials. Widget pages load a vendor script (site id, move-in date), whose
floorplan list holds one card per plan, and one unit-list response per plan
holds the unit rows as an HTML table inside JSON.

Bodies are parsed once into node arrays (see ``functions.html``) and only
for the kinds that need a tree; JSON is read with fixed schemas.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasegrid.functions import html as H
from leasegrid.functions.text import strip_ws
from leasegrid.functions.urls import query_param
from leasegrid.operators.asof import asof_latest

VIEW_MODEL_VARIABLE = "window.crest.jsonObjPropertyViewModel"

VIEW_MODEL_SCHEMA = (
    "allSpecials ARRAY<STRUCT<id: STRING, floorplanId: STRING, content: STRING, "
    "hasAvailableUnits: BOOLEAN>>, "
    "floorPlans ARRAY<STRUCT<id: STRING, applicationFee: DOUBLE, units: ARRAY<STRUCT<"
    "rent: DOUBLE, deposit: DOUBLE, earliestMoveInDate: STRING, isAvailable: BOOLEAN, "
    "leaseTerm: DOUBLE, building: STRING, floorNumber: DOUBLE, IsOnTopFloor: BOOLEAN, "
    "floorplanName: STRING, floorplanId: STRING, bedrooms: DOUBLE, bathrooms: DOUBLE, "
    "sqFt: DOUBLE, marketingName: STRING>>>>"
)

# Cell labels of a unit-list row, per field, in the order they are tried.
UNIT_LABELS = {
    "rent_usd": ["Starting At"],
    "deposit_usd": ["Deposit"],
    "available_date": ["Availability"],
    "building_name": ["Building Number"],
    "unit_number": ["Unit Number"],
}

# Script variables of the vendor script read by default.
SCRIPT_VARIABLES = ["site_id", "desiredMoveinDate"]


def _snake(name: str) -> str:
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


# View models --------------------------------------------------------------

def view_models(listings: DataFrame, variable: str = VIEW_MODEL_VARIABLE) -> DataFrame:
    """Listing snapshots holding the view-model line, with the parsed model.

    The first line containing ``variable`` is stripped of white space and
    ';', the ``'<variable> = '`` prefix is removed, and the rest is read as
    JSON. ``vm_ok`` is false when that text is not a JSON object.
    """
    prefix = f"{variable} = "
    # Each step is a transform of the one line, and the result a generated column: as plain
    # expressions they would be copied into every later filter and field that uses them.
    line = F.slice(F.filter(F.split(F.col("body"), "\n"), lambda l: l.contains(variable)), 1, 1)
    text = F.transform(line, lambda l: F.regexp_replace(strip_ws(l), r"^;+|;+$", ""))
    text = F.transform(text, lambda t: F.when(t.startswith(prefix), F.substr(t, F.lit(len(prefix) + 1))).otherwise(t))
    checked = F.transform(text, lambda t: F.struct(
        t.alias("text"), (F.try_parse_json(t).isNotNull() & strip_ws(t).startswith("{")).alias("ok")))
    model = F.transform(checked, lambda c: F.struct(
        c.ok.alias("vm_ok"), F.when(c.ok, F.from_json(c.text, VIEW_MODEL_SCHEMA)).alias("vm")))
    return (listings.filter(F.col("body").contains(variable))
            .select("snapshot_id", "url", "start_url", "fetched_at", F.explode(model).alias("model"))
            .select("snapshot_id", "url", "start_url", "fetched_at", "model.vm_ok", "model.vm"))


def ms_date(c: Column) -> Column:
    """UTC date of '/Date(ms)/' or '/Date(ms+hhmm)/' (either sign; the zone is ignored)."""
    ms = F.regexp_extract(c, r"^/Date\((-?\d+)([+-]\d+)?\)/$", 1)
    ms = ms.try_cast("long")
    # Years 1 to 9999; anything beyond is no date.
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.to_date(F.timestamp_millis(ms)))


def ms_date_valid(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^/Date\((-?\d+)([+-]\d+)?\)/$")


def view_model_units(models: DataFrame) -> DataFrame:
    """One unit record per floorPlans[i].units[j] of every parsed view model.

    ``admin_fee`` carries the floor plan's id and ``application_fee`` its
    application fee, as the crawl feed has always filled them.
    """
    plans = (models.filter("vm_ok")
             .select("snapshot_id", "url", "fetched_at",
                     F.posexplode(F.col("vm.floorPlans")).alias("plan_pos", "plan")))
    units = plans.select("snapshot_id", "url", "fetched_at", "plan_pos", "plan",
                         F.posexplode(F.col("plan.units")).alias("unit_pos", "u"))
    u = F.col("u")
    return units.select(
        "snapshot_id", F.col("plan_pos").cast("int"), F.col("unit_pos").cast("int"),
        F.col("url").alias("property_url"), F.col("fetched_at").alias("scraped_at"),
        u.rent.alias("rent_usd"), u.deposit.alias("deposit_usd"),
        F.col("plan.id").alias("admin_fee"), F.col("plan.applicationFee").alias("application_fee"),
        ms_date(u.earliestMoveInDate).alias("available_date"),
        ms_date_valid(u.earliestMoveInDate).alias("date_ok"),
        u.earliestMoveInDate.alias("raw_available_date"),
        u.isAvailable.alias("is_available"),
        u.leaseTerm.try_cast("int").alias("min_lease_term_months"),
        F.when(u.building != "N/A", u.building).alias("building_name"),
        u.floorNumber.try_cast("int").alias("floor_number"),
        u.IsOnTopFloor.alias("top_floor"),
        u.floorplanName.alias("floorplan_name"), u.floorplanId.alias("floorplan_id"),
        u.bedrooms.alias("num_bedrooms"), u.bathrooms.alias("num_bathrooms"),
        u.sqFt.try_cast("int").alias("square_footage"),
        u.marketingName.alias("unit_number"),
    )


def view_model_promos(models: DataFrame) -> DataFrame:
    """One promotion per allSpecials element; property_url is the page url."""
    s = F.col("s")
    return (models.filter("vm_ok")
            .select("snapshot_id", "url", "fetched_at",
                    F.posexplode(F.col("vm.allSpecials")).alias("special_pos", "s"))
            .select("snapshot_id", F.col("special_pos").cast("int"),
                    F.col("url").alias("property_url"), s.id.alias("ext_promo_id"),
                    s.floorplanId.alias("ext_floorplan_id"), s.content.alias("text"),
                    s.hasAvailableUnits.alias("has_available_units"),
                    F.col("fetched_at").alias("scraped_at")))


# Widget listings ------------------------------------------------------------

def with_tree(df: DataFrame, source: Column | None = None) -> DataFrame:
    """Add the node array of ``source`` (default: body) and drop the body."""
    return H.with_nodes(df, source)


def widget_configs(listings: DataFrame) -> DataFrame:
    """The Base64 config on the parent of the first div.headerWrapper of each page.

    One row per page carrying the attribute: ``json`` is the decoded text and
    ``ok`` is false when it is not Base64 of a UTF-8 JSON object.
    """
    tree = with_tree(listings.filter(F.col("body").contains("headerWrapper")))
    n = F.col("nodes")
    header = H.first(H.select(n, H.all_of(H.tag_is("div"), H.has_class("headerWrapper"))))
    parent = F.when(header.parent >= 0, H.node_at(n, header.parent))
    config = H.attr(parent, "data-widget-config")
    raw = F.try_to_binary(config, F.lit("base64"))
    text = raw.cast("string")
    ok = (raw.isNotNull() & F.is_valid_utf8(text) & strip_ws(text).startswith("{")
          & F.try_parse_json(text).isNotNull())
    return (tree.select("snapshot_id", "url", "fetched_at", config.alias("config"),
                        ok.alias("ok"), text.alias("json"))
            .filter(F.col("config").isNotNull()))


def promos_from_configs(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(promotion per page, rejected configs) of ``widget_configs`` rows."""
    fields = ["sliderTitle", "sliderDescription", "sliderDisclaimer"]
    parts = decoded.filter("ok").select(
        "snapshot_id", "url", "fetched_at",
        *[F.get_json_object("json", f"$.{f}").alias(f) for f in fields])
    for f in fields:
        frag = H.parse_nodes(F.when(F.col(f) != "", F.col(f)))
        texts = F.filter(H.texts(frag), lambda t: strip_ws(t) != "")
        parts = parts.withColumn(f, strip_ws(H.first(texts)))
    joined = strip_ws(F.array_join(F.filter(F.array(*[F.col(f) for f in fields]),
                                            lambda t: t.isNotNull() & (t != "")), "\n"))
    promos = parts.select("snapshot_id", F.col("url").alias("property_url"),
                          joined.alias("text"), F.col("fetched_at").alias("scraped_at"))
    rejects = decoded.filter(~F.col("ok")).select(
        "snapshot_id", F.lit("widget_config").alias("reason"))
    return promos, rejects


def widget_promos(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Promotion text of widget pages from the Base64 config on the header's parent.

    Returns (promos, rejects); pages whose config is not Base64 of a UTF-8
    JSON object are rejected.
    """
    return promos_from_configs(widget_configs(listings))


def script_vars(scripts: DataFrame, names: list[str] | None = None) -> DataFrame:
    """First ``var <name> = '<value>'`` of each name in vendor script bodies ('' if absent)."""
    names = names or SCRIPT_VARIABLES
    cols = [F.regexp_extract("body", rf"var\s+{re.escape(n)}\s*=\s*'([^']+)'", 1).alias(_snake(n))
            for n in names]
    return scripts.select("snapshot_id", "start_url", "fetched_at", *cols)


def _exploded(keep_empty: bool):
    return F.posexplode_outer if keep_empty else F.posexplode


def floorplan_cards(fp_lists: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Floor plan cards (#all_available_tab .rracFloorplan) of floorplan-list pages.

    With ``keep_empty`` a page without cards gives one row without ``card_pos``.

    Bathrooms come from the card text ('2 Bed | 2 Bath | 900 Sq. Ft.');
    id, name, bedrooms and size come from the data-* attributes, which
    replace the text values even when absent. ``onclick`` of the card's
    '.right-sec a' is kept for the unit-list request.
    """
    tree = with_tree(fp_lists)
    n = F.col("nodes")
    card_pred = H.all_of(H.has_class("rracFloorplan"),
                         H.has_ancestor(n, H.id_is("all_available_tab")))
    cards = tree.select("snapshot_id", "start_url", "fetched_at",
                        _exploded(keep_empty)(H.cut_out(n, card_pred)).alias("card_pos", "part"))
    part = F.col("part")
    card = part[0]

    def first_below(tag: str, class_name: str) -> Column:
        """The card's first ``tag`` inside an element of the given class, the card included."""
        return H.first(H.within(part, card, lambda d: (d.tag == tag) & F.exists(
            F.filter(d.anc, lambda a: a >= card.pre), lambda a: H.has_class(class_name)(H.node_at(part, a)))))

    decp_p = first_below("p", "decp")
    desc = H.first_own_text(decp_p)
    parts = F.transform(F.split(desc, r"\|"), lambda p: strip_ws(p))

    def word_of(pred):
        part = H.last(F.filter(parts, pred))
        return F.split(part, " ")[0]

    bath = word_of(lambda p: ~p.contains("Bed") & p.contains("Bath"))
    right_a = first_below("a", "right-sec")
    return cards.select(
        "snapshot_id", F.col("card_pos").cast("int"), "start_url", "fetched_at",
        H.attr(card, "data-id").alias("floorplan_id"),
        H.attr(card, "data-fpname").alias("floorplan_name"),
        H.attr(card, "data-bed").alias("num_bedrooms"),
        bath.alias("num_bathrooms"),
        H.attr(card, "data-size").alias("square_footage"),
        H.attr(right_a, "onclick").alias("onclick"),
    )


def unit_list_requests(fp_lists: DataFrame, scripts: DataFrame) -> DataFrame:
    """One unit-list request per card with an onclick, with its page's script values.

    Each floorplan list takes the vendor script of the same start_url fetched
    most recently at or before it (the script of its own crawl).
    """
    cards = floorplan_cards(fp_lists)
    vars_ = script_vars(scripts).withColumn(
        "_vals", F.struct("snapshot_id", "site_id", "desired_movein_date"))
    lists = fp_lists.select("snapshot_id", "start_url", "fetched_at")
    linked = asof_latest(lists, vars_, "start_url", "fetched_at", "_vals", "script")
    args = F.split(
        F.regexp_replace(F.regexp_replace("onclick", r"^getUnitListByFloor\(", ""), r"\);$", ""), ",")

    def arg(i: int) -> Column:
        return F.regexp_replace(F.try_element_at(args, F.lit(i + 1)), r"^[\s']+|[\s']+$", "")

    return (cards.filter(F.col("onclick").isNotNull() & (F.col("onclick") != ""))
            .join(linked.filter(F.col("script").isNotNull())
                  .select("snapshot_id", "script"), "snapshot_id")
            .select("snapshot_id", "start_url", "card_pos", "floorplan_id",
                    arg(1).alias("floorplan_code"), arg(2).alias("bedrooms_arg"),
                    F.col("script.site_id").alias("site_id"),
                    F.col("script.desired_movein_date").alias("movein_date"),
                    F.col("script.snapshot_id").alias("script_id")))


def _clean_value(v: Column) -> Column:
    """strip, then '$' off both ends, then ',' removed."""
    return F.regexp_replace(F.regexp_replace(strip_ws(v), r"^\$+|\$+$", ""), ",", "")


def _matrix_span(d: Column) -> Column:
    return (d.tag == "span") & F.coalesce(
        H.attr(d, "class").contains("term_plan_matrix_wrapper"), F.lit(False))


def row_cells(part: Column) -> Column:
    """Labels and candidate values of every table cell in a row's subtree.

    A cell's ``labels`` are the first own texts of its spans. Its value stands
    in its own text (``direct``), in price-matrix spans (``matrix``), or in the
    first text below another element (``nested``).
    """
    def cell(c: Column) -> Column:
        inside = H.subtree(part, c)
        children = F.filter(inside, lambda d: (d.parent == c.pre) & (d.tag != H.TEXT))
        return F.struct(
            F.transform(F.filter(children, H.tag_is("span")), H.first_own_text).alias("labels"),
            F.filter(c.own_texts, lambda t: strip_ws(t) != "").alias("direct"),
            F.flatten(F.transform(F.filter(inside, _matrix_span), lambda m: m.own_texts)).alias("matrix"),
            H.first(F.flatten(F.transform(F.filter(children, lambda d: d.tag != "span"),
                                          lambda d: H.texts(H.subtree(part, d))))).alias("nested"))

    return F.transform(H.within(part, part[0], H.tag_is("td")), cell)


def labelled_value(cells: Column, labels: list[str]) -> Column:
    """Value of the cells that carry the first label found."""
    values = []
    for label in labels:
        found = F.filter(cells, lambda c: F.exists(c.labels, lambda t: F.coalesce(t.contains(label), F.lit(False))))
        direct = F.flatten(F.transform(found, lambda c: c.direct))
        matrix = F.flatten(F.transform(found, lambda c: c.matrix))
        nested = H.first(F.filter(F.transform(found, lambda c: c.nested), lambda t: t.isNotNull()))
        values.append(F.when(F.size(direct) > 0, _clean_value(F.array_join(direct, " ")))
                      .when(F.size(matrix) > 0, _clean_value(F.array_join(matrix, " ")))
                      .when(nested != "", strip_ws(nested)))
    return F.coalesce(*values)


def unit_rows(unit_lists: DataFrame, labels: dict[str, list[str]] | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per tr.unitlisting of unit-list responses (HTML in the JSON field 'str').

    With ``keep_empty`` a response without units gives one row without ``row_pos``.
    """
    labels = labels or UNIT_LABELS
    tree = with_tree(unit_lists, F.get_json_object("body", "$.str"))
    n = F.col("nodes")
    rows = tree.select("snapshot_id", "start_url", "floorplan_id", "fetched_at",
                       _exploded(keep_empty)(H.cut_out(n, H.all_of(H.tag_is("tr"), H.has_class("unitlisting"))))
                       .alias("row_pos", "part"))
    part = F.col("part")
    lease = H.first(H.within(part, part[0], H.all_of(H.tag_is("a"), H.attr_starts("id", "goto_lease_"),
                                                     H.has_attr("href"))))
    rows = rows.select("snapshot_id", "row_pos", "start_url", "floorplan_id", "fetched_at",
                       row_cells(part).alias("cells"), H.attr(lease, "href").alias("href"))
    values = {k: labelled_value(F.col("cells"), v) for k, v in labels.items()}
    href = F.col("href")
    link_ok = F.coalesce(href.contains("?"), F.lit(False))
    building = F.coalesce(F.when(link_ok, query_param(href, "BuildingID")), values["building_name"])
    term = F.when(link_ok, query_param(href, "Term"))

    def blank_null(c: Column) -> Column:
        return F.when(c != "", c)

    return rows.select(
        "snapshot_id", F.col("row_pos").cast("int"), "start_url", "floorplan_id", "fetched_at",
        blank_null(values["unit_number"]).alias("unit_number"),
        blank_null(values["rent_usd"]).alias("rent_usd"),
        blank_null(values["deposit_usd"]).alias("deposit_usd"),
        blank_null(building).alias("building_name"),
        blank_null(term).alias("min_lease_term_months"),
        values["available_date"].alias("availability"),
    )


def rent_matrix(unit_lists: DataFrame) -> DataFrame:
    """Every rent in the price matrix of each unit: one row per lease term and move-in month.

    The matrix is a table with terms ('12 months') on one side and months ('March
    2026') on the other. A cell that spans several of them holds for each. Cells
    without an amount give no row.
    """
    tree = with_tree(unit_lists, F.get_json_object("body", "$.str"))
    rows = tree.select("snapshot_id", F.posexplode(H.cut_out(
        F.col("nodes"), H.all_of(H.tag_is("tr"), H.has_class("unitlisting")))).alias("row_pos", "part"))
    part = F.col("part")
    table = H.once(H.first(H.within(part, part[0], _matrix_span)), lambda m: H.first(H.within(part, m, H.tag_is("table"))))
    rows = H.table_grid(rows.withColumn("cells", row_cells(part)), H.table_cells(part, table), "slots")
    rows = rows.select("snapshot_id", "row_pos", labelled_value(F.col("cells"), UNIT_LABELS["unit_number"]).alias("unit_number"), "slots")

    slots = F.col("slots")
    entries = rows.select("snapshot_id", "row_pos", "unit_number", F.explode(F.filter(slots, lambda s: (s.row > 0) & (s.col > 0))).alias("s"),
                          F.filter(slots, lambda s: (s.row == 0) | (s.col == 0)).alias("headings"))
    s = F.col("s")
    headings = F.transform(F.filter("headings", lambda h: (h.row == s.row) | (h.col == s.col)), lambda h: h.text)
    terms = F.filter(F.transform(headings, lambda h: F.regexp_extract(h, r"(?i)^(\d+)\s*mo", 1)), lambda t: t != "")
    months = F.filter(F.transform(headings, lambda h: F.try_to_date(h, "MMMM yyyy")), lambda m: m.isNotNull())
    return entries.select(
        "snapshot_id", F.col("row_pos").cast("int"), "unit_number", H.first(terms).try_cast("smallint").alias("min_lease_term_months"),
        H.first(months).alias("movein_month"), _clean_value(s.text).try_cast("decimal(8,2)").alias("rent_usd")).where(
        "min_lease_term_months IS NOT NULL AND movein_month IS NOT NULL AND rent_usd IS NOT NULL")


def normalize_availability(rows: DataFrame, text: str = "availability",
                           scraped: str = "fetched_at") -> DataFrame:
    """Available date and flag from availability text, relative to the scrape date.

    'available now' (any case) is the scrape date; 'M-D-YYYY' (padded or not)
    is that date; no text gives nulls; anything else is invalid.
    """
    raw = strip_ws(F.col(text))
    today = F.to_date(F.col(scraped))
    is_now = F.lower(raw) == "available now"
    is_mdy = raw.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$")
    parsed = F.when(is_mdy, F.try_to_date(raw, "M-d-yyyy"))
    date = F.when(is_now, today).otherwise(parsed)
    blank = F.col(text).isNull() | (raw == "")
    valid = blank | date.isNotNull()
    return rows.withColumns({
        "available_date": date,
        "is_available": date <= today,
        "availability_ok": valid,
    })


def link_chain(listings: DataFrame, scripts: DataFrame, fp_lists: DataFrame,
               unit_lists: DataFrame) -> DataFrame:
    """Tie each unit-list response to its crawl's listing, vendor script and card.

    The responses of a crawl follow each other on one start_url, so the chain
    is walked backwards: the unit list takes the latest floorplan list at or
    before it, that list its latest vendor script, and that script its latest
    listing. The card is the one of that floorplan list whose data-id equals
    the unit list's floorplan id. Responses missing any link give no row.
    """
    ids = ["unit_list_id"]
    chain = unit_lists.select(F.col("snapshot_id").alias("unit_list_id"), "start_url", "floorplan_id", "fetched_at")
    for name, earlier in (("floorplan_list_id", fp_lists), ("script_id", scripts), ("listing_id", listings)):
        events = earlier.select("start_url", "fetched_at", F.struct("snapshot_id", "fetched_at").alias("_response"))
        found = asof_latest(chain, events, "start_url", "fetched_at", "_response", "_found")
        chain = found.filter(F.col("_found").isNotNull()).select(
            *ids, F.col("_found.snapshot_id").alias(name), "start_url", "floorplan_id", "_found.fetched_at")
        ids.append(name)
    cards = floorplan_cards(fp_lists).select(
        F.col("snapshot_id").alias("floorplan_list_id"), "card_pos", "floorplan_id")
    return chain.join(cards, ["floorplan_list_id", "floorplan_id"]).select(
        "unit_list_id", "listing_id", "script_id", "floorplan_list_id", "card_pos", "start_url", "floorplan_id")


def extraction_counts(fp_lists: DataFrame, unit_lists: DataFrame) -> DataFrame:
    """Cards per floorplan list and unit rows per unit list, zeros included."""
    n = F.col("nodes")
    card_pred = H.all_of(H.has_class("rracFloorplan"),
                         H.has_ancestor(n, H.id_is("all_available_tab")))
    plans = with_tree(fp_lists).select(
        "snapshot_id", F.lit("property").alias("level"), "start_url",
        F.lit(None).cast("string").alias("floorplan_id"),
        F.coalesce(F.size(H.select(n, card_pred)), F.lit(0)).cast("long").alias("count"))
    rows = with_tree(unit_lists, F.get_json_object("body", "$.str")).select(
        "snapshot_id", F.lit("floorplan").alias("level"), "start_url", "floorplan_id",
        F.coalesce(F.size(H.select(n, H.all_of(H.tag_is("tr"), H.has_class("unitlisting")))),
                   F.lit(0)).cast("long").alias("count"))
    return plans.unionByName(rows)


COUNTS_DDL = "snapshot_id BIGINT, count BIGINT, level STRING"


def found_counts(cards: DataFrame, rows: DataFrame) -> DataFrame:
    """The same counts from cards and unit rows that were read with ``keep_empty``, so without another parse."""
    def count(found: DataFrame, level: str, place: str) -> DataFrame:
        return found.groupBy("snapshot_id").agg(F.count(place).alias("count")).withColumn("level", F.lit(level))

    return count(cards, "property", "card_pos").unionByName(count(rows, "floorplan", "row_pos"))
