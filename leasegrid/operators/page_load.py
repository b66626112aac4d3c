"""Load unit records straight from crawled pages, some pages at a time.

A crawl of a widget listing is a chain of responses on one start url: listing,
vendor script, floorplan list, then one unit list per floor plan. They may arrive
in different loads, so every load leaves the newest response of each kind behind as
a table, with whether its own chain was complete and, for floorplan lists, its cards.
The next load starts from there. That table becomes visible together with the loaded
rows, so a load that is repeated or dies sees the state that belongs to its pages.

Each page is parsed once; units, rejects and counts all come from that parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasegrid.operators import listings as L
from leasegrid.operators.asof import asof_latest
from leasegrid.operators.ids import assign_ids, max_id
from leasegrid.operators.promotions import with_page_property
from leasegrid.operators.records import raw_layout
from leasegrid.operators.unit_load import ACCEPTED_DDL, load_tables, plan_unit_load
from leasegrid.session import checkpointed
from leasegrid.sources.warehouse import Snapshot, Warehouse

CARD_FIELDS = ["floorplan_name", "num_bedrooms", "num_bathrooms", "square_footage"]
_CARD = f"card_pos INT, floorplan_id STRING, {', '.join(f'{name} STRING' for name in CARD_FIELDS)}"
#: Newest response of each kind on a start url.
OPEN_CRAWLS_DDL = ("start_url STRING, kind STRING, snapshot_id BIGINT, fetched_at TIMESTAMP, linked BOOLEAN, "
                   f"cards ARRAY<STRUCT<{_CARD}>>")
#: Where each loaded record stands.
ITEMS_DDL = "record_id BIGINT, snapshot_id BIGINT, item_pos INT"
#: Kinds of pages in the order in which a crawl fetches them.
KINDS = ["listing", "vendor_script", "floorplan_list", "unit_list"]


def page_order() -> list[Column]:
    """How crawled pages follow each other: by time, then by their step in a crawl."""
    return [F.col("fetched_at"), F.array_position(F.lit(KINDS), F.col("kind")), F.col("snapshot_id")]


def _chained(pages: DataFrame, cards: DataFrame, carried: DataFrame) -> DataFrame:
    """New and carried responses, each new one linked if the step before it is there and linked itself."""
    cards = cards.where("card_pos IS NOT NULL").groupBy("snapshot_id").agg(
        F.array_sort(F.collect_list(F.struct("card_pos", "floorplan_id", *CARD_FIELDS))).alias("cards"))
    new = pages.where("start_url IS NOT NULL").select("start_url", "kind", "snapshot_id", "fetched_at").join(
        cards, "snapshot_id", "left")
    steps = new.where(F.col("kind") == KINDS[0]).withColumn("linked", F.lit(True))
    chained = before = steps.select(*carried.columns).unionByName(carried.where(F.col("kind") == KINDS[0]))
    for kind in KINDS[1:3]:
        events = before.select("start_url", "fetched_at", F.struct("snapshot_id", "linked").alias("step"))
        steps = asof_latest(new.where(F.col("kind") == kind), events, "start_url", "fetched_at", "step", "previous")
        steps = steps.withColumn("linked", F.coalesce("previous.linked", F.lit(False))).select(*carried.columns)
        before = steps.unionByName(carried.where(F.col("kind") == kind)).transform(checkpointed)
        chained = chained.unionByName(before)
    return chained


def _widget_items(rows: DataFrame, chained: DataFrame) -> DataFrame:
    """Rows of unit lists with the first card of their floor plan, or the reason why they can't be loaded."""
    lists = chained.where((F.col("kind") == "floorplan_list") & F.col("linked"))
    events = chained.where("kind = 'floorplan_list'").select("start_url", "fetched_at", F.struct("snapshot_id", "linked").alias("step"))
    found = asof_latest(rows.where("row_pos IS NOT NULL"), events, "start_url", "fetched_at", "step", "list")
    cards = lists.select(F.col("snapshot_id").alias("list_id"), F.explode("cards").alias("card")).groupBy(
        "list_id", F.col("card.floorplan_id").alias("floorplan_id")).agg(F.min("card").alias("card"))
    joined = found.withColumn("list_id", F.col("list.snapshot_id")).join(cards, ["list_id", "floorplan_id"], "left")
    return L.normalize_availability(joined).select(
        "snapshot_id", F.col("row_pos").alias("item_pos"), "fetched_at", F.lit("unit_list").alias("kind"),
        F.col("start_url").alias("property_url"), "rent_usd", "deposit_usd", F.date_format("available_date", "yyyy-MM-dd").alias("available_date"),
        F.col("is_available").cast("string").alias("is_available"), "min_lease_term_months", "building_name", "floorplan_id",
        "unit_number", *(F.col(f"card.{name}").alias(name) for name in CARD_FIELDS),
        F.when(F.col("card").isNull(), "no_floorplan_card").when(~F.col("availability_ok"), "availability").alias("reason"))


def _view_model_items(models: DataFrame) -> DataFrame:
    """Units of view models, numbered across the floor plans of their page."""
    place = Window.partitionBy("snapshot_id").orderBy("plan_pos", "unit_pos")
    units = L.view_model_units(models).withColumns({
        "item_pos": (F.row_number().over(place) - 1).cast("int"), "fetched_at": F.col("scraped_at"), "kind": F.lit("listing"),
        "available_date": F.date_format("available_date", "yyyy-MM-dd"), "reason": F.lit(None).cast("string")})
    units = units.drop("plan_pos", "unit_pos", "date_ok", "raw_available_date", "scraped_at")
    return units.select(*(F.col(c) if c in ("snapshot_id", "item_pos", "fetched_at") else F.col(c).cast("string").alias(c)
                          for c in units.columns))


def plan_page_load(pages: DataFrame, state: Snapshot) -> dict[str, DataFrame]:
    """The rows that ``pages`` add to each table of ``state``."""
    pages = pages.where(F.col("kind").isin(KINDS)).transform(checkpointed)
    of_kind = {kind: pages.where(F.col("kind") == kind) for kind in KINDS}
    models = L.view_models(of_kind["listing"]).transform(checkpointed)
    cards = L.floorplan_cards(of_kind["floorplan_list"], keep_empty=True).transform(checkpointed)
    rows = L.unit_rows(of_kind["unit_list"], keep_empty=True).transform(checkpointed)

    chained = _chained(pages, cards, state.made("open_crawls", OPEN_CRAWLS_DDL)).transform(checkpointed)
    newest = F.max_by(F.struct("snapshot_id", "fetched_at", "linked", "cards"), F.struct("fetched_at", "snapshot_id"))
    open_crawls = chained.groupBy("start_url", "kind").agg(newest.alias("page")).select("start_url", "kind", "page.*")

    items = _view_model_items(models).unionByName(_widget_items(rows, chained), allowMissingColumns=True).transform(checkpointed)
    properties = state.table("properties")
    urls = properties.select("property_id", F.col("url").alias("stored_url"))
    good = with_page_property(items.where("reason IS NULL").drop("reason"), properties).join(urls, "property_id", "left")
    good = good.withColumns({"property_url": F.col("stored_url"), "scraped_at": F.col("fetched_at"),
                             "step": F.array_position(F.lit(KINDS), F.col("kind"))})
    last = max_id(state.made("loaded_items", ITEMS_DDL), "record_id")
    good = assign_ids(good, last, ["fetched_at", "step", "snapshot_id", "item_pos"], "record_id").transform(checkpointed)

    rejects = items.where("reason IS NOT NULL").select("snapshot_id", "item_pos", "reason").unionByName(
        models.where("NOT vm_ok").select("snapshot_id", F.lit(None).cast("int").alias("item_pos"), F.lit("view_model").alias("reason")))
    return load_tables(plan_unit_load(raw_layout(good), properties, state)) | {
        "open_crawls": open_crawls,
        "loaded_items": good.select("record_id", "snapshot_id", "item_pos"),
        "page_rejects": rejects,
        "extraction_counts": L.found_counts(cards, rows),
    }


def load_pages(warehouse: Warehouse, pages: DataFrame, load_id: str | None = None) -> str:
    """Load the units on ``pages`` as one visible load; returns the load id.

    Pages must come in the order of :func:`page_order` from one load to the next.
    However they are divided into loads, the tables end up with the same units and rents.
    """
    return warehouse.load(load_id, lambda state: plan_page_load(pages, state), replaced=["open_crawls"])


def loaded_rents(warehouse: Warehouse) -> DataFrame:
    """Accepted records of all page loads with their place on their page."""
    accepted = warehouse.written("unit_load_accepted", schema=ACCEPTED_DDL)
    return accepted.join(warehouse.written("loaded_items", schema=ITEMS_DDL), "record_id").select(
        "snapshot_id", "item_pos", "property_id", "building_name", "unit_number", "scraped_at", "rent_usd")
