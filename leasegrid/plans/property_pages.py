"""Indexing jobs over company index, location and property page snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.functions import html as H
from leasegrid.operators import property_load
from leasegrid.operators import property_pages as P
from leasegrid.operators.ids import assign_ids
from leasegrid.session import checkpointed, ensure_utc, new_work_dir
from leasegrid.sources.rejects import write_rejects
from leasegrid.sources.tables import read_snapshots, read_table
from leasegrid.sources.warehouse import Warehouse

PROPERTY_PAGE_COMPANY = "Harrow Lane Residential"
LOCATION_PAGE_COMPANY = "Crestmark Living"


def _kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    ensure_utc(spark)
    return read_snapshots(spark, root, kind)


def _fields(spark: SparkSession, root: str) -> DataFrame:
    return P.property_page_fields(_kind(spark, root, "property"))


def classify_template(spark: SparkSession, root: str) -> DataFrame:
    """Template engine of every property and listing page."""
    ensure_utc(spark)
    pages = read_snapshots(spark, root).filter(F.col("kind").isin("property", "listing"))
    return P.classify_unparsed(pages).select("snapshot_id", "template_engine")


def discover_links(spark: SparkSession, root: str, allowed_domains: list[str] | None = None) -> DataFrame:
    """Property links of company index pages, resolved to absolute urls."""
    return P.discover_links(_kind(spark, root, "index"), allowed_domains)


def pick_jsonld(spark: SparkSession, root: str) -> DataFrame:
    """Property metadata block picked from the JSON-LD scripts of property pages."""
    pages = P.pick_jsonld(P.with_tree(_kind(spark, root, "property")))
    return pages.filter(F.col("jsonld").isNotNull()).select("snapshot_id", "jsonld.name",
                                                            "jsonld.street_address", "jsonld.locality",
                                                            "jsonld.region", "jsonld.postal_code")


def footer_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct text lines of the second footer column of property pages."""
    pages = P.footer_lines(P.with_tree(_kind(spark, root, "property")))
    return pages.select("snapshot_id", F.posexplode("footer").alias("line_pos", "line")) \
        .withColumn("line_pos", F.col("line_pos").cast("int"))


def extract_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Phone, e-mail and remaining address lines of property page footers."""
    pages = P.footer_lines(P.with_tree(_kind(spark, root, "property")))
    c = P.contacts(F.col("footer"))
    return pages.filter(F.size("footer") > 0).select(
        "snapshot_id", c.phone.alias("phone"), c.email.alias("email"),
        F.array_join(c.address_lines, "\n").alias("address_lines"))


def tag_addresses(spark: SparkSession, root: str) -> DataFrame:
    """US address parts tagged in the footer address lines of property pages."""
    fields = _fields(spark, root)
    return fields.filter(F.col("footer").isNotNull()).select("snapshot_id", "tagged.*")


def merge_address(spark: SparkSession, root: str) -> DataFrame:
    """JSON-LD address, or all four parts from the footer when any is missing."""
    merged = P.merge_address(_fields(spark, root)).select(
        "snapshot_id", "address", "city", "state", "postal_code", "from_footer",
        "address_ok").transform(checkpointed)
    write_rejects(spark, merged.filter(~F.col("address_ok")).select(
        "snapshot_id", F.lit("incomplete_address").alias("reason")), "merge-address")
    return merged.filter("address_ok").select("snapshot_id", "address", "city", "state",
                                              "postal_code", "from_footer")


def listing_url(spark: SparkSession, root: str) -> DataFrame:
    """Listing-page url of every property page with a known template."""
    pages = P.classify_unparsed(_kind(spark, root, "property"))
    return pages.filter(F.col("template_engine").isNotNull()).select(
        "snapshot_id", P.listing_url(F.col("url"), F.col("template_engine")).alias("listing_url"))


def extract_property_items(spark: SparkSession, root: str,
                           company_name: str = PROPERTY_PAGE_COMPANY) -> DataFrame:
    """Property records assembled from property pages of known template."""
    return P.property_items(_fields(spark, root), company_name).drop("fetched_at")


def _record_rows(items: DataFrame) -> DataFrame:
    """Property records in the raw record layout, numbered by snapshot and position.

    Pass checkpointed items: numbering reads them more than once.
    """
    place = [c for c in ("snapshot_id", "card_pos") if c in items.columns]
    return assign_ids(items, None, place, "record_id").select(
        "record_id", "fetched_at",
        F.lit(None).cast("string").alias("scraped_at"), "template_engine", "company_name",
        "property_name", "url", "address", "city", "state", "postal_code")


def index_property_pages(spark: SparkSession, root: str,
                         company_name: str = PROPERTY_PAGE_COMPANY) -> DataFrame:
    """Classify, read JSON-LD and footer address, build listing urls, upsert properties.

    Returns the properties table after the load.
    """
    items = P.property_items(_fields(spark, root), company_name)
    # The load reads its batch several times (load time, ids, table and
    # rejects writes); checkpointing runs the page extraction once.
    rows = _record_rows(items.transform(checkpointed))
    wh = Warehouse(spark, root, new_work_dir(spark, "index-property-pages"))
    property_load.load_property_records(wh, rows)
    return wh.table("properties")


def _upsert_location_cards(spark: SparkSession, root: str, company_name: str) -> tuple[DataFrame, Warehouse]:
    """Read all location pages and upsert their cards; returns the card records and the tables."""
    records, rejects = P.location_cards(_kind(spark, root, "location"))
    records = records.transform(checkpointed)
    wh = Warehouse(spark, root, new_work_dir(spark, "location-cards"))
    rows = _record_rows(records.withColumn("company_name", F.lit(company_name)))
    load_id = property_load.load_property_records(wh, rows)
    wh.commit(f"{load_id}-cards", {"location_card_rejects": rejects})
    return records, wh


def index_location_cards(spark: SparkSession, root: str,
                         company_name: str = LOCATION_PAGE_COMPANY) -> DataFrame:
    """Property records of the community cards on company location pages."""
    records, _ = _upsert_location_cards(spark, root, company_name)
    return records.drop("fetched_at")


def load_location_cards(spark: SparkSession, root: str,
                        company_name: str = LOCATION_PAGE_COMPANY) -> DataFrame:
    """The properties table after the location pages' cards were upserted into it."""
    _, wh = _upsert_location_cards(spark, root, company_name)
    return wh.table("properties").select(
        "property_id", "url", "property_name", "address", "city", "state", "postal_code", "template_engine",
        "company_id", "updated_source")


def jsonld_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Metadata block of the best-ranked type on every property page."""
    return P.jsonld_by_priority(P.with_tree(_kind(spark, root, "property")))


def page_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Start tags per tag name in every HTML page body (a check of the page tree)."""
    ensure_utc(spark)
    pages = read_snapshots(spark, root).filter(
        F.col("kind").isin("index", "location", "property", "listing", "floorplan_list"))
    tags = P.with_tree(pages).select(
        "snapshot_id", F.explode(F.array_remove("nodes.tag", H.TEXT)).alias("tag"))
    return tags.groupBy("snapshot_id", "tag").agg(F.count("*").alias("n"))
