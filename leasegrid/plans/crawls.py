"""End-to-end listing crawls over page snapshots: extract, reject, feed and load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.operators import listings as L
from leasegrid.operators import unit_load
from leasegrid.operators.asof import asof_latest
from leasegrid.operators.lookup import crawled_property_url
from leasegrid.operators.records import as_raw_records
from leasegrid.session import checkpointed, ensure_utc, new_work_dir
from leasegrid.sources import feed
from leasegrid.sources.tables import read_snapshots, read_table
from leasegrid.sources.warehouse import Warehouse

RUN_TIME = dt.datetime(2026, 7, 4, 0, 0, 0)


def widget_unit_items(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unit items of widget crawls: each unit-list row joined to its crawl's card.

    Returns (items, rejects, counts): rows with unreadable availability, or without a
    floorplan card of their crawl, are rejected with a reason. Counts tell how many
    cards and rows each response held, zeros included; every page is parsed once.
    """
    lists = read_snapshots(spark, root, "floorplan_list")
    cards = L.floorplan_cards(lists, keep_empty=True).transform(checkpointed)
    rows = L.unit_rows(read_snapshots(spark, root, "unit_list"), keep_empty=True).transform(checkpointed)
    counts = L.found_counts(cards, rows)
    cards, rows = cards.filter("card_pos IS NOT NULL"), L.normalize_availability(rows.filter("row_pos IS NOT NULL"))
    linked = asof_latest(rows, lists, "start_url", "fetched_at", "snapshot_id", "floorplan_list_id")
    c = cards.select(F.col("snapshot_id").alias("floorplan_list_id"), "floorplan_id",
                     "floorplan_name", "num_bedrooms", "num_bathrooms", "square_footage")
    joined = linked.join(c, ["floorplan_list_id", "floorplan_id"], "left")
    ok = F.col("availability_ok") & F.col("floorplan_name").isNotNull()
    items = joined.filter(ok).select(
        "snapshot_id", "row_pos", "fetched_at", F.col("fetched_at").alias("scraped_at"),
        "start_url", "rent_usd", "deposit_usd",
        F.date_format("available_date", "yyyy-MM-dd").alias("available_date"),
        F.col("is_available").cast("string").alias("is_available"),
        "min_lease_term_months", "building_name", "floorplan_name", "floorplan_id",
        "num_bedrooms", "num_bathrooms", "square_footage", "unit_number")
    rejects = joined.filter(~ok).select(
        "snapshot_id", "row_pos",
        F.when(~F.col("availability_ok"), F.lit("availability"))
        .otherwise(F.lit("no_floorplan_card")).alias("reason"))
    return items, rejects, counts


def crawl_widget_listings(spark: SparkSession, root: str) -> DataFrame:
    """Widget crawl end to end; returns the records the load accepted."""
    wh, load_id = run_widget_crawl(spark, root)
    return wh.written("unit_load_accepted", load_id, unit_load.ACCEPTED_DDL)


def run_widget_crawl(spark: SparkSession, root: str) -> tuple[Warehouse, str]:
    """Promos, cards, unit rows and their counts, unit records, then the load."""
    ensure_utc(spark)
    work = new_work_dir(spark, "widget-crawl")
    # Promotions and their rejects both read the decoded configs: parse once.
    configs = L.widget_configs(read_snapshots(spark, root, "listing")).transform(checkpointed)
    promos, promo_rejects = L.promos_from_configs(configs)
    items, rejects, counts = widget_unit_items(spark, root)
    items = crawled_property_url(items, read_table(spark, root, "properties")).drop("start_url")
    wh = Warehouse(spark, root, f"{work}/tables")
    wh.commit("extract-00000000", {"widget_promos": promos,
                                   "widget_promo_rejects": promo_rejects,
                                   "widget_unit_rejects": rejects,
                                   "extraction_counts": counts})
    raw = as_raw_records(items, ["snapshot_id", "row_pos"])
    return wh, unit_load.load_unit_records(wh, raw)


def run_view_model_crawl(spark: SparkSession, root: str, job: str = "crestmark",
                         run_time: dt.datetime = RUN_TIME,
                         variable: str = L.VIEW_MODEL_VARIABLE) -> tuple[Warehouse, str, DataFrame]:
    """View-model crawl end to end: rejects, promos, item feed and the unit load."""
    ensure_utc(spark)
    work = new_work_dir(spark, "view-model-crawl")
    models = L.view_models(read_snapshots(spark, root, "listing"), variable).transform(checkpointed)
    units = L.view_model_units(models)
    promos = L.view_model_promos(models)
    rejects = models.filter(~F.col("vm_ok")).select(
        "snapshot_id", F.lit("view_model").alias("reason"))
    bad_dates = units.filter(~F.col("date_ok")).select(
        "snapshot_id", "plan_pos", "unit_pos", F.lit("earliestMoveInDate").alias("reason"))
    good = units.filter("date_ok")
    raw = as_raw_records(
        good.withColumn("fetched_at", F.col("scraped_at"))
        .withColumn("available_date", F.date_format("available_date", "yyyy-MM-dd")),
        ["snapshot_id", "plan_pos", "unit_pos"])
    feed.write_feed(raw.drop("fetched_at"), f"{work}/feed", job, run_time)
    wh = Warehouse(spark, root, f"{work}/tables")
    wh.commit("extract-00000000", {"view_model_rejects": rejects, "view_model_promos": promos,
                                   "view_model_date_rejects": bad_dates})
    load_id = unit_load.load_unit_records(wh, raw)
    return wh, load_id, units
