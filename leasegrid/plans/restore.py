"""Jobs that build the stored tables anew: from a database dump or from item feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.operators.property_load import load_property_records
from leasegrid.operators.unit_load import ACCEPTED_DDL, load_unit_records
from leasegrid.schemas import TABLE_DDL, columns_of, schema_of
from leasegrid.session import ensure_utc, new_work_dir
from leasegrid.sources import feed
from leasegrid.sources.dump import dumped_tables
from leasegrid.sources.warehouse import Warehouse

STORED = ["management_companies", "properties", "floorplans", "apartment_units", "price_history"]

log = logging.getLogger(__name__)


def restore_dump(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Restore all stored tables from dump files.

    Returns the restored rent history with its unit, plan, property and company.
    """
    ensure_utc(spark)
    wh = Warehouse(spark, None, new_work_dir(spark, "restored"))
    wh.commit("dump", dumped_tables(spark, paths, {name: schema_of(name) for name in STORED}))
    companies, properties, plans, units, prices = (wh.table(name) for name in STORED)
    return (prices.join(units.select("unit_id", "unit_number", "building_name", "floorplan_id", "property_id"), "unit_id", "left")
            .join(plans.select("floorplan_id", "plan_name"), "floorplan_id", "left")
            .join(properties.select("property_id", "property_name", "company_id"), "property_id", "left")
            .join(companies.select("company_id", F.col("name").alias("company_name")), "company_id", "left")
            .select(*prices.columns, "unit_number", "building_name", "plan_name", "property_name", "company_name"))


def accepted_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Every unit record that the warehouse's loads accepted: values as stored, texts as given."""
    accepted = warehouse.written("unit_load_accepted", schema=ACCEPTED_DDL).select("record_id", "scraped_at", "rent_usd")
    texts = records.select("record_id", "property_url", "building_name", "unit_number")
    return texts.join(accepted, "record_id").select(*texts.columns, "scraped_at", "rent_usd")


def _fed_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All records of the feeds below ``path`` that match a glob, typed as the raw ``table``."""
    good, corrupt = feed.split_corrupt(feed.read_feed(
        spark, path, TABLE_DDL[table].replace("fetched_at TIMESTAMP", "fetched_at STRING")))
    if n := corrupt.count():
        log.warning("%d lines of %s are not JSON objects", n, path)
    return good.withColumn("fetched_at", F.col("fetched_at").try_cast("timestamp")).select(*columns_of(table))


def rebuild_from_feeds(spark: SparkSession, feeds: str, companies: DataFrame, property_job: str = "properties",
                       unit_job: str = "units") -> DataFrame:
    """Build properties, units and rent history from every feed folder below ``feeds``.

    Feeds are told apart by the job in their folder's name. Returns the accepted unit records.
    """
    ensure_utc(spark)
    wh = Warehouse(spark, None, new_work_dir(spark, "rebuilt"))
    wh.commit("companies", {"management_companies": companies})
    load_property_records(wh, _fed_records(spark, f"{feeds}/*{property_job}_data_*", "property_records"))
    units = _fed_records(spark, f"{feeds}/*{unit_job}_data_*", "unit_records")
    load_unit_records(wh, units)
    return accepted_records(wh, units)
