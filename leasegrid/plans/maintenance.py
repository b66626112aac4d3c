"""Audits and repairs of the stored tables, and raw-record checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasegrid.operators import integrity, records
from leasegrid.schemas import TABLE_DDL
from leasegrid.session import ensure_utc, new_work_dir
from leasegrid.sources.tables import read_table
from leasegrid.sources.warehouse import Warehouse

STORED = ["management_companies", "properties", "floorplans", "apartment_units", "price_history"]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {n: read_table(spark, root, n) for n in STORED}


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    """Primary and unique key values occurring more than once."""
    return integrity.audit_unique(_tables(spark, root))


def audit_references(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key points to no parent row."""
    return integrity.audit_references(_tables(spark, root))


def remove_companies(spark: SparkSession, root: str, company_ids: list[int] | None = None) -> DataFrame:
    """Remove companies (default: company 9); returns properties with references cleared.

    The new companies and properties versions are committed as one load,
    together with the list of those properties that their floorplans and
    units would block from removal.
    """
    company_ids = [9] if company_ids is None else company_ids
    t = _tables(spark, root)
    companies, props = integrity.remove_companies(t["management_companies"], t["properties"],
                                                  company_ids)
    blockers = integrity.removal_blockers(t["properties"], t["floorplans"],
                                          t["apartment_units"], company_ids)
    wh = Warehouse(spark, root, new_work_dir(spark, "remove-companies"))
    wh.commit("00000000", {"management_companies": companies, "properties": props,
                           "removal_blockers": blockers})
    return wh.table("properties").select("property_id", "company_id")


def normalize_property_urls(spark: SparkSession, root: str) -> DataFrame:
    """Property urls that collide once trailing slashes are removed."""
    return integrity.colliding_urls(_tables(spark, root)["properties"])


def merge_split_units(spark: SparkSession, root: str) -> DataFrame:
    """Price history with units split under a null building merged into the lowest id."""
    t = _tables(spark, root)
    units, prices = integrity.merge_split_units(t["apartment_units"], t["price_history"])
    wh = Warehouse(spark, root, new_work_dir(spark, "merge-split-units"))
    wh.commit("00000000", {"apartment_units": units, "price_history": prices},
              replaced=["apartment_units", "price_history"])
    if not integrity.audit_unique({n: wh.table(n) for n in ("apartment_units", "price_history")}).isEmpty():
        raise RuntimeError("duplicate keys after merging split units")
    return wh.written("price_history", "00000000", f"{TABLE_DDL['price_history']}, original_unit_id BIGINT").select(
        "scraped_at", "unit_id", "rent_usd", "original_unit_id")


def merge_duplicate_properties(wh: Warehouse) -> DataFrame:
    """Merge properties stored under several urls; returns the price history with each unit's property.

    The four tables are replaced in one load. It is planned anew if another load
    changes them meanwhile.
    """
    names = STORED[1:]
    load_id = wh.load(None, lambda state: integrity.merge_duplicate_properties({n: state.table(n) for n in names}), replaced=names)
    homes = wh.written("apartment_units", load_id).select("unit_id", "property_id")
    return wh.written("price_history", load_id).join(homes, "unit_id", "left").select("scraped_at", "unit_id", "property_id", "rent_usd")


def raw_unit_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Raw unit records without exact repeats, flagged where observations conflict."""
    ensure_utc(spark)
    return records.dedup_records(read_table(spark, root, "unit_records"))


def late_unit_records(spark: SparkSession, root: str, threshold_hours: float = 24.0) -> DataFrame:
    """Unit records fetched more than a day after their scrape time."""
    ensure_utc(spark)
    return records.late_records(read_table(spark, root, "unit_records"), threshold_hours)


# Reference SQL (DuckDB dialect) of the jobs above with their default
# parameters, over the tables registered as views under their names.

AUDIT_UNIQUE_SQL = """
SELECT 'properties' AS "table", 'pk' AS key_name, CAST(property_id AS VARCHAR) AS key_value,
       count(*) AS n
FROM properties WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1
UNION ALL
SELECT 'properties', 'url', url, count(*)
FROM properties WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'floorplans', 'pk', CAST(floorplan_id AS VARCHAR), count(*)
FROM floorplans WHERE floorplan_id IS NOT NULL GROUP BY floorplan_id HAVING count(*) > 1
UNION ALL
SELECT 'floorplans', 'property_plan', concat_ws('|', property_id, plan_name), count(*)
FROM floorplans WHERE property_id IS NOT NULL AND plan_name IS NOT NULL
GROUP BY property_id, plan_name HAVING count(*) > 1
UNION ALL
SELECT 'apartment_units', 'pk', CAST(unit_id AS VARCHAR), count(*)
FROM apartment_units WHERE unit_id IS NOT NULL GROUP BY unit_id HAVING count(*) > 1
UNION ALL
SELECT 'apartment_units', 'property_building_unit',
       concat_ws('|', property_id, building_name, unit_number), count(*)
FROM apartment_units
WHERE property_id IS NOT NULL AND building_name IS NOT NULL AND unit_number IS NOT NULL
GROUP BY property_id, building_name, unit_number HAVING count(*) > 1
UNION ALL
SELECT 'price_history', 'pk', concat_ws('|', strftime(scraped_at, '%Y-%m-%d %H:%M:%S'), unit_id),
       count(*)
FROM price_history WHERE scraped_at IS NOT NULL AND unit_id IS NOT NULL
GROUP BY scraped_at, unit_id HAVING count(*) > 1
"""

AUDIT_REFERENCES_SQL = """
SELECT 'properties' AS child_table, 'company_id' AS ref_name,
       CAST(property_id AS VARCHAR) AS child_key, CAST(company_id AS BIGINT) AS missing_id
FROM properties c WHERE company_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM management_companies p WHERE p.company_id = c.company_id)
UNION ALL
SELECT 'floorplans', 'property_id', CAST(floorplan_id AS VARCHAR), property_id
FROM floorplans c WHERE property_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM properties p WHERE p.property_id = c.property_id)
UNION ALL
SELECT 'apartment_units', 'property_id', CAST(unit_id AS VARCHAR), property_id
FROM apartment_units c WHERE property_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM properties p WHERE p.property_id = c.property_id)
UNION ALL
SELECT 'apartment_units', 'floorplan_id', CAST(unit_id AS VARCHAR), floorplan_id
FROM apartment_units c WHERE floorplan_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM floorplans p WHERE p.floorplan_id = c.floorplan_id)
UNION ALL
SELECT 'price_history', 'unit_id',
       concat_ws('|', strftime(scraped_at, '%Y-%m-%d %H:%M:%S'), unit_id), unit_id
FROM price_history c WHERE unit_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM apartment_units p WHERE p.unit_id = c.unit_id)
"""

REMOVE_COMPANIES_SQL = """
SELECT property_id, CASE WHEN company_id = 9 THEN NULL ELSE company_id END AS company_id
FROM properties
"""

COLLIDING_URLS_SQL = """
SELECT rtrim(url, '/') AS url_key, count(*) AS n, min(property_id) AS min_property_id,
       max(property_id) AS max_property_id
FROM properties GROUP BY rtrim(url, '/') HAVING count(*) >= 2
"""

MERGE_SPLIT_UNITS_SQL = """
WITH split AS (
  SELECT unit_id, min(unit_id) OVER (PARTITION BY property_id, unit_number) AS survivor,
         count(*) OVER (PARTITION BY property_id, unit_number) AS n
  FROM apartment_units WHERE building_name IS NULL),
moved AS (
  SELECT p.scraped_at, CASE WHEN s.n > 1 THEN s.survivor ELSE p.unit_id END AS unit_id,
         p.rent_usd, p.unit_id AS original_unit_id
  FROM price_history p LEFT JOIN split s ON p.unit_id = s.unit_id)
SELECT scraped_at, unit_id, arg_min(rent_usd, original_unit_id) AS rent_usd,
       min(original_unit_id) AS original_unit_id
FROM moved GROUP BY scraped_at, unit_id
"""

RAW_UNIT_DEDUP_SQL = """
WITH ranked AS (
  SELECT record_id, property_url, building_name, unit_number, scraped_at,
         row_number() OVER (
           PARTITION BY scraped_at, property_url, rent_usd, deposit_usd, admin_fee,
                        application_fee, available_date, is_available, min_lease_term_months,
                        building_name, floor_number, top_floor, floorplan_name, floorplan_id,
                        num_bedrooms, num_bathrooms, square_footage, unit_number
           ORDER BY fetched_at, record_id) AS rn
  FROM unit_records)
SELECT record_id,
       count(*) OVER (PARTITION BY property_url, building_name, unit_number, scraped_at) > 1
         AS is_conflict
FROM ranked WHERE rn = 1
"""

LATE_UNIT_RECORDS_SQL = r"""
WITH parsed AS (
  SELECT record_id, fetched_at,
         CASE WHEN regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(scraped_at AS TIMESTAMPTZ) END AS scraped
  FROM unit_records)
SELECT record_id, scraped AS scraped_at, fetched_at,
       (epoch_us(fetched_at) - epoch_us(scraped)) // 1000000 AS delay_s
FROM parsed WHERE epoch_us(fetched_at) - epoch_us(scraped) > 86400000000
"""
