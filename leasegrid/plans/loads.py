"""Conform, lookup and load jobs over a folder of stored tables and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.operators import conform, lookup, property_load, unit_load
from leasegrid.operators.ids import assign_ids as assign_ids_op
from leasegrid.operators.ids import max_id
from leasegrid.session import ensure_utc, new_work_dir
from leasegrid.sources.rejects import write_rejects
from leasegrid.sources.tables import read_table
from leasegrid.sources.warehouse import Warehouse, on_days


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def conform_unit_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw unit records cast to stored types; failing records carry their first failing column."""
    c = conform.conform_unit_records(_read(spark, root, "unit_records"))
    write_rejects(spark, c.filter(~F.col("ok")).select("record_id", "reason"),
                  "conform-unit-records")
    return c.select("record_id", "ok", "reason", "rent_usd", "deposit_usd", "num_bedrooms",
                    "num_bathrooms", "min_lease_term_months", "is_available", "available_date")


def conform_property_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw property records checked against the properties table rules."""
    c = conform.conform_property_records(_read(spark, root, "property_records"))
    write_rejects(spark, c.filter(~F.col("ok")).select("record_id", "reason"),
                  "conform-property-records")
    return c.select("record_id", "ok", "reason")


def insert_defaults(spark: SparkSession, root: str, batch_time=None) -> DataFrame:
    """Insert defaults of property records for one batch time (default: latest fetch time)."""
    records = _read(spark, root, "property_records")
    if batch_time is None:
        batch_time = records.agg(F.max("fetched_at")).first()[0]
    return conform.with_defaults(records, batch_time).select(
        "record_id", "created_at", "updated_at", "updated_source")


def crawl_targets(spark: SparkSession, root: str, company_id: int = 1) -> DataFrame:
    """Property urls the listing crawl of one company starts from."""
    return lookup.crawl_targets(_read(spark, root, "properties"), company_id)


def attach_company(spark: SparkSession, root: str) -> DataFrame:
    """Company id of each property record by exact company name."""
    matched, rejects = lookup.attach_company(_read(spark, root, "property_records"),
                                             _read(spark, root, "management_companies"))
    write_rejects(spark, rejects.select("record_id", "reason"), "attach-company")
    return matched.select("record_id", "company_id")


def attach_property(spark: SparkSession, root: str, normalize: bool = False) -> DataFrame:
    """Property id of each unit record by exact url."""
    matched, rejects = lookup.attach_property(_read(spark, root, "unit_records"),
                                              _read(spark, root, "properties"), normalize)
    write_rejects(spark, rejects.select("record_id", "reason"), "attach-property")
    return matched.select("record_id", "property_id")


def _screened_units(spark: SparkSession, root: str):
    records = _read(spark, root, "unit_records")
    screened, _ = unit_load.screen_records(records, _read(spark, root, "properties"))
    return screened


def get_or_create_floorplans(spark: SparkSession, root: str) -> DataFrame:
    """Floorplans table after creating plans first seen among the screened unit records."""
    stored = _read(spark, root, "floorplans")
    new = unit_load.new_floorplans(_screened_units(spark, root), stored)
    cols = ["property_id", "plan_name", "bedrooms", "bathrooms", "square_footage"]
    return (unit_load.stored_floorplans(stored).select(*cols, F.lit(False).alias("is_new"))
            .unionByName(new.select(*cols, F.lit(True).alias("is_new"))))


def get_or_create_units(spark: SparkSession, root: str, null_building: str = "same") -> DataFrame:
    """Units table after creating units first seen among the screened unit records."""
    units = _read(spark, root, "apartment_units")
    plans = _read(spark, root, "floorplans").select("floorplan_id", "plan_name")
    rows = unit_load.resolve_units(_screened_units(spark, root), units, null_building)
    cols = unit_load.UNIT_KEY + ["plan_name", "floor_number", "is_on_top_floor"]
    stored = (unit_load.unit_keys(units, "same").join(plans, "floorplan_id", "left")
              .select(*cols, F.lit(False).alias("is_new")))
    new = unit_load.first_units(rows).select(*cols, F.lit(True).alias("is_new"))
    return stored.unionByName(new)


def append_prices(spark: SparkSession, root: str) -> DataFrame:
    """Rent observations appended by a load: first per (scrape time, unit), none stored before."""
    rows = unit_load.resolve_units(_screened_units(spark, root),
                                   _read(spark, root, "apartment_units"))
    stored = on_days(_read(spark, root, "price_history"), "scraped_at", unit_load.scrape_days(rows))
    accepted, rejects = unit_load.dedupe_prices(rows, stored)
    appended = accepted.select("record_id", "scraped_at", "property_id", "building_name",
                               "unit_number", "rent_usd")
    # The appended rows and the duplicate-key rejects become visible together;
    # stored history rows are never rewritten.
    wh = _warehouse(spark, root, "append-prices")
    wh.commit("00000000", {"appended_prices": appended, "price_rejects": rejects})
    return wh.written("appended_prices", "00000000",
                      "record_id BIGINT, scraped_at TIMESTAMP, property_id BIGINT, "
                      "building_name STRING, unit_number STRING, rent_usd DECIMAL(8,2)")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Unit ids for the units new in the batch, above the stored maximum, in arrival order."""
    units = _read(spark, root, "apartment_units")
    rows = unit_load.resolve_units(_screened_units(spark, root), units)
    new = unit_load.first_units(rows)
    with_ids = assign_ids_op(new, max_id(units, "unit_id"),
                             ["first_fetched_at", "first_record_id"], "unit_id")
    return with_ids.select(*unit_load.UNIT_KEY, "unit_id")


def _warehouse(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    ensure_utc(spark)
    return Warehouse(spark, root, new_work_dir(spark, purpose))


def load_unit_records(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole unit_records batch; returns the accepted records as written."""
    wh = _warehouse(spark, root, "unit-load")
    load_id = unit_load.load_unit_records(wh, read_table(spark, root, "unit_records"))
    return wh.written("unit_load_accepted", load_id, unit_load.ACCEPTED_DDL)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one unit load: read, accepted, rejected per reason, rows created per table."""
    wh = _warehouse(spark, root, "unit-load")
    records = read_table(spark, root, "unit_records")
    load_id = unit_load.load_unit_records(wh, records)
    return unit_load_report(wh, records, load_id)


def unit_load_report(wh: Warehouse, records: DataFrame, load_id: str) -> DataFrame:
    def total(metric: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n")).select(
            F.lit(metric).alias("metric"), F.lit(None).cast("string").alias("reason"), "n")

    rejected = (wh.written("unit_load_rejects", load_id, unit_load.REJECTS_DDL)
                .groupBy("reason").agg(F.count("*").alias("n"))
                .select(F.lit("rejected").alias("metric"), "reason", "n"))
    parts = [
        total("read", records),
        total("accepted", wh.written("unit_load_accepted", load_id, unit_load.ACCEPTED_DDL)),
        rejected,
        total("new_floorplans", wh.written("floorplans", load_id)),
        total("new_units", wh.written("apartment_units", load_id)),
        total("new_prices", wh.written("price_history", load_id)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_property_records(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the property_records batch; returns the properties table after the load."""
    wh = _warehouse(spark, root, "property-load")
    property_load.load_property_records(wh, read_table(spark, root, "property_records"))
    return wh.table("properties").select(
        "property_id", "url", "property_name", "address", "city", "state", "postal_code",
        "template_engine", "company_id", "updated_source")


# Reference SQL (DuckDB dialect) of the jobs above with their default
# parameters, over the tables registered as views under their names.

CRAWL_TARGETS_SQL = """
SELECT property_id, url FROM properties
WHERE company_id = 1 AND url IS NOT NULL AND url <> ''
"""

ATTACH_COMPANY_SQL = """
SELECT r.record_id, c.company_id
FROM property_records r
JOIN (SELECT name, min(company_id) AS company_id FROM management_companies GROUP BY name) c
  ON r.company_name = c.name
"""

ATTACH_PROPERTY_SQL = """
SELECT r.record_id, p.property_id
FROM unit_records r
JOIN (SELECT url, min(property_id) AS property_id FROM properties GROUP BY url) p
  ON r.property_url = p.url
WHERE r.property_url <> ''
"""

INSERT_DEFAULTS_SQL = """
SELECT record_id, t AS created_at, t AS updated_at, 'manual' AS updated_source
FROM property_records, (SELECT max(fetched_at) AS t FROM property_records)
"""

# Property records with the first failing rule, shared by the property-record SQL below.
PROPERTY_RECORD_CHECKS_SQL = """
WITH checked AS (
  SELECT *, CASE
    WHEN company_name IS NULL OR company_name = '' THEN 'company_name'
    WHEN property_name IS NULL OR property_name = '' OR length(property_name) > 255 THEN 'property_name'
    WHEN url IS NULL OR url = '' THEN 'url'
    WHEN city IS NULL OR city = '' OR length(city) > 50 THEN 'city'
    WHEN state IS NULL OR state = '' OR length(state) <> 2 THEN 'state'
    WHEN template_engine IS NULL OR template_engine = '' OR length(template_engine) > 50
      THEN 'template_engine'
    WHEN length(postal_code) > 10 THEN 'postal_code'
  END AS reason
  FROM property_records)"""

CONFORM_PROPERTY_RECORDS_SQL = PROPERTY_RECORD_CHECKS_SQL + """
SELECT record_id, reason IS NULL AS ok, reason FROM checked
"""

# Typed unit records with the first failing rule, shared by the unit-record SQL below.
UNIT_RECORD_CHECKS_SQL = r"""
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2}')
         THEN TRY_CAST(scraped_at AS TIMESTAMPTZ) END AS ts,
    CASE WHEN NOT regexp_matches(rent_usd, '[$,+]') THEN TRY_CAST(rent_usd AS DECIMAL(8,2)) END AS rent,
    CASE WHEN NOT regexp_matches(deposit_usd, '[$,+]')
         THEN TRY_CAST(deposit_usd AS DECIMAL(8,2)) END AS deposit,
    CASE WHEN NOT regexp_matches(num_bedrooms, '[$,+]')
         THEN TRY_CAST(num_bedrooms AS DECIMAL(2,1)) END AS beds,
    CASE WHEN NOT regexp_matches(num_bathrooms, '[$,+]')
         THEN TRY_CAST(num_bathrooms AS DECIMAL(2,1)) END AS baths,
    TRY_CAST(round(TRY_CAST(square_footage AS DECIMAL(38,9)), 0) AS INTEGER) AS sqft,
    TRY_CAST(round(TRY_CAST(floor_number AS DECIMAL(38,9)), 0) AS INTEGER) AS floor,
    TRY_CAST(round(TRY_CAST(min_lease_term_months AS DECIMAL(38,9)), 0) AS SMALLINT) AS lease,
    CASE WHEN lower(regexp_replace(is_available, '^\s+|\s+$', '', 'g')) IN ('true', 't', '1', 'yes')
           THEN true
         WHEN lower(regexp_replace(is_available, '^\s+|\s+$', '', 'g')) IN ('false', 'f', '0', 'no')
           THEN false END AS avail,
    CASE WHEN regexp_matches(available_date, '^\d{4}-\d{2}-\d{2}$')
         THEN TRY_CAST(available_date AS DATE) END AS adate,
    CASE WHEN lower(regexp_replace(top_floor, '^\s+|\s+$', '', 'g')) IN ('true', 't', '1', 'yes')
           THEN true
         WHEN lower(regexp_replace(top_floor, '^\s+|\s+$', '', 'g')) IN ('false', 'f', '0', 'no')
           THEN false END AS top
  FROM unit_records),
checked AS (
  SELECT *, CASE
    WHEN property_url IS NULL OR property_url = '' THEN 'property_url'
    WHEN scraped_at IS NULL OR scraped_at = '' OR ts IS NULL THEN 'scraped_at'
    WHEN rent_usd IS NULL OR rent_usd = '' OR rent IS NULL THEN 'rent_usd'
    WHEN deposit_usd IS NOT NULL AND deposit IS NULL THEN 'deposit_usd'
    WHEN num_bedrooms IS NULL OR num_bedrooms = '' OR beds IS NULL THEN 'num_bedrooms'
    WHEN num_bathrooms IS NULL OR num_bathrooms = '' OR baths IS NULL THEN 'num_bathrooms'
    WHEN square_footage IS NOT NULL AND sqft IS NULL THEN 'square_footage'
    WHEN floor_number IS NOT NULL AND floor IS NULL THEN 'floor_number'
    WHEN min_lease_term_months IS NOT NULL AND lease IS NULL THEN 'min_lease_term_months'
    WHEN is_available IS NOT NULL AND avail IS NULL THEN 'is_available'
    WHEN available_date IS NOT NULL AND adate IS NULL THEN 'available_date'
    WHEN unit_number IS NULL OR unit_number = '' OR length(unit_number) > 20 THEN 'unit_number'
    WHEN floorplan_name IS NULL OR floorplan_name = '' OR length(floorplan_name) > 100
      THEN 'floorplan_name'
    WHEN length(building_name) > 20 THEN 'building_name'
  END AS reason
  FROM typed)
"""

CONFORM_UNIT_RECORDS_SQL = UNIT_RECORD_CHECKS_SQL + """
SELECT record_id, reason IS NULL AS ok, reason, rent AS rent_usd, deposit AS deposit_usd,
       beds AS num_bedrooms, baths AS num_bathrooms, lease AS min_lease_term_months,
       avail AS is_available, adate AS available_date
FROM checked
"""


# Steps of the unit load: attach the property, resolve stored units (lowest
# id, null buildings equal), drop stored price keys, rank within the batch.
UNIT_LOAD_STEPS_SQL = UNIT_RECORD_CHECKS_SQL + """,
attached AS (
  SELECT c.*, p.property_id
  FROM checked c
  JOIN (SELECT url, min(property_id) AS property_id FROM properties GROUP BY url) p
    ON c.property_url = p.url
  WHERE c.reason IS NULL),
resolved AS (
  SELECT a.*, u.unit_id
  FROM attached a
  LEFT JOIN (SELECT property_id, building_name, unit_number, min(unit_id) AS unit_id
             FROM apartment_units GROUP BY property_id, building_name, unit_number) u
    ON a.property_id = u.property_id AND a.building_name IS NOT DISTINCT FROM u.building_name
   AND a.unit_number = u.unit_number),
fresh AS (
  SELECT * FROM resolved r
  WHERE NOT EXISTS (SELECT 1 FROM price_history h
                    WHERE h.unit_id = r.unit_id AND h.scraped_at = r.ts)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts, property_id, building_name, unit_number
                               ORDER BY fetched_at, record_id) AS rn
  FROM fresh),
accepted AS (SELECT * FROM ranked WHERE rn = 1)"""

ACCEPTED_UNIT_RECORDS_SQL = UNIT_LOAD_STEPS_SQL + """
SELECT record_id, property_id, building_name, unit_number, ts AS scraped_at, rent AS rent_usd,
       deposit AS deposit_usd, lease AS min_lease_term_months, avail AS is_available,
       adate AS available_date
FROM accepted
"""

# The unit load's accepted records: every rule passed, exact property url,
# and a price key neither stored nor taken by an earlier record of the batch.
LOAD_UNIT_RECORDS_SQL = ACCEPTED_UNIT_RECORDS_SQL

APPEND_PRICES_SQL = (
    "SELECT record_id, scraped_at, property_id, building_name, unit_number, rent_usd FROM ("
    + ACCEPTED_UNIT_RECORDS_SQL + ")"
)

GET_OR_CREATE_FLOORPLANS_SQL = UNIT_RECORD_CHECKS_SQL + """,
attached AS (
  SELECT c.*, p.property_id
  FROM checked c
  JOIN (SELECT url, min(property_id) AS property_id FROM properties GROUP BY url) p
    ON c.property_url = p.url
  WHERE c.reason IS NULL),
ranked AS (
  SELECT property_id, floorplan_name AS plan_name, beds, baths, sqft,
         row_number() OVER (PARTITION BY property_id, floorplan_name
                            ORDER BY fetched_at, record_id) AS rn
  FROM attached)
SELECT property_id, plan_name, bedrooms, bathrooms, square_footage, false AS is_new
FROM floorplans
UNION ALL
SELECT r.property_id, r.plan_name, r.beds, r.baths, r.sqft, true
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM floorplans f
                             WHERE f.property_id = r.property_id AND f.plan_name = r.plan_name)
"""

# Conformed unit records with an exactly matching property, shared below.
ATTACHED_UNIT_RECORDS_SQL = UNIT_RECORD_CHECKS_SQL + """,
attached AS (
  SELECT c.*, p.property_id
  FROM checked c
  JOIN (SELECT url, min(property_id) AS property_id FROM properties GROUP BY url) p
    ON c.property_url = p.url
  WHERE c.reason IS NULL),
stored_units AS (
  SELECT property_id, building_name, unit_number, min(unit_id) AS unit_id
  FROM apartment_units GROUP BY property_id, building_name, unit_number),
first_of_new_units AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.property_id, a.building_name, a.unit_number
                                   ORDER BY a.fetched_at, a.record_id) AS rn
    FROM attached a
    WHERE NOT EXISTS (SELECT 1 FROM stored_units s
                      WHERE s.property_id = a.property_id
                        AND s.building_name IS NOT DISTINCT FROM a.building_name
                        AND s.unit_number = a.unit_number))
  WHERE rn = 1)"""

GET_OR_CREATE_UNITS_SQL = ATTACHED_UNIT_RECORDS_SQL + """
SELECT s.property_id, s.building_name, s.unit_number, f.plan_name, u.floor_number,
       u.is_on_top_floor, false AS is_new
FROM stored_units s
JOIN apartment_units u ON u.unit_id = s.unit_id
LEFT JOIN floorplans f ON f.floorplan_id = u.floorplan_id
UNION ALL
SELECT property_id, building_name, unit_number, floorplan_name, floor, top, true
FROM first_of_new_units
"""

ASSIGN_IDS_SQL = ATTACHED_UNIT_RECORDS_SQL + """
SELECT property_id, building_name, unit_number,
       (SELECT max(unit_id) FROM apartment_units)
         + row_number() OVER (ORDER BY fetched_at, record_id) AS unit_id
FROM first_of_new_units
"""

LOAD_REPORT_SQL = UNIT_LOAD_STEPS_SQL + """
SELECT 'read' AS metric, NULL AS reason, count(*) AS n FROM unit_records
UNION ALL
SELECT 'accepted', NULL, count(*) FROM accepted
UNION ALL
SELECT 'rejected', reason, count(*) FROM checked WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'rejected', 'unknown_property', count(*) FROM checked c
WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM properties p WHERE p.url = c.property_url)
HAVING count(*) > 0
UNION ALL
SELECT 'rejected', 'duplicate_price', (SELECT count(*) FROM attached) - count(*) FROM accepted
HAVING (SELECT count(*) FROM attached) > count(*)
UNION ALL
SELECT 'new_floorplans', NULL, count(*) FROM (
  SELECT DISTINCT property_id, floorplan_name FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM floorplans f
                    WHERE f.property_id = a.property_id AND f.plan_name = a.floorplan_name))
UNION ALL
SELECT 'new_units', NULL, count(*) FROM (
  SELECT DISTINCT property_id, building_name, unit_number FROM accepted WHERE unit_id IS NULL)
UNION ALL
SELECT 'new_prices', NULL, count(*) FROM accepted
"""

# The properties table after the upsert: per url key (trailing '/' removed) the
# last accepted record sets the fields and the first one the company.
LOAD_PROPERTY_RECORDS_SQL = PROPERTY_RECORD_CHECKS_SQL + """,
accepted AS (
  SELECT c.*, m.company_id, rtrim(c.url, '/') AS url_key
  FROM checked c
  JOIN (SELECT name, min(company_id) AS company_id FROM management_companies GROUP BY name) m
    ON c.company_name = m.name
  WHERE c.reason IS NULL),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, record_id DESC)
           AS last_rn,
         row_number() OVER (PARTITION BY url_key ORDER BY fetched_at, record_id) AS first_rn
  FROM accepted),
last_rec AS (SELECT * FROM ranked WHERE last_rn = 1),
first_rec AS (SELECT url_key, company_id, fetched_at, record_id FROM ranked WHERE first_rn = 1)
SELECT s.property_id, s.url,
       CASE WHEN l.url_key IS NULL THEN s.property_name ELSE l.property_name END AS property_name,
       CASE WHEN l.url_key IS NULL THEN s.address ELSE l.address END AS address,
       CASE WHEN l.url_key IS NULL THEN s.city ELSE l.city END AS city,
       CASE WHEN l.url_key IS NULL THEN s.state ELSE l.state END AS state,
       CASE WHEN l.url_key IS NULL THEN s.postal_code ELSE l.postal_code END AS postal_code,
       CASE WHEN l.url_key IS NULL THEN s.template_engine ELSE l.template_engine END
         AS template_engine,
       s.company_id,
       CASE WHEN l.url_key IS NULL THEN s.updated_source ELSE 'scrape' END AS updated_source
FROM properties s LEFT JOIN last_rec l ON s.url = l.url_key
UNION ALL
SELECT (SELECT max(property_id) FROM properties)
         + row_number() OVER (ORDER BY f.fetched_at, f.record_id),
       l.url_key, l.property_name, l.address, l.city, l.state, l.postal_code, l.template_engine,
       f.company_id, 'scrape'
FROM last_rec l JOIN first_rec f ON f.url_key = l.url_key
WHERE NOT EXISTS (SELECT 1 FROM properties s WHERE s.url = l.url_key)
"""
