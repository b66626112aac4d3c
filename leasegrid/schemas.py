"""Fixed schemas of the stored tables, the raw crawl records and page snapshots.

Stored tables carry the relational types of the listing database (DECIMAL for
money and room counts, SMALLINT lease terms, UTC timestamps). Raw records keep
every crawled field as text; conforming casts them to the stored types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

TABLE_DDL = {
    "management_companies": (
        "company_id INT, name STRING, website STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "blocklist_rules": "rule_id INT, list_name STRING, line STRING",
    "properties": (
        "property_id BIGINT, property_name STRING, city STRING, state STRING, url STRING, "
        "template_engine STRING, address STRING, postal_code STRING, company_id INT, "
        "created_at TIMESTAMP, updated_at TIMESTAMP, updated_source STRING"
    ),
    "floorplans": (
        "floorplan_id BIGINT, property_id BIGINT, plan_name STRING, bedrooms DECIMAL(2,1), "
        "bathrooms DECIMAL(2,1), square_footage INT, external_floorplan_id STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "apartment_units": (
        "unit_id BIGINT, property_id BIGINT, floorplan_id BIGINT, unit_number STRING, "
        "floor_number INT, building_name STRING, is_on_top_floor BOOLEAN, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "price_history": (
        "scraped_at TIMESTAMP, unit_id BIGINT, rent_usd DECIMAL(8,2), deposit_usd DECIMAL(8,2), "
        "min_lease_term_months SMALLINT, is_available BOOLEAN, available_date DATE"
    ),
    "page_snapshots": (
        "snapshot_id BIGINT, kind STRING, url STRING, start_url STRING, floorplan_id STRING, "
        "fetched_at TIMESTAMP, date_header STRING, body STRING"
    ),
    "resource_requests": (
        "request_id BIGINT, snapshot_id BIGINT, url STRING, resource_type STRING, "
        "requested_at TIMESTAMP"
    ),
    "unit_records": (
        "record_id BIGINT, fetched_at TIMESTAMP, scraped_at STRING, property_url STRING, "
        "rent_usd STRING, deposit_usd STRING, admin_fee STRING, application_fee STRING, "
        "available_date STRING, is_available STRING, min_lease_term_months STRING, "
        "building_name STRING, floor_number STRING, top_floor STRING, floorplan_name STRING, "
        "floorplan_id STRING, num_bedrooms STRING, num_bathrooms STRING, "
        "square_footage STRING, unit_number STRING"
    ),
    "property_records": (
        "record_id BIGINT, fetched_at TIMESTAMP, scraped_at STRING, template_engine STRING, "
        "company_name STRING, property_name STRING, url STRING, address STRING, city STRING, "
        "state STRING, postal_code STRING"
    ),
}

# Primary and unique keys of the stored tables (nulls never collide).
UNIQUE_KEYS = {
    "properties": {"pk": ["property_id"], "url": ["url"]},
    "floorplans": {"pk": ["floorplan_id"], "property_plan": ["property_id", "plan_name"]},
    "apartment_units": {
        "pk": ["unit_id"],
        "property_building_unit": ["property_id", "building_name", "unit_number"],
    },
    "price_history": {"pk": ["scraped_at", "unit_id"]},
}

# Foreign keys: (child table, reference name, child key columns, fk column, parent, pk).
REFERENCES = [
    ("properties", "company_id", ["property_id"], "company_id",
     "management_companies", "company_id"),
    ("floorplans", "property_id", ["floorplan_id"], "property_id", "properties", "property_id"),
    ("apartment_units", "property_id", ["unit_id"], "property_id", "properties", "property_id"),
    ("apartment_units", "floorplan_id", ["unit_id"], "floorplan_id", "floorplans", "floorplan_id"),
    ("price_history", "unit_id", ["scraped_at", "unit_id"], "unit_id",
     "apartment_units", "unit_id"),
]


def schema_of(name: str) -> StructType:
    """StructType of a stored table or raw record table by name."""
    return _parse_datatype_string(TABLE_DDL[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]
