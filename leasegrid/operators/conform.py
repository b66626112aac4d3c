"""Conform raw crawl records to the stored types and width rules.

A record failing any rule is rejected whole; ``reason`` names the first
failing column. One projection computes the typed values and the reason,
so the rules run once per record and split into accepted and rejected
rows with two filters over the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasegrid.functions.numbers import flag, iso_date, iso_timestamp, plain_decimal, rounded_int
from leasegrid.functions.text import is_blank


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(fail, F.lit(name)) for name, fail in rules])


def conform_unit_records(records: DataFrame) -> DataFrame:
    """Typed unit records with ``ok`` and ``reason``.

    Keeps the raw text columns needed by loads (url, names) next to the
    typed ones.
    """
    c = F.col
    typed = {
        "scraped_ts": iso_timestamp(c("scraped_at")),
        "rent": plain_decimal(c("rent_usd"), 8, 2),
        "deposit": plain_decimal(c("deposit_usd"), 8, 2),
        "bedrooms": plain_decimal(c("num_bedrooms"), 2, 1),
        "bathrooms": plain_decimal(c("num_bathrooms"), 2, 1),
        "sqft": rounded_int(c("square_footage")),
        "floor": rounded_int(c("floor_number")),
        "lease": rounded_int(c("min_lease_term_months"), "smallint"),
        "available": flag(c("is_available")),
        "avail_date": iso_date(c("available_date")),
        "top": flag(c("top_floor")),
    }
    df = records.select("*", *[v.alias(k) for k, v in typed.items()])

    def optional(raw: str, value: str) -> Column:
        return c(raw).isNotNull() & c(value).isNull()

    def required(raw: str, value: str) -> Column:
        return is_blank(c(raw)) | c(value).isNull()

    rules = [
        ("property_url", is_blank(c("property_url"))),
        ("scraped_at", required("scraped_at", "scraped_ts")),
        ("rent_usd", required("rent_usd", "rent")),
        ("deposit_usd", optional("deposit_usd", "deposit")),
        ("num_bedrooms", required("num_bedrooms", "bedrooms")),
        ("num_bathrooms", required("num_bathrooms", "bathrooms")),
        ("square_footage", optional("square_footage", "sqft")),
        ("floor_number", optional("floor_number", "floor")),
        ("min_lease_term_months", optional("min_lease_term_months", "lease")),
        ("is_available", optional("is_available", "available")),
        ("available_date", optional("available_date", "avail_date")),
        ("unit_number", is_blank(c("unit_number")) | (F.length("unit_number") > 20)),
        ("floorplan_name", is_blank(c("floorplan_name")) | (F.length("floorplan_name") > 100)),
        ("building_name", F.length("building_name") > 20),
    ]
    reason = _first_failure(rules)
    return df.select(
        "record_id", "fetched_at", reason.isNull().alias("ok"), reason.alias("reason"),
        c("scraped_ts").alias("scraped_at"), "property_url",
        c("rent").alias("rent_usd"), c("deposit").alias("deposit_usd"),
        c("bedrooms").alias("num_bedrooms"), c("bathrooms").alias("num_bathrooms"),
        c("sqft").alias("square_footage"), c("floor").alias("floor_number"),
        c("lease").alias("min_lease_term_months"), c("available").alias("is_available"),
        c("avail_date").alias("available_date"), c("top").alias("top_floor"),
        "building_name", "unit_number", "floorplan_name",
    )


def conform_property_records(records: DataFrame) -> DataFrame:
    """Property records with ``ok`` and ``reason`` by the properties table rules.

    Values are checked as given: no trimming or re-casing ('Texas' fails
    the two-letter state rule).
    """
    c = F.col
    rules = [
        ("company_name", is_blank(c("company_name"))),
        ("property_name", is_blank(c("property_name")) | (F.length("property_name") > 255)),
        ("url", is_blank(c("url"))),
        ("city", is_blank(c("city")) | (F.length("city") > 50)),
        ("state", is_blank(c("state")) | (F.length("state") != 2)),
        ("template_engine", is_blank(c("template_engine")) | (F.length("template_engine") > 50)),
        ("postal_code", F.length("postal_code") > 10),
    ]
    reason = _first_failure(rules)
    return records.select("*", reason.isNull().alias("ok"), reason.alias("reason"))


def with_defaults(df: DataFrame, batch_time) -> DataFrame:
    """Fill created_at, updated_at with the batch time and updated_source with 'manual'.

    Values already present are kept. ``batch_time`` is one value per batch,
    so reruns with the same time give equal rows.
    """
    t = F.lit(batch_time).cast("timestamp")
    cols = set(df.columns)

    def given(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None)

    return df.withColumns({
        "created_at": F.coalesce(given("created_at").cast("timestamp"), t),
        "updated_at": F.coalesce(given("updated_at").cast("timestamp"), t),
        "updated_source": F.coalesce(given("updated_source").cast("string"), F.lit("manual")),
    })
