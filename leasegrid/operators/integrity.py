"""Integrity audits and repairs of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasegrid.functions.text import strip_ws
from leasegrid.operators.lookup import url_key
from leasegrid.schemas import REFERENCES, UNIQUE_KEYS


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def audit_unique(tables: dict[str, DataFrame], keys: dict | None = None) -> DataFrame:
    """Key values occurring more than once; rows with a null key column never collide."""
    keys = keys or UNIQUE_KEYS
    parts = []
    for table, named in keys.items():
        if table not in tables:
            continue
        for key_name, cols in named.items():
            df = tables[table].select(*cols)
            for c in cols:
                df = df.filter(F.col(c).isNotNull())
            parts.append(
                df.groupBy(*cols).agg(F.count("*").alias("n")).filter("n > 1")
                .select(F.lit(table).alias("table"), F.lit(key_name).alias("key_name"),
                        _key_text(cols).alias("key_value"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_references(tables: dict[str, DataFrame], refs: list | None = None) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    refs = refs or REFERENCES
    parts = []
    for child, ref_name, child_key, fk, parent, pk in refs:
        if child not in tables or parent not in tables:
            continue
        parents = tables[parent].select(F.col(pk).alias("_pk")).distinct()
        rows = tables[child].filter(F.col(fk).isNotNull())
        orphans = rows.join(parents, rows[fk] == parents["_pk"], "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("child_table"), F.lit(ref_name).alias("ref_name"),
            _key_text(child_key).alias("child_key"), F.col(fk).cast("long").alias("missing_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def remove_companies(companies: DataFrame, properties: DataFrame,
                     company_ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """(companies without the removed rows, properties with their reference cleared)."""
    gone = F.col("company_id").isin(list(company_ids))
    kept = companies.filter(~gone)
    props = properties.withColumn(
        "company_id", F.when(F.coalesce(gone, F.lit(False)), F.lit(None).cast("int"))
        .otherwise(F.col("company_id")))
    return kept, props


def removal_blockers(properties: DataFrame, floorplans: DataFrame, units: DataFrame,
                     company_ids: list[int]) -> DataFrame:
    """Properties of the removed companies that their own children keep in place.

    Removing a company only clears its properties' reference; the properties
    themselves could not be removed while floorplans or units point to them
    (those references take no action on removal). One row per such property
    and child table with the number of children.
    """
    affected = (properties.filter(F.col("company_id").isin(list(company_ids)))
                .select("property_id"))
    parts = []
    for child_name, child in (("floorplans", floorplans), ("apartment_units", units)):
        counts = (child.filter(F.col("property_id").isNotNull())
                  .groupBy("property_id").agg(F.count("*").alias("n_children")))
        parts.append(affected.join(counts, "property_id").select(
            F.lit("properties").alias("parent_table"),
            F.col("property_id").cast("long").alias("parent_id"),
            F.lit(child_name).alias("child_table"), "n_children"))
    return parts[0].unionByName(parts[1])


def colliding_urls(properties: DataFrame) -> DataFrame:
    """Upsert keys (url without trailing '/') held by two or more properties."""
    return (properties.groupBy(url_key(F.col("url")).alias("url_key"))
            .agg(F.count("*").alias("n"), F.min("property_id").alias("min_property_id"),
                 F.max("property_id").alias("max_property_id"))
            .filter("n >= 2"))


def split_unit_survivors(units: DataFrame) -> DataFrame:
    """unit_id -> survivor for units stored twice or more under a null building."""
    nulls = units.filter(F.col("building_name").isNull())
    groups = (nulls.groupBy("property_id", "unit_number")
              .agg(F.min("unit_id").alias("survivor"), F.count("*").alias("n"))
              .filter("n > 1"))
    return nulls.join(groups, ["property_id", "unit_number"]).select("unit_id", "survivor")


def merge_split_units(units: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(units without merged rows, price history moved to each group's lowest unit id).

    Only history rows of merged units are re-keyed and de-duplicated (the
    lower original unit id wins a collision); all other rows pass through.
    """
    survivors = split_unit_survivors(units)
    units_out = units.join(survivors.filter("unit_id <> survivor").select("unit_id"),
                           "unit_id", "left_anti")
    return units_out, move_rents(prices, survivors)


def move_rents(prices: DataFrame, survivors: DataFrame) -> DataFrame:
    """Price history with the rows of each ``unit_id`` in ``survivors`` under its ``survivor``.

    The lower original unit id wins where two rows then share a scrape time.
    """
    p = prices.withColumn("original_unit_id", F.col("unit_id"))
    moved = p.join(survivors, "unit_id")
    untouched = p.join(survivors.select("unit_id"), "unit_id", "left_anti")
    cols = [c for c in prices.columns if c not in ("scraped_at", "unit_id")] + ["original_unit_id"]
    merged = (moved.groupBy("scraped_at", F.col("survivor").alias("unit_id"))
              .agg(F.min_by(F.struct(*cols), "original_unit_id").alias("r"))
              .select("scraped_at", "unit_id", "r.*"))
    return untouched.unionByName(merged)


def _lowest(rows: DataFrame, key: list, own_id: str) -> DataFrame:
    """``own_id`` and the lowest one with an equal key (nulls are equal), for keys that occur more than once."""
    keyed = rows.select(own_id, F.struct(*key).alias("_key"))
    groups = keyed.groupBy("_key").agg(F.min(own_id).alias("survivor"), F.count("*").alias("_n")).filter("_n > 1")
    return keyed.join(groups, "_key").select(own_id, "survivor")


def _repointed(rows: DataFrame, reference: str, survivors: DataFrame) -> DataFrame:
    """Rows whose reference to a merged row names the one that stays."""
    moved = survivors.select(F.col(survivors.columns[0]).alias(reference), F.col("survivor").alias("_new"))
    return rows.join(moved, reference, "left").withColumn(reference, F.coalesce("_new", reference)).select(*rows.columns)


def merge_duplicate_properties(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Properties stored under several urls as one, with their floorplans, units and rent history.

    Properties are the same if name, address, city and state are equal but for case
    and outer white space; without an address a property is like no other. Their
    floorplans are merged by name, their units by building and number. The lowest id
    stays everywhere. Returns the four tables; ``price_history`` also tells each
    row's ``original_unit_id``.
    """
    properties, floorplans, units = (tables[n] for n in ("properties", "floorplans", "apartment_units"))
    place = [F.lower(strip_ws(F.col(c))).alias(c) for c in ("property_name", "address", "city", "state")]
    same = _lowest(properties.filter("address IS NOT NULL"), place, "property_id")
    merged = same.select(F.col("survivor").alias("property_id")).distinct()

    floorplans, units = (_repointed(rows, "property_id", same) for rows in (floorplans, units))
    plans = _lowest(floorplans.join(merged, "property_id", "left_semi"), ["property_id", "plan_name"], "floorplan_id")
    homes = _lowest(units.join(merged, "property_id", "left_semi"), ["property_id", "building_name", "unit_number"], "unit_id")

    def staying(rows: DataFrame, survivors: DataFrame) -> DataFrame:
        own_id = survivors.columns[0]
        return rows.join(survivors.filter(F.col(own_id) != F.col("survivor")), own_id, "left_anti")

    return {"properties": staying(properties, same), "floorplans": staying(floorplans, plans),
            "apartment_units": staying(_repointed(units, "floorplan_id", plans), homes),
            "price_history": move_rents(tables["price_history"], homes)}
