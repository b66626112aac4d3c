"""Set-based load of raw unit records into floorplans, units and rent history.

Every rule is checked before anything is created: conforming, the exact
property url, and the price key (scraped_at, unit). Only records passing all
of them create floorplans and units, so a rejected record leaves no trace.
Rejection happens before ranking: among the surviving records the earliest
in arrival order (fetched_at, record_id) wins a contested price key and
defines a new floorplan or unit.

Per-key "first record" choices are ``min_by`` aggregates, which combine
map-side, so a property holding a large share of the batch is reduced in
every task before its single final merge.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasegrid.operators.conform import conform_unit_records, with_defaults
from leasegrid.operators.ids import assign_ids, max_id
from leasegrid.operators.lookup import attach_property, with_property_id
from leasegrid.session import checkpointed
from leasegrid.sources.warehouse import Snapshot, Warehouse

ARRIVAL = ["fetched_at", "record_id"]
UNIT_KEY = ["property_id", "building_name", "unit_number"]

ACCEPTED_DDL = (
    "record_id BIGINT, property_id BIGINT, building_name STRING, unit_number STRING, "
    "scraped_at TIMESTAMP, rent_usd DECIMAL(8,2), deposit_usd DECIMAL(8,2), "
    "min_lease_term_months SMALLINT, is_available BOOLEAN, available_date DATE"
)
REJECTS_DDL = "record_id BIGINT, reason STRING"


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def screen_records(records: DataFrame, properties: DataFrame,
                   normalize_url: bool = False) -> tuple[DataFrame, DataFrame]:
    """Conformed records with their property id; rejects carry the failing rule."""
    conformed = conform_unit_records(records)
    bad = conformed.filter(~F.col("ok")).select("record_id", "reason")
    good = conformed.filter("ok").drop("ok", "reason")
    matched, unknown = attach_property(good, properties, normalize=normalize_url)
    rejects = bad.unionByName(unknown.select("record_id", "reason"))
    return matched, rejects


def unit_keys(units: DataFrame, null_building: str = "same") -> DataFrame:
    """One row per stored natural unit key: the lowest unit_id and its floorplan.

    Grouping puts null buildings into one group, which is the null-equal key;
    with ``null_building='distinct'`` units without building never match.
    """
    if null_building == "distinct":
        units = units.filter(F.col("building_name").isNotNull())
    first = F.min_by(F.struct("unit_id", "floorplan_id", "floor_number", "is_on_top_floor"), "unit_id")
    return units.groupBy(*UNIT_KEY).agg(first.alias("u")).select(*UNIT_KEY, "u.*")


def _solo(null_building: str) -> Column:
    """Extra key part: with null buildings distinct, each such record is its own unit."""
    if null_building == "distinct":
        return F.when(F.col("building_name").isNull(), F.col("record_id"))
    return F.lit(None).cast("bigint")


def resolve_units(rows: DataFrame, units: DataFrame, null_building: str = "same") -> DataFrame:
    """Add ``unit_id`` of the stored unit with the same natural key (null if new)."""
    keys = unit_keys(units, null_building).select(
        *[F.col(c).alias(f"_k_{c}") for c in UNIT_KEY], F.col("unit_id"))
    cond = [rows[c].eqNullSafe(keys[f"_k_{c}"]) for c in UNIT_KEY]
    return (rows.join(keys, cond, "left").drop(*[f"_k_{c}" for c in UNIT_KEY])
            .withColumn("_solo", _solo(null_building)))


def scrape_days(rows: DataFrame) -> list[dt.date]:
    """The UTC days that records were scraped on."""
    days = rows.select(F.to_date("scraped_at").alias("day")).where("day IS NOT NULL").distinct()
    return sorted(row.day for row in days.collect())


def dedupe_prices(rows: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep records whose price key is new: not stored, and first in the batch.

    ``rows`` carry ``unit_id`` of existing units (null for new ones). Of the
    stored history only the two key columns are read, and only the days of
    :func:`scrape_days` are needed.
    """
    stored = prices.select("scraped_at", "unit_id").distinct().withColumn("_stored", F.lit(True))
    w = Window.partitionBy("scraped_at", *UNIT_KEY, "_solo").orderBy(*ARRIVAL)
    ranked = rows.join(stored, ["scraped_at", "unit_id"], "left").withColumn("_rank", F.row_number().over(w))
    new = F.col("_stored").isNull() & (F.col("_rank") == 1)
    rejects = ranked.filter(~new).select("record_id", F.lit("duplicate_price").alias("reason"))
    return ranked.filter(new).drop("_rank", "_stored"), rejects


def first_floorplans(rows: DataFrame) -> DataFrame:
    """Per (property, plan name): attributes of the earliest record."""
    first = F.min_by(F.struct("num_bedrooms", "num_bathrooms", "square_footage", *ARRIVAL), _arrival())
    return (rows.groupBy("property_id", F.col("floorplan_name").alias("plan_name"))
            .agg(first.alias("f"))
            .select("property_id", "plan_name",
                    F.col("f.num_bedrooms").alias("bedrooms"),
                    F.col("f.num_bathrooms").alias("bathrooms"),
                    F.col("f.square_footage").alias("square_footage"),
                    F.col("f.fetched_at").alias("first_fetched_at"),
                    F.col("f.record_id").alias("first_record_id")))


def stored_floorplans(floorplans: DataFrame) -> DataFrame:
    """One stored plan per (property, plan name): the one with the lowest id."""
    return (floorplans.groupBy("property_id", "plan_name")
            .agg(F.min_by(F.struct(*floorplans.columns), "floorplan_id").alias("f")).select("f.*"))


def new_floorplans(rows: DataFrame, floorplans: DataFrame) -> DataFrame:
    """(property, plan name) keys of ``rows`` absent from the stored floorplans."""
    stored = floorplans.select("property_id", "plan_name")
    return first_floorplans(rows).join(stored, ["property_id", "plan_name"], "left_anti")


def first_units(rows: DataFrame) -> DataFrame:
    """Per new natural unit key: floor, top floor and plan of the earliest record."""
    first = F.min_by(F.struct("floor_number", "top_floor", "floorplan_name", *ARRIVAL), _arrival())
    return (rows.filter(F.col("unit_id").isNull())
            .groupBy(*UNIT_KEY, "_solo").agg(first.alias("f"))
            .select(*UNIT_KEY, "_solo",
                    F.col("f.floor_number").alias("floor_number"),
                    F.col("f.top_floor").alias("is_on_top_floor"),
                    F.col("f.floorplan_name").alias("plan_name"),
                    F.col("f.fetched_at").alias("first_fetched_at"),
                    F.col("f.record_id").alias("first_record_id")))


@dataclass
class UnitLoad:
    """Rows one unit load writes."""
    accepted: DataFrame
    rejects: DataFrame
    floorplans: DataFrame
    units: DataFrame
    prices: DataFrame


def plan_unit_load(records: DataFrame, properties: DataFrame, state: Snapshot, batch_time=None,
                   null_building: str = "same", normalize_url: bool = False) -> UnitLoad:
    """Compute the rows a load of ``records`` adds to each table of ``state``.

    ``properties`` are given apart, since a load may bring new ones along.

    ``accepted`` is checkpointed: it feeds the floorplan, unit and price
    outputs and the load's own log, and its lineage (conform, joins,
    ranking) should neither run four times nor be recomputed after an
    executor loss.
    """
    if batch_time is None:
        batch_time = records.agg(F.max("fetched_at")).first()[0]

    floorplans, units = state.table("floorplans"), state.table("apartment_units")

    # Every record with its verdict (first failing conform rule, else the url
    # lookup) and its stored unit, computed once: accepted rows and rejects
    # are both read from this checkpoint.
    keyed = with_property_id(conform_unit_records(records), properties, normalize_url)
    verdict = keyed.withColumn("reason", F.coalesce("reason", "url_reason")).drop("url_reason")
    screened = resolve_units(verdict, units, null_building).transform(checkpointed)
    good = screened.filter(F.col("reason").isNull()).drop("ok", "reason")
    accepted, dup = dedupe_prices(good, state.on_days("price_history", scrape_days(good)))
    accepted = accepted.transform(checkpointed)
    rejects = (screened.filter(F.col("reason").isNotNull()).select("record_id", "reason")
               .unionByName(dup))

    plans = new_floorplans(accepted, floorplans)
    plans = assign_ids(plans, max_id(floorplans, "floorplan_id"),
                       ["first_fetched_at", "first_record_id"], "floorplan_id")
    plans_out = with_defaults(
        plans.select("floorplan_id", "property_id", "plan_name", "bedrooms", "bathrooms",
                     "square_footage", F.lit(None).cast("string").alias("external_floorplan_id")),
        batch_time).drop("updated_source")

    all_plans = stored_floorplans(floorplans).select("property_id", "plan_name", "floorplan_id").unionByName(
        plans_out.select("property_id", "plan_name", "floorplan_id"))
    fresh_units = first_units(accepted).join(all_plans, ["property_id", "plan_name"], "left")
    fresh_units = assign_ids(fresh_units, max_id(units, "unit_id"),
                             ["first_fetched_at", "first_record_id"], "unit_id")
    units_out = with_defaults(
        fresh_units.select("unit_id", "property_id", "floorplan_id", "unit_number",
                           "floor_number", "building_name", "is_on_top_floor"),
        batch_time).drop("updated_source")

    new_keys = fresh_units.select(*[F.col(c).alias(f"_n_{c}") for c in UNIT_KEY],
                                  F.col("_solo").alias("_n__solo"), F.col("unit_id").alias("_new_id"))
    cond = [accepted[c].eqNullSafe(new_keys[f"_n_{c}"]) for c in UNIT_KEY + ["_solo"]]
    with_ids = (accepted.join(new_keys, cond, "left")
                .withColumn("unit_id", F.coalesce("unit_id", "_new_id")))
    prices_out = with_ids.select("scraped_at", "unit_id", "rent_usd", "deposit_usd",
                                 "min_lease_term_months", "is_available", "available_date")
    accepted_out = accepted.select("record_id", "property_id", "building_name", "unit_number",
                                   "scraped_at", "rent_usd", "deposit_usd",
                                   "min_lease_term_months", "is_available", "available_date")
    return UnitLoad(accepted_out, rejects, plans_out, units_out, prices_out)


def load_tables(plan: UnitLoad) -> dict[str, DataFrame]:
    """The rows of a unit load by the table they go to."""
    return {
        "floorplans": plan.floorplans,
        "apartment_units": plan.units,
        "price_history": plan.prices,
        "unit_load_accepted": plan.accepted,
        "unit_load_rejects": plan.rejects,
    }


def load_unit_records(warehouse: Warehouse, records: DataFrame, load_id: str | None = None,
                      batch_time=None, null_building: str = "same",
                      normalize_url: bool = False) -> str:
    """Load ``records`` into the warehouse as one visible load; returns the load id.

    Loads may run at the same time: one that finds its tables changed is planned
    anew. A load id that is already committed is skipped, so replaying a batch
    changes nothing.
    """
    return warehouse.load(load_id, lambda state: load_tables(plan_unit_load(
        records, state.table("properties"), state, batch_time, null_building, normalize_url)))
