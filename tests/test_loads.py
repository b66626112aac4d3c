"""Laws of the unit and property loads on the sf0.01 tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from leasegrid.operators import integrity
from leasegrid.operators.listings import VIEW_MODEL_VARIABLE
from leasegrid.plans.crawls import run_view_model_crawl
from leasegrid.schemas import TABLE_DDL
from leasegrid.sources.tables import read_table

UNIT_KEY = ["property_id", "building_name", "unit_number"]


def _counts(wh):
    return {t: wh.table(t).count() for t in ("floorplans", "apartment_units", "price_history")}


def test_removal_blockers_count_children(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("properties", "floorplans", "apartment_units")}
    company = t["properties"].filter(F.col("company_id").isNotNull()).first().company_id
    got = {(r.parent_id, r.child_table): r.n_children for r in integrity.removal_blockers(
        t["properties"], t["floorplans"], t["apartment_units"], [company]).collect()}
    ids = [r.property_id for r in t["properties"].filter(F.col("company_id") == company).collect()]
    for child in ("floorplans", "apartment_units"):
        expected = {r.property_id: r["count"] for r in
                    t[child].filter(F.col("property_id").isin(ids)).groupBy("property_id").count().collect()}
        assert {pid: n for (pid, c), n in got.items() if c == child} == expected


def test_repeated_stored_plans_count_once(spark):
    plans = spark.createDataFrame([(7, 1, "A"), (3, 1, "A"), (5, 1, "B"), (9, 2, "A")],
                                  "floorplan_id long, property_id long, plan_name string")
    from leasegrid.operators.unit_load import stored_floorplans
    assert sorted(map(tuple, stored_floorplans(plans).collect())) == [(3, 1, "A"), (5, 1, "B"), (9, 2, "A")]


def _page_of_units(count: int) -> str:
    """A made-up listing page with all its units in one floor plan."""
    units = [{"rent": 1500.0 + i, "isAvailable": True, "floorplanName": "Aspen", "bedrooms": 1, "bathrooms": 1,
              "marketingName": f"U{i}"} for i in range(count)]
    model = json.dumps({"floorPlans": [{"id": "7", "units": units}]})
    return f"<script>\n{VIEW_MODEL_VARIABLE} = {model};\n</script>"


def test_a_page_with_very_many_units_loads_whole(spark, sf001, tmp_path):
    names = ("management_companies", "properties", "floorplans", "apartment_units", "price_history")
    tables = {name: read_table(spark, sf001, name).limit(0) for name in names}
    home = read_table(spark, sf001, "properties").limit(1)
    url = home.first().url
    tables["properties"] = home
    tables["page_snapshots"] = spark.createDataFrame(
        [(1 << 40, "listing", url, url, None, dt.datetime(2026, 3, 1), None, _page_of_units(1001))],
        TABLE_DDL["page_snapshots"])

    def crawled(folder):
        for name, rows in tables.items():
            rows.write.parquet(f"{folder}/{name}.parquet")
        wh, load_id, _ = run_view_model_crawl(spark, str(folder))
        return wh, wh.written("price_history", load_id)

    wh, prices = crawled(tmp_path / "new")
    assert prices.select("unit_id").distinct().count() == prices.count() == 1001
    # The same page, when a part of its units and prices is stored already.
    tables["floorplans"] = wh.table("floorplans")
    for name in ("apartment_units", "price_history"):
        tables[name] = wh.table(name).where("unit_id <= 300")
    again, prices = crawled(tmp_path / "known")
    assert prices.count() == 701
    assert again.table("price_history").select("unit_id").distinct().count() == 1001
