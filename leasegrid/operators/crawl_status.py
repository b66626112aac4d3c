"""The last crawl of every property: how far it came and what it found.

A listing page starts a crawl. The script, floor plan list and unit lists that are
fetched for the same start url from then on belong to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasegrid.operators import listings as L
from leasegrid.operators.promotions import with_page_property
from leasegrid.session import checkpointed

#: Kinds of responses in the order in which a crawl fetches them.
STEPS = ["listing", "vendor_script", "floorplan_list", "unit_list"]


def last_crawls(snapshots: DataFrame, properties: DataFrame) -> DataFrame:
    """Every response of each property's last crawl; ``crawled_at`` is when its listing was fetched."""
    pages = snapshots.select("snapshot_id", "kind", "url", "start_url", "fetched_at", "floorplan_id")
    listings = with_page_property(pages.filter("kind = 'listing'").withColumnRenamed("url", "property_url"), properties)
    newest = F.max_by(F.struct("snapshot_id", "start_url", "fetched_at"), F.struct("fetched_at", "snapshot_id"))
    first = (listings.filter("property_id IS NOT NULL").groupBy("property_id").agg(newest.alias("l"))
             .select("property_id", F.col("l.fetched_at").alias("crawled_at"), "l.start_url", "l.snapshot_id"))
    later = pages.filter(F.col("kind").isin(STEPS[1:])).drop("url").join(
        first.drop("snapshot_id"), "start_url").filter("fetched_at >= crawled_at")
    return first.select("property_id", "crawled_at", "snapshot_id", F.lit(STEPS[0]).alias("kind"), F.col("crawled_at").alias("fetched_at"),
                        F.lit(None).cast("string").alias("floorplan_id")).unionByName(later.drop("start_url"))


def last_crawl_status(snapshots: DataFrame, properties: DataFrame) -> DataFrame:
    """One row per property with a url: when it was last crawled, the last step and what was found.

    ``n_unanswered`` counts floor plans whose unit list was never fetched. The last
    crawls are found without reading a body; only their own pages are parsed.
    """
    crawl = last_crawls(snapshots, properties).transform(checkpointed)

    def bodies(pages: DataFrame) -> DataFrame:
        return snapshots.join(pages.select("snapshot_id").distinct(), "snapshot_id", "left_semi")

    def of(kind: str) -> DataFrame:
        return crawl.filter(F.col("kind") == kind)

    steps = crawl.groupBy("property_id", "crawled_at").agg(F.max(F.array_position(F.lit(STEPS), F.col("kind"))).alias("step"))

    models = L.view_models(bodies(of("listing")).filter("kind = 'listing'")).filter("vm_ok")
    plans = F.coalesce("vm.floorPlans", F.array())
    embedded = of("listing").join(models.select(
        "snapshot_id", F.size(plans).alias("vm_plans"),
        F.aggregate(plans, F.lit(0), lambda n, p: n + F.size(F.coalesce(p.units, F.array()))).alias("vm_units")), "snapshot_id")

    lists = of("floorplan_list").groupBy("property_id").agg(F.max_by("snapshot_id", F.struct("fetched_at", "snapshot_id")).alias("snapshot_id"))
    cards = L.floorplan_cards(bodies(lists).filter("kind = 'floorplan_list'")).select("snapshot_id", "floorplan_id")
    answered = of("unit_list").select("property_id", "floorplan_id").distinct().withColumn("answered", F.lit(1))
    found_plans = lists.join(cards, "snapshot_id").join(answered, ["property_id", "floorplan_id"], "left").groupBy("property_id").agg(
        F.count("*").alias("cards"), F.count_if(F.col("answered").isNull()).alias("unanswered"))

    rows = L.unit_rows(bodies(of("unit_list")).filter("kind = 'unit_list'")).groupBy("snapshot_id").agg(F.count("*").alias("n"))
    found_units = of("unit_list").join(rows, "snapshot_id").groupBy("property_id").agg(F.sum("n").alias("rows"))

    status = (properties.filter("url <> ''").select("property_id").join(steps, "property_id", "left")
              .join(embedded.select("property_id", "vm_plans", "vm_units"), "property_id", "left")
              .join(found_plans, "property_id", "left").join(found_units, "property_id", "left"))
    has_model = F.col("vm_plans").isNotNull()

    def count(model, pages: str):
        return F.coalesce(F.when(has_model, model).otherwise(F.col(pages)), F.lit(0)).cast("long")

    return status.select(
        "property_id", "crawled_at",
        F.when(has_model, "view_model").when(F.col("step").isNull(), "none").otherwise(
            F.element_at(F.lit(STEPS), F.col("step").cast("int"))).alias("last_step"),
        count(F.col("vm_plans"), "cards").alias("n_floorplans"), count(F.lit(0), "unanswered").alias("n_unanswered"),
        count(F.col("vm_units"), "rows").alias("n_units"))
