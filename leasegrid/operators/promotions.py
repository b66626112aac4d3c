"""Promotions of listing pages folded into one row per property and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasegrid.functions.text import strip_ws
from leasegrid.operators.lookup import url_key

PROMOTIONS_DDL = (
    "property_id BIGINT, keyed_by STRING, promo_key STRING, text STRING, first_seen_at TIMESTAMP, "
    "last_seen_at TIMESTAMP, last_snapshot_id BIGINT, last_pos INT"
)
KEY = ["property_id", "keyed_by", "promo_key"]


def with_page_property(promos: DataFrame, properties: DataFrame) -> DataFrame:
    """Add the property whose page, or else whose listing page, a promotion stands on (null if none)."""
    home = url_key(F.col("url"))
    pages = properties.select("property_id", F.explode(F.array(
        F.struct(home.alias("page"), F.lit(0).alias("choice")),
        F.struct(F.concat(home, F.lit("/floor-plans")).alias("page"), F.lit(1).alias("choice")))).alias("p"))
    pages = pages.groupBy("p.page").agg(F.min_by("property_id", F.struct("p.choice", "property_id")).alias("property_id"))
    return promos.withColumn("page", url_key(F.col("property_url"))).join(pages, "page", "left").drop("page")


def fold_promotions(promos: DataFrame, properties: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The promotions table after ``promos``, and the promotions that name no property or key.

    A promotion is known by its outside id, or by its text where it has none.
    The result is the same in whatever order and how often pages are loaded.
    """
    by_id = strip_ws(F.col("ext_promo_id")) != ""
    named = with_page_property(promos, properties).withColumns({
        "keyed_by": F.when(by_id, "id").otherwise("text"),
        "promo_key": F.when(by_id, F.col("ext_promo_id")).when(strip_ws(F.col("text")) != "", F.col("text"))})
    reason = F.when(F.col("property_id").isNull(), "unknown_property").when(F.col("promo_key").isNull(), "no_key")
    rejects = named.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("snapshot_id", "pos", "reason")
    seen = named.filter(reason.isNull()).select(
        *KEY, "text", F.col("scraped_at").alias("first_seen_at"), F.col("scraped_at").alias("last_seen_at"),
        F.col("snapshot_id").alias("last_snapshot_id"), F.col("pos").alias("last_pos"))
    last = F.max_by(F.struct("text", "last_seen_at", "last_snapshot_id", "last_pos"),
                    F.struct("last_seen_at", "last_snapshot_id", "last_pos"))
    table = stored.unionByName(seen).groupBy(*KEY).agg(F.min("first_seen_at").alias("first_seen_at"), last.alias("last"))
    return table.select(*KEY, "last.text", "first_seen_at", "last.last_seen_at", "last.last_snapshot_id", "last.last_pos"), rejects
