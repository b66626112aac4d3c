"""Lookup joins from raw records to stored parents, with rejects for misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasegrid.functions.text import is_blank
from leasegrid.operators.property_pages import listing_url


def crawl_targets(properties: DataFrame, company_id: int) -> DataFrame:
    """Property urls a company's listing crawl starts from (url as stored, non-empty)."""
    return (
        properties.filter((F.col("company_id") == company_id)
                          & F.col("url").isNotNull() & (F.col("url") != ""))
        .select("property_id", "url")
    )


def attach_company(records: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Company id by exact name (case and spaces count); lowest id if a name repeats.

    Records without a company name are dropped. Returns (matched, rejects).
    The name table is aggregated to one row per name before the join, so the
    join is many-to-one.
    """
    names = companies.groupBy("name").agg(F.min("company_id").alias("company_id"))
    named = records.filter(F.col("company_name").isNotNull())
    joined = named.join(names, named.company_name == names.name, "left").drop("name")
    matched = joined.filter(F.col("company_id").isNotNull())
    rejects = (joined.filter(F.col("company_id").isNull()).drop("company_id")
               .withColumn("reason", F.lit("unknown_company")))
    return matched, rejects


def url_key(c):
    """Upsert key of a property url: all trailing '/' removed, case kept."""
    return F.regexp_replace(c, "/+$", "")


def with_property_id(records: DataFrame, properties: DataFrame,
                     normalize: bool = False) -> DataFrame:
    """Records with ``property_id`` of the stored property with their exact url
    (``normalize`` compares with trailing '/' removed), and ``url_reason``: null
    when found, else 'property_url' (null or empty url) or 'unknown_property'.

    The property side is one row per url (lowest id), so the join is
    many-to-one; a hot property url is handled by AQE's skew-join split of
    the records side when the join is not broadcast.
    """
    key = url_key(F.col("url")) if normalize else F.col("url")
    urls = properties.groupBy(key.alias("_url")).agg(F.min("property_id").alias("property_id"))
    rkey = url_key(F.col("property_url")) if normalize else F.col("property_url")
    has_url = ~is_blank(F.col("property_url"))
    with_key = records.withColumn("_rurl", F.when(has_url, rkey))
    joined = with_key.join(urls, with_key._rurl == urls._url, "left").drop("_url", "_rurl")
    reason = F.when(F.col("property_id").isNull(),
                    F.when(has_url, F.lit("unknown_property")).otherwise(F.lit("property_url")))
    return joined.withColumn("url_reason", reason)


def attach_property(records: DataFrame, properties: DataFrame,
                    normalize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Property id by exact url (``normalize`` compares with trailing '/' removed).

    Records with a null or empty url and urls of no stored property go to
    rejects. Returns (matched, rejects).
    """
    joined = with_property_id(records, properties, normalize)
    matched = joined.filter(F.col("url_reason").isNull()).drop("url_reason")
    rejects = (joined.filter(F.col("url_reason").isNotNull()).drop("property_id")
               .withColumnRenamed("url_reason", "reason"))
    return matched, rejects


def listing_targets(properties: DataFrame) -> DataFrame:
    """Listing-page url of every stored property, as its listing crawl starts from it.

    The listing page of a property is the template's listing path taken as a
    sub-folder of the property url ('<url>/floor-plans/', for bespark
    '<url>/<last segment>-floor-plans/'). Returns (listing_key, url): the
    listing url with trailing '/' removed, and the property url as stored.
    The lowest property_id wins when two properties share a listing page.
    """
    as_folder = F.concat(url_key(F.col("url")), F.lit("/"))
    listing = url_key(listing_url(as_folder, F.col("template_engine")))
    return (properties.filter(~is_blank(F.col("url")))
            .groupBy(listing.alias("listing_key"))
            .agg(F.min_by("url", "property_id").alias("url")))


def crawled_property_url(records: DataFrame, properties: DataFrame,
                         start_col: str = "start_url") -> DataFrame:
    """Set ``property_url`` of crawled records to the stored url of the property
    whose listing page the crawl started from (null if none).

    The stored-property side is one row per listing page, so the join is
    many-to-one; a hot start url is split by AQE's skew handling.
    """
    targets = listing_targets(properties)
    keyed = records.withColumn("_listing_key", url_key(F.col(start_col)))
    joined = keyed.join(targets.withColumnRenamed("url", "_target_url"),
                        keyed["_listing_key"] == targets["listing_key"], "left")
    return (joined.withColumn("property_url", F.col("_target_url"))
            .drop("_listing_key", "listing_key", "_target_url"))
