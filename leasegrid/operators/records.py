"""Raw unit records before loading: their layout, and checks for repeats, conflicts and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasegrid.functions.numbers import iso_timestamp
from leasegrid.operators.ids import assign_ids
from leasegrid.schemas import columns_of
from leasegrid.session import checkpointed

OBSERVATION_KEY = ["property_url", "building_name", "unit_number", "scraped_at"]


def dedup_records(records: DataFrame) -> DataFrame:
    """Keep the earliest record (fetched_at, record_id) of rows equal in all
    other columns, and flag kept rows that share an observation key but differ.

    The repeat groups fold with map-side partial aggregation, so a record
    copied many times is reduced in every task before its final merge.
    """
    content = [c for c in records.columns if c not in ("record_id", "fetched_at")]
    kept = (records.groupBy(*content)
            .agg(F.min(F.struct("fetched_at", "record_id")).alias("first"))
            .select(*content, F.col("first.record_id").alias("record_id")))
    w = Window.partitionBy(*OBSERVATION_KEY)
    return kept.select("record_id", (F.count("*").over(w) > 1).alias("is_conflict"))


def late_records(records: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Records whose fetch came more than ``threshold_hours`` after their ISO scrape time."""
    scraped = iso_timestamp(F.col("scraped_at"))
    delay_us = F.unix_micros("fetched_at") - F.unix_micros(scraped)
    limit_us = int(threshold_hours * 3600 * 1_000_000)
    return (records.select("record_id", scraped.alias("scraped_at"), "fetched_at",
                           delay_us.alias("_us"))
            .filter(F.col("_us") > limit_us)
            .select("record_id", "scraped_at", "fetched_at",
                    F.floor(F.col("_us") / 1_000_000).cast("long").alias("delay_s")))


def raw_layout(units: DataFrame) -> DataFrame:
    """Extracted unit items with a ``record_id`` in the raw record layout: all other values as text."""
    cols = []
    for name in columns_of("unit_records"):
        if name in ("record_id", "fetched_at"):
            cols.append(F.col(name))
        elif name == "scraped_at":
            cols.append(F.date_format("scraped_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(name))
        elif name in units.columns:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return units.select(*cols)


def as_raw_records(units: DataFrame, place: list[str]) -> DataFrame:
    """Extracted unit items, numbered by their place in the pages, ready for a load.

    The feed and the load read them several times; checkpointing runs the extraction once.
    """
    return raw_layout(assign_ids(units.transform(checkpointed), None, place, "record_id"))
