"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows looked at for each one wanted, so that hardly ever fewer are found.
SPARE = 4


def hash_order(label: str):
    """Rows of each label in the order of their hashed ids."""
    return Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")


def sampled(rows: DataFrame, label: str, many: int) -> DataFrame:
    """The first ``many`` rows of each label in hash order, from ``doc_id`` and the label.

    Each label's count gives a bound on the hash that a few times as many rows stay
    below. Only those are shuffled and ranked, so no task grows with the table. The
    counts are broadcast: one row per label, of which a classifier has few.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_many"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    near = rows.join(F.broadcast(counts), label).where(place * F.col("_many") <= SPARE * many).drop("_many")
    return near.withColumn("_rank", F.row_number().over(hash_order(label))).where(F.col("_rank") <= many).drop("_rank")
