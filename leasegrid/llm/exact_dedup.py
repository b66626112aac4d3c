"""Exact duplicates by two passes over hashes with a Bloom filter between them.

The first pass finds the filter bits that two or more rows set. A row with a
bit that nobody else set is unique and passes straight through; only possibly
repeated rows are shuffled, grouped by their full SHA-256 and given their group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.llm.bloom import bloom_filter, hash_ranges, maybe_in, without
from leasegrid.llm.store import saved


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the group's row with
    the most characters, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256``. Null and empty texts form one group. A repeated ``doc_id``
    gives one row for each of its rows. An empty table gives an empty table.
    """
    text = F.col("text")
    rows = saved(docs.select(
        "doc_id", text_digest(text).alias("text_sha256"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("_length")), "text-digests")
    flagged = reduce(DataFrame.unionByName, (
        maybe_in(part, "text_sha256", bloom_filter(part, "text_sha256", count, times=2), "_maybe")
        for part, count in hash_ranges(rows, "text_sha256", "digest-ranges")))

    unique = flagged.where("NOT _maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    maybe = flagged.where("_maybe").withColumn("_short", F.substring("text_sha256", 1, 8))
    groups = maybe.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("_length")).alias("length"), "doc_id")).alias("_best"),
        F.count("*").alias("group_size"), F.first("_short").alias("_short"))
    # The second join column makes both sides shuffle anew, so that Spark can
    # split a group that holds a large share of the rows over many tasks.
    grouped = maybe.select("doc_id", "text_sha256", "_short").join(groups, ["text_sha256", "_short"]).select(
        "doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("_best.doc_id")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of :func:`exact_duplicates`, whatever their ids.

    Rows are known by id and text together, so a row with a repeated id and a text of
    its own stays. Of rows equal in both, one stays.
    """
    def key(digest: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("string"), digest)

    groups = exact_duplicates(docs).where("group_size > 1").groupBy(key(F.col("text_sha256")).alias("key"))
    fates = groups.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows")).where("NOT kept OR rows > 1")
    return without(docs, key(text_digest(F.col("text"))), saved(fates.select("key", "kept"), "exact-duplicates"))


def exact_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
