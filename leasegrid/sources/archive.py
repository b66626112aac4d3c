"""Raw page archive partitioned by job and the response's Date header day."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# HTTP Date header after the weekday is cut: '02 Feb 2026 20:53:26 GMT'.
HTTP_DATE_FORMAT = "d MMM yyyy HH:mm:ss z"


def http_date(header: Column) -> Column:
    """Timestamp of an HTTP Date header ('Mon, 02 Feb 2026 20:53:26 GMT'); null if unreadable."""
    text = F.regexp_replace(F.trim(header), r"^[A-Za-z]+,\s*", "")
    return F.try_to_timestamp(text, F.lit(HTTP_DATE_FORMAT))


def with_archive_time(snapshots: DataFrame, job: str) -> DataFrame:
    parsed = http_date(F.col("date_header"))
    return snapshots.select(
        "snapshot_id", F.lit(job).alias("job"),
        F.coalesce(parsed, F.col("fetched_at")).alias("archived_at"),
        parsed.isNull().alias("used_fallback"), "body")


def archive_pages(snapshots: DataFrame, root: str, job: str) -> str:
    """Write page bodies under ``root/job=<job>/dt=<day>``; returns the archive folder.

    The archive folder of a run must not exist yet, so a rerun never mixes
    bodies into an earlier archive. Pages whose Date header is missing or
    unreadable are filed by fetch time and counted in a warning.
    """
    out = f"{root.rstrip('/')}"
    staged = with_archive_time(snapshots, job).withColumn("dt", F.to_date("archived_at"))
    # Brings a day's pages together, in as many files as their size asks for.
    staged = staged.hint("rebalance", "dt")
    staged.write.mode("errorifexists").partitionBy("job", "dt").parquet(out)
    fallbacks = (snapshots.sparkSession.read.parquet(out)
                 .filter(F.col("used_fallback")).count())
    if fallbacks:
        log.warning("%d pages archived by fetch time: Date header missing or unreadable", fallbacks)
    return out


def read_archive(spark, root: str) -> DataFrame:
    return spark.read.parquet(root.rstrip("/"))
