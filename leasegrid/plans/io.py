"""Source and sink jobs: snapshots by kind, page archive, dump text, item feed, blocklist."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.operators.blocklist import block_resources as block_op
from leasegrid.schemas import TABLE_DDL
from leasegrid.session import ensure_utc, new_work_dir
from leasegrid.sources import archive, copy_text, feed
from leasegrid.sources.blocklist import read_blocklist as read_blocklist_op
from leasegrid.sources.tables import read_snapshots, read_table

FEED_RUN_TIME = dt.datetime(2026, 7, 4, 0, 0, 0)

log = logging.getLogger(__name__)


def read_snapshots_by_kind(spark: SparkSession, root: str, kind: str = "unit_list") -> DataFrame:
    """Page snapshots of one kind with the fixed snapshot schema."""
    ensure_utc(spark)
    return read_snapshots(spark, root, kind)


def archive_pages(spark: SparkSession, root: str, job: str = "listings") -> DataFrame:
    """Archive page bodies by job and Date-header day; returns the archive as read back."""
    ensure_utc(spark)
    out = archive.archive_pages(read_table(spark, root, "page_snapshots"),
                                new_work_dir(spark, "archive"), job)
    return archive.read_archive(spark, out).select(
        "snapshot_id", F.col("job").cast("string"), "archived_at", "used_fallback",
        F.length("body").cast("long").alias("body_length"))


def read_copy_text(spark: SparkSession, root: str) -> DataFrame:
    """Companies written as dump text and read back with the table schema."""
    ensure_utc(spark)
    path = new_work_dir(spark, "dump") + "/management_companies"
    copy_text.write_copy_text(read_table(spark, root, "management_companies"), path)
    return copy_text.read_copy_text(spark, path, TABLE_DDL["management_companies"])


FEED_COLUMNS = ["record_id", "property_url", "rent_usd", "unit_number", "scraped_at"]


def _unit_feed_schema() -> str:
    return TABLE_DDL["unit_records"].replace("fetched_at TIMESTAMP", "fetched_at STRING")


def write_item_feed(spark: SparkSession, root: str, job: str = "listings",
                    run_time: dt.datetime = FEED_RUN_TIME) -> DataFrame:
    """Unit records written as a JSON-lines feed and read back."""
    ensure_utc(spark)
    folder = feed.write_feed(read_table(spark, root, "unit_records"),
                             new_work_dir(spark, "feed"), job, run_time)
    if folder is None:
        return spark.createDataFrame([], _unit_feed_schema()).select(*FEED_COLUMNS)
    good, corrupt = feed.split_corrupt(feed.read_feed(spark, folder, _unit_feed_schema()))
    n_corrupt = corrupt.count()
    if n_corrupt:
        log.warning("%d feed lines are not JSON objects", n_corrupt)
    return good.select(*FEED_COLUMNS)


def reload_item_feed(spark: SparkSession, root: str) -> DataFrame:
    """A written unit feed read back with the fixed all-text record schema."""
    return write_item_feed(spark, root)


def read_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """Blocklist rules as distinct resource types and url patterns."""
    return read_blocklist_op(read_table(spark, root, "blocklist_rules"))


def block_resources(spark: SparkSession, root: str, lists: list[str] | None = None) -> DataFrame:
    """Sub-requests kept after the resource-type and url-pattern blocklist."""
    ensure_utc(spark)
    kept = block_op(read_table(spark, root, "resource_requests"),
                    read_table(spark, root, "blocklist_rules"), lists)
    return kept.select("request_id", "snapshot_id", "url", "resource_type")


# Reference SQL (DuckDB dialect) of the jobs above with their default
# parameters, over the tables registered as views under their names.

SNAPSHOTS_BY_KIND_SQL = "SELECT * FROM page_snapshots WHERE kind = 'unit_list'"

COMPANIES_SQL = "SELECT company_id, name, website, created_at, updated_at FROM management_companies"

UNIT_FEED_SQL = "SELECT record_id, property_url, rent_usd, unit_number, scraped_at FROM unit_records"

BLOCKLIST_SQL = r"""
SELECT DISTINCT list_name,
       CASE WHEN list_name = 'resource_types' THEN 'type' ELSE 'pattern' END AS kind, v AS value
FROM (SELECT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS v FROM blocklist_rules)
WHERE v <> '' AND NOT starts_with(v, '#')
"""

KEPT_REQUESTS_SQL = r"""
WITH rules AS (
  SELECT DISTINCT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS v
  FROM blocklist_rules WHERE list_name IN ('resource_types', 'url_patterns')),
types AS (SELECT lower(v) AS t FROM rules WHERE list_name = 'resource_types'
          AND v <> '' AND NOT starts_with(v, '#')),
patterns AS (
  SELECT lower(replace(replace(replace(replace(v, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%'))
         AS p
  FROM rules WHERE list_name <> 'resource_types' AND v <> '' AND NOT starts_with(v, '#'))
SELECT request_id, snapshot_id, url, resource_type
FROM resource_requests r
WHERE NOT EXISTS (SELECT 1 FROM types WHERE lower(r.resource_type) = types.t)
  AND NOT EXISTS (SELECT 1 FROM patterns WHERE lower(r.url) LIKE patterns.p ESCAPE '\')
"""

ARCHIVE_PAGES_SQL = r"""
WITH parsed AS (
  SELECT snapshot_id, fetched_at, body,
         CAST(try_strptime(regexp_replace(date_header, '^[A-Za-z]+, ', ''),
                           '%d %b %Y %H:%M:%S GMT') AS TIMESTAMPTZ) AS sent_at
  FROM page_snapshots)
SELECT snapshot_id, 'listings' AS job, coalesce(sent_at, fetched_at) AS archived_at,
       sent_at IS NULL AS used_fallback, length(body) AS body_length
FROM parsed
"""
