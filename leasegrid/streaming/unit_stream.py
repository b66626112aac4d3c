"""Continuous loads: records that land as files, one load per micro-batch.

Each micro-batch is handed to a batch load with the load id
``stream-<epoch>`` and becomes visible all at once when its commit marker is
written; a replayed epoch that already committed is skipped, and one that died
before committing writes a fresh attempt beside the invisible one. So a restart
from the checkpoint neither loses nor doubles records.

A run takes all files that landed since the last one as one micro-batch. They
may be many and in any order among themselves; only what lands for a later run
must have arrived later. The result then equals one batch load of everything.
No watermark applies; late records load like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leasegrid.operators.listing_load import load_listing_records
from leasegrid.operators.page_load import load_pages
from leasegrid.operators.unit_load import load_unit_records
from leasegrid.schemas import TABLE_DDL
from leasegrid.sources.warehouse import Warehouse

#: A landed record of either kind; the other kind's field is null.
LISTING_DDL = f"property STRUCT<{TABLE_DDL['property_records']}>, unit STRUCT<{TABLE_DDL['unit_records']}>"


def stream_load_id(epoch_id: int) -> str:
    return f"stream-{epoch_id:010d}"


def _run(spark: SparkSession, landing: str, schema: str, checkpoint: str,
         load: Callable[[DataFrame, int], None]) -> None:
    query = (spark.readStream.schema(schema).parquet(landing).writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_load(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                null_building: str = "same") -> None:
    """Load the unit records that landed since the last run, then stop."""
    def load(batch: DataFrame, epoch_id: int) -> None:
        load_unit_records(warehouse, batch, load_id=stream_load_id(epoch_id), null_building=null_building)

    _run(spark, landing, TABLE_DDL["unit_records"], checkpoint, load)


def stream_load_listings(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str) -> None:
    """Load the property and unit records that landed since the last run, then stop."""
    def load(batch: DataFrame, epoch_id: int) -> None:
        load_listing_records(warehouse, batch.filter("property IS NOT NULL").select("property.*"),
                             batch.filter("unit IS NOT NULL").select("unit.*"), stream_load_id(epoch_id))

    _run(spark, landing, LISTING_DDL, checkpoint, load)


def stream_load_pages(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str) -> None:
    """Load the units on the crawled pages that landed since the last run, then stop."""
    def load(batch: DataFrame, epoch_id: int) -> None:
        load_pages(warehouse, batch, stream_load_id(epoch_id))

    _run(spark, landing, TABLE_DDL["page_snapshots"], checkpoint, load)
