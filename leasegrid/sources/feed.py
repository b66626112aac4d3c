"""Item feed: one JSON object per line, one folder per job run, never overwritten."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

from leasegrid.session import checkpointed

CORRUPT = "_corrupt_record"
# Feeds keep the microseconds that decide the order of arrival.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def feed_folder(root: str, job: str, run_time: dt.datetime) -> str:
    return f"{root.rstrip('/')}/{job}_data_{run_time.strftime('%Y-%m-%dT%H-%M-%S')}"


def write_feed(df: DataFrame, root: str, job: str, run_time: dt.datetime) -> str | None:
    """Write ``df`` as UTF-8 JSON lines to a new run folder; None for empty input.

    Null fields are left out of each object; an existing folder makes the
    write fail and stays as it is.
    """
    if df.isEmpty():
        return None
    out = feed_folder(root, job, run_time)
    (df.write.mode("errorifexists").option("ignoreNullFields", "true")
     .option("timestampFormat", TIME_FORMAT).option("encoding", "UTF-8").json(out))
    return out


def read_feed(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a feed with a fixed schema; lines that are not JSON objects keep their
    text in ``_corrupt_record``."""
    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    st = StructType(list(st.fields) + [StructField(CORRUPT, StringType())])
    return (spark.read.schema(st).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(path))


def split_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, corrupt lines) of a feed read by ``read_feed``.

    Spark refuses a query over raw JSON that references only the corrupt
    column, so the rows are checkpointed first.
    """
    df = df.transform(checkpointed)
    good = df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.filter(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, bad
